"""Select the words and stems that discriminate between two classes of labelled texts.

An inflected form of an insult may be too rare to be significant, or absent from the training data,
while its stem is common. Stemming is language-agnostic: word prefixes are candidate stems, and a
likelihood-ratio test selects the most discriminative form of each word.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import (
    TextBatch,
    TokenBatch,
    map_texts,
    sliding_uint64,
    count_over_texts,
)
from funnel_analytics.session import run_concurrently

STEM_BYTES = range(3, 9)
# Candidates to test per lexicon term, taken from the most frequent forms in the positive examples.
CANDIDATES_PER_TERM = 64

# The low bits of a form's hash encode the word's prefix, which all forms of that word share. The
# next bit is set for a stem and clear for a whole word.
_PREFIX_BITS = 16
_STEM_BIT = np.uint64(1 << _PREFIX_BITS)

_TermMatcher = Callable[[TokenBatch], tuple[np.ndarray, np.ndarray]]


class Lexicon:
    """A vocabulary of hashed words and stems, with term ids ordered most discriminative first."""

    def __init__(self, forms: np.ndarray) -> None:
        self.forms = forms
        self._set = arrays.HashSet(forms)
        self._terms = np.argsort(forms)
        self._has_opening = np.zeros(1 << _PREFIX_BITS, bool)
        self._has_opening[forms % _STEM_BIT] = True

    def __len__(self) -> int:
        return len(self.forms)

    def all_terms(self, words: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term id of every word form found in the lexicon."""
        word_indices, forms = _hash_word_forms(words, self._has_opening)
        matched, positions = self._set.find(forms)
        return word_indices[matched], self._terms[positions]

    def best_terms(self, words: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Like `all_terms`, but return only the most discriminative term for each word."""
        best_ids = np.full(len(words), len(self))
        np.minimum.at(best_ids, *self.all_terms(words))
        word_indices = np.flatnonzero(best_ids < len(self))
        return word_indices, best_ids[word_indices]


def fit_lexicon(
    examples: DataFrame, max_terms: int, word_lift: float, stem_lift: float
) -> Lexicon:
    """Select up to `max_terms` forms in `text` that predict a `label` of 1 rather than 0.

    A word must be statistically significant and have a document frequency ratio of at least
    `word_lift` between positive and negative examples. Stems also match unseen words and must reach
    `stem_lift`; if a stem also matches benign words, its words are evaluated individually. The
    lexicon is empty unless both labels have examples.
    """
    label_counts = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    class_sizes = np.array(label_counts)[:, None]
    if not class_sizes.all():
        return Lexicon(np.zeros(0, np.uint64))
    class_dfs = [examples.filter(F.col("label") == label) for label in (0, 1)]

    def filter_significant(lexicon: Lexicon, matcher: _TermMatcher) -> Lexicon:
        jobs = (
            lambda df=df: compute_document_frequencies(df, matcher, len(lexicon))
            for df in class_dfs
        )
        counts = np.array(run_concurrently(examples.sparkSession, *jobs))
        min_lift = np.where(lexicon.forms & _STEM_BIT, stem_lift, word_lift)
        return Lexicon(
            lexicon.forms[_select_significant_terms(counts, class_sizes, min_lift)]
        )

    limit = max_terms * CANDIDATES_PER_TERM
    candidates = Lexicon(
        _find_most_frequent_forms(
            class_dfs[1], _min_significant_count(class_sizes), limit
        )
    )
    significant = filter_significant(candidates, candidates.all_terms)
    # Retest with one term per word to drop forms that were only significant because of a stronger one.
    return Lexicon(
        filter_significant(significant, significant.best_terms).forms[:max_terms]
    )


def count_terms(
    words: TokenBatch, matcher: _TermMatcher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, term ids and counts of all matches, sorted by text and then term."""
    word_indices, term_ids = matcher(words)
    pair_keys, counts = np.unique(
        words.owner_at(word_indices) << 32 | term_ids, return_counts=True
    )
    return pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts


def compute_document_frequencies(
    docs: DataFrame, matcher: _TermMatcher, n_terms: int
) -> np.ndarray:
    """Count the documents in which `matcher` finds each term."""
    return count_over_texts(
        docs, lambda texts: count_terms(texts.words(), matcher)[1], n_terms
    )


def _hash_word_forms(
    words: TokenBatch, prefix_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for words and their stems, optionally filtered by `prefix_mask`."""
    leading_bytes = sliding_uint64(words.data)[words.starts]
    lengths = words.stops - words.starts
    prefix_codes = (
        _hash_prefix(leading_bytes, np.minimum(lengths, STEM_BYTES[0]))
        >> 64 - _PREFIX_BITS
    )
    selected = (
        np.arange(len(words))
        if prefix_mask is None
        else np.flatnonzero(prefix_mask[prefix_codes])
    )

    word_indices = [selected]
    hashes = [words.take(selected).hashes() << _PREFIX_BITS + 1]
    for stem_length in STEM_BYTES:
        word_indices.append(selected[lengths[selected] >= stem_length])
        hashes.append(
            _hash_prefix(leading_bytes[word_indices[-1]], stem_length)
            << _PREFIX_BITS + 1
            | _STEM_BIT
        )
    word_indices = np.concatenate(word_indices)
    return word_indices, np.concatenate(hashes) | prefix_codes[word_indices]


def _hash_prefix(leading_bytes: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    return arrays.mix64(leading_bytes << np.uint64(64 - 8 * n_bytes))


def _find_most_frequent_forms(
    docs: DataFrame, min_count: int, limit: int
) -> np.ndarray:
    def extract_distinct_forms(texts: TextBatch) -> pa.Array:
        words = texts.words()
        batch_lexicon = Lexicon(np.unique(_hash_word_forms(words)[1]))
        text_indices, term_ids, _ = count_terms(words, batch_lexicon.all_terms)
        forms_per_text = np.bincount(text_indices, minlength=len(texts))
        return arrays.list_array(
            batch_lexicon.forms[term_ids].view(np.int64), forms_per_text
        )

    doc_forms = docs.select(
        map_texts(extract_distinct_forms, "text", "array<long>").alias("forms")
    )
    form_counts = (
        doc_forms.select(F.explode("forms").alias("form")).groupBy("form").count()
    )
    frequent_forms = form_counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "form"
    )
    return frequent_forms.limit(limit).toArrow()["form"].to_numpy().view(np.uint64)


def _min_significant_count(class_sizes: np.ndarray) -> int:
    """Return the positive count a form needs to be significant, even with no negative occurrences."""
    counts = np.arange(class_sizes[1, 0] + 1)
    significant = _select_significant_terms(
        np.array([0 * counts, counts]), class_sizes, min_lift=0.0
    )
    return int(significant.min(initial=len(counts)))


def _select_significant_terms(
    counts: np.ndarray, class_sizes: np.ndarray, min_lift: np.ndarray | float
) -> np.ndarray:
    """Return significant term ids, best first. `counts` and `class_sizes` have one row per label."""
    log_ratio = _log_likelihood(counts, class_sizes).sum(0) - _log_likelihood(
        counts.sum(0), class_sizes.sum()
    )
    negative_rate, positive_rate = counts / class_sizes
    # Multiple-testing correction: more examples yield more candidate forms, so the threshold grows too.
    is_significant = (log_ratio >= math.log(10 * class_sizes.sum())) & (
        positive_rate >= min_lift * negative_rate
    )
    ranked = np.argsort(-log_ratio, kind="stable")
    return ranked[is_significant[ranked]]


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return sum(
        n * np.log(np.maximum(n, 1) / trials) for n in (successes, trials - successes)
    )
