"""Compute exact counts over each full text, as input to the quality rules and the classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.texts import (
    NON_SPACE,
    NON_NEWLINE,
    TextBatch,
    TokenBatch,
    map_texts,
)

# Byte values included in each character count. Non-ASCII characters are counted by their lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(byte for byte in range(0x80) if NON_SPACE[byte])
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_sentence_marks": b".!?",
}
MEASUREMENTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_dup_line_words",
    *_COUNTED_BYTES,
)


def measure_text(text: Column | str) -> Column:
    """Return a struct column of the `MEASUREMENTS`, all zero for null or blank text.

    Words are delimited by ASCII whitespace, and blank lines are not counted. `n_dup_lines` counts
    lines that duplicate an earlier line. `n_repeat_words` counts words covered by any occurrence of
    a word trigram that appears more than once in the text.
    """
    return map_texts(
        _measure_batch, text, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )


def derive_statistics(counts: Column) -> dict[str, Column]:
    """Derive named lengths and ratios from the output of `measure_text`. 0/0 is treated as 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "dup_line_word_share": ratio("n_dup_line_words", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "sentence_marks_per_word": ratio("n_sentence_marks", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
    }


def _measure_batch(texts: TextBatch) -> pa.Array:
    words = texts.split(NON_SPACE)
    counts = (
        _compute_word_counts(words)
        | _compute_line_counts(texts, words)
        | _compute_character_counts(texts)
    )
    return arrays.struct_array(**{name: counts[name] for name in MEASUREMENTS})


def _factorize_per_text(tokens: TokenBatch) -> np.ndarray:
    """Assign an integer code to each token, unique per distinct (text, token) pair."""
    token_codes = arrays.factorize(tokens.strings())
    return arrays.factorize(
        arrays.sizes_to_group_ids(tokens.counts) * len(tokens) + token_codes
    )


def _compute_word_counts(words: TokenBatch) -> dict[str, np.ndarray]:
    codes = _factorize_per_text(words)
    starts = words.shingle_starts(3)
    ngram_codes = codes[starts]
    for offset in (1, 2):
        ngram_codes = arrays.factorize(
            ngram_codes * len(words) + codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        ngram_codes = ngram_codes[is_repeated]
        starts = starts[is_repeated]
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": arrays.sum_by_group(
            arrays.is_first_occurrence(codes), words.offsets
        ),
        "n_repeat_words": arrays.sum_by_group(in_repeated_trigram, words.offsets),
    }


def _compute_line_counts(texts: TextBatch, words: TokenBatch) -> dict[str, np.ndarray]:
    lines = texts.split(NON_NEWLINE)
    n_words = np.diff(np.searchsorted(words.starts, lines.stops), prepend=0)
    is_duplicate = (n_words > 0) & ~arrays.is_first_occurrence(
        _factorize_per_text(lines)
    )
    return {
        "n_lines": arrays.sum_by_group(n_words > 0, lines.offsets),
        "n_dup_lines": arrays.sum_by_group(is_duplicate, lines.offsets),
        "n_dup_line_words": arrays.sum_by_group(n_words * is_duplicate, lines.offsets),
    }


def _compute_character_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    bin_indices = np.repeat(256 * np.arange(len(texts)), texts.sizes)
    bin_indices += texts.data
    histogram = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: histogram[:, list(byte_values)].sum(1)
        for name, byte_values in _COUNTED_BYTES.items()
    }
