"""Language identification using error-correcting output codes (ECOC).

Each language has a +1/-1 codeword. Each bit splits the languages into two groups and is predicted
by a naive Bayes classifier over hashed byte n-grams. A text is assigned the language whose codeword
has the lowest loss, with each bit weighted by its measured reliability for that language (Escalera,
Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.frames import uniform
from funnel_analytics.llm.texts import (
    PARTIAL_COUNTS_SCHEMA,
    TextBatch,
    map_texts,
    to_partial_counts,
    sum_partial_counts,
    utf8_bytes,
)
from funnel_analytics.sources.scratch import materialize, tidy_scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_NGRAM_BYTES = 4
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_BATCH_TEXTS = 64
_MAX_BATCH_BYTES = 1 << 19
_BYTES_PER_WORD = 6
# Additive smoothing: probability mass spread uniformly over each language's n-gram features.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageMixtures:
    """Model of two-language mixtures in the log-odds space of the bit classifiers.

    Log odds are additive, so a mixed text's mean per n-gram interpolates linearly between the
    centroids (`typical`) of its two languages, by the second language's proportion. For each
    language pair, `whole_way` is the squared distance between the centroids, and `spread` is the
    standard deviation of the proportion estimated from a single n-gram of the first language.
    """

    typical: np.ndarray
    whole_way: np.ndarray
    spread: np.ndarray

    @staticmethod
    def of(frequencies: np.ndarray, weights: np.ndarray) -> LanguageMixtures:
        """Compute mixture statistics from per-language n-gram frequencies and per-bit weights."""
        centroids = frequencies @ weights
        projections = centroids @ weights.T
        means = frequencies @ projections.T
        second_moments = frequencies @ projections.T**2
        cross_moments = (frequencies * projections) @ projections.T
        diag_means = means.diagonal()[:, None]
        diag_moments = second_moments.diagonal()[:, None]
        variance = (
            second_moments
            - 2 * cross_moments
            + diag_moments
            - (means - diag_means) ** 2
        )
        sq_distances = np.maximum(diag_means + diag_means.T - 2 * means, 1e-6)
        return LanguageMixtures(
            centroids, sq_distances, np.sqrt(variance.clip(0)) / sq_distances
        )

    def purity(
        self, texts: TextBatch, margins: np.ndarray, predictions: np.ndarray
    ) -> np.ndarray:
        """Return 1 minus the largest proportion of any language other than the predicted one.

        Each estimated proportion is first reduced by its standard error.
        """
        projections = (
            margins / _compute_temperature(texts) - self.typical[predictions]
        ) @ self.typical.T
        proportions = (
            projections - np.take_along_axis(projections, predictions[:, None], 1)
        ) / self.whole_way[predictions]
        # N-grams within a word are correlated, so use the word count as the effective sample size.
        std_errors = self.spread[predictions] / np.sqrt(
            1 + texts.sizes[:, None] / _BYTES_PER_WORD
        )
        return 1 - (proportions - std_errors).max(1).clip(0, 1)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    `code` and `reliability` have shape (languages, bits); `weights` has shape (features, bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    blends: LanguageMixtures

    def margins(self, texts: TextBatch) -> np.ndarray:
        """Return each bit classifier's margin for each text.

        Overlapping n-grams are highly correlated, so the log odds are temperature-scaled by the
        square root of the n-gram count.
        """
        counts = _count_ngrams(texts, np.arange(len(texts)), len(texts)).astype(float)
        return counts @ self.weights / _compute_temperature(texts)

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the reliability-weighted logistic loss of each codeword per row of margins."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        )
        return (
            positive_loss
            + np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Generate well-separated +1/-1 codewords: exhaustive for up to six languages, else random."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(n_languages)
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced_code = np.repeat(
        2 * (np.arange(n_languages) % 2)[:, None] - 1, n_bits, axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 5000
) -> LanguageModel:
    """Train on `text` and `lang`, sampling up to about `examples_per_language` rows per language.

    Rows with a null in either column are ignored; ids may be null or duplicated. N-grams are
    counted on the executors, and only the counts are collected. With no training examples, the
    model predicts `und` for every text.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull())
    doc_counts = sorted(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    languages = [language for language, _ in doc_counts]
    code = generate_codewords(len(languages))
    if len(languages) < 2:
        return _build_model(languages, code, np.zeros((len(languages), _NUM_FEATURES)))

    language_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    fraction = F.get(
        F.lit([examples_per_language / n_docs for _, n_docs in doc_counts]), language_id
    )
    sample_df = labelled_df.filter(
        F.col("text").isNotNull() & (uniform("doc_id", "text") < fraction)
    )
    with tidy_scratch(docs.sparkSession):
        train_df = sample_df.select(
            language_id.alias("language"), utf8_bytes("text").alias("text")
        )
        train_df = materialize(train_df, "language-examples")
        model = _build_model(
            languages, code, _count_by_language(train_df, len(languages))
        )
        return replace(model, reliability=_estimate_reliability(train_df, model))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.5,
    min_purity: float = 0.75,
) -> DataFrame:
    """Return `(doc_id, lang_pred, score, purity, ambiguous)` for each full text, without a shuffle.

    `score` is the normalized likelihood of the best codeword. A text is `ambiguous` if its score
    exceeds the runner-up's by less than `min_lead`, or if the proportion in the predicted language
    is below `min_purity`, as with mixed or unknown languages. Ties are broken by language name in
    code point order. Null texts and texts without letters are `und` and ambiguous, with score and
    purity 0. Duplicate rows and rows with null ids are preserved, and other columns are ignored.
    """

    def predict_batch(texts: TextBatch) -> pa.Array:
        margins = model.margins(texts)
        losses = model.losses(margins)
        likelihood = np.exp(losses.min(1, keepdims=True) - losses)
        sorted_probs = np.sort(
            np.pad(likelihood / likelihood.sum(1, keepdims=True), ((0, 0), (1, 0)))
        )
        return arrays.struct_array(
            language=pa.array(model.languages).take(losses.argmin(1)),
            score=sorted_probs[:, -1].round(9),
            lead=(sorted_probs[:, -1] - sorted_probs[:, -2]).round(9),
            purity=model.blends.purity(texts, margins, losses.argmin(1)).round(6),
        )

    prediction_schema = (
        "struct<language string, score double, lead double, purity double>"
    )
    raw_prediction = map_texts(
        predict_batch, "text", prediction_schema, _MAX_BATCH_TEXTS
    )
    prediction = (
        raw_prediction if model.languages else F.lit(None).cast(prediction_schema)
    )
    valid_prediction = F.when(F.col("text").rlike(r"\p{L}"), prediction)
    is_ambiguous = (F.col("best.lead") < min_lead) | (F.col("best.purity") < min_purity)
    return docs.select("doc_id", valid_prediction.alias("best")).select(
        "doc_id",
        F.coalesce("best.language", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce("best.score", F.lit(0.0)).alias("score"),
        F.coalesce("best.purity", F.lit(0.0)).alias("purity"),
        F.coalesce(is_ambiguous, F.lit(True)).alias("ambiguous"),
    )


def _compute_temperature(texts: TextBatch) -> np.ndarray:
    return np.sqrt((_MAX_NGRAM_BYTES - 1) * (texts.sizes[:, None] + 1))


def _count_ngrams(texts: TextBatch, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Count hashed n-grams of two to four bytes per group of texts.

    Texts are padded with spaces so their first and last words have the usual word boundaries.
    """
    padding = _MAX_NGRAM_BYTES - 1
    padded_bytes = np.insert(
        texts.lower().data, np.repeat(texts.offsets, padding), ord(" ")
    )
    row_offsets = np.repeat(
        (group_ids * _NUM_FEATURES).astype(np.uint32), texts.sizes + padding
    )

    def count_chunk(start: int) -> np.ndarray:
        chunk = padded_bytes[start : start + _MAX_BATCH_BYTES + padding]
        ngrams = chunk[padding:].astype(np.uint32)
        flat_indices = np.empty((padding, len(ngrams)), np.int64)
        for lag in range(1, _MAX_NGRAM_BYTES):
            ngrams = ngrams << np.uint32(8) | chunk[padding - lag : -lag]
            flat_indices[lag - 1] = ngrams * _FIBONACCI_MULTIPLIER >> np.uint32(
                32 - _FEATURE_BITS
            )
        flat_indices += row_offsets[start : start + _MAX_BATCH_BYTES]
        return np.bincount(flat_indices.ravel(), minlength=n_groups * _NUM_FEATURES)

    counts = reduce(
        np.add, map(count_chunk, range(0, len(row_offsets), _MAX_BATCH_BYTES))
    )
    return counts.reshape(n_groups, _NUM_FEATURES)


def _count_by_language(train_df: DataFrame, n_languages: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_languages, _NUM_FEATURES), np.int64)
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            language_ids = batch["language"].to_numpy()
            for rows in texts.slices():
                unique_ids, group_ids = np.unique(
                    language_ids[rows], return_inverse=True
                )
                counts[unique_ids] += _count_ngrams(
                    texts[rows], group_ids, len(unique_ids)
                )
        yield to_partial_counts(counts.ravel())

    partial_counts_df = train_df.mapInArrow(count_partition, PARTIAL_COUNTS_SCHEMA)
    return sum_partial_counts(partial_counts_df, n_languages * _NUM_FEATURES).reshape(
        n_languages, _NUM_FEATURES
    )


def _build_model(
    languages: list[str], code: np.ndarray, counts: np.ndarray
) -> LanguageModel:
    """Build a model with uniform bit reliability and log-likelihood ratios as feature weights."""
    frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)

    def compute_log_probs(class_mask: np.ndarray) -> np.ndarray:
        return np.log(
            frequencies.T @ (class_mask / class_mask.sum(0))
            + _SMOOTHING / _NUM_FEATURES
        )

    weights = compute_log_probs(code > 0) - compute_log_probs(code < 0)
    mixtures = LanguageMixtures.of(frequencies, weights)
    return LanguageModel(languages, code, weights, np.ones(code.shape), mixtures)


def _estimate_reliability(train_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalized to a mean of 1 per language."""

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_correct = np.zeros(model.code.shape, np.int64)
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            language_ids = batch["language"].to_numpy()
            for rows in texts.slices(_MAX_BATCH_TEXTS):
                is_correct = (
                    model.margins(texts[rows]) * model.code[language_ids[rows]] > 0
                )
                np.add.at(n_correct, language_ids[rows], is_correct)
        yield to_partial_counts(n_correct.ravel())

    partial_counts_df = train_df.mapInArrow(count_correct, PARTIAL_COUNTS_SCHEMA)
    n_correct = (
        sum_partial_counts(partial_counts_df, model.code.size).reshape(model.code.shape)
        + 1
    )
    return n_correct / n_correct.mean(1, keepdims=True)
