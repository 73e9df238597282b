"""Toxicity scoring by k-nearest-neighbour vote, with the labelled neighbours returned as evidence.

Over the full vocabulary, the nearest documents share a topic regardless of tone. So only the words
and stems that distinguish toxic examples (see `lexicon`) get a shared TF-IDF dimension. Every other
word adds its own unit dimension, which matches nothing but increases the norm, down-weighting an
isolated insult in a long text. Cosine similarities and neighbours are exact in this space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm import arrays
from funnel_analytics.llm.block_max import BlockMaxIndex, SparseVectors
from funnel_analytics.llm.frames import sample_labelled_texts
from funnel_analytics.llm.lexicon import (
    Lexicon,
    compute_document_frequencies,
    fit_lexicon,
    count_terms,
)
from funnel_analytics.llm.probminhash import ShingleBags
from funnel_analytics.llm.texts import TextBatch, map_texts
from funnel_analytics.sources.scratch import materialize, tidy_scratch

_DEDUP_SHINGLE_WORDS = 5
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id long, label int, cosine double>>"
)


@dataclass(frozen=True)
class TfidfVectorizer:
    """Computes the lexicon dimensions of L2-normalized TF-IDF vectors, with sublinear TF (`1 + ln n`)."""

    lexicon: Lexicon
    idf: np.ndarray

    def __call__(self, texts: TextBatch) -> SparseVectors:
        words = texts.words()
        text_ids, terms, counts = count_terms(words, self.lexicon.best_terms)
        weights = (1 + np.log(counts)) * self.idf[terms]
        norms = np.sqrt(
            words.counts + np.bincount(text_ids, weights**2 - counts, len(texts))
        )
        return SparseVectors(
            terms,
            weights / norms[text_ids],
            np.bincount(text_ids, minlength=len(texts)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with Platt scaling parameters that map votes to probabilities."""

    vectorizer: TfidfVectorizer
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    n_neighbours: int = 25,
    max_examples: int = 30_000,
    max_terms: int = 8192,
    word_lift: float = 8.0,
    stem_lift: float = 128.0,
) -> ToxicityModel:
    """Index at most `max_examples` labelled documents and calibrate on leave-one-out votes.

    Selects up to `max_terms` terms, each `word_lift` or `stem_lift` times as common in toxic examples
    as in others. Document frequencies are computed over all of `docs`. Null labels are ignored.
    With no qualifying terms or no examples, every text scores the smoothed share of toxic examples.
    """
    with tidy_scratch(docs.sparkSession):
        examples = _drop_near_duplicates(
            sample_labelled_texts(docs, labels, label_col, max_examples)
        )
        examples = materialize(examples, "toxicity-examples")
        lexicon = fit_lexicon(examples, max_terms, word_lift, stem_lift)
        vectorizer = TfidfVectorizer(
            lexicon, _inverse_document_frequencies(docs, lexicon)
        )
        doc_ids, example_labels, vectors = _collect_vectors(examples, vectorizer)

    index = BlockMaxIndex(vectors, len(lexicon))
    neighbour_ids, cosines = index.search(vectors, n_neighbours + 1)
    not_self = neighbour_ids != np.arange(len(vectors))[:, None]
    cosines *= not_self & (not_self.cumsum(1) <= n_neighbours)
    slope, intercept = _fit_platt_scaling(
        _weighted_knn_votes(neighbour_ids, cosines, example_labels), example_labels
    )
    return ToxicityModel(
        vectorizer, index, doc_ids, example_labels, n_neighbours, slope, intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text without a shuffle, returning `(doc_id, score, evidence)`.

    `evidence` lists the neighbours, nearest first, with ties broken by `doc_id`. A text with none of
    the model's terms, such as a null or empty one, has no neighbours and gets the lowest vote.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """

    def predict_batch(texts: TextBatch) -> pa.Array:
        neighbour_ids, cosines = model.index.search(
            model.vectorizer(texts), model.neighbours
        )
        votes = _weighted_knn_votes(neighbour_ids, cosines, model.labels)
        found = neighbour_ids >= 0
        evidence = arrays.struct_array(
            doc_id=model.doc_ids[neighbour_ids[found]],
            label=model.labels[neighbour_ids[found]],
            cosine=cosines[found],
        )
        return arrays.struct_array(
            score=arrays.sigmoid(model.slope * votes + model.intercept),
            evidence=arrays.list_array(evidence, found.sum(1)),
        )

    prediction = map_texts(predict_batch, "text", _PREDICTION_SCHEMA).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def _weighted_knn_votes(
    neighbour_ids: np.ndarray, cosines: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the cosine-weighted toxic share. One non-toxic pseudo-vote damps distant neighbours."""
    return (cosines * np.append(labels, 0)[neighbour_ids]).sum(1) / (cosines.sum(1) + 1)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of one toxic text look significant."""

    def min_shingle_hash(texts: TextBatch) -> pa.Array:
        bags = ShingleBags.of(texts, _DEDUP_SHINGLE_WORDS)
        return pa.array(
            np.minimum.reduceat(bags.shingles, bags.offsets[:-1]).view(np.int64)
        )

    hashed = examples.withColumn("family", map_texts(min_shingle_hash, "text", "long"))
    deduplicated = hashed.groupBy("family", "label").agg(
        F.min(F.struct("doc_id", "text")).alias("row")
    )
    return deduplicated.select("label", "row.*")


def _inverse_document_frequencies(docs: DataFrame, lexicon: Lexicon) -> np.ndarray:
    frequencies = compute_document_frequencies(docs, lexicon.best_terms, len(lexicon))
    return 1 + np.log((1 + docs.count()) / (1 + frequencies))


def _collect_vectors(
    examples: DataFrame, vectorizer: TfidfVectorizer
) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
    def vectorize_batch(texts: TextBatch) -> pa.Array:
        vectors = vectorizer(texts)
        pairs = arrays.struct_array(term=vectors.terms, weight=vectors.weights)
        return arrays.list_array(pairs, vectors.sizes)

    vector = map_texts(
        vectorize_batch, "text", "array<struct<term long, weight double>>"
    ).alias("vector")
    table = examples.select(F.col("doc_id").cast("long"), "label", vector).toArrow()
    doc_ids, labels, vector_lists = (
        column.combine_chunks() for column in table.sort_by("doc_id").columns
    )
    terms, weights = (field.to_numpy() for field in vector_lists.flatten().flatten())
    sizes = vector_lists.value_lengths().to_numpy()
    return doc_ids.to_numpy(), labels.to_numpy(), SparseVectors(terms, weights, sizes)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to smoothed labels and return its slope and intercept."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    ridge = np.diag([0.01, 1e-6])
    for _ in range(50):
        probs = arrays.sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - ridge @ coefs)
        coefs += step / max(1, np.abs(step).max() / 4)
    return float(coefs[0]), float(coefs[1])
