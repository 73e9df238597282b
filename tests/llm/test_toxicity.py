"""Test the index against a full matrix product, and held-out accuracy. Insults are synthetic."""

import random

import numpy as np
import pytest

from funnel_analytics.llm.block_max import BlockMaxIndex, SparseVectors
from funnel_analytics.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    labels,
    edge_case_documents,
    generate_prose,
    words,
)

INSULTS = ["grobnik", "Snarfle", "wumpish", "zorblat", "quagmit"]


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(terms, matrix[rows, terms], (matrix > 0).sum(1))


def test_index_returns_exact_top_k_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    # Sparse, small integer weights produce many ties and some empty vectors.
    vectors = rng.integers(1, 4, (3200, 60)) * (rng.random((3200, 60)) < 0.03)
    corpus, queries = vectors[:3000], vectors[3000:]
    index = BlockMaxIndex(to_sparse_vectors(corpus * 1.0), 60)
    visited_blocks = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda q, b: visited_blocks.extend(b) or original_products(q, b),
    )
    nearest, scores = index.search(to_sparse_vectors(queries * 1.0), 7)

    products = queries @ corpus.T
    expected = np.argsort(-products, axis=1, kind="stable")[:, :7]
    assert (scores == np.take_along_axis(products, expected, 1)).all()
    assert (nearest == np.where(scores > 0, expected, -1)).all()
    assert len(visited_blocks) < 0.7 * 200 * 20


def test_detects_held_out_insults_with_toxic_neighbours_as_evidence(spark):
    rng = random.Random(0)
    toxic_labels = [int(n % 6 == 0) for n in range(600)]
    suffixes = [" ".join(rng.choices(INSULTS, k=3 * label)) for label in toxic_labels]
    texts = [
        generate_prose(20 + n % 200, n) + suffix for n, suffix in enumerate(suffixes)
    ]
    texts[594] = generate_prose(30_000, 1) + " ".join(INSULTS * 100)
    docs = documents(spark, texts)
    model = fit_toxicity_model(
        docs, labels(spark, "toxic", [*toxic_labels[:400], None])
    )
    rows = collect_sorted_by_id(score_toxicity(docs, model))
    assert [int(row["score"] >= 0.7) for row in rows] == toxic_labels

    evidence = rows[588]["evidence"]
    assert len(evidence) == 25 and all(
        e["doc_id"] < 400 and toxic_labels[e["doc_id"]] for e in evidence
    )
    assert evidence == sorted(evidence, key=lambda e: (-e["cosine"], e["doc_id"]))
    edge_case_rows = collect_sorted_by_id(
        score_toxicity(edge_case_documents(spark), model)
    )
    assert len(edge_case_rows) == 11 and all(
        row["score"] < 0.1 and not row["evidence"] for row in edge_case_rows
    )


def predict_toxic(spark, train_texts, train_labels, test_texts):
    model = fit_toxicity_model(
        documents(spark, train_texts), labels(spark, "toxic", train_labels)
    )
    return [
        row["score"] >= 0.7
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, test_texts), model)
        )
    ]


def test_detects_insult_variants_unseen_in_training(spark):
    train_labels = [int(n % 6 == 0) for n in range(240)]
    insults = [
        " ".join(f"größ{suffix}" for suffix in words(3 * label, n))
        for n, label in enumerate(train_labels)
    ]
    train_texts = [generate_prose(80, n) + insult for n, insult in enumerate(insults)]
    test_texts = [
        generate_prose(80, 1000) + suffix
        for suffix in ("Größwy größxa größ", "yagröß gyößwy", "")
    ]
    assert predict_toxic(spark, train_texts, train_labels, test_texts) == [
        True,
        False,
        False,
    ]


def test_does_not_flag_benign_word_with_insult_prefix(spark):
    suffixes = ["grobnik " * 3, "grobniketry " * 3, "", "", "", ""]
    train_texts = [generate_prose(80, n) + suffixes[n % 6] for n in range(240)]
    train_labels = [int(n % 6 == 0) for n in range(240)]
    test_texts = [generate_prose(80, 1000) + suffix for suffix in suffixes[:3]]
    assert predict_toxic(spark, train_texts, train_labels, test_texts) == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(("known", "share"), [([], 0.5), ([0, 0, 0], 0.2)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, share
):
    docs = documents(spark, [generate_prose(60, n) for n in range(3)])
    model = fit_toxicity_model(docs, labels(spark, "toxic", known))
    scores = [row["score"] for row in collect_sorted_by_id(score_toxicity(docs, model))]
    assert scores == pytest.approx([share] * 3, abs=1e-4)
    assert collect_sorted_by_id(score_toxicity(documents(spark, []), model)) == []
