"""Tests for quality rules and the rule ensemble, using corrupted prose as low-quality text."""

import re
from collections import Counter

import numpy as np
import pytest

from funnel_analytics.llm import quality_rules
from funnel_analytics.llm.quality_classifier import fit_quality_model, score_quality
from funnel_analytics.llm.rule_ensemble import fit_lasso_logistic
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labels,
    edge_case_documents,
    generate_prose,
)

CORRUPTIONS = {
    "many_symbols": lambda text: text.replace(" ", "# "),
    "mostly_capitals": str.upper,
    "many_exclamations": lambda text: text.replace(" ", "! "),
    "repeated_phrases": lambda text: text.replace("\n", " ") * 2,
}


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_implementation(spark):
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r", " ", "\x0b", "a b a\n"]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, rng.integers(40))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_prose(60_000, 1) + generate_prose(500, 1),
    ]
    for row, text in zip(
        collect_sorted_by_id(
            quality_rules.evaluate_quality_rules(documents(spark, texts))
        ),
        texts,
    ):
        assert row.items() >= plain_counts(text).items()


def test_policies_and_ablations_need_only_stored_rule_results(spark, tmp_path):
    clean_text = generate_prose(60, 1)
    texts = [
        generate_prose(50, 2),
        generate_prose(49, 2),
        clean_text.replace(".", ""),
        clean_text.upper().replace(" ", "# "),
    ]
    texts += [corrupt(clean_text) for corrupt in CORRUPTIONS.values()]
    quality_rules.evaluate_quality_rules(documents(spark, texts)).write.parquet(
        str(tmp_path / "ledger")
    )
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))

    reasons = [
        row["rejected_by"]
        for row in collect_sorted_by_id(quality_rules.apply_policy(rule_results_df))
    ]
    assert reasons == [
        "",
        "too_short",
        "",
        "many_symbols,mostly_capitals",
        *CORRUPTIONS,
    ]
    strict_rows = collect_sorted_by_id(
        quality_rules.apply_policy(rule_results_df, quality_rules.STRICT_POLICY)
    )
    assert [row["doc_id"] for row in strict_rows if row["kept"]] == [0]

    ablations = {
        rule: stats
        for rule, *stats in quality_rules.compute_rule_ablations(
            rule_results_df
        ).collect()
    }
    assert ablations["many_symbols"] == [True, 2, 1, 60]
    assert ablations["too_short"] == [True, 1, 1, 49]
    assert ablations["no_sentences"] == [False, 1, 1, 60]
    assert ablations["too_long"] == [False, 0, 0, 0]


def test_repetition_rule_allows_at_most_half_of_words_to_repeat(spark):
    phrase = " ".join(f"r{n}" for n in range(15))
    texts = [
        f"{phrase} {generate_prose(gap_words, 1)} {phrase}" for gap_words in (30, 29)
    ]
    filtered_df = quality_rules.drop_rejected(
        documents(spark, texts), quality_rules.MINIMAL_POLICY
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [0]


def test_filter_evaluates_each_row_and_preserves_columns(spark):
    rows = collect_sorted_by_id(quality_rules.drop_rejected(edge_case_documents(spark)))
    assert [row["doc_id"] for row in rows] == [8, 8, None]
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)
    assert (
        collect_sorted_by_id(quality_rules.evaluate_quality_rules(documents(spark, [])))
        == []
    )


def test_sparse_rule_ensemble_classifies_held_out_documents(spark):
    corruptions = list(CORRUPTIONS.values())
    is_clean = [int(n % 5 > 0) for n in range(600)]
    texts = [generate_prose(20 + n % 170, n) for n in range(600)]
    texts = [
        text if is_clean[n] else corruptions[n % 4](text)
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, "quality", [None, *is_clean[1:400]])
    model = fit_quality_model(docs, labels_df, max_examples=300)
    assert [
        int(row["score"] >= 0.5)
        for row in collect_sorted_by_id(score_quality(docs, model))
    ] == is_clean
    assert 0 < len(model.weights) <= 20 and " if " in str(model)

    rows = collect_sorted_by_id(score_quality(edge_case_documents(spark), model))
    assert len(rows) == 11 and all(0 < row["score"] < 1 for row in rows)
    assert rows[0]["score"] == rows[1]["score"]


@pytest.mark.parametrize(("known", "share"), [([], 0.5), ([1, 1, 1], 3.5 / 4)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, share
):
    docs = documents(spark, [generate_prose(60, n) for n in range(3)])
    model = fit_quality_model(docs, labels(spark, "quality", known))
    assert [
        row["score"] for row in collect_sorted_by_id(score_quality(docs, model))
    ] == pytest.approx([share] * 3)
    assert collect_sorted_by_id(score_quality(documents(spark, []), model)) == []


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((30, 2000)) < 0.3
    targets = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 3.0 * features[0] + features[1]))
    ) * 1.0
    intercept, weights = fit_lasso_logistic(list(features), targets, np.full(30, 0.02))
    residuals = targets - 1 / (1 + np.exp(-intercept - weights @ features))
    gradient = features @ residuals / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-6)
        and (abs(gradient[2:]) < 0.02).all()
    )
