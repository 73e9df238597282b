"""Queries that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.llm import (
    decontamination,
    html_extraction,
    languages,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeats,
    toxicity,
)
from funnel_analytics.llm.frames import in_fold, read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit_quality_model(
        docs, _load_training_labels(spark, data_dir)
    )
    return quality_classifier.score_quality(docs, model).select(
        *_prediction_columns(0.5)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_labeller(pages)
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    allocated = mixing.allocate_copies(
        docs, mixing.MixConfig(mixing.weight_round_robin(1, 2, 3))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with benchmark passages by matched words and items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and a score for how much they restrict reuse."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(licenses.get_distinct_labels(F.col("base")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failed rules and outcome under the standard policy."""
    rule_results = quality_rules.evaluate_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL_POLICY.keeps(F.col("failure_bits"))).alias(
            "base_failed"
        ),
        "kept",
        "failure_bits",
        "policy_version",
        "rejected_by",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = languages.fit_language_model(docs.filter(~is_held_out))
    return languages.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
        "purity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a nearest-neighbour model on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, _load_training_labels(spark, data_dir))
    evidence = F.to_json("evidence").alias("evidence")
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(0.7), evidence
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicate substrings of 200 bytes or more."""
    spans_df = repeats.find_duplicate_spans(read_table(spark, data_dir, "documents"))
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["stop"] - span["start"]
    )
    return spans_df.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    clusters = near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def _is_held_out() -> Column:
    return in_fold(3, 1)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
