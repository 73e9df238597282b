"""Heuristic quality rules, with failures recorded as a bitmask per document.

Scanning the texts is the expensive step, so it happens once: the results table stores each
document's measurements and one bit per failed rule. A policy is a mask over those bits. Applying
another policy or running a rule ablation needs only the results table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm.frames import unique_column_name
from funnel_analytics.llm.measurements import measure_text, derive_statistics

# Failure condition per rule. Append only: a rule's position is its bit in stored results.
RULES: dict[str, Callable[[dict[str, Column]], Column]] = {
    "too_short": lambda stats: stats["words"] < 50,
    "repeated_phrases": lambda stats: stats["repeat_word_share"] > 0.5,
    "many_symbols": lambda stats: stats["symbols_per_word"] > 0.1,
    "repeated_lines": lambda stats: (stats["dup_line_share"] > 0.3)
    & (stats["dup_line_word_share"] > 0.3),
    "odd_word_length": lambda stats: ~stats["word_length"].between(2, 15),
    "few_letters": lambda stats: stats["letter_share"] < 0.5,
    "mostly_capitals": lambda stats: stats["capital_share"] > 0.6,
    "many_exclamations": lambda stats: stats["exclamations_per_word"] > 0.5,
    "many_digits": lambda stats: stats["digit_share"] > 0.15,
    "no_sentences": lambda stats: stats["sentence_marks_per_word"] < 0.005,
    "too_long": lambda stats: stats["words"] > 100_000,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that reject a document. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        """Return a predicate that is true when none of the policy's rules failed."""
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_capitals",
        "many_exclamations",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "many_digits", "no_sentences", "too_long")
)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, measurements and `failure_bits` per row, in a single pass with no shuffle.

    Null or blank text has all-zero measurements and so fails `too_short`. Duplicate rows and rows
    with null ids are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    counts_df = docs.select("doc_id", measure_text("text").alias("counts"))
    return counts_df.select(
        "doc_id",
        "counts.*",
        _compute_failure_bits(F.col("counts")).alias("failure_bits"),
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add or replace `kept`, `policy_version` and `rejected_by` (comma-separated failed rules)."""
    failure_bits = F.col("failure_bits")
    failed_rules = [
        F.when(failure_bits.bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failure_bits),
            "policy_version": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count, per rule, the documents that fail it and the documents and words it alone rejects.

    For a rule `in_policy`, `decided_docs` counts documents that would be kept if it were removed.
    For any other rule, it counts documents that would be dropped if it were added. The input is
    pre-aggregated to one row per distinct bitmask.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_bit_map = F.create_map(
        *(F.lit(value) for item in RULE_BITS.items() for value in item)
    )
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    is_failure = (failure_bits.bitwiseAND(rule_bit) != 0).cast("long")
    is_only_failure = (
        failure_bits.bitwiseAND(rule_bit.bitwiseOR(policy.mask)) == rule_bit
    ).cast("long")
    return (
        bitmask_counts.select("*", F.explode(rule_bit_map).alias("rule", "bit"))
        .groupBy("rule", (rule_bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(is_failure * F.col("docs")).alias("failed_docs"),
            F.sum(is_only_failure * F.col("docs")).alias("decided_docs"),
            F.sum(is_only_failure * F.col("words")).alias("decided_words"),
        )
    )


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns. Rows are evaluated independently."""
    counts_col = unique_column_name(docs, "counts")
    counts_df = docs.withColumn(counts_col, measure_text("text"))
    return counts_df.filter(
        policy.keeps(_compute_failure_bits(F.col(counts_col)))
    ).drop(counts_col)


def _compute_failure_bits(counts: Column) -> Column:
    stats = derive_statistics(counts)
    return sum(
        predicate(stats).cast("long") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )
