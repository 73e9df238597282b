"""An interpretable document quality classifier built from a short list of weighted rules."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.llm.frames import sample_labelled_texts
from funnel_analytics.llm.measurements import measure_text, derive_statistics
from funnel_analytics.llm.rule_ensemble import (
    Rule,
    fit_lasso_logistic,
    generate_candidate_rules,
    evaluate_rule,
)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model whose log odds of good quality are `intercept` plus matching rule weights."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features: dict[str, Column]) -> Column:
        """Return the predicted probability as a native Spark expression over the named features."""
        terms = (
            _compile_rule(rule, features).cast("double") * w
            for rule, w in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit a rule ensemble on text statistics from at most `max_examples` labelled documents.

    Features are computed in Spark, so no text is collected to the driver. Null labels are ignored.
    With one class or no examples, the model has no rules and predicts the smoothed positive rate.
    """
    examples = sample_labelled_texts(docs, labels, label_col, max_examples)
    feature_cols = derive_statistics(F.col("counts"))
    counts_df = examples.select("doc_id", "label", measure_text("text").alias("counts"))
    sample = (
        counts_df.withColumns(feature_cols).drop("counts").toArrow().sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in feature_cols}
    targets = sample["label"].to_numpy().astype(float)

    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in generate_candidate_rules(features, targets, n_trees, max_depth, seed):
        rules_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    # Penalize longer rules slightly more, so the simpler of two comparable rules is selected.
    penalties = l1_penalty * np.array([0.9 + 0.1 * len(rule) for rule in rules])
    rule_masks = [evaluate_rule(rule, features) for rule in rules]
    intercept, weights = fit_lasso_logistic(rule_masks, targets, penalties)
    return QualityModel(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, in a single pass with no shuffle.

    Null text is scored as empty text, whose statistics are all zero. Duplicate rows and rows with
    null ids are preserved. Other columns are ignored.
    """
    counts_df = docs.select("doc_id", measure_text("text").alias("counts"))
    return counts_df.select(
        "doc_id", model.score(derive_statistics(F.col("counts"))).alias("score")
    )


def _compile_rule(rule: Rule, features: dict[str, Column]) -> Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))
