"""Shared binary classifier and versioned storage for fitted models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.sources.data_root import DataRoot

_NUM_HASHED_FEATURES = 2048


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression of the boolean `label` on hashed `features`.

    Feature hashing needs no vocabulary, so null and unseen values contribute nothing. Identical
    examples are aggregated into weighted rows, so the cost of each optimizer pass scales with the
    number of distinct combinations rather than the row count.
    """
    weighted_examples = examples.groupBy(
        *features, F.col(label).cast("double").alias("label")
    ).count()
    # A pseudo-count of 0.5 per class keeps the fit defined when one or both classes are missing.
    prior = examples.sparkSession.range(2, numPartitions=1)
    prior = prior.select(
        F.col("id").cast("double").alias("label"), F.lit(0.5).alias("count")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(weightCol="count", regParam=0.002, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )


def with_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add the positive-class probability, rounded so that summation order does not affect it."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(df).select(*df.columns, probability.alias(name))


def evaluate_predictions(scored: DataFrame, label: str, probability: str) -> DataFrame:
    """Return one row with the ROC AUC, Brier score, and observed and predicted positive rates."""
    predictions = scored.select(F.col(label).cast("double").alias("label"), probability)
    auc = BinaryClassificationEvaluator(rawPredictionCol=probability).evaluate(
        predictions
    )
    return predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg((F.col(probability) - F.col("label")) ** 2).alias("brier_score"),
        F.avg("label").alias("observed_share"),
        F.avg(probability).alias("predicted_share"),
    )


class ModelStore:
    """Versioned storage for one model. `report` is written last and commits the new version."""

    def __init__(self, root: DataRoot, name: str) -> None:
        self.report = root.snapshot(f"models/{name}/report")
        self._fits = root.path(f"models/{name}/fits")

    def save(self, model: PipelineModel, metrics: DataFrame) -> None:
        """Save a fitted model with its single row of evaluation metrics."""
        path = f"{self._fits}/{uuid.uuid4().hex}"
        model.save(path)
        self.report.replace(metrics.withColumn("model_path", F.lit(path)))

    def load(self) -> PipelineModel:
        """Load the current model version."""
        return PipelineModel.load(self.report.read().first()["model_path"])


def train_and_score(
    store: ModelStore,
    training: DataFrame,
    held_out: DataFrame,
    features: Sequence[str],
    label: str,
    probability: str,
) -> DataFrame:
    """Fit on `training`, save the model with its holdout metrics, and return `held_out` scored."""
    model = fit_classifier(training, features, label)
    scored = with_probability(model, held_out, probability)
    store.save(model, evaluate_predictions(scored, label, probability))
    return scored
