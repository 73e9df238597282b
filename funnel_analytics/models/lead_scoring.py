"""Predict which leads will book a call within 30 days, so owners can prioritize outreach."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.text import normalize_email, null_if_empty
from funnel_analytics.journeys.conversion import (
    CONVERSION_WINDOW_DAYS,
    join_first_bookings,
)
from funnel_analytics.leads.owners import with_latest_owner
from funnel_analytics.models.classifier import (
    ModelStore,
    train_and_score,
    with_probability,
)
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize

MODEL_NAME = "lead_conversion"

_FEATURES = ["status_label", "funnel", "has_email", "has_owner"]


def train_lead_model(
    root: DataRoot,
    leads: DataFrame,
    owners: DataFrame,
    bookings: DataFrame,
    holdout_start: date,
) -> DataFrame:
    """Train and save the model, then score leads dated on or after `holdout_start`.

    Training uses only leads whose 30-day conversion window closed before `holdout_start`.
    """
    conversions = join_first_bookings(
        leads, owners, bookings, details=_feature_columns()
    )
    converted = F.isnotnull("booking_id").alias("converted")
    examples = conversions.select("lead_id", "lead_date", converted, *_FEATURES)
    examples = materialize(examples, "lead-examples")
    scored = train_and_score(
        ModelStore(root, MODEL_NAME),
        training=examples.filter(
            F.col("lead_date") < holdout_start - timedelta(CONVERSION_WINDOW_DAYS)
        ),
        held_out=examples.filter(F.col("lead_date") >= holdout_start),
        features=_FEATURES,
        label="converted",
        probability="score",
    )
    return scored.select("lead_id", "converted", "score")


def score_leads(root: DataRoot, leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Predict each lead's conversion `score` using the saved model."""
    model = ModelStore(root, MODEL_NAME).load()
    lead_features = with_latest_owner(leads, owners).select(
        "lead_id", *_feature_columns()
    )
    return with_probability(model, lead_features, "score").select("lead_id", "score")


def _feature_columns() -> list[Column]:
    return [
        F.col("status_label"),
        F.col("funnel"),
        normalize_email("lead_email").isNotNull().alias("has_email"),
        null_if_empty("lead_owner").isNotNull().alias("has_owner"),
    ]
