"""Predict call cancellations using only features available at booking time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import ORGANIC, infer_channel_from_name
from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.functions.times import (
    DAY_SECONDS,
    iso_weekday,
    seconds_between,
    utc_date,
)
from funnel_analytics.models.classifier import (
    ModelStore,
    train_and_score,
    with_probability,
)
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize

MODEL_NAME = "booking_cancellation"

_BOOKING_TIME_COLUMNS = [
    "booked_at",
    "meeting_start_time",
    "channel",
    "meeting_name",
    "timezone",
]


def train_cancellation_model(
    root: DataRoot, bookings: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on bookings made before `holdout_start`, save the model, and score the holdout set."""
    features = _feature_columns()
    examples = materialize(
        current_bookings(bookings, "status", *_BOOKING_TIME_COLUMNS)
        .filter(F.isnotnull("booked_at") & F.col("status").isin("active", "canceled"))
        .select(
            "booking_id",
            (F.col("status") == "canceled").alias("canceled"),
            (utc_date("booked_at") >= holdout_start).alias("held_out"),
            *(value.alias(name) for name, value in features.items()),
        ),
        "cancellation-examples",
    )
    scored = train_and_score(
        ModelStore(root, MODEL_NAME),
        training=examples.filter("NOT held_out"),
        held_out=examples.filter("held_out"),
        features=list(features),
        label="canceled",
        probability="cancel_probability",
    )
    return scored.select("booking_id", "canceled", "cancel_probability")


def score_bookings(root: DataRoot, bookings: DataFrame) -> DataFrame:
    """Predict `cancel_probability` for each booking row using the saved model."""
    model = ModelStore(root, MODEL_NAME).load()
    scored = with_probability(
        model, bookings.withColumns(_feature_columns()), "cancel_probability"
    )
    return scored.select("booking_id", "cancel_probability")


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    Lead time is the strongest predictor, so it is included both as a linear term and as buckets
    that capture nonlinear effects.
    """
    wait_days = F.floor(
        seconds_between("booked_at", "meeting_start_time") / DAY_SECONDS
    )
    clipped_days = (
        F.when(wait_days < 0, -1).when(wait_days > 28, 28).otherwise(wait_days)
    )
    return {
        "wait_weeks": clipped_days / 7,
        "wait_step": F.floor(clipped_days / 4).cast("string"),
        "likely_source": F.coalesce(
            "channel", infer_channel_from_name(), F.lit(ORGANIC)
        ),
        "meeting_weekday": iso_weekday(utc_date("meeting_start_time")).cast("string"),
        "region": F.substring_index("timezone", "/", 1),
    }
