"""Attribute bookings to marketing sources and preceding video views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.functions.text import normalize_email
from funnel_analytics.functions.times import DAY_MICROS
from funnel_analytics.journeys.conversion import get_invitee_bookings
from funnel_analytics.operators.timeline import join_as_of
from funnel_analytics.video.viewing import deduplicate_events


def compute_touch_attribution(bookings: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear credit per source; each sums to the invitee count."""
    sort_key = F.struct("booked_at", "booking_id")
    # Pre-aggregate by invitee and source, so each window partition has at most one row per source.
    touches = get_invitee_bookings(bookings).groupBy("email", "source")
    touches = touches.agg(
        F.count("*").alias("bookings"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    invitee_window = Window.partitionBy("email")
    return (
        touches.select(
            "source",
            (F.col("first") == F.min("first").over(invitee_window)).alias("opens"),
            (F.col("last") == F.max("last").over(invitee_window)).alias("closes"),
            (F.col("bookings") / F.sum("bookings").over(invitee_window)).alias("share"),
        )
        .groupBy("source")
        .agg(
            F.count_if("opens").alias("first_touch"),
            F.count_if("closes").alias("last_touch"),
            F.sum("share").alias("even_credit"),
            F.count("*").alias("invitees"),
        )
    )


def find_video_assisted_bookings(
    feed: DataFrame, bookings: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Return bookings with video views in the lookback window, with the view count and latest view.

    Each view increments its email's running count and decrements it on leaving the window. An as-of
    join then looks up the count at booking time, instead of joining each booking to every view.
    """
    views = deduplicate_events(
        feed, normalize_email("email").alias("email"), "received_at"
    )
    viewed_at_micros = F.unix_micros("received_at")
    recency_key = F.struct((-viewed_at_micros).alias("age"), "media_id", "received_at")
    deltas = F.stack(
        F.lit(2),
        *(viewed_at_micros, F.lit(1), recency_key),
        *(viewed_at_micros + lookback_days * DAY_MICROS + 1, F.lit(-1), F.lit(None)),
    )
    view_deltas = views.dropna(subset=["email", "received_at"]).select(
        "email", deltas.alias("at", "views", "latest")
    )
    invitee_bookings = get_invitee_bookings(bookings).withColumn(
        "at", F.unix_micros("booked_at")
    )
    return (
        join_as_of(
            invitee_bookings,
            view_deltas,
            ["email"],
            "at",
            {"views": F.sum, "latest": F.min},
        )
        .filter(F.col("views") > 0)
        .select(
            "booking_id", "source", "views", "latest.media_id", "latest.received_at"
        )
        .withColumnRenamed("received_at", "viewed_at")
    )
