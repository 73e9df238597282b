"""Viewing behavior metrics computed from the provider's feed of view events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.times import (
    SECOND_MICROS,
    time_bucket_index,
    seconds_between,
    utc_date,
)
from funnel_analytics.operators.ranking import latest_per_key, top_n_per_group
from funnel_analytics.operators.timeline import with_next_row, with_session_start
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.video.pull import EVENTS_PER_PULL, newest_first

SESSION_GAP_SECONDS = 30 * 60
SESSION_GAP_MICROS = SESSION_GAP_SECONDS * SECOND_MICROS


def deduplicate_events(feed: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per media and event, taking `columns` from the latest pull."""
    events = feed.dropna(subset=["media_id", "event_key"]).select(
        "media_id", "event_key", "pulled_at", *columns
    )
    # Put the higher-cardinality key first: Spark's sort compares its prefix before full rows.
    return latest_per_key(events, ["event_key", "media_id"], ["pulled_at"]).drop(
        "pulled_at"
    )


def clicked() -> Column:
    """Check whether the view led to a click on the call to action. Never null."""
    return F.col("conversion_data.clicked").eqNullSafe(True).alias("clicked")


def session_period() -> Column:
    """Return a view's 30-minute bucket. A visitor's views in one bucket always share a session."""
    return time_bucket_index("received_at", SESSION_GAP_SECONDS).alias("period")


def get_latest_events_per_media(
    feed: DataFrame, limit: int = EVENTS_PER_PULL
) -> DataFrame:
    """Return the latest `limit` events for each media, defaulting to the per-pull limit."""
    detail_columns = ["received_at", "visitor_key", "percent_viewed"]
    events = deduplicate_events(feed, *detail_columns)
    latest_events = top_n_per_group(
        events,
        ["media_id"],
        newest_first(),
        limit,
        rank="recency_rank",
        spread_by="event_key",
    )
    return latest_events.select(
        "media_id", "event_key", "recency_rank", *detail_columns
    )


def compute_daily_engagement(feed: DataFrame) -> DataFrame:
    """Aggregate views, viewers, average watch depth and clicks per media and UTC view date."""
    view_date = utc_date("received_at").alias("view_date")
    watch_depth = F.when(~F.isnan("percent_viewed"), F.col("percent_viewed")).alias(
        "depth"
    )
    return (
        deduplicate_events(feed, view_date, "visitor_key", watch_depth, clicked())
        .groupBy("media_id", "view_date")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("visitor_key").alias("viewers"),
            F.avg("depth").alias("avg_percent_viewed"),
            F.count_if("clicked").alias("clicks"),
        )
    )


def compute_retention_curve(
    feed: DataFrame, milestones: Sequence[int] = (25, 50, 75, 100)
) -> DataFrame:
    """Compute the share of each media's views that reach each milestone (given as a percentage)."""
    watch_depth = F.col("percent_viewed")
    curve_points = (
        F.struct(
            F.lit(milestone).alias("milestone"),
            F.count("*").alias("views"),
            F.count_if(watch_depth >= milestone / 100).alias("reached"),
        )
        for milestone in milestones
    )
    return (
        deduplicate_events(feed, watch_depth)
        .filter(watch_depth.between(0, 1))
        .groupBy("media_id")
        .agg(F.array(*curve_points).alias("points"))
        .select("media_id", F.inline("points"))
        .withColumn("share", F.col("reached") / F.col("views"))
    )


def sessionize_views(feed: DataFrame) -> DataFrame:
    """Group each visitor's views into sessions that end after 30 minutes of inactivity."""
    views = _get_visitor_views(feed).select("*", session_period())
    period_bounds = views.groupBy("visitor_key", "period").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    sessions = with_session_start(period_bounds, "visitor_key", SESSION_GAP_MICROS)
    return (
        views.join(sessions, ["visitor_key", "period"])
        .groupBy("visitor_key", "session_start", "media_id")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("views"),
            F.max("clicked").alias("clicked"),
        )
        .groupBy("visitor_key", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("views").alias("views"),
            F.count("*").alias("media"),
            F.min(F.struct("first_at", "media_id"))["media_id"].alias("entry_media_id"),
            F.max(F.struct("last_at", "media_id"))["media_id"].alias("exit_media_id"),
            F.max("clicked").alias("clicked"),
        )
    )


def compute_click_probabilities(feed: DataFrame, steps: int = 10) -> DataFrame:
    """Compute each media's probability of leading to a click within `steps` videos of a session.

    Viewing is modeled as a Markov chain over media. Views are aggregated to transition counts once,
    and each step of the value iteration joins only those counts.
    """
    order_by = ["received_at", "media_id", "event_key"]
    views_with_next = with_next_row(_get_visitor_views(feed), "visitor_key", order_by)
    is_same_session = (
        seconds_between("received_at", "next.received_at") < SESSION_GAP_SECONDS
    )
    next_media_id = F.when(
        is_same_session & ~F.col("clicked"), F.col("next.media_id")
    ).alias("onward")
    transitions = materialize(
        views_with_next.groupBy("media_id", next_media_id).agg(
            F.count("*").alias("views"), F.count_if("clicked").alias("clicks")
        ),
        "transitions",
    )

    def update_values(transitions_with_values: DataFrame) -> DataFrame:
        expected_clicks = F.col("clicks") + F.col("views") * F.coalesce(
            "onward_value", F.lit(0.0)
        )
        return transitions_with_values.groupBy("media_id").agg(
            F.sum("views").alias("views"),
            (F.sum("clicks") / F.sum("views")).alias("direct_value"),
            (F.sum(expected_clicks) / F.sum("views")).alias("path_value"),
        )

    values = update_values(transitions.withColumn("onward_value", F.lit(0.0)))
    for _ in range(steps - 1):
        next_state_values = values.select("media_id", "path_value").toDF(
            "onward", "onward_value"
        )
        values = update_values(transitions.join(next_state_values, "onward", "left"))
    return values


def _get_visitor_views(feed: DataFrame) -> DataFrame:
    events = deduplicate_events(feed, "visitor_key", "received_at", clicked())
    return events.dropna(subset=["visitor_key", "received_at"])
