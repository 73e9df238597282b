"""Streaming queries on the video feed: event ingestion, hourly aggregation and sessionization.

The provider sends duplicate events and can be days late, so by default no late data is dropped and
deduplication keys stay in the state store. Setting `lateness` trades that for bounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.functions.times import HOUR_SECONDS, period_start
from funnel_analytics.operators.timeline import with_session_start
from funnel_analytics.schemas import INT, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import BatchTable, IncrementalSummary
from funnel_analytics.streaming.runner import Trigger, deduplicate_stream, start_query
from funnel_analytics.video.pull import EventStore
from funnel_analytics.video.viewing import SESSION_GAP_MICROS, clicked, session_period

_HOURLY_ACTIVITY_SCHEMA = struct(
    media_id=STRING, hour_start=TIMESTAMP, views=LONG, clicks=LONG
)
_SPANS_SCHEMA = struct(
    visitor_key=STRING, first_at=TIMESTAMP, last_at=TIMESTAMP, views=LONG
)
_SESSIONS_SCHEMA = struct(
    visitor_key=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    views=LONG,
    sign=INT,
)


def start_video_pull(
    feed: DataFrame, store: EventStore, trigger: Trigger = None
) -> StreamingQuery:
    """Land new view events. The feed must arrive in `pulled_at` order, in complete pulls."""
    return start_query(feed, store.root, "video_pull", store.land, trigger)


def start_hourly_activity(
    feed: DataFrame,
    root: DataRoot,
    lateness: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Count distinct views and clicks per media and hour, appending one delta per micro-batch."""
    # A click may only appear in a later pull, so it is deduplicated separately from its view.
    click_flags = F.when(clicked(), F.lit([False, True])).otherwise(F.lit([False]))
    interactions = (
        feed.dropna(subset=["event_key", "received_at"])
        .withColumn("hour_start", period_start("received_at", HOUR_SECONDS))
        .withColumn("is_click", F.explode(click_flags))
    )
    dedup_keys = ["media_id", "hour_start", "event_key", "is_click"]
    deltas_table = _hourly_deltas_table(root)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        deltas = batch_df.groupBy("media_id", "hour_start").agg(
            F.count_if(~F.col("is_click")).alias("views"),
            F.count_if("is_click").alias("clicks"),
        )
        deltas_table.append(deltas, batch_label)
        _hourly_totals_summary(root).maintain()

    new_interactions = deduplicate_stream(
        interactions, dedup_keys, "hour_start", lateness
    )
    return start_query(new_interactions, root, "hourly_activity", write_batch, trigger)


def read_hourly_activity(root: DataRoot) -> DataFrame:
    """Return the current view and click counts per media and hour."""
    return _hourly_totals_summary(root).read()


def start_sessionization(
    feed: DataFrame,
    root: DataRoot,
    lateness: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain viewing sessions. A late-arriving view can extend a session or merge two.

    Spark's session windows cannot retract a session once it is emitted. Instead, each micro-batch
    merges its new views with the stored sessions they may affect and appends only the changes.
    """
    dedup_keys = ["visitor_key", "media_id", "event_key", "received_at"]
    spans = root.batches("state/view_spans", _SPANS_SCHEMA)
    changelog = _session_changelog_table(root)

    def compute_session_changes(new_spans: DataFrame) -> DataFrame:
        (cutoff_micros,) = new_spans.agg(
            F.unix_micros(F.min("first_at")) - SESSION_GAP_MICROS
        ).first()
        recent_changes = changelog.read().filter(
            F.col("session_end") > F.timestamp_micros(F.lit(cutoff_micros))
        )
        affected_sessions = _net_session_changes(
            recent_changes.join(new_spans, "visitor_key", "left_semi")
        )
        combined_spans = new_spans.union(affected_sessions.drop("sign"))
        merged_sessions = (
            with_session_start(combined_spans, "visitor_key", SESSION_GAP_MICROS)
            .groupBy("visitor_key", "session_start")
            .agg(F.max("last_at"), F.sum("views"), F.lit(1))
        )
        return _net_session_changes(
            affected_sessions.withColumn("sign", F.lit(-1)).union(merged_sessions)
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> bool:
        periods = batch_df.groupBy("visitor_key", session_period())
        periods = periods.agg(F.min("received_at"), F.max("received_at"), F.count("*"))
        was_written = spans.append(
            periods.drop("period").toDF(*_SPANS_SCHEMA.names), batch_label
        )
        changelog.follow(spans, compute_session_changes)
        return was_written

    new_views = deduplicate_stream(
        feed.dropna(subset=dedup_keys), dedup_keys, "received_at", lateness
    )
    return start_query(new_views, root, "video_sessions", write_batch, trigger)


def read_sessions(root: DataRoot) -> DataFrame:
    """Return the current sessions, including open ones."""
    return _net_session_changes(_session_changelog_table(root).read()).drop("sign")


def _hourly_deltas_table(root: DataRoot) -> BatchTable:
    return root.batches("marts/live_hourly_activity", _HOURLY_ACTIVITY_SCHEMA)


def _session_changelog_table(root: DataRoot) -> BatchTable:
    """Return the changelog of session inserts (`sign` 1) and retractions (`sign` -1)."""
    return root.batches("marts/live_sessions", _SESSIONS_SCHEMA)


def _net_session_changes(changes: DataFrame) -> DataFrame:
    """Return the net change per session, dropping inserts and retractions that cancel out."""
    by_session = changes.groupBy(_SESSIONS_SCHEMA.names[:-1])
    return by_session.agg(F.sum("sign").cast("int").alias("sign")).filter(
        F.col("sign") != 0
    )


def _hourly_totals_summary(root: DataRoot) -> IncrementalSummary:
    def sum_by_hour(df: DataFrame) -> DataFrame:
        by_hour = df.groupBy("media_id", "hour_start")
        return by_hour.agg(
            F.sum("views").alias("views"), F.sum("clicks").alias("clicks")
        )

    deltas_table = _hourly_deltas_table(root)
    return IncrementalSummary(
        deltas_table,
        root.snapshot("state/hourly_totals", deltas_table.schema),
        sum_by_hour,
    )
