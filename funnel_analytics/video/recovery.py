"""Backfill the view events that cursor-based ingestion missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.times import utc_date
from funnel_analytics.operators.joins import skew_aware_join, shard_hot_keys
from funnel_analytics.operators.ranking import earliest_per_key
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.scratch import materialize, tidy_scratch
from funnel_analytics.sources.tables import DayRange
from funnel_analytics.video.audits import find_missed_events, lost_page_events
from funnel_analytics.video.combined_pull import (
    PAGES_PER_PULL,
    pull_log_table,
    recovered_events_table,
)
from funnel_analytics.video.pages import PAGE_KEY, explode_page_events
from funnel_analytics.video.pull import EventStore

_EVENT_KEY = ["media_id", "event_key"]


def recover_lost_events(store: EventStore, feed: DataFrame) -> None:
    """Append each missed event to the store once, recording the reason in `recovered_for`.

    Cursors are not advanced, and events that are already stored are skipped.
    """
    candidates = feed.join(
        store.events.read().select(_EVENT_KEY), _EVENT_KEY, "left_anti"
    )
    with tidy_scratch(store.root.spark):
        missed_events = find_missed_events(
            feed, store.tracked_media, store.limit, among=candidates
        )
        store.append(missed_events.withColumnRenamed("reason", "recovered_for"))


def recover_page_events(
    root: DataRoot,
    pages: DataFrame,
    tracked_media: DataFrame,
    page_limit: int = PAGES_PER_PULL,
) -> DataFrame:
    """Idempotently backfill the raw `lost_page_events` and return all of `recovered_events_table`.

    Cursors are not advanced. Events that the next pull may still ingest are skipped: those newer
    than their media's cursor, and those with no timestamp that only appeared in failed pulls.
    """
    cursors = (
        pull_log_table(root)
        .read()
        .groupBy("media_id")
        .agg(F.max("cursor_after").alias("cursor"))
    )
    event_time = F.col("received_at")
    needs_backfill = (event_time <= F.col("cursor")) | (
        event_time.isNull() & (F.col("reason") != "failed_pull")
    )
    missed_events = lost_page_events(root, pages, tracked_media, page_limit)
    missed_events = (
        skew_aware_join(missed_events, cursors, "media_id", "inner")
        .filter(needs_backfill)
        .drop("cursor")
    )
    with tidy_scratch(root.spark):
        missed_events = materialize(
            missed_events.withColumn("dt", utc_date("pulled_at")), "lost-page-events"
        )
        # The audit shuffles only keys, so reparse just the affected pages to get the event bodies.
        page_events = explode_page_events(
            pages.join(missed_events, PAGE_KEY, "left_semi")
        ).drop("received_at")
        recovered_events_table(root).append_new(
            missed_events.join(page_events, [*PAGE_KEY, "pos"]), DayRange(missed_events)
        )
    return recovered_events_table(root).read()


def read_event_origins(store: EventStore) -> DataFrame:
    """Return each ingested event's earliest row with its `origin`, `copies` and media's cursor."""
    origin = F.coalesce("recovered_for", F.lit("pulled")).alias("origin")
    detail_columns = ["pulled_at", "received_at", "visitor_key", "percent_viewed"]
    events = (
        store.events.read()
        .filter(F.isnotnull("event_key"))
        .select(*_EVENT_KEY, origin, *detail_columns)
    )
    events, cursors = shard_hot_keys(
        events, store.cursors(), ["media_id"], spread_by="event_key"
    )
    join_keys = ["media_id", "shard"]
    return (
        earliest_per_key(
            events, [*join_keys, "event_key"], ["pulled_at"], copies=F.count("*")
        )
        .join(cursors, join_keys)
        .select(*_EVENT_KEY, "origin", "copies", *detail_columns, "cursor_at")
    )
