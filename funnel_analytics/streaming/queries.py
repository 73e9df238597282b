"""Backfill each streaming query from a directory of input tables and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.functions.paths import extract_partition_date
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.marts.incremental import TrendMart
from funnel_analytics.schemas import LEAD_OWNERS_SCHEMA
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.sources.tables import empty_dataframe
from funnel_analytics.spend.queries import load_spend
from funnel_analytics.streaming import bookings, crm, matching, spend, video
from funnel_analytics.streaming.backfill import Backfill, run_to_completion
from funnel_analytics.video.pull import EventStore
from funnel_analytics.webhooks.landing import read_raw_layer
from funnel_analytics.webhooks.providers import BOOKING
from funnel_analytics.webhooks.queries import load_keys


def stream_booking_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land booking requests as they arrive and return the raw layer."""
    root = DataRoot.scratch(spark, "booking-stream")
    requests = _backfill_by_time(spark, data_dir, "booking_deliveries", "received_at")
    query = bookings.start_booking_landing(
        requests.stream, root, load_keys(spark).booking
    )
    run_to_completion(query, requests)
    return (
        read_raw_layer(root, BOOKING)
        .withColumnRenamed("entity_id", "invitee_id")
        .select(
            "source_file",
            "dt",
            "invitee_id",
            "delivery_id",
            "received_at",
            "writes",
            "body",
        )
    )


def stream_daily_cost_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update distinct daily bookings and their cost from booking requests."""
    root = DataRoot.scratch(spark, "cost-stream")
    requests = _backfill_by_time(spark, data_dir, "booking_deliveries", "received_at")
    channel_map = load_table(spark, data_dir, "channel_map")
    spend_df = materialize(load_spend(spark, data_dir), "spend")
    query = bookings.start_daily_cost(
        requests.stream, root, load_keys(spark).booking, channel_map, lambda: spend_df
    )
    run_to_completion(query, requests)
    return bookings.daily_cost_mart(root).read()


def daily_mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the trend mart from the stored bookings, then load the raw files incrementally."""
    mart = TrendMart(
        DataRoot.scratch(spark, "trend"), load_table(spark, data_dir, "bookings")
    )
    files = _backfill_by_file_day(spark, data_dir, "booking_files")
    channel_map = load_table(spark, data_dir, "channel_map")
    run_to_completion(
        bookings.start_trend_refresh(files.stream, mart, channel_map), files
    )
    return mart.table.read()


def stream_spend_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert spend reports as they arrive, keeping the latest report's values."""
    root = DataRoot.scratch(spark, "spend-stream")
    files = _backfill_by_file_day(spark, data_dir, "spend_files")
    run_to_completion(spend.start_spend_revisions(files.stream, root), files)
    return spend.read_revised_spend(root)


def stream_crm_delayed_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land CRM requests as they arrive and release each lead message after ten minutes."""
    release = crm.DelayedRelease(
        DataRoot.scratch(spark, "release-stream"), load_keys(spark).crm
    )
    requests = _backfill_by_time(spark, data_dir, "crm_deliveries", "received_at")
    run_to_completion(release.start(requests.stream), requests)
    release.drain()
    return release.released.read()


def stream_lead_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process CRM requests into stored leads and alerts, and return the added leads."""
    return _run_lead_enrichment(
        spark, data_dir, load_table(spark, data_dir, "lead_owners")
    ).store.added_leads()


def stream_dead_letter_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CRM stream and return one alarm per five-minute window with a dead letter."""
    # Lead owners do not affect a message's outcome.
    return (
        _run_lead_enrichment(
            spark, data_dir, empty_dataframe(spark, LEAD_OWNERS_SCHEMA)
        )
        .alarms.read()
        .drop("dt")
    )


def stream_video_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land view events newer than each media's cursor and return one row per landed event."""
    tracked_media = load_table(spark, data_dir, "tracked_media")
    store = EventStore(DataRoot.scratch(spark, "pull-stream"), tracked_media)
    feed = _backfill_by_time(spark, data_dir, "video_feed", "pulled_at")
    run_to_completion(video.start_video_pull(feed.stream, store), feed)
    return store.events.read().select(
        "media_id",
        "pulled_at",
        "event_key",
        "received_at",
        "visitor_key",
        "cursor_after",
    )


def stream_video_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated hourly views and clicks per media, including late-arriving views."""
    root = DataRoot.scratch(spark, "hourly-stream")
    feed = _backfill_views(spark, data_dir, "conversion_data")
    run_to_completion(video.start_hourly_activity(feed.stream, root), feed)
    return video.read_hourly_activity(root)


def stream_video_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize views, merging sessions when a late-arriving view bridges the gap."""
    root = DataRoot.scratch(spark, "session-stream")
    feed = _backfill_views(spark, data_dir, "visitor_key")
    run_to_completion(video.start_sessionization(feed.stream, root), feed)
    return video.read_sessions(root)


def stream_view_to_booking_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match video views with the calls that the same person books within a day."""
    root = DataRoot.scratch(spark, "match-stream")
    feed = _backfill_views(spark, data_dir, "email")
    booking_feed = _backfill_by_time(
        spark, data_dir, "bookings", "booked_at", "booking_id", "invitee_email"
    )
    run_to_completion(
        matching.start_view_matching(feed.stream, booking_feed.stream, root),
        feed,
        booking_feed,
    )
    return matching.view_matches_table(root).read()


def _run_lead_enrichment(
    spark: SparkSession, data_dir: str, owners: DataFrame
) -> crm.LeadEnrichment:
    store = LeadStore(DataRoot.scratch(spark, "lead-stream"))
    store.import_history(load_table(spark, data_dir, "leads"))
    enrichment = crm.LeadEnrichment(store, load_keys(spark).crm, lambda: owners)
    requests = _backfill_by_time(spark, data_dir, "crm_deliveries", "received_at")
    run_to_completion(enrichment.start(requests.stream), requests)
    enrichment.drain()
    return enrichment


def _backfill_by_time(
    spark: SparkSession, data_dir: str, table: str, time_col: str, *columns: str
) -> Backfill:
    df = load_table(spark, data_dir, table)
    return Backfill(
        df.select(time_col, *columns) if columns else df, F.unix_micros(time_col)
    )


def _backfill_views(spark: SparkSession, data_dir: str, extra_col: str) -> Backfill:
    view_cols = ["media_id", "event_key", "received_at"]
    return _backfill_by_time(
        spark, data_dir, "video_feed", "pulled_at", *view_cols, extra_col
    )


def _backfill_by_file_day(spark: SparkSession, data_dir: str, table: str) -> Backfill:
    return Backfill(
        load_table(spark, data_dir, table), F.unix_date(extract_partition_date())
    )
