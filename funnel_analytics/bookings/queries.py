"""Named queries that run the booking jobs and audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.bookings import audits, maintenance, scheduling, transform
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.sources.raw_files import overlay_landed_files
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.webhooks.providers import BOOKING
from funnel_analytics.webhooks.queries import load_requests
from funnel_analytics.webhooks.triage import accepted


def load_bookings_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each booking's latest channel and time from history, raw files and webhook requests."""
    history, files, channel_map = load_tables(
        spark, data_dir, "bookings", "booking_files", "channel_map"
    )
    order_by = ["received_at", "delivery_id"]
    requests = accepted(load_requests(spark, data_dir, BOOKING)).select(
        *files.columns, *order_by
    )
    landed = materialize(
        latest_per_key(requests, ["source_file"], order_by), "booking-requests"
    )
    new_rows = transform.flatten_bookings(
        overlay_landed_files(files, landed), channel_map
    )
    return transform.merge_current_bookings(history, new_rows, "channel", "booked_at")


def booking_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bookings table from the raw events and return it."""
    files, channel_map = load_tables(spark, data_dir, "booking_files", "channel_map")
    return transform.rebuild_bookings(
        DataRoot.scratch(spark, "bookings"), files, channel_map
    ).rows


def bookings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw events into the stored history and return the latest row per booking."""
    history, files, channel_map = load_tables(
        spark, data_dir, "bookings", "booking_files", "channel_map"
    )
    new_rows = transform.flatten_bookings(files, channel_map)
    return maintenance.upsert_bookings(
        DataRoot.scratch(spark, "upsert"), new_rows, history
    )


def channel_remap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current channel map to the stored history and return the changed rows."""
    history, channel_map = load_tables(spark, data_dir, "bookings", "channel_map")
    return maintenance.remap_channels(
        DataRoot.scratch(spark, "remap"), channel_map, history
    )


def channel_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking count and latest booking time for each channel map entry."""
    return audits.compute_channel_map_coverage(
        *load_tables(spark, data_dir, "channel_map", "bookings")
    )


def unmapped_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that have bookings but no channel map entry, each with a suggested channel."""
    return audits.find_unmapped_pages(
        *load_tables(spark, data_dir, "bookings", "channel_map")
    )


def utm_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the UTM campaign field, returning each category's share of all booking rows."""
    return audits.profile_campaign_field(load_table(spark, data_dir, "bookings"))


def attribution_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw bookings by attribution rule, showing where page and tracking channels differ."""
    return audits.summarize_rule_usage(_load_attributed_events(spark, data_dir))


def host_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meetings that overlap another meeting with the same host."""
    return scheduling.find_double_bookings(load_table(spark, data_dir, "bookings"))


def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each raw booking through its reschedule chain to the original booking."""
    return scheduling.trace_reschedules(_load_attributed_events(spark, data_dir))


def _load_attributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    files, channel_map = load_tables(spark, data_dir, "booking_files", "channel_map")
    return transform.attribute_channels(transform.parse_events(files), channel_map)
