"""Transform raw booking events into the typed bookings table with channel attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.bookings.channels import TRACKED_CHANNELS, build_tracking_rules
from funnel_analytics.functions.documents import (
    is_object,
    is_object_or_null,
    parse_object_array,
    with_document,
)
from funnel_analytics.functions.paths import is_json_file
from funnel_analytics.functions.text import extract_url_id
from funnel_analytics.functions.times import parse_iso_timestamp
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.raw_files import (
    RebuildResult,
    filter_valid_files,
    rebuild_table,
    with_validation_status,
)


def validate_events(files: DataFrame) -> DataFrame:
    """Parse and validate JSON files, adding `document` and `verdict`. All fields are optional."""
    has_valid_structure = (
        is_object()
        & is_object_or_null("payload")
        & is_object_or_null("payload.scheduled_event")
        & is_object_or_null("payload.tracking")
    )
    documents = with_document(
        files.filter(is_json_file()), schemas.BOOKING_EVENT_SCHEMA
    )
    return with_validation_status(documents, has_valid_structure)


def parse_events(
    files: DataFrame, tracked: Sequence[str] = TRACKED_CHANNELS
) -> DataFrame:
    """Return one row per JSON file with its `verdict`, booking fields and tracking attribution."""

    def invitee_col(field: str) -> Column:
        return F.col(f"document.payload.{field}")

    def meeting_col(field: str) -> Column:
        return invitee_col(f"scheduled_event.{field}")

    host = F.get(
        parse_object_array(
            "payload.scheduled_event.event_memberships", schemas.HOST_SCHEMA
        ),
        0,
    )
    rules = build_tracking_rules(tracked)
    first_matching_rule = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in rules)
    )
    events = validate_events(files).withColumns(rules)
    return events.select(
        "source_file",
        "verdict",
        extract_url_id(invitee_col("uri")).alias("booking_id"),
        extract_url_id(invitee_col("old_invitee")).alias("previous_booking_id"),
        invitee_col("name").alias("invitee_name"),
        invitee_col("email").alias("invitee_email"),
        invitee_col("tracking.utm_campaign").alias("campaign_raw"),
        parse_iso_timestamp(invitee_col("created_at")).alias("booked_at"),
        invitee_col("timezone").alias("timezone"),
        invitee_col("status").alias("status"),
        invitee_col("rescheduled").alias("rescheduled"),
        meeting_col("event_type").alias("event_type_url"),
        extract_url_id(meeting_col("event_type")).alias("event_type_id"),
        meeting_col("name").alias("meeting_name"),
        parse_iso_timestamp(meeting_col("start_time")).alias("meeting_start_time"),
        parse_iso_timestamp(meeting_col("end_time")).alias("meeting_end_time"),
        host["user_email"].alias("employee_email"),
        host["user_name"].alias("employee_name"),
        F.coalesce(*rules).alias("tracking_channel"),
        first_matching_rule.alias("tracking_rule"),
    )


def with_mapped_channel(df: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Add `mapped_channel` by joining on the booking page. Spark auto-broadcasts a small map."""
    channel_lookup = channel_map.select(
        "event_type_id", F.col("channel").alias("mapped_channel")
    )
    return df.join(channel_lookup, "event_type_id", "left")


def attribute_channels(events: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Return the valid events with their `channel` and the attribution `rule` that assigned it.

    The channel map takes precedence because each paid booking page belongs to one channel.
    Tracking fields are only a fallback.
    """
    event_type_rule = F.when(F.isnotnull("mapped_channel"), "event_type")
    return with_mapped_channel(filter_valid_files(events), channel_map).withColumns(
        {
            "channel": F.coalesce("mapped_channel", "tracking_channel"),
            "rule": F.coalesce(event_type_rule, "tracking_rule", F.lit("none")),
        }
    )


def flatten_bookings(
    files: DataFrame, channel_map: DataFrame, tracked: Sequence[str] = TRACKED_CHANNELS
) -> DataFrame:
    """Return one row per valid file. A booking ingested on multiple days has multiple rows."""
    return attribute_channels(parse_events(files, tracked), channel_map).select(
        schemas.BOOKINGS_SCHEMA.names
    )


def rebuild_bookings(
    root: DataRoot,
    files: DataFrame,
    channel_map: DataFrame,
    tracked: Sequence[str] = TRACKED_CHANNELS,
) -> RebuildResult:
    """Rebuild the processed bookings table from all raw files, parsing each file once."""
    with cached(parse_events(files, tracked)) as events:
        bookings = attribute_channels(events, channel_map).select(
            schemas.BOOKINGS_SCHEMA.names
        )
        return rebuild_table(root, "bookings", events, bookings)


def current_bookings(bookings: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate by `booking_id`, selecting `columns` from the most recently ingested version."""
    versions = bookings.filter(F.isnotnull("booking_id")).select(
        "booking_id", "source_file", *columns
    )
    return latest_per_key(versions, ["booking_id"], ["source_file"]).drop("source_file")


def merge_current_bookings(
    existing_rows: DataFrame, new_rows: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest row per booking across both inputs, preferring the new row on a tie.

    Unlike `current_bookings`, the result includes `source_file`.
    """
    existing, incoming = (
        df.select("booking_id", "source_file", *columns, F.lit(is_new).alias("is_new"))
        for is_new, df in enumerate((existing_rows, new_rows))
    )
    versions = existing.union(incoming).filter(F.isnotnull("booking_id"))
    return latest_per_key(versions, ["booking_id"], ["source_file", "is_new"]).drop(
        "is_new"
    )
