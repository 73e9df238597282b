"""Helpers for extracting CRM events and lead creation dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.times import parse_date, parse_iso_timestamp


def get_event_field(field: str) -> Column:
    """Return an event field from the parsed CRM `document` column."""
    return F.col(f"document.event.{field}")


def is_lead_event() -> Column:
    """Check whether the event's object is a lead, as opposed to a related note or opportunity."""
    return get_event_field("object_type").eqNullSafe("lead")


def lead_day(date_created: str = "date_created") -> Column:
    """Return the lead's creation date in the CRM's time zone, or null if malformed."""
    return parse_date(F.substring(date_created, 1, 10))


def extract_lead_events(bodies: DataFrame) -> DataFrame:
    """Extract lead events from parsed CRM bodies, dropping those without a valid timestamp."""
    events = bodies.filter(is_lead_event()).select(
        F.col("entity_id").alias("lead_id"),
        parse_iso_timestamp(get_event_field("date_created")).alias("changed_at"),
        get_event_field("id").alias("event_id"),
        "delivery_id",
        get_event_field("action").eqNullSafe("deleted").alias("deleted"),
        get_event_field("data").isNotNull().alias("has_data"),
        get_event_field("data.display_name").alias("display_name"),
        get_event_field("data.status_label").alias("status_label"),
        get_event_field("data.date_created").alias("date_created"),
        "received_at",
    )
    return events.filter(F.isnotnull("changed_at"))
