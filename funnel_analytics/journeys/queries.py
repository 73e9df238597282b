"""Cross-system queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.journeys import conversion, identity, touches
from funnel_analytics.sources.inputs import load_table, load_tables


def lead_to_booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored lead with its first booking within 30 days, if any."""
    tables = load_tables(spark, data_dir, "leads", "lead_owners", "bookings")
    return conversion.join_first_bookings(*tables)


def lead_owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each owner's booked leads with the number expected from their funnel mix."""
    tables = load_tables(spark, data_dir, "leads", "lead_owners", "bookings")
    return conversion.build_owner_scorecard(*tables)


def lead_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking conversion and time to book by weekly lead cohort and funnel."""
    return conversion.build_weekly_cohorts(lead_to_booking_conversion(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-touch, last-touch and linear attribution per source."""
    return touches.compute_touch_attribution(load_table(spark, data_dir, "bookings"))


def video_assisted_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute bookings to the last video the invitee watched in the preceding week."""
    return touches.find_video_assisted_bookings(
        *load_tables(spark, data_dir, "video_feed", "bookings")
    )


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve leads, visitors and emails into contacts."""
    return identity.resolve_contacts(
        *load_tables(spark, data_dir, "lead_owners", "video_feed", "bookings")
    )


def approx_channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap across marketing sources and video viewers."""
    return identity.estimate_audience_overlap(
        *load_tables(spark, data_dir, "bookings", "video_feed")
    )
