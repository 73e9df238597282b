"""Data quality checks for the attribution inputs: the channel map and the tracking fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import TRACKED_CHANNELS, infer_channel_from_name
from funnel_analytics.operators.joins import with_grand_total

_OCTET = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IP_ADDRESS = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def compute_channel_map_coverage(
    channel_map: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return the booking count and latest booking time for each channel map entry.

    An entry with no bookings, or no recent ones, is stale.
    """
    page_stats = bookings.groupBy("event_type_id").agg(
        F.count("booking_id").alias("bookings"),
        F.max("booked_at").alias("last_booked_at"),
    )
    return channel_map.join(page_stats, "event_type_id", "left").fillna(0, "bookings")


def find_unmapped_pages(bookings: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Return booking pages that are missing from the channel map.

    Each page's suggested channel is inferred from its most frequent meeting name.
    """
    unmapped = bookings.filter(F.isnotnull("event_type_id")).join(
        channel_map, "event_type_id", "left_anti"
    )
    page_stats = unmapped.groupBy("event_type_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.min("booked_at").alias("first_booked_at"),
        F.max("booked_at").alias("last_booked_at"),
    )
    most_frequent_names = (
        unmapped.filter(F.isnotnull("meeting_name"))
        .groupBy("event_type_id", "meeting_name")
        .count()
        .groupBy("event_type_id")
        .agg(
            F.min(F.struct(-F.col("count"), "meeting_name"))["meeting_name"].alias(
                "meeting_name"
            )
        )
    )
    pages = page_stats.join(most_frequent_names, "event_type_id", "left")
    return pages.withColumn("suggested_channel", infer_channel_from_name())


def profile_campaign_field(
    bookings: DataFrame, tracked: Sequence[str] = TRACKED_CHANNELS
) -> DataFrame:
    """Return row counts and shares by UTM campaign category: null, tracked, IP address or other."""
    campaign = F.col("campaign_raw")
    category = (
        F.when(campaign.isNull(), "null")
        .when(campaign.isin(list(tracked)), "tracked")
        .when(campaign.rlike(_IP_ADDRESS), "ip_address")
        .otherwise("other")
    )
    counts = bookings.groupBy(category.alias("kind")).agg(F.count("*").alias("n_rows"))
    share = (F.col("n_rows") / F.col("total")).alias("share")
    return with_grand_total(counts, "n_rows", "total").select("kind", "n_rows", share)


def summarize_rule_usage(attributed_events: DataFrame) -> DataFrame:
    """Count rows by attribution rule, channel and tracking channel to expose channel mismatches."""
    return attributed_events.groupBy("rule", "channel", "tracking_channel").agg(
        F.count("*").alias("n_rows")
    )
