"""Booking volume marts by date, time slot and employee.

Source has low cardinality, so rows are always aggregated per day before applying a window
partitioned by source. `bookings` counts rows with a non-null booking id, including duplicates and
cancellations, unless a function states that it uses each booking's current version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.bookings.scheduling import get_active_meetings
from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.functions.times import iso_weekday, utc_date, utc_hour, week_start
from funnel_analytics.functions.zones import is_zone_name
from funnel_analytics.leads.events import lead_day


def daily_bookings(bookings: DataFrame) -> DataFrame:
    """Count bookings per UTC day and source."""
    return bookings.groupBy(
        utc_date("booked_at").alias("booking_date"), get_marketing_source()
    ).agg(F.count("booking_id").alias("bookings"))


def with_running_total(daily_counts: DataFrame) -> DataFrame:
    """Add `cumulative_bookings` per source, ordered by date with nulls last."""
    source_window = Window.partitionBy("source").orderBy(
        F.asc_nulls_last("booking_date")
    )
    return daily_counts.withColumn(
        "cumulative_bookings", F.sum("bookings").over(source_window)
    )


def bookings_trend(bookings: DataFrame) -> DataFrame:
    """Return daily bookings per source with a running total."""
    return with_running_total(daily_bookings(bookings))


def bookings_beside_leads(bookings: DataFrame, leads: DataFrame) -> DataFrame:
    """Join daily bookings per channel to the total number of leads created that day.

    Leads have no channel, so `leads_created` repeats on each of a day's rows: do not sum it.
    """
    daily_leads = leads.groupBy(lead_day().alias("booking_date")).agg(
        F.count("*").alias("created")
    )
    return (
        daily_bookings(bookings)
        .join(daily_leads, "booking_date", "left")
        .select(
            F.col("source").alias("channel"),
            "booking_date",
            "bookings",
            F.coalesce("created", F.lit(0)).alias("leads_created"),
        )
    )


def booking_heat_map(bookings: DataFrame, time: str = "booked_at") -> DataFrame:
    """Count bookings by the UTC hour and weekday of the `time` column."""
    return bookings.groupBy(*_hour_and_weekday(F.col(time))).agg(
        F.count("booking_id").alias("bookings")
    )


def local_meeting_heat_map(bookings: DataFrame) -> DataFrame:
    """Count current bookings' meetings by the invitee's local hour and weekday (UTC if unknown)."""
    is_known_zone = is_zone_name(bookings.sparkSession, "timezone")
    zone = F.when(F.col("zone_known"), F.col("timezone")).otherwise("UTC")
    local_time = F.from_utc_timestamp("meeting_start_time", zone)
    return (
        current_bookings(
            bookings, get_marketing_source(), "meeting_start_time", "timezone"
        )
        .filter(F.isnotnull("meeting_start_time"))
        .withColumn("zone_known", is_known_zone)
        .groupBy("source", "zone_known", *_hour_and_weekday(local_time))
        .agg(F.count("*").alias("meetings"))
    )


def meeting_load(
    bookings: DataFrame, time: str = "booked_at", year_aware: bool = False
) -> DataFrame:
    """Return each employee's total meetings and average per distinct week of the `time` column.

    Weeks are keyed by week number, so week 32 of two years counts once unless `year_aware` is set.
    """
    week_fn = week_start if year_aware else F.weekofyear
    return (
        bookings.filter(F.isnotnull("employee_email"))
        .groupBy("employee_email", "employee_name")
        .agg(
            F.count("booking_id").alias("total_meetings"),
            F.count_distinct(week_fn(utc_date(time))).alias("distinct_weeks"),
        )
        .withColumn(
            "meetings_per_week", F.try_divide("total_meetings", "distinct_weeks")
        )
    )


def weekly_meeting_load(bookings: DataFrame) -> DataFrame:
    """Summarize each employee's active meetings by the calendar week of their start time."""
    week = week_start(utc_date("meeting_start_time")).alias("week")
    return (
        get_active_meetings(bookings)
        .groupBy("employee_email", week)
        .agg(F.count("*").alias("meetings"))
        .groupBy("employee_email")
        .agg(
            F.sum("meetings").alias("total_meetings"),
            F.count("*").alias("active_weeks"),
            F.avg("meetings").alias("meetings_per_week"),
            F.min_by("week", F.struct(-F.col("meetings"), "week")).alias(
                "busiest_week"
            ),
            F.max("meetings").alias("busiest_week_meetings"),
        )
    )


def _hour_and_weekday(timestamp: Column) -> tuple[Column, Column]:
    weekday = iso_weekday(utc_date(timestamp))
    return utc_hour(timestamp).alias("hour_of_day"), weekday.alias("day_of_week")
