"""Lead-to-booking conversion. Leads have no channel, so they inherit that of their first booking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.functions.text import normalize_email, null_if_empty
from funnel_analytics.functions.times import utc_date, week_start
from funnel_analytics.leads.events import lead_day
from funnel_analytics.leads.owners import with_latest_owner
from funnel_analytics.operators.joins import skew_aware_join

CONVERSION_WINDOW_DAYS = 30


def get_invitee_bookings(bookings: DataFrame) -> DataFrame:
    """Return current bookings with a non-null `email` and `booked_at`, including their `source`."""
    email = normalize_email("invitee_email").alias("email")
    current_df = current_bookings(bookings, email, "booked_at", get_marketing_source())
    return current_df.dropna(subset=["email", "booked_at"])


def join_first_bookings(
    leads: DataFrame,
    owners: DataFrame,
    bookings: DataFrame,
    details: Sequence[str | Column] = ("funnel",),
    within_days: int = CONVERSION_WINDOW_DAYS,
) -> DataFrame:
    """Left join each lead by email to its first booking from the lead date to `within_days` later.

    `details` are columns passed through from the lead and its latest owner document.
    """

    def date_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (within_days + 1))

    # Each booking date covers the lead dates after the email's previous booking date, so ranges do
    # not overlap. The date bucket in the join key limits each lead to two months of candidates.
    previous_day = F.lag("day").over(Window.partitionBy("invitee").orderBy("day"))
    range_start = F.greatest(
        F.date_add(previous_day, 1), F.date_sub("day", within_days)
    )
    booking_ranges = (
        get_invitee_bookings(bookings)
        .groupBy(F.col("email").alias("invitee"), utc_date("booked_at").alias("day"))
        .agg(F.min(F.struct("booked_at", "booking_id", "source")).alias("first"))
        .withColumn("since", range_start)
        .withColumn(
            "block", F.explode(F.sequence(date_bucket("since"), date_bucket("day")))
        )
    )
    # Salt the join key of leads with a null email or date to avoid skewing a few tasks.
    is_matchable = normalize_email("lead_email").isNotNull() & F.isnotnull("lead_date")
    lead_bucket = F.when(is_matchable, date_bucket("lead_date")).otherwise(
        F.xxhash64("lead_id")
    )
    join_condition = (
        (normalize_email("lead_email") == F.col("invitee"))
        & (lead_bucket == F.col("block"))
        & F.col("lead_date").between(F.col("since"), F.col("day"))
    )
    return (
        with_latest_owner(leads, owners)
        .withColumn("lead_date", lead_day())
        .join(booking_ranges, join_condition, "left")
        .select(
            "lead_id",
            "lead_date",
            *details,
            "first.booking_id",
            "first.source",
            F.datediff("day", "lead_date").alias("days_to_book"),
        )
    )


def build_weekly_cohorts(conversions: DataFrame) -> DataFrame:
    """Aggregate booking conversion and time to book by cohort week and funnel.

    The exact median is cheap here: it stores one count per distinct value, and there are only 31.
    """
    days_to_book = F.col("days_to_book")
    return (
        conversions.filter(F.isnotnull("lead_date"))
        .groupBy(week_start("lead_date").alias("cohort_week"), _funnel_or_unknown())
        .agg(
            F.count("*").alias("leads"),
            F.count_if(days_to_book <= 0).alias("booked_same_day"),
            F.count_if(days_to_book <= 7).alias("booked_7d"),
            F.count_if(days_to_book <= 30).alias("booked_30d"),
            (F.count_if(days_to_book <= 30) / F.count("*")).alias("conversion_rate"),
            F.median(days_to_book).alias("median_days_to_book"),
        )
    )


def build_owner_scorecard(
    leads: DataFrame, owners: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Compare each owner's booked leads with the number expected from their funnel mix.

    Conversion varies widely by funnel, so an unadjusted rate would mostly reflect lead assignment.
    Leads without a date or an email are excluded because they cannot be matched to a booking.
    """
    details = [
        null_if_empty("lead_owner").alias("lead_owner"),
        _funnel_or_unknown(),
        "lead_email",
    ]
    owner_funnel_counts = (
        join_first_bookings(leads, owners, bookings, details)
        .filter(normalize_email("lead_email").isNotNull())
        .dropna(subset=["lead_date", "lead_owner"])
        .groupBy("lead_owner", "funnel")
        .agg(F.count("*").alias("leads"), F.count("booking_id").alias("booked"))
    )
    rates = owner_funnel_counts.groupBy("funnel").agg(
        (F.sum("booked") / F.sum("leads")).alias("rate")
    )
    return (
        skew_aware_join(owner_funnel_counts, rates, "funnel", "inner")
        .groupBy("lead_owner")
        .agg(
            F.sum("leads").alias("leads"),
            F.sum("booked").alias("booked"),
            F.sum(F.col("leads") * F.col("rate")).alias("expected"),
        )
        .withColumn("lift", F.try_divide("booked", "expected"))
    )


def _funnel_or_unknown() -> Column:
    return F.coalesce(null_if_empty("funnel"), F.lit("unknown")).alias("funnel")
