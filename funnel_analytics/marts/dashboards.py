"""Dashboard tables over bookings: top campaigns, outcomes, lead times and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.functions.text import normalize_email, null_if_empty
from funnel_analytics.functions.times import month_start, seconds_between, utc_date
from funnel_analytics.marts.volume import daily_bookings
from funnel_analytics.operators.calendar import fill_missing_dates
from funnel_analytics.operators.ranking import top_n_per_group


def top_campaigns(bookings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top campaigns by current bookings per source and month, with prior-month counts."""
    group_cols = ["month", "source"]
    campaign = null_if_empty("campaign_raw").alias("campaign")
    counts = (
        current_bookings(bookings, _booking_month(), get_marketing_source(), campaign)
        .dropna(subset=["month", "campaign"])
        .groupBy(*group_cols, "campaign")
        .agg(F.count("*").alias("bookings"))
    )
    totals = counts.groupBy(group_cols).agg(F.sum("bookings").alias("total"))
    prior_month_counts = counts.withColumn(
        "month", F.add_months("month", 1)
    ).withColumnRenamed("bookings", "previous")
    order_by = [F.desc("bookings"), F.asc("campaign")]
    return (
        top_n_per_group(
            counts, group_cols, order_by, top_n, rank="place", spread_by="campaign"
        )
        .join(totals, group_cols)
        .join(prior_month_counts, [*group_cols, "campaign"], "left")
        .select(
            *group_cols,
            "place",
            "campaign",
            "bookings",
            (F.col("bookings") / F.col("total")).alias("share"),
            F.coalesce("previous", F.lit(0)).alias("previous_bookings"),
        )
    )


def outcome_rollup(bookings: DataFrame) -> DataFrame:
    """Count current bookings, invitees and outcomes by source and month, with subtotals."""
    current = current_bookings(
        bookings,
        get_marketing_source(),
        _booking_month(),
        normalize_email("invitee_email").alias("email"),
        "status",
        "rescheduled",
    )
    level = F.get(
        F.lit(["source_month", "source", "month", "total"]), F.grouping_id().cast("int")
    )
    count_cols = ["bookings", "invitees", "canceled", "rescheduled"]
    return (
        current.cube("source", "month")
        .agg(
            level.alias("level"),
            F.count("*").alias("bookings"),
            F.count_distinct("email").alias("invitees"),
            F.count_if(F.col("status") == "canceled").alias("canceled"),
            F.count_if("rescheduled").alias("rescheduled"),
        )
        .filter(F.col("bookings") > 0)
        .select("level", "source", "month", *count_cols)
        .withColumn("cancel_rate", F.col("canceled") / F.col("bookings"))
    )


def lead_time_percentiles(bookings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate booking-to-meeting lead time percentiles, with a rank error of at most 1/`accuracy`.

    Merging quantile summaries avoids a sort, so a high-volume source is no more expensive.
    """
    lead_time = seconds_between("booked_at", "meeting_start_time").alias("wait")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "wait", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        current_bookings(bookings, get_marketing_source(), _booking_month(), lead_time)
        .filter(F.col("wait") >= 0)
        .groupBy("source", "month")
        .agg(
            F.count("*").alias("bookings"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def source_calendar(bookings: DataFrame) -> DataFrame:
    """Return booking counts for every source and day from the first to the last booking date.

    `observed` is true for days with booking rows and false for zero-filled days.
    """
    return (
        fill_missing_dates(daily_bookings(bookings), "booking_date", per="source")
        .withColumn("observed", F.isnotnull("bookings"))
        .fillna(0, "bookings")
    )


def anomaly_scores(bookings: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute the z-score of each source's daily bookings against the preceding `baseline_days`.

    Days without bookings are scored too, because a drop to zero usually indicates broken tracking
    or a stale channel map.
    """
    baseline_window = (
        Window.partitionBy("source")
        .orderBy("booking_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_full_baseline = F.count("*").over(baseline_window) == baseline_days
    deviation = F.col("bookings") - F.col("baseline_mean")
    return (
        source_calendar(bookings)
        .select(
            "source",
            "booking_date",
            "bookings",
            F.when(has_full_baseline, F.avg("bookings").over(baseline_window)).alias(
                "baseline_mean"
            ),
            F.when(
                has_full_baseline, F.stddev_samp("bookings").over(baseline_window)
            ).alias("baseline_stddev"),
        )
        .withColumn("z_score", F.try_divide(deviation, "baseline_stddev"))
    )


def _booking_month() -> Column:
    return month_start(utc_date("booked_at")).alias("month")
