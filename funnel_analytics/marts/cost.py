"""Cost-per-booking marts.

The two standard marts attribute a day's full spend to every booking row, so a day with 100 spent
and three bookings reports 300. This remains the default because dashboards depend on it; use
`spend_once` for figures that sum to actual spend. `spend` has one row per channel and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.bookings.channels import get_marketing_source
from funnel_analytics.bookings.transform import current_bookings
from funnel_analytics.functions.times import month_start, utc_date
from funnel_analytics.leads.events import lead_day
from funnel_analytics.operators.calendar import fill_missing_dates
from funnel_analytics.operators.joins import skew_aware_join
from funnel_analytics.spend.transform import SPEND_KEY


def cost_by_channel(
    bookings: DataFrame, spend: DataFrame, spend_once: bool = False
) -> DataFrame:
    """Return total spend, distinct bookings and cost per booking for each spend channel.

    Only bookings on days with a spend row count. `spend_once` also adds `idle_spend`, the spend on
    days without bookings.
    """
    # Grouping sets give daily row counts and distinct booking ids (with a null date) in one scan.
    is_daily_row = F.isnotnull("date")
    counts = (
        skew_aware_join(_with_booking_date(bookings), spend, SPEND_KEY, "left_semi")
        .groupingSets([SPEND_KEY, ["channel", "booking_id"]], *SPEND_KEY, "booking_id")
        .count()
        .select(
            *SPEND_KEY, "booking_id", F.when(is_daily_row, F.col("count")).alias("rows")
        )
    )
    spend_multiplier = F.lit(1) if spend_once else F.coalesce("rows", F.lit(1))
    totals = (
        counts.unionByName(spend.select(*SPEND_KEY, "spend"), allowMissingColumns=True)
        .groupBy(SPEND_KEY)
        .agg(F.sum("spend"), F.sum("rows"), F.count("booking_id"))
        .toDF(*SPEND_KEY, "spend", "rows", "ids")
        .groupBy("channel")
        .agg(
            F.sum(F.col("spend") * spend_multiplier).alias("total_spend"),
            F.sum("ids").alias("bookings"),
            _sum_or_zero(F.when(F.isnull("rows"), F.col("spend"))).alias("idle_spend"),
        )
    )
    extra_cols = ["idle_spend"] if spend_once else []
    return totals.select(
        "channel", "total_spend", "bookings", _cost_per_booking(), *extra_cols
    )


def cost_by_campaign(
    bookings: DataFrame, spend: DataFrame, spend_once: bool = False
) -> DataFrame:
    """Return bookings, total spend and cost per booking for each source and campaign.

    With `spend_once`, a day's spend is split evenly across its booking rows. In both modes, spend
    on days without bookings cannot be attributed to a campaign and is excluded.
    """
    campaign_counts = (
        _with_booking_date(bookings)
        .groupBy(*SPEND_KEY, F.col("campaign_raw").alias("campaign"))
        .agg(F.count("*").alias("rows"), F.count("booking_id").alias("bookings"))
    )
    if spend_once:
        daily_row_counts = (
            _with_booking_date(bookings)
            .groupBy(SPEND_KEY)
            .agg(F.count("*").alias("day_rows"))
        )
        spend_per_row = F.try_divide("spend", "day_rows")
        spend = spend.join(daily_row_counts, SPEND_KEY).withColumn(
            "spend", spend_per_row
        )
    return (
        skew_aware_join(campaign_counts, spend, SPEND_KEY, "left")
        .groupBy(get_marketing_source(), "campaign")
        .agg(
            F.sum("bookings").alias("bookings"),
            _sum_or_zero(F.col("spend") * F.col("rows")).alias("total_spend"),
        )
        .select("*", _cost_per_booking())
    )


def cost_per_uncanceled_booking(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Return each channel's monthly cost per current booking and per uncanceled booking.

    Cancellation rates vary by channel, so the cheapest channel by one metric is not necessarily
    the cheapest by the other.
    """
    join_keys = ["channel", "month"]
    month = month_start("date").alias("month")
    monthly_bookings = current_bookings(
        _with_booking_date(bookings), "channel", month, "status"
    ).groupBy(join_keys)
    monthly_bookings = monthly_bookings.agg(
        F.count("*").alias("bookings"),
        F.count_if(~F.col("status").eqNullSafe("canceled")).alias("kept_calls"),
    )
    return (
        spend.dropna(subset=SPEND_KEY)
        .groupBy("channel", month)
        .agg(F.sum("spend").alias("total_spend"))
        .join(monthly_bookings, join_keys, "left")
        .fillna(0, ["bookings", "kept_calls"])
        .select("*", _cost_per_booking())
        .withColumn("cost_per_kept_call", F.try_divide("total_spend", "kept_calls"))
    )


def reconcile_counts(
    mart: DataFrame, bookings: DataFrame, spend_records: DataFrame
) -> DataFrame:
    """Reconcile the campaign mart's booking counts with the base table, per source.

    A nonzero `difference` indicates join fan-out. `undeduplicated_bookings` is the count the mart
    would report if overlapping spend reports were not deduplicated.
    """
    spend_record_counts = spend_records.groupBy(SPEND_KEY).agg(
        F.count("*").alias("copies")
    )
    base_counts = (
        _with_booking_date(bookings)
        .groupBy(SPEND_KEY)
        .agg(F.count("booking_id").alias("base"))
        .join(spend_record_counts, SPEND_KEY, "left")
        .select(
            get_marketing_source(),
            "base",
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )
    return (
        base_counts.unionByName(
            mart.select("source", "bookings"), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy("source")
        .agg(
            F.sum("bookings").alias("mart_bookings"),
            F.sum("base").alias("base_bookings"),
            F.sum(F.col("bookings") - F.col("base")).alias("difference"),
            F.sum(F.col("base") * F.col("copies")).alias("undeduplicated_bookings"),
        )
    )


def daily_funnel(bookings: DataFrame, spend: DataFrame, leads: DataFrame) -> DataFrame:
    """Return spend, leads, current bookings and unit costs for every calendar day."""
    booking_counts = (
        current_bookings(bookings, "channel", utc_date("booked_at").alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("bookings"), F.count("channel").alias("paid_bookings"))
    )
    lead_counts = leads.groupBy(lead_day().alias("day")).agg(
        F.count("*").alias("leads")
    )
    measures = ["spend", "leads", "bookings", "paid_bookings"]
    daily_totals = (
        spend.select(F.col("date").alias("day"), "spend")
        .unionByName(lead_counts, allowMissingColumns=True)
        .unionByName(booking_counts, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return (
        fill_missing_dates(daily_totals, "day")
        .fillna(0)
        .withColumn("cost_per_lead", F.try_divide("spend", "leads"))
        .withColumn("cost_per_paid_booking", F.try_divide("spend", "paid_bookings"))
    )


def channel_day_bookings(bookings: DataFrame) -> DataFrame:
    """Count current `bookings` per `channel` and `date`."""
    current = current_bookings(_with_booking_date(bookings), *SPEND_KEY)
    return current.groupBy(SPEND_KEY).agg(F.count("*").alias("bookings"))


def channel_calendar(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Return spend and current bookings for every day from a channel's first to last spend date."""
    next_date = F.lead("date").over(Window.partitionBy("channel").orderBy("date"))
    calendar = (
        spend.dropna(subset=SPEND_KEY)
        .withColumn("until", F.coalesce(F.date_sub(next_date, 1), "date"))
        .withColumn("day", F.explode(F.sequence("date", "until")))
        .withColumn("spend", F.when(F.col("day") == F.col("date"), F.col("spend")))
        .select("channel", "day", "spend")
    )
    booking_counts = channel_day_bookings(bookings).withColumnRenamed("date", "day")
    return calendar.join(booking_counts, ["channel", "day"], "left").fillna(0)


def rolling_cost(bookings: DataFrame, spend: DataFrame) -> DataFrame:
    """Return each channel's trailing 7-day and 28-day cost per booking.

    `dry_days` is the number of consecutive days without a booking.
    """
    channel_window = Window.partitionBy("channel").orderBy("day")

    def trailing_cost(days: int) -> Column:
        trailing_window = channel_window.rowsBetween(1 - days, Window.currentRow)
        return F.try_divide(
            F.sum("spend").over(trailing_window),
            F.sum("bookings").over(trailing_window),
        )

    last_booking_day = F.max(F.when(F.col("bookings") > 0, F.col("day"))).over(
        channel_window
    )
    no_bookings_since = F.coalesce(
        last_booking_day, F.date_sub(F.min("day").over(channel_window), 1)
    )
    return channel_calendar(bookings, spend).withColumns(
        {
            "cost_7d": trailing_cost(7),
            "cost_28d": trailing_cost(28),
            "dry_days": F.datediff("day", no_bookings_since),
        }
    )


def _with_booking_date(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("date", utc_date("booked_at"))


def _sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def _cost_per_booking() -> Column:
    return F.try_divide("total_spend", "bookings").alias("cost_per_booking")
