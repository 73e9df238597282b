"""Queries that build the marts and dashboard tables from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.bookings.queries import load_bookings_to_date
from funnel_analytics.marts import cost, dashboards, rebuild, volume
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.spend.queries import load_spend, load_spend_records
from funnel_analytics.spend.transform import deduplicate


def daily_calls_booked_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls booked per day and marketing source."""
    return volume.daily_bookings(load_table(spark, data_dir, "bookings"))


def bookings_trend_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings per source with a running total."""
    return volume.bookings_trend(load_table(spark, data_dir, "bookings"))


def booking_volume_by_timeslot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by the UTC hour and weekday they were made."""
    return volume.booking_heat_map(load_table(spark, data_dir, "bookings"))


def meeting_volume_by_local_timeslot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meetings per source by hour and weekday in the invitee's time zone."""
    return volume.local_meeting_heat_map(load_table(spark, data_dir, "bookings"))


def meeting_load_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's total meetings and average per distinct week number."""
    return volume.meeting_load(load_table(spark, data_dir, "bookings"))


def meeting_load_by_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's active meetings by calendar week, including the busiest week."""
    return volume.weekly_meeting_load(load_table(spark, data_dir, "bookings"))


def channel_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bookings per channel with the number of leads created that day."""
    return volume.bookings_beside_leads(
        *load_tables(spark, data_dir, "bookings", "leads")
    )


def cost_per_booking_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per booking by channel, counting a day's spend once per booking row."""
    return cost.cost_by_channel(*_load_bookings_and_materialized_spend(spark, data_dir))


def cost_per_booking_spend_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per booking by channel, counting spend once and reporting unmatched spend."""
    return cost.cost_by_channel(
        *_load_bookings_and_materialized_spend(spark, data_dir), spend_once=True
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per booking by campaign, attributing a day's full spend to each booking row."""
    return cost.cost_by_campaign(*_load_bookings_and_spend(spark, data_dir))


def channel_attribution_spend_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per booking by campaign, splitting each day's spend across its bookings."""
    return cost.cost_by_campaign(
        *_load_bookings_and_spend(spark, data_dir), spend_once=True
    )


def cost_per_kept_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's monthly cost per uncanceled call."""
    return cost.cost_per_uncanceled_booking(*_load_bookings_and_spend(spark, data_dir))


def rolling_cost_per_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's rolling cost per booking and the time since its last booking."""
    return cost.rolling_cost(
        load_bookings_to_date(spark, data_dir), load_spend(spark, data_dir)
    )


def marketing_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend, leads and bookings, to show whether spend converts into calls."""
    leads = load_table(spark, data_dir, "leads")
    return cost.daily_funnel(*_load_bookings_and_spend(spark, data_dir), leads)


def reconcile_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign mart and reconcile its booking counts against the base table."""
    bookings = load_table(spark, data_dir, "bookings")
    spend_records = load_spend_records(spark, data_dir)
    mart = cost.cost_by_campaign(bookings, deduplicate(spend_records))
    return cost.reconcile_counts(mart, bookings, spend_records)


def campaign_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns per source and month."""
    return dashboards.top_campaigns(load_table(spark, data_dir, "bookings"))


def booking_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bookings, invitees, cancellations and reschedules by source and month."""
    return dashboards.outcome_rollup(load_table(spark, data_dir, "bookings"))


def booking_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's daily bookings against its previous four weeks."""
    return dashboards.anomaly_scores(load_table(spark, data_dir, "bookings"))


def approx_booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of booking-to-meeting lead time per source and month."""
    return dashboards.lead_time_percentiles(load_table(spark, data_dir, "bookings"))


def marts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the seven standard marts, returning one status row per mart."""
    bookings, spend = _load_bookings_and_materialized_spend(spark, data_dir)
    tables = {
        "bookings": bookings,
        "spend": spend,
        "leads": load_table(spark, data_dir, "leads"),
    }
    return rebuild.rebuild_marts(DataRoot.scratch(spark, "marts"), tables)


def _load_bookings_and_spend(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "bookings"), load_spend(spark, data_dir)


def _load_bookings_and_materialized_spend(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load bookings and materialize spend, so repeated scans do not re-parse the spend reports."""
    bookings, spend = _load_bookings_and_spend(spark, data_dir)
    return bookings, materialize(spend, "spend")
