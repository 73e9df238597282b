"""Entry points that train the models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.bookings.queries import load_bookings_to_date
from funnel_analytics.models.cancellation import train_cancellation_model
from funnel_analytics.models.forecast import backtest_forecast
from funnel_analytics.models.lead_scoring import train_lead_model
from funnel_analytics.models.media_mix import plan_media_mix
from funnel_analytics.models.name_matching import match_leads
from funnel_analytics.models.segments import segment_viewers
from funnel_analytics.models.spend_response import fit_spend_response
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.spend.queries import load_spend


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional bookings associated with 1,000 more daily spend, per channel."""
    return fit_spend_response(
        load_bookings_to_date(spark, data_dir), load_spend(spark, data_dir)
    )


def daily_bookings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily bookings forecast per source, holding out the last four weeks."""
    bookings = load_table(spark, data_dir, "bookings")
    spend = load_spend(spark, data_dir)
    return backtest_forecast(DataRoot.scratch(spark, "forecast"), bookings, spend)


def media_mix_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's carryover, saturation and share of the optimal budget allocation."""
    bookings, leads = load_tables(spark, data_dir, "bookings", "leads")
    root = DataRoot.scratch(spark, "media-mix")
    return plan_media_mix(root, bookings, load_spend(spark, data_dir), leads)


def booking_cancellation_model(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2026, 1, 1)
) -> DataFrame:
    """Train on earlier bookings and predict each holdout booking's cancellation probability."""
    bookings = load_table(spark, data_dir, "bookings")
    root = DataRoot.scratch(spark, "cancellation")
    return train_cancellation_model(root, bookings, holdout_start)


def lead_conversion_scoring(
    spark: SparkSession, data_dir: str, holdout_start: date = date(2025, 12, 1)
) -> DataFrame:
    """Train on earlier leads and predict each holdout lead's 30-day call booking probability."""
    tables = load_tables(spark, data_dir, "leads", "lead_owners", "bookings")
    return train_lead_model(
        DataRoot.scratch(spark, "lead-scoring"), *tables, holdout_start
    )


def fuzzy_lead_invitee_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match leads that have no email to their most likely booking to infer the email."""
    tables = load_tables(spark, data_dir, "leads", "lead_owners", "bookings")
    return match_leads(DataRoot.scratch(spark, "name-matching"), *tables)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video visitor to one of four behavioral segments."""
    feed = load_table(spark, data_dir, "video_feed")
    return segment_viewers(DataRoot.scratch(spark, "segments"), feed)
