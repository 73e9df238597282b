"""Entry points that run the spend jobs and audits on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.sources.scratch import materialize
from funnel_analytics.spend import audits, pull, transform


def load_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spend reports, deduplicated to one amount per channel and date."""
    return transform.build_daily_spend(load_table(spark, data_dir, "spend_files"))


def load_spend_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all spend report records, including duplicates."""
    reports = transform.parse_reports(load_table(spark, data_dir, "spend_files"))
    return transform.extract_spend_records(reports)


def spend_file_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all polls into an empty landing folder and return one status row per poll."""
    polls, published_files = load_tables(spark, data_dir, "spend_polls", "spend_files")
    return pull.pull_reports(
        DataRoot.scratch(spark, "spend-pull"), polls, published_files
    )


def spend_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the spend table from the raw reports, and return it."""
    files = load_table(spark, data_dir, "spend_files")
    return transform.rebuild_spend(DataRoot.scratch(spark, "spend"), files).rows


def spend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel and date pairs with conflicting reported amounts."""
    return transform.find_conflicting_amounts(load_spend_records(spark, data_dir))


def spend_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplication statistics for the spend records."""
    return transform.overlap_statistics(load_spend_records(spark, data_dir))


def spend_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose report is missing, unreadable or empty, and when a later one covered them."""
    reports = transform.parse_reports(load_table(spark, data_dir, "spend_files"))
    return audits.find_report_gaps(materialize(reports, "spend-reports"))


def spend_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much each channel's monthly spend would change if revisions were applied."""
    return audits.revision_impact(load_spend_records(spark, data_dir))
