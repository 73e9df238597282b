"""Entry points that run the multi-job pipelines on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.leads.owners import OWNER_FIELDS
from funnel_analytics.plans import erasure, inventory, refresh, scheduled
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.inputs import load_table, load_tables
from funnel_analytics.sources.raw_files import build_rebuild_report
from funnel_analytics.webhooks.queries import load_keys


def booking_and_spend_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bookings and spend tables from all raw files; return one report row per table."""
    tables = load_tables(spark, data_dir, "booking_files", "spend_files", "channel_map")
    root = DataRoot.scratch(spark, "rebuild")
    return build_rebuild_report(refresh.rebuild_bookings_and_spend(root, *tables))


def raw_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's kind, partition values and validation result."""
    files = load_tables(spark, data_dir, "booking_files", "spend_files", "video_files")
    return inventory.scan_raw_files(DataRoot.scratch(spark, "inventory"), *files)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh; return the daily summary mart with each channel's cost per booking."""
    root = _build_refreshed_root(spark, data_dir)
    costs = (
        root.mart("cost_per_booking_by_channel")
        .read()
        .select("channel", "cost_per_booking")
    )
    return (
        root.mart("channel_performance_summary").read().join(costs, "channel", "left")
    )


def scheduled_jobs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest spend and video data and rebuild their tables; return one row per landed file."""
    tables = load_tables(spark, data_dir, *scheduled.INPUTS)
    return scheduled.pull_and_rebuild(DataRoot.scratch(spark, "scheduled"), *tables)


def current_leads_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates, deletes and late-arriving owners to the current leads table."""
    leads = _refresh_leads(DataRoot.scratch(spark, "current-leads"), data_dir)
    return leads.select(
        "lead_id", "display_name", "status_label", "changed_at", *OWNER_FIELDS
    )


def lead_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lead jobs and count the rows remaining in each table for each deleted lead."""
    root = DataRoot.scratch(spark, "erasure")
    _refresh_leads(root, data_dir)
    per_table = erasure.deleted_lead_traces(root).groupBy(
        "lead_id", "deleted_at", "table_path"
    )
    return per_table.agg(F.sum("row_count").alias("row_count"))


def _refresh_leads(root: DataRoot, data_dir: str) -> DataFrame:
    deliveries, owners = load_tables(
        root.spark, data_dir, "crm_deliveries", "lead_owners"
    )
    store = LeadStore(root)
    store.import_history(load_table(root.spark, data_dir, "leads"))
    return refresh.refresh_current_leads(
        store, deliveries, owners, load_keys(root.spark).crm
    )


def _build_refreshed_root(spark: SparkSession, data_dir: str) -> DataRoot:
    root = DataRoot.scratch(spark, "refresh")
    inputs = refresh.RefreshInputs.load(lambda name: load_table(spark, data_dir, name))
    refresh.refresh_all(root, inputs, load_keys(spark))
    return root
