"""Locate data remaining in a data root for leads that were deleted in the CRM.

A deletion only removes a lead from the current leads table. The raw layer, journals and outbox
are append-only, so handling an erasure request starts with a list of the affected files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.leads import current
from funnel_analytics.leads.enrichment import LeadStore
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.webhooks import landing
from funnel_analytics.webhooks.providers import CRM


def deleted_lead_traces(root: DataRoot) -> DataFrame:
    """Return `(lead_id, deleted_at, table_path, file, row_count)` per deleted lead and file.

    A lead counts as deleted if its last merged change is a deletion. No data is removed. Superseded
    table versions, which expire under a retention policy, and the ID-only index are not searched.
    """
    store = LeadStore(root)
    lead_id_columns = {
        landing.raw_bodies_table(root, CRM): "entity_id",
        landing.request_log_table(root, CRM): "entity_id",
        landing.lead_messages(root): "lead_id",
        store.journal: "lead_id",
        store.dead_letters: "lead_id",
        store.redrives: "lead.lead_id",
        store.leads: "lead_id",
        store.outbox: "lead_id",
        current.get_last_changes_table(root): "lead_id",
        current.get_owner_backfill_table(root): "lead_id",
    }
    lead_references = (
        table.read().select(
            F.col(column).alias("lead_id"),
            F.lit(table.folder.path.removeprefix(root.path(""))).alias("table_path"),
            F.input_file_name().alias("file"),
        )
        for table, column in lead_id_columns.items()
    )
    deleted = current.get_last_changes_table(root).read().filter("last.deleted")
    # Aggregate before the join so that a lead with many requests has only one row per file.
    row_counts = (
        reduce(DataFrame.union, lead_references)
        .groupBy("lead_id", "table_path", "file")
        .agg(F.count("*").alias("row_count"))
    )
    return deleted.selectExpr("lead_id", "last.changed_at AS deleted_at").join(
        row_counts, "lead_id"
    )
