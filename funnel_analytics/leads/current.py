"""Current lead state: stored leads with CRM changes and late-arriving owner data applied.

Each job merges its input into its own state table, and the output is then rebuilt from the stored
leads and both state tables. The jobs are therefore idempotent and can run in any order. Deletions
are retained as tombstones, so only a later change can restore a deleted lead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnel_analytics import schemas
from funnel_analytics.functions.text import null_if_empty
from funnel_analytics.leads.owners import OWNER_FIELDS, get_latest_owners
from funnel_analytics.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached
from funnel_analytics.sources.catalog import Catalog
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import SnapshotTable

TABLE_NAME = "current_leads"

_CURRENT_LEADS_SCHEMA = StructType(
    [*schemas.LEADS_SCHEMA, *struct(changed_at=TIMESTAMP)]
)
# Field order matters: changes are compared field by field to find the latest.
_CHANGE_SCHEMA = struct(
    changed_at=TIMESTAMP,
    event_id=STRING,
    delivery_id=LONG,
    deleted=BOOLEAN,
    display_name=STRING,
    status_label=STRING,
    date_created=STRING,
    received_at=TIMESTAMP,
)
_OWNER_SCHEMA = struct(**dict.fromkeys(OWNER_FIELDS, STRING))


def current_leads(root: DataRoot) -> SnapshotTable:
    """Return the table maintained by both jobs, separate from the insert-only leads table."""
    return root.named_snapshot(f"processed/{TABLE_NAME}", _CURRENT_LEADS_SCHEMA)


def merge_changes(
    root: DataRoot, stored_leads: DataFrame, events: DataFrame, publish: bool = True
) -> DataFrame | None:
    """Upsert lead names and statuses from `events`, and drop deleted leads.

    Events are ordered by event time, so a redelivered old event cannot overwrite a newer one, and
    `events` may be an incremental batch. Returns the current leads with `changed_at` and the
    `change` type. If `publish` is false, only records the changes for a later `backfill_owners`.
    """
    state_table = get_last_changes_table(root)
    changes = events.filter("deleted OR has_data").select(
        "lead_id", F.struct(*_CHANGE_SCHEMA.names)
    )
    state_table.replace(
        state_table.read()
        .union(changes)
        .groupBy("lead_id")
        .agg(F.max("last").alias("last"))
    )
    return _publish(root, stored_leads, ["lead_changes"]) if publish else None


def backfill_owners(
    root: DataRoot,
    stored_leads: DataFrame,
    owners: DataFrame,
    report_changes: bool = False,
) -> DataFrame:
    """Backfill owner fields that were unavailable at the initial lookup, without raising alerts.

    Existing values are never overwritten. Returns the current leads' owner fields, with the number
    filled by this run as `filled_fields`. If `report_changes` is true, also writes the report for a
    preceding `merge_changes` that did not publish.
    """
    state_table = get_owner_backfill_table(root)
    merged_fields = (
        F.coalesce(f"before.{name}", null_if_empty(name)).alias(name)
        for name in OWNER_FIELDS
    )
    state_table.replace(
        state_table.read()
        .select("lead_id", F.col("found").alias("before"))
        .join(get_latest_owners(owners), "lead_id", "full")
        .select("lead_id", "before", F.struct(*merged_fields).alias("found"))
    )
    jobs = ["lead_changes", "owner_backfill"] if report_changes else ["owner_backfill"]
    return _publish(root, stored_leads, jobs)


def get_last_changes_table(root: DataRoot) -> SnapshotTable:
    """Return the state table of each lead's `last` change, which may be a deletion."""
    return root.snapshot(
        "state/last_lead_changes", struct(lead_id=STRING, last=_CHANGE_SCHEMA)
    )


def get_owner_backfill_table(root: DataRoot) -> SnapshotTable:
    """Return the state table of each owner field's first `found` value and its value `before` the last run."""
    schema = struct(lead_id=STRING, before=_OWNER_SCHEMA, found=_OWNER_SCHEMA)
    return root.snapshot("state/second_owner_lookups", schema)


def _publish(root: DataRoot, stored_leads: DataFrame, jobs: list[str]) -> DataFrame:
    """Write the table and each job's report from one cached DataFrame; return the last report."""
    table = current_leads(root)
    reports = {job: root.snapshot(f"audit/{job}") for job in jobs}
    with cached(_build_current_leads(root, stored_leads)) as leads:
        # Write sequentially: concurrent writers would each compute the rows before they are cached.
        table.replace(leads.select(_CURRENT_LEADS_SCHEMA.names))
        for job, report in reports.items():
            report.replace(_select_report_columns(leads, job))
    Catalog(root).register_snapshot(TABLE_NAME, table)
    return reports[jobs[-1]].read()


def _select_report_columns(leads: DataFrame, job: str) -> DataFrame:
    change_type = (
        F.when(F.isnull("last"), "kept")
        .when(F.col("stored"), "updated")
        .otherwise("inserted")
    )
    columns_by_job = {
        "lead_changes": [
            "display_name",
            "status_label",
            "changed_at",
            change_type.alias("change"),
        ],
        "owner_backfill": [*OWNER_FIELDS, "filled_fields"],
    }
    return leads.select("lead_id", *columns_by_job[job])


def _build_current_leads(root: DataRoot, stored_leads: DataFrame) -> DataFrame:
    def latest_value(name: str) -> Column:
        return F.when(F.isnull("last"), F.col(name)).otherwise(F.col(f"last.{name}"))

    owner_lookup = F.col("found")
    backfills = {
        name: F.when(null_if_empty(name).isNull(), owner_lookup[name])
        for name in OWNER_FIELDS
    }
    newly_filled = (
        F.when(F.isnull(f"before.{name}"), value) for name, value in backfills.items()
    )
    return (
        stored_leads.withColumn("stored", F.lit(True))
        .join(get_last_changes_table(root).read(), "lead_id", "full")
        .filter(~F.col("last.deleted").eqNullSafe(True))
        .join(get_owner_backfill_table(root).read(), "lead_id", "left")
        .withColumns(
            {
                "display_name": latest_value("display_name"),
                "status_label": latest_value("status_label"),
                "date_created": F.coalesce("date_created", "last.date_created"),
                "processed_at": F.coalesce("processed_at", "last.received_at"),
                "changed_at": F.col("last.changed_at"),
                "filled_fields": F.size(F.array_compact(F.array(*newly_filled))),
            }
            | {name: F.coalesce(value, name) for name, value in backfills.items()}
        )
    )
