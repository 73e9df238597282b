"""Streaming upsert of spend reports, using the latest report for each channel and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.schemas import DATE, DOUBLE, INT, LONG, STRING, struct
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.raw_files import unreadable
from funnel_analytics.sources.tables import SnapshotTable
from funnel_analytics.spend.transform import (
    SPEND_KEY,
    parse_reports,
    extract_spend_records,
)
from funnel_analytics.streaming.runner import Trigger, start_query

_RECORD_SCHEMA = struct(source_file=STRING, pos=INT, spend=DOUBLE)
_REVISIONS_SCHEMA = struct(
    channel=STRING, date=DATE, first=_RECORD_SCHEMA, last=_RECORD_SCHEMA, records=LONG
)


def start_spend_revisions(
    files: DataFrame, root: DataRoot, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert incoming reports into the revised spend table, and record the unreadable ones.

    The first and last record per channel and date are chosen by file path and position rather than
    arrival time, so reports can arrive out of order.
    """
    revisions = _revisions_table(root)
    skipped_reports = root.batches("audit/skipped_spend_reports")

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(parse_reports(batch_df)) as reports:
            record = F.struct(*_RECORD_SCHEMA.names)
            merged = (
                revisions.read()
                .union(
                    extract_spend_records(reports).select(
                        *SPEND_KEY, record, record, F.lit(1)
                    )
                )
                .groupBy(SPEND_KEY)
                .agg(F.min("first"), F.max("last"), F.sum("records"))
                .toDF(*_REVISIONS_SCHEMA.names)
            )
            run_concurrently(
                root.spark,
                lambda: revisions.replace(merged, batch_label),
                lambda: skipped_reports.append(unreadable(reports), batch_label),
            )

    return start_query(files, root, "spend_revisions", upsert_batch, trigger)


def read_revised_spend(root: DataRoot) -> DataFrame:
    """Return the latest and first reported spend per channel and date, and whether they differ."""
    first_spend = F.col("first.spend")
    last_spend = F.col("last.spend")
    return (
        _revisions_table(root)
        .read()
        .select(
            *SPEND_KEY,
            last_spend,
            "last.source_file",
            first_spend.alias("first_spend"),
            (~last_spend.eqNullSafe(first_spend)).alias("revised"),
            "records",
        )
    )


def _revisions_table(root: DataRoot) -> SnapshotTable:
    return root.snapshot("processed/revised_spend", _REVISIONS_SCHEMA)
