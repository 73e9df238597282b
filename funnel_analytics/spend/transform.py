"""Deduplicate overlapping 30-day spend reports into one amount per channel and date.

Each record is reported up to 30 times. Joining bookings to the raw reports would fan out and inflate
both bookings and spend, so duplicates are removed here for all downstream consumers.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.functions.documents import is_object_array, with_document
from funnel_analytics.functions.paths import is_json_file
from funnel_analytics.functions.times import parse_date
from funnel_analytics.operators.ranking import earliest_per_key, latest_per_key
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.raw_files import (
    RebuildResult,
    filter_valid_files,
    rebuild_table,
    with_validation_status,
)

logger = logging.getLogger(__name__)

SPEND_KEY = ["channel", "date"]
RECORD_ORDER = ["source_file", "pos"]

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def validate_reports(files: DataFrame) -> DataFrame:
    """Return the JSON files with `document` and `verdict` columns.

    A single invalid element makes the whole report invalid.
    """
    documents = with_document(files.filter(is_json_file()), schemas.SPEND_REPORT_SCHEMA)
    return with_validation_status(documents, is_object_array(F.col("document")))


def parse_reports(files: DataFrame) -> DataFrame:
    """Return one row per JSON file, with its `verdict` and its `records` with string fields."""
    # Reports are few and highly compressible, so without a repartition one task would parse them all.
    validated = validate_reports(files.repartition("source_file"))
    return validated.select(
        "source_file", "verdict", F.col("document").alias("records")
    )


def extract_spend_records(reports: DataFrame) -> DataFrame:
    """Explode valid reports into typed records. Rows with a bad date or amount are kept, with nulls."""
    exploded_record = F.posexplode("records").alias("pos", "record")
    records = filter_valid_files(reports).select("source_file", exploded_record)
    return records.select(
        parse_date(F.col("record.date")).alias("date"),
        "record.channel",
        _parse_amount(F.col("record.spend")).alias("spend"),
        "source_file",
        "pos",
    )


def deduplicate(records: DataFrame, take_revisions: bool = False) -> DataFrame:
    """Keep the earliest record per channel and date, or the latest if `take_revisions` is set."""
    dedup_fn = latest_per_key if take_revisions else earliest_per_key
    return dedup_fn(records, SPEND_KEY, RECORD_ORDER).select(schemas.SPEND_SCHEMA.names)


def build_daily_spend(files: DataFrame) -> DataFrame:
    """Build the deduplicated spend table from raw files."""
    return deduplicate(extract_spend_records(parse_reports(files)))


def find_conflicting_amounts(records: DataFrame) -> DataFrame:
    """Return the channel and date pairs with conflicting amounts, which deduplication would hide."""
    return (
        records.dropna(subset=[*SPEND_KEY, "spend"])
        .groupBy(SPEND_KEY)
        .agg(
            F.count_distinct("spend").alias("amounts"),
            F.count("*").alias("records"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
        )
        .filter(F.col("amounts") > 1)
    )


def overlap_statistics(records: DataFrame) -> DataFrame:
    """Return a single row with the counts of records that deduplication reads, keeps and removes."""
    has_complete_key = F.isnotnull("channel") & F.isnotnull("date")
    totals = (
        records.groupBy(SPEND_KEY)
        .count()
        .agg(
            F.sum("count").alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.sum(F.col("count") - 1).alias("rows_removed"),
            F.max(F.when(has_complete_key, F.col("count"))).alias("max_copies"),
        )
    )
    return totals.fillna(0)


def rebuild_spend(
    root: DataRoot, files: DataFrame, take_revisions: bool = False
) -> RebuildResult:
    """Overwrite the processed spend table and write the conflict and overlap audit tables."""
    conflicts_table = root.snapshot("audit/spend_conflicts")
    overlap_table = root.snapshot("audit/spend_overlap")
    with cached(parse_reports(files)) as reports:
        records = extract_spend_records(reports)
        # Write the table first to populate the cache; otherwise each audit would also parse the reports.
        result = rebuild_table(
            root, "spend", reports, deduplicate(records, take_revisions)
        )
        run_concurrently(
            root.spark,
            lambda: conflicts_table.replace(find_conflicting_amounts(records)),
            lambda: overlap_table.replace(overlap_statistics(records)),
        )
    if not conflicts_table.read().isEmpty():
        logger.warning(
            "Spend reports disagree on some channel days; see %s",
            conflicts_table.location(),
        )
    return result


def _parse_amount(text: Column) -> Column:
    """Parse a finite number, or return null. A plain cast would also accept 'NaN', 'Infinity' and '1d'."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
