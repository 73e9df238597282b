"""Shared validation, filtering and reporting for tables rebuilt from raw JSON files."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import empty_dataframe

logger = logging.getLogger(__name__)


def overlay_landed_files(files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Union both sets of raw files, preferring the landed file when a path appears in both."""
    landed_files = landed_files.select("source_file", "body")
    return files.join(landed_files, "source_file", "left_anti").unionByName(
        landed_files
    )


def with_validation_status(files: DataFrame, has_valid_shape: Column) -> DataFrame:
    """Add a `verdict` column: 'not_json', 'wrong_shape' or 'ok'. Requires a `json_type` column."""
    status = F.when(F.isnull("json_type"), "not_json").when(has_valid_shape, "ok")
    return files.withColumn(
        "verdict", prevent_inlining(status.otherwise("wrong_shape"))
    )


def filter_valid_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return validated_files.filter(F.col("verdict") == "ok").drop("verdict")


def unreadable(validated_files: DataFrame) -> DataFrame:
    """Return the path and validation status of each file that failed validation."""
    return validated_files.filter(F.col("verdict") != "ok").select(
        "source_file", "verdict"
    )


@dataclass(frozen=True)
class RebuildResult:
    """Result of a table rebuild: per-file validation status (`verdicts`) and the `rows` written."""

    table_name: str
    verdicts: DataFrame
    rows: DataFrame
    replaced: bool

    def skipped(self) -> DataFrame:
        """Return the skipped files and the reason for each."""
        return unreadable(self.verdicts)

    def report(self, **distinct_columns: str) -> DataFrame:
        """Return one row of counts. Each `alias=column` keyword adds that column's distinct count."""
        written_df = self.rows.select(
            F.lit(True).alias("written"), *distinct_columns.values()
        )
        return written_df.unionByName(
            self.verdicts.select("verdict"), allowMissingColumns=True
        ).agg(
            F.lit(self.table_name).alias("table_name"),
            F.count("verdict").alias("files_found"),
            F.count_if(F.col("verdict") != "ok").alias("files_skipped"),
            F.count("written").alias("rows_written"),
            *(
                F.count_distinct(column).alias(name)
                for name, column in distinct_columns.items()
            ),
            F.lit("replaced" if self.replaced else "kept").alias("action"),
        )


def build_rebuild_report(
    rebuilds: Iterable[RebuildResult], **distinct_columns: str
) -> DataFrame:
    """Return one report row per rebuilt table."""
    return reduce(
        DataFrame.union, (rebuild.report(**distinct_columns) for rebuild in rebuilds)
    )


def rebuild_table(
    root: DataRoot, name: str, validated_files: DataFrame, df: DataFrame
) -> RebuildResult:
    """Replace a processed table with `df` and record each source file's validation status.

    An empty result usually indicates a broken source, so in that case the previous table is left
    in place.
    """
    table = root.processed(name)
    audit_table = root.snapshot(f"audit/file_verdicts/{name}")
    # Write sequentially: concurrent writers would each parse the files to populate the cache.
    audit_table.replace(validated_files.select("source_file", "verdict"))
    replaced = table.replace(df, skip_empty=True)
    if not replaced:
        logger.warning("No rows for %s; any previous table stays in place", name)
    written_df = table.read() if replaced else empty_dataframe(root.spark, df.schema)
    return RebuildResult(name, audit_table.read(), written_df, replaced)
