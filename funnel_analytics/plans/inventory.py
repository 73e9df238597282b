"""Inventory of the raw layer, validated with the same rules as the transforms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.bookings.transform import validate_events
from funnel_analytics.functions.paths import (
    is_json_file,
    extract_partition_date,
    extract_media_id,
)
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.spend.transform import validate_reports
from funnel_analytics.video.transform import file_kind, validate_files


def scan_raw_files(
    root: DataRoot,
    booking_files: DataFrame,
    spend_files: DataFrame,
    video_files: DataFrame,
) -> DataFrame:
    """Write each file's kind, partition values and validation result, and quarantine invalid files.

    Quarantined files are stored with their body.
    """
    labeled_dfs = [
        _label_files("booking_files", validate_events(booking_files), F.lit("booking")),
        _label_files("spend_files", validate_reports(spend_files), F.lit("spend")),
        _label_files("video_files", validate_files(video_files), F.col("kind")),
        _label_ignored_files("booking_files", booking_files.filter(~is_json_file())),
        _label_ignored_files("spend_files", spend_files.filter(~is_json_file())),
        _label_ignored_files("video_files", video_files.filter(file_kind().isNull())),
    ]
    status = F.col("verdict")
    validated = reduce(DataFrame.union, labeled_dfs).select(
        "origin",
        "source_file",
        "kind",
        extract_media_id().alias("media_id"),
        extract_partition_date().alias("dt"),
        "verdict",
        F.when(status == "ok", F.coalesce(F.json_array_length("body"), F.lit(1))).alias(
            "records"
        ),
        F.when(status != "ok", F.col("body")).alias("body"),
    )
    inventory = root.snapshot("audit/raw_inventory")
    quarantine = root.snapshot("audit/quarantine")
    with cached(validated):
        invalid = validated.filter(F.isnotnull("body")).select(
            "origin", "source_file", "verdict", "body"
        )
        run_concurrently(
            root.spark,
            lambda: inventory.replace(validated.drop("body")),
            lambda: quarantine.replace(invalid),
        )
    return inventory.read()


def _label_files(origin: str, validated: DataFrame, kind: Column) -> DataFrame:
    labels = F.lit(origin).alias("origin"), kind.alias("kind")
    return validated.select(*labels, "source_file", "verdict", "body")


def _label_ignored_files(origin: str, files: DataFrame) -> DataFrame:
    ignored = files.withColumns({"verdict": F.lit("ignored"), "body": F.lit(None)})
    return _label_files(origin, ignored, F.lit("other"))
