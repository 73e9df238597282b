"""Idempotent ingestion of the previous day's spend report once the publisher's manifest lists it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import (
    is_object,
    parse_json_strict,
    with_json_type,
)
from funnel_analytics.functions.paths import SPEND_NAME, SPEND_PATH
from funnel_analytics.functions.times import utc_date
from funnel_analytics.operators.ranking import earliest_per_key
from funnel_analytics.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import DailyTable

_POLL_ORDER = ["polled_at", "poll_id"]
_LEDGER_SCHEMA = struct(
    source_file=STRING, body_bytes=LONG, polled_at=TIMESTAMP, poll_id=LONG, dt=DATE
)
_LANDED_SCHEMA = struct(source_file=STRING, body=STRING, dt=DATE)


def landed_reports_table(root: DataRoot) -> DailyTable:
    """Return the raw reports table, which holds at most one unmodified report per day."""
    return root.daily("raw/spend_reports", _LANDED_SCHEMA, keys=[])


def pull_reports(
    root: DataRoot, polls: DataFrame, published_files: DataFrame
) -> DataFrame:
    """Process `polls` against `published_files`, then store and return each poll's status.

    Polls may span multiple days; each targets the previous UTC day's report. The status is
    'ingested' if the poll lands the report, 'already_ingested' if another poll did so first,
    'not_yet_available' if its manifest does not list the report, and 'error' if the report is
    listed but cannot be fetched.
    """
    # Track which poll ingested each day in a separate ledger to avoid scanning the raw partitions.
    ledger = root.daily(
        "state/spend_landings", _LEDGER_SCHEMA, keys=[], partitioned=False
    )
    status_table = root.snapshot("audit/spend_polls")
    with cached(_parse_manifests(polls)) as parsed_polls:
        with cached(
            _fetch_reports(
                parsed_polls.join(ledger.read(), "dt", "left_anti"), published_files
            )
        ) as reports:
            landed_reports_table(root).append_new(reports)
            ledger.append_new(reports)
        status_table.replace(_build_poll_statuses(parsed_polls, ledger.read()))
    return status_table.read()


def _fetch_reports(parsed_polls: DataFrame, published_files: DataFrame) -> DataFrame:
    return (
        earliest_per_key(parsed_polls.filter("listed"), ["dt"], _POLL_ORDER)
        .withColumn(
            "source_file", F.format_string(SPEND_PATH, F.col("dt").cast("string"))
        )
        .join(published_files, "source_file")
        .withColumn("body_bytes", F.octet_length("body").cast("long"))
    )


def _build_poll_statuses(parsed_polls: DataFrame, ledger: DataFrame) -> DataFrame:
    poll_key = F.struct(*_POLL_ORDER)
    landed_reports = ledger.select(
        "dt", "source_file", "body_bytes", poll_key.alias("landed_by")
    )
    is_ingesting_poll = poll_key == F.col("landed_by")
    status = (
        F.when(is_ingesting_poll, "ingested")
        .when(poll_key > F.col("landed_by"), "already_ingested")
        .when(~F.col("listed"), "not_yet_available")
        .when(F.isnull("landed_by"), "error")
        .otherwise("already_ingested")
    )
    return parsed_polls.join(landed_reports, "dt", "left").select(
        "poll_id",
        F.col("dt").alias("day"),
        status.alias("status"),
        F.when(is_ingesting_poll, F.col("source_file")).alias("source_file"),
        F.when(is_ingesting_poll, F.col("body_bytes")).alias("body_bytes"),
    )


def _parse_manifests(polls: DataFrame) -> DataFrame:
    """Return each poll's report date `dt` and whether that report is `listed` in its manifest.

    A manifest is either a JSON array of file names or an object with a `files` array.
    """
    report_date = F.date_sub(utc_date("polled_at"), 1)
    file_names = F.when(
        F.col("json_type") == "array", parse_json_strict("body", "array<string>")
    ).when(is_object(), parse_json_strict("body", "files array<string>")["files"])
    is_listed = F.array_contains(
        file_names, F.format_string(SPEND_NAME, report_date.cast("string"))
    )
    return with_json_type(polls.withColumnRenamed("manifest", "body")).select(
        *_POLL_ORDER,
        report_date.alias("dt"),
        F.coalesce(is_listed, F.lit(False)).alias("listed"),
    )
