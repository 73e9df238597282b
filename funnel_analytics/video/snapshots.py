"""Ingestion of each tracked media's metadata and engagement snapshots for the video pull."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.documents import with_json_type
from funnel_analytics.functions.paths import VIDEO_PATH
from funnel_analytics.functions.times import utc_date
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.schemas import DATE, HTTP_OK, STRING, TIMESTAMP, struct
from funnel_analytics.session import cached, run_concurrently
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.tables import DailyTable

# Snapshot kinds, in the order that a pull requests them.
_SNAPSHOT_KINDS = ["metadata", "engagement"]

_SNAPSHOTS_SCHEMA = struct(
    media_id=STRING, kind=STRING, pulled_at=TIMESTAMP, body=STRING, dt=DATE
)
_FAILURES_SCHEMA = struct(
    media_id=STRING, pulled_at=TIMESTAMP, failed_kind=STRING, dt=DATE
)


def landed_snapshots_table(root: DataRoot) -> DailyTable:
    """Return the table of all ingested snapshots."""
    return root.daily(
        "raw/video_snapshots", _SNAPSHOTS_SCHEMA, ["media_id", "kind", "pulled_at"]
    )


def failed_snapshot_pulls_table(root: DataRoot) -> DailyTable:
    """Return the audit table of failed pulls and the snapshot kind on which each failed."""
    keys = ["media_id", "pulled_at"]
    return root.daily(
        "audit/failed_snapshots", _FAILURES_SCHEMA, keys, partitioned=False
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per pull with its `metadata` and `engagement` response bodies.

    A body is null if the response is missing, has a non-OK status or is not valid JSON.
    """
    valid_body = F.when(
        (F.col("http_status") == HTTP_OK) & F.isnotnull("json_type"), F.col("body")
    )
    return (
        with_json_type(responses)
        .groupBy("media_id", "pulled_at")
        .agg(
            *(
                F.max(F.when(F.col("kind") == kind, valid_body)).alias(kind)
                for kind in _SNAPSHOT_KINDS
            )
        )
    )


def failed_snapshot_kind() -> Column:
    """Return the first snapshot kind that failed in a validated pull, or null if both are valid."""
    return F.coalesce(*(F.when(F.isnull(kind), kind) for kind in _SNAPSHOT_KINDS))


def land_validated_pulls(root: DataRoot, pulls: DataFrame) -> None:
    """Write each validated pull's snapshots up to its first failure, and record the failed pulls."""
    pulls = pulls.withColumns(
        {"dt": utc_date("pulled_at"), "failed_kind": failed_snapshot_kind()}
    )
    snapshots = (
        pulls.filter(F.isnotnull("metadata"))
        .unpivot(["media_id", "pulled_at", "dt"], _SNAPSHOT_KINDS, "kind", "body")
        .filter(F.isnotnull("body"))
    )
    run_concurrently(
        root.spark,
        lambda: landed_snapshots_table(root).append_new(snapshots),
        lambda: failed_snapshot_pulls_table(root).append_new(
            pulls.filter(F.isnotnull("failed_kind"))
        ),
    )


def land_snapshots(
    root: DataRoot, responses: DataFrame, tracked_media: DataFrame
) -> None:
    """Validate and ingest the provider's snapshot `responses` for the tracked media.

    A pull fetches metadata, then engagement. An invalid response aborts only that pull, and any
    snapshot it has already ingested is kept.
    """
    with cached(
        validate_responses(responses.join(tracked_media, "media_id", "left_semi"))
    ) as pulls:
        land_validated_pulls(root, pulls)


def read_snapshots(root: DataRoot) -> DataFrame:
    """Return the latest snapshot per media, day and kind, with its raw path and `writes` count."""
    latest = latest_per_key(
        landed_snapshots_table(root).read(),
        ["media_id", "dt", "kind"],
        ["pulled_at"],
        writes=F.count("*").cast("int"),
    )
    path = F.format_string(VIDEO_PATH, "media_id", F.col("dt").cast("string"), "kind")
    return latest.withColumn("source_file", path)
