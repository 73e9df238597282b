"""Per-media reports from daily snapshots, avoiding join fan-out and sums of cumulative totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.functions.paths import extract_partition_date
from funnel_analytics.operators.ranking import latest_per_key
from funnel_analytics.operators.timeline import collapse_runs
from funnel_analytics.sources.raw_files import filter_valid_files
from funnel_analytics.video.open_schema import distinct_fields, field, extract_number
from funnel_analytics.video.transform import validate_files, top_level_members

_MEDIA_DAY_KEY = ["media_id", "dt"]
_VERSIONED_COLUMNS = ["name", "type", "duration", "status"]


def build_metadata_versions(metadata: DataFrame) -> DataFrame:
    """Return one row per media and date range with unchanged name, type, duration and status."""
    daily = metadata.select(
        "media_id",
        extract_partition_date().alias("dt"),
        "source_file",
        *_VERSIONED_COLUMNS,
    )
    daily = latest_per_key(
        daily.dropna(subset=_MEDIA_DAY_KEY), _MEDIA_DAY_KEY, ["source_file"]
    )
    return collapse_runs(
        daily, "media_id", "dt", _VERSIONED_COLUMNS, "snapshots", daily=True
    )


def get_latest_media_state(
    metadata: DataFrame, engagement: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each media's latest metadata and totals, with distinct event and visitor counts."""
    attributes = metadata.select("media_id", "source_file", "name", "duration")
    latest_metadata = latest_per_key(attributes, ["media_id"], ["source_file"])
    has_value = F.exists("fields", lambda member: member["type"] != "null")
    statistics = map(_extract_statistic, ["play_count", "engagement"])
    latest_totals = _get_latest_record(
        engagement.filter(has_value), ["media_id"], *statistics
    )
    audience_counts = events.groupBy("media_id").agg(
        F.count_distinct("event_key").alias("events"),
        F.count_distinct("visitor_key").alias("visitors"),
    )
    return (
        latest_metadata.drop("source_file")
        .join(latest_totals, "media_id", "full")
        .join(audience_counts, "media_id", "full")
        .filter(F.isnotnull("media_id"))
        .fillna(0, ["events", "visitors"])
    )


def compute_daily_plays(engagement: DataFrame) -> DataFrame:
    """Compute plays since each media's previous snapshot, flagging a decrease as a recount."""
    play_counts = engagement.withColumns(
        {
            "dt": extract_partition_date(),
            "play_count": F.floor(_extract_statistic("play_count")),
        }
    ).dropna(subset=[*_MEDIA_DAY_KEY, "play_count"])
    media_window = Window.partitionBy("media_id").orderBy("dt")
    play_delta = F.try_subtract("play_count", F.lag("play_count").over(media_window))
    return _get_latest_record(
        play_counts, _MEDIA_DAY_KEY, F.col("play_count")
    ).withColumns(
        {
            "days_covered": F.datediff("dt", F.lag("dt").over(media_window)),
            "plays": F.when(play_delta >= 0, play_delta),
            "recounted": F.coalesce(play_delta < 0, F.lit(False)),
        }
    )


def build_field_inventory(files: DataFrame) -> DataFrame:
    """Profile top-level fields and types per video file kind, with counts and first/last dates."""
    is_empty = F.when(F.col("type") == "string", F.col("text") == "").otherwise(
        F.col("text").isin("[]", "{}")
    )
    members = F.flatten(F.transform(top_level_members(), distinct_fields))
    return (
        filter_valid_files(validate_files(files))
        .withColumn("dt", extract_partition_date())
        .select("kind", "dt", F.inline(members))
        .groupBy("kind", F.col("key").alias("field"), F.col("type").alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_empty).alias("empty_values"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def _extract_statistic(name: str) -> Column:
    """Extract a numeric total, which the provider reports under `stats` or at the top level."""
    return F.coalesce(
        extract_number(field(f"stats.{name}")), extract_number(field(name))
    ).alias(name)


def _get_latest_record(
    records: DataFrame, keys: list[str], *value_cols: Column
) -> DataFrame:
    """Return `value_cols` from the first record in the latest file for each key."""
    candidates = records.select(*keys, "source_file", "pos", *value_cols)
    latest = latest_per_key(candidates, keys, ["source_file", -F.col("pos")])
    return latest.drop("source_file", "pos")
