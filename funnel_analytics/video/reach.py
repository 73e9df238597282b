"""Approximate audience metrics, using sketches whose size is bounded regardless of cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.times import utc_date, week_start
from funnel_analytics.operators.joins import with_grand_total
from funnel_analytics.sources.data_root import DataRoot

# 2^14 registers: at most 8 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# A single task merges the per-partition summaries, so their number must not grow with the feed.
_MAX_SUMMARIES = 8192


def store_viewer_sketches(root: DataRoot, feed: DataFrame) -> DataFrame:
    """Append a HyperLogLog `sketch` per media and week, and return all stored sketches.

    Sketches merge without double counting, so feeds can overlap or be replayed.
    """
    sketches = (
        feed.dropna(subset=["visitor_key", "received_at"]).groupBy(
            "media_id", week_start(utc_date("received_at")).alias("week_start")
        )
        # Hash the key first because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("visitor_key"), _SKETCH_BITS).alias("sketch"))
    )
    table = root.batches("state/viewer_sketches")
    table.append(sketches)
    return table.read()


def estimate_unique_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per media and week, per media, per week and overall."""
    grouping_level = F.get(
        F.lit(["media_week", "media", "week", "total"]), F.grouping_id().cast("int")
    )
    viewer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("media_id", "week_start")
        .agg(grouping_level.alias("level"), viewer_count.alias("viewers"))
        .filter(F.col("viewers") > 0)
        .select("level", "media_id", "week_start", "viewers")
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the visitors, likely crawlers, who account for at least `min_share` of feed rows.

    A Misra-Gries summary yields at most 2/`min_share` candidates with no false negatives. Only the
    candidates are counted individually, so the long tail of visitors is never shuffled.
    """
    visits = feed.select("visitor_key").filter(F.isnotnull("visitor_key"))
    frequent_items = visits.coalesce(_MAX_SUMMARIES).freqItems(
        ["visitor_key"], min_share / 2
    )
    candidates = frequent_items.select(
        F.explode(frequent_items.columns[0]).alias("candidate")
    )
    counts = (
        visits.join(
            F.broadcast(candidates), F.col("visitor_key") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("visitor_key"))
        .agg(F.count("*").alias("estimated_rows"))
    )
    return with_grand_total(counts, "estimated_rows", "total_rows").filter(
        F.isnotnull("visitor_key")
        & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
