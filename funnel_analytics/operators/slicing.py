"""Range-partition the rows of hot keys into slices so that windows can run on each in parallel.

Boundaries are sampled from the data, so slices have similar row counts even if all of a key's rows
fall within one minute or share a timestamp. The choice of boundaries never affects results.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnel_analytics.functions.planning import prevent_inlining
from funnel_analytics.sources.scratch import materialize

MIN_ROWS_PER_SLICE = 500

_BOUNDARIES_PER_PARTITION = 64
_MAX_BOUNDARIES = 100_000
# A key is hot if it would fill half a shuffle partition by itself.
_HOT_KEY_MIN_BOUNDARIES = _BOUNDARIES_PER_PARTITION // 2


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialize `rows` and add `_slice`: a 0-based index in `order` for hot keys, else negative.

    Partition by `_slice` first and the keys second, since that is the cheaper sort.
    """
    materialized = materialize(rows.withColumn("_lot", F.rand(seed=0)), "timeline")
    key = F.xxhash64(*keys)
    sort_key = F.struct(*order, F.hash("_lot").alias("_tie_break"))
    boundaries = _compute_hot_key_boundaries(materialized, key, sort_key)
    if boundaries.num_rows == 0:
        return materialized.select(*rows.columns, F.lit(-1).alias("_slice"))

    boundaries_df = F.broadcast(rows.sparkSession.createDataFrame(boundaries))
    initial_slice = F.when(F.isnotnull("_key"), 0).otherwise(
        -1 - F.shiftrightunsigned(F.hash(key), 1)
    )
    sliced = materialized.join(boundaries_df, key == F.col("_key"), "left").withColumn(
        "_slice", initial_slice
    )
    # Binary search for the number of boundaries at or before the row, one bit at a time.
    for bit in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        candidate = F.col("_slice") + 2**bit
        in_range = F.get("_cuts", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(in_range, candidate).otherwise(F.col("_slice"))
        )
    return sliced.select(
        *rows.columns, prevent_inlining(F.col("_slice")).alias("_slice")
    )


def is_hot_key() -> Column:
    """Return whether a sliced row belongs to a hot key."""
    return F.col("_slice") >= 0


def _compute_hot_key_boundaries(
    df: DataFrame, key: Column, sort_key: Column
) -> pa.Table:
    """Sample each hot key's sorted boundaries (`_cuts`), up to about `_MAX_BOUNDARIES` in total."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_boundaries = min(num_partitions * _BOUNDARIES_PER_PARTITION, _MAX_BOUNDARIES)
    rows_per_slice = max(df.count() / num_boundaries, MIN_ROWS_PER_SLICE)
    return (
        df.filter(F.col("_lot") < 1 / rows_per_slice)
        .groupBy(key.alias("_key"))
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
        .filter(F.size("_cuts") >= _HOT_KEY_MIN_BOUNDARIES)
        .toArrow()
    )
