"""Skew-tolerant helpers for joining aggregates back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.sources.scratch import materialize

_UNBOUNDED_PARTITIONS = 2**31 - 1
_NUM_SALTS = 64
_HOT_KEY_MIN_ROWS = 10_000


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join `df` with `lookup` so that AQE can split a hot key across tasks.

    Spark only splits a skewed join if both sides read directly from a shuffle. An aggregate on the
    join key does not, because it is already partitioned by that key. A no-op `coalesce` discards
    that output partitioning. `lookup` is still broadcast if it turns out to be small.
    """
    return df.join(lookup.coalesce(_UNBOUNDED_PARTITIONS), on, how)


def salt_bitmask(spread_by: str) -> Column:
    """Aggregate the salts in a key's rows into a bitmask for `salted_lookup_join`."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _salt(spread_by))
    return F.bit_or(bit).alias("_salts")


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str, spread_by: str
) -> DataFrame:
    """Join on a salted key, spreading a hot key's rows over 64 tasks regardless of their byte size.

    `lookup` must include `salt_bitmask(spread_by)` computed over `df`. It is replicated only for
    those salts, so a single-row key costs no more than in a plain join. Spark splits partitions
    further where needed.
    """
    keys = [on] if isinstance(on, str) else on
    salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.bit_get("_salts", salt) == 1
    )
    replicated = lookup.withColumn("_salt", F.explode(salts)).drop("_salts")
    salted = df.withColumn("_salt", _salt(spread_by))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str, spread_by: str
) -> DataFrame:
    """Run `salted_lookup_join` with an arbitrary `right` side.

    This takes an extra pass over the keys of `left` unless `right` has `salt_bitmask(spread_by)`.
    """
    if "_salts" not in right.columns:
        right = skew_aware_join(
            right, left.groupBy(on).agg(salt_bitmask(spread_by)), on, "inner"
        )
    return salted_lookup_join(left, right, on, how, spread_by)


def hot_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """Return the hot keys, materialized so that Spark knows their size when planning a join."""
    key_counts = df.groupBy(on).count()
    return materialize(
        key_counts.filter(F.col("count") > _HOT_KEY_MIN_ROWS).select(on), "hot-keys"
    )


def shard_hot_keys(
    left: DataFrame, right: DataFrame, on: list[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `shard` column to both sides, salting hot keys in `left` and replicating in `right`.

    A single shuffle of `left` then serves both to group it by `on`, `shard` and `spread_by`, and to
    join the groups with `right` by `on` and `shard`.
    """
    hot_keys_df = hot_keys(left, on).withColumn("_hot", F.lit(True))

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return df.join(hot_keys_df, on, "left").withColumn("shard", shard).drop("_hot")

    row_shard = F.when(F.col("_hot"), _salt(spread_by)).otherwise(0)
    all_shards = F.explode(
        F.sequence(F.lit(0), F.when(F.col("_hot"), _NUM_SALTS - 1).otherwise(0))
    )
    return with_shard(left, row_shard).repartition(*on, "shard"), with_shard(
        right, all_shards
    )


def range_partitioned_join(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Inner join with the output range-partitioned by join key. Each key must fit in one task.

    A plain join hash-partitions the keys, so writing adjacent keys together needs a second shuffle.
    """
    values = F.struct(*(name for name in right.columns if name not in on))
    unioned = left.unionByName(
        right.select(*on, values.alias("_other")), allowMissingColumns=True
    )
    return (
        unioned.dropna(subset=on)
        .repartitionByRange(*on)
        .withColumn("_matches", F.collect_list("_other").over(Window.partitionBy(*on)))
        .filter(F.isnull("_other"))
        .select(*left.columns, F.inline("_matches"))
    )


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)).cast("int")


def with_grand_total(small_df: DataFrame, value_col: str, total_col: str) -> DataFrame:
    """Add the sum of `value_col` over all rows as `total_col`. The row count must be bounded.

    A subquery would recompute `small_df` and therefore scan its source table twice.
    """
    agg_df = small_df.agg(
        F.collect_list(F.struct("*")).alias("_rows"), F.sum(value_col).alias(total_col)
    )
    return agg_df.select(F.inline("_rows"), total_col)
