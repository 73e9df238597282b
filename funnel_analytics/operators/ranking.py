"""Select the earliest, latest or top N rows per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SHARDS = 256


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    /,
    **totals: Column,
) -> DataFrame:
    """Return each key's last row by `order` (nulls first), plus any aggregates in `totals`.

    This uses an aggregation rather than a window, so each task shuffles only one row per key.
    Select the columns you need first, because all columns are shuffled.
    """
    return _pick(F.max_by, rows, keys, order, totals)


def earliest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    /,
    **totals: Column,
) -> DataFrame:
    """Like `latest_per_key`, but return each key's first row by `order`."""
    return _pick(F.min_by, rows, keys, order, totals)


def _pick(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    totals: dict[str, Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    aggregated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_picked"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return aggregated.select(*keys, "_picked.*", *totals)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank: str,
    spread_by: str,
) -> DataFrame:
    """Return the top `limit` rows per group by `order`, numbered from 1 in column `rank`."""
    return top_n_per_small_group(
        contenders(rows, keys, order, limit, spread_by), keys, order, limit, rank
    )


def contenders(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return a bounded set of candidates per group, guaranteed to include its top `limit` rows.

    Each group is sharded by the hash of `spread_by`, and each shard keeps its top `limit` rows.
    """
    shard = F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SHARDS))
    return top_n_per_small_group(rows, [*keys, shard], order, limit, "_place").drop(
        "_place"
    )


def top_n_per_small_group(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Like `top_n_per_group`, for groups that are known to fit in one task."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= limit)
