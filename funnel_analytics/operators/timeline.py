"""Ordered per-key computations that never process a hot key's full history in one task.

Window functions run within each slice of a key's timeline, and one summary row per slice passes
state across slice boundaries. Non-hot keys are not sliced and need only one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnel_analytics.operators.slicing import is_hot_key, slice_hot_keys

Aggregations = Mapping[str, Callable[[str], Column]]


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Aggregations
) -> DataFrame:
    """Replace each column in `aggs` with its running aggregate per key, up to the current row.

    `aggs` maps column names to `F.sum`, `F.min` or `F.max`. Ties in `order` are broken arbitrarily.
    """

    def accumulate(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: list[str],
        frame_end: int,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return input_df.withColumns(
            {name: func(name).over(window) for name, func in aggs.items()}
        )

    sliced = slice_hot_keys(df, keys, order).withColumn("_own", F.lit(True))
    subtotals = sliced.filter(is_hot_key()).groupBy("_slice", *keys)
    subtotals = subtotals.agg(*(func(name).alias(name) for name, func in aggs.items()))
    prefix_aggs = accumulate(subtotals, keys, ["_slice"], -1)
    # Prefix aggregate rows are null in every sort column, so they sort first within their slice.
    seeded = sliced.unionByName(prefix_aggs, allowMissingColumns=True)
    running = accumulate(seeded, ["_slice", *keys], [*order, "_own"], Window.currentRow)
    return running.filter("_own").drop("_slice", "_own")


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Aggregations,
) -> DataFrame:
    """Add to each probe row the `aggs` over facts with the same key at or before its `time_col`.

    Use `F.max` of a struct to get the latest fact, or `F.sum` to count facts. Probe-fact pairs are
    never generated. Null keys and times never match, so those probes get nulls.
    """
    unioned = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        facts.select(*keys, time_col, *aggs).dropna(subset=[*keys, time_col]),
        allowMissingColumns=True,
    )
    running = with_running_aggregates(unioned, keys, [time_col, "_is_probe"], aggs)
    return running.filter("_is_probe").drop("_is_probe")


def with_next_row(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `next`, a struct of the `order` columns of the key's next row (null for the last row)."""
    sliced = slice_hot_keys(df, [key], order).withColumn("_own", F.lit(True))
    # Copy each slice's first row into the previous slice so that `lead` works across boundaries.
    boundary_rows = (
        sliced.filter(is_hot_key())
        .groupBy("_slice", key)
        .agg(F.min(F.struct(*order)).alias("_opener"))
        .withColumn(
            "_slice", F.lag("_slice").over(Window.partitionBy(key).orderBy("_slice"))
        )
        .select(key, "_slice", "_opener.*")
    )
    window = Window.partitionBy("_slice", key).orderBy(*order)
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("next", F.lead(F.struct(*order)).over(window))
        .filter("_own")
        .drop("_slice", "_own")
    )


def collapse_runs(
    df: DataFrame,
    key: str,
    time_col: str,
    values: Sequence[str],
    count: str,
    daily: bool = False,
) -> DataFrame:
    """Collapse consecutive rows with equal `values` (null-safe) into SCD Type 2 validity periods.

    `df` must have one row per `key` and `time_col`. The result has `key`, `version` (from 1), the
    values, `valid_from`, `valid_to` (null for the last period) and the row count in column `count`.
    Set `daily` for daily-grain input: the rows per key are then bounded, so slicing is skipped.
    """
    observations = df.select(
        key,
        F.struct(*values).alias("_state"),
        F.col(time_col).alias("valid_from"),
        F.lit(1).alias(count),
    )
    if daily:
        runs = _collapse_runs_in_partition(observations, [key], count)
    else:
        sliced = slice_hot_keys(observations, [key], ["valid_from"])
        non_hot_runs = _collapse_runs_in_partition(
            sliced.filter(~is_hot_key()), [key], count
        )
        hot_runs = _collapse_runs_in_partition(
            sliced.filter(is_hot_key()), ["_slice", key], count
        )
        runs = non_hot_runs.unionByName(_merge_runs_across_slices(hot_runs, key, count))
    version = F.col("version").cast("int")
    return runs.select(key, version, "_state.*", "valid_from", "valid_to", count)


def with_session_start(spans: DataFrame, key: str, gap_micros: int) -> DataFrame:
    """Add `session_start` to `(first_at, last_at)` spans, splitting on gaps >= `gap_micros`.

    Pre-aggregate events into time buckets as long as the gap. A bucket cannot span two sessions,
    and the rows per key are then bounded by the number of buckets.
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros("first_at") - F.unix_micros(previous_end) < gap_micros
    )
    return spans.withColumn(
        "session_start",
        F.when(is_same_session, F.lit(None)).otherwise(F.col("first_at")),
    ).withColumn("session_start", F.max("session_start").over(window))


def _collapse_runs_in_partition(
    df: DataFrame, partition_cols: list[str], count: str
) -> DataFrame:
    window = Window.partitionBy(partition_cols).orderBy("valid_from")
    versioned = df.withColumns(
        {
            "_opens": ~F.col("_state").eqNullSafe(F.lag("_state").over(window)),
            "valid_to": F.lead("valid_from").over(window),
        }
    ).withColumn("version", F.count_if("_opens").over(window))
    return _merge_versions(versioned, partition_cols, count)


def _merge_runs_across_slices(runs: DataFrame, key: str, count: str) -> DataFrame:
    """Renumber per-slice runs across each key, merging runs that span a slice boundary."""
    window = Window.partitionBy(key).orderBy("_slice")
    is_continuation = (
        F.col("_first").eqNullSafe(F.lag("_last").over(window)).cast("int")
    )
    slice_offsets = (
        runs.groupBy("_slice", key)
        .agg(
            F.min_by("_state", "version").alias("_first"),
            F.max_by("_state", "version").alias("_last"),
            F.count("*").alias("_runs"),
            F.min("valid_from").alias("_start"),
        )
        .withColumn("_new_runs", F.col("_runs") - is_continuation)
        .select(
            key,
            "_slice",
            (F.sum("_new_runs").over(window) - F.col("_runs")).alias("_offset"),
            F.lead("_start").over(window).alias("_next_slice"),
        )
    )
    renumbered = runs.join(slice_offsets, ["_slice", key]).withColumns(
        {
            "version": F.col("version") + F.col("_offset"),
            "valid_to": F.coalesce("valid_to", "_next_slice"),
        }
    )
    return _merge_versions(renumbered, [key], count)


def _merge_versions(df: DataFrame, partition_cols: list[str], count: str) -> DataFrame:
    is_open_ended = F.max(F.isnull("valid_to"))
    return df.groupBy(*partition_cols, "version", "_state").agg(
        F.min("valid_from").alias("valid_from"),
        F.when(~is_open_ended, F.max("valid_to")).alias("valid_to"),
        F.sum(count).alias(count),
    )
