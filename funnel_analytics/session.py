"""Session settings that the jobs rely on, and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS: dict[str, str | int] = {
    # Split skewed join partitions at a lower threshold, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk instead of on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings to a session without overriding any already set."""
    settings = RUNTIME_SETTINGS | (
        _local_mode_settings(spark) if is_local(spark) else {}
    )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _local_mode_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return parallelism settings for a few cores, since Spark's defaults target a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return {
        "spark.sql.shuffle.partitions": 2 * cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # Rows compress well and are expensive to parse or write, so a 1 MB minimum is too large.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }


def clone_session(spark: SparkSession, overrides: dict[str, str | int]) -> SparkSession:
    """Return a new session with the config of `spark` plus `overrides`; `spark` is unaffected."""
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in (inherited_settings | overrides).items():
        new_session.conf.set(key, value)
    return new_session


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("funnel-analytics")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads, wait for all, then raise the first failure if any."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        # Each step inherits the caller's job group and scratch scope.
        wrapped_steps = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
