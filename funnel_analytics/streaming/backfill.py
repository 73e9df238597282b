"""Replay historical data through a stream in ordered batches of manageable size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnel_analytics.session import clone_session
from funnel_analytics.sources.scratch import create_scratch_folder
from funnel_analytics.streaming.runner import read_parquet_stream

_ROWS_PER_STATE_STORE = 5_000_000


class Backfill:
    """Splits a table into roughly equal batches by the integer `sort_key` and exposes them as `stream`.

    Rows with the same key stay in the same batch, and null keys go in the first. Each batch is written
    with the input's existing partitioning, which avoids a shuffle or a single-task bottleneck.
    """

    def __init__(self, rows: DataFrame, sort_key: Column, batches: int = 3) -> None:
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "backfill")
        self._staged, self._inbox = self._folder / "staged", self._folder / "inbox"

        quantiles = [(batch + 1) / batches for batch in range(batches)]
        row_count, upper_bounds = rows.agg(
            F.count("*"), F.percentile_approx(sort_key, quantiles, 100)
        ).first()
        above_bound_flags = (
            F.when(sort_key > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        )
        batched_df = rows.withColumn("part", sum(above_bound_flags, F.lit(0)))
        batched_df.write.partitionBy("part").parquet(self._staged.path)
        self._waiting = sorted(
            int(name.split("=")[1]) for name in self._staged.names("part=")
        )

        # Spark never coalesces stateful stages, and every state partition commits on each micro-batch.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_STORE
        )
        session = clone_session(spark, {"spark.sql.shuffle.partitions": num_partitions})
        self._inbox.create()
        self.stream = read_parquet_stream(session, self._inbox.path, rows.schema)

    def deliver_next(self) -> bool:
        """Atomically move the next batch into the stream's input folder; return False if none remain."""
        if not self._waiting:
            return False
        part = self._waiting.pop(0)
        (self._staged / f"part={part}").move_to(self._inbox / str(part))
        return True

    def close(self) -> None:
        """Discard the batch files. Call only when no query is reading them."""
        self._folder.discard()


def run_to_completion(query: StreamingQuery, *backfills: Backfill) -> None:
    """Deliver the remaining batches of all backfills to a running query in lockstep, then stop it."""
    try:
        while any([backfill.deliver_next() for backfill in backfills]):
            query.processAllAvailable()
        # The previous call can return early if a file listing started just before the last delivery.
        query.processAllAvailable()
    finally:
        query.stop()
    for backfill in backfills:
        backfill.close()
