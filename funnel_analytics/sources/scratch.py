"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics.session import is_local
from funnel_analytics.sources.filesystem import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    if (scope := _scope.get()) is not None:
        return TemporaryFolder(spark, scope.path, purpose)
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnel-analytics-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(spark, checkpoint_dir, purpose)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Results must be consumed inside the block."""
    folder = create_scratch_folder(spark, "run")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back to avoid recomputation downstream."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


class IterationCheckpointer:
    """Checkpoints the state of a loop, deleting each checkpoint once the next is written."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._current: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` as the new state. The previous state can no longer be read."""
        folder = create_scratch_folder(rows.sparkSession, self._purpose)
        state_df = _write_and_read(rows, folder)
        if self._current is not None:
            self._current.discard()
        self._current = folder
        return state_df


def _write_and_read(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
