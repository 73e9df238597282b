"""Helpers for streaming from an input directory and starting checkpointed queries on a data root."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from funnel_analytics.session import configure
from funnel_analytics.sources.data_root import DataRoot

# Keyword arguments for `DataStreamWriter.trigger`, such as {"availableNow": True}.
Trigger = dict[str, Any] | None


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under `path` as a stream with an explicit schema."""
    reader = (
        configure(spark).readStream.schema(schema).option("recursiveFileLookup", "true")
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_query(
    stream: DataFrame,
    root: DataRoot,
    name: str,
    batch_handler: Callable[[DataFrame, str], bool | None],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler(batch_df, batch_label)` for each micro-batch.

    A replayed batch gets the same label. The handler must return False if it skips evaluating a
    batch that it has already written.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_handler(batch_df, f"{name}-{batch_id}") is False:
            # Stateful operators only commit their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", root.path(f"checkpoints/{name}"))
        .foreachBatch(run_batch)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str], event_time_col: str, lateness: str | None
) -> DataFrame:
    """Deduplicate an update-mode stream on `columns`, which must include `event_time_col`.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not skew one task. A row is emitted only in the first batch that contains it.
    Without `lateness`, state is retained indefinitely. With it, such as '30 days', a watermark
    evicts older state and drops rows that arrive later than that.
    """
    df = stream.select(*columns, F.current_timestamp().alias("_batch"))
    if lateness is not None:
        df = df.withWatermark(event_time_col, lateness)
    flagged = df.groupBy(*columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")
