"""Parquet table abstractions with idempotent writes, so a job can be rerun after failing at any point.

Stored data is never modified or deleted. Snapshots and batches are written to a staging folder and
renamed into place, so the file system must support atomic rename, as it must for stream checkpoints.
Each table supports one writer at a time.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnel_analytics.functions.text import quote_identifier
from funnel_analytics.sources.filesystem import HadoopFolder, TemporaryFolder
from funnel_analytics.sources.names import TableName

BATCHES_PER_FOLD = 16

_ARCHIVE_DIR = "_superseded"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for f in schema
    )
    return spark.range(1).selectExpr(*null_columns).limit(0)


class _PublishedTable:
    """Base class for tables stored as immutable subfolders named `<prefix><sequence>-<label>`."""

    _prefix: str

    def __init__(self, folder: HadoopFolder, schema: StructType | None = None) -> None:
        self.folder = folder
        self.schema = schema

    def labels(self) -> list[str]:
        """Return the labels of the committed writes, oldest first."""
        return list(self._paths())

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._paths())

    def follow(
        self, source: BatchTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write `transform(batch)` for each `source` batch after the last one processed.

        If a job fails between writing the source and writing this table, the next call catches up.
        """
        for label in source.labels_after(self.labels()):
            self._publish(transform(source.read([label])), label)

    def _paths(self) -> dict[str, str]:
        names = self.folder.names(self._prefix)
        return {name.split("-", 1)[1]: f"{self.folder.path}/{name}" for name in names}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return empty_dataframe(spark, self.schema)
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _publish(
        self, rows: DataFrame, label: str | None, skip_empty: bool = False
    ) -> bool:
        committed_paths = self._paths()
        if label in committed_paths:
            return False
        spark = self.folder.spark
        staging = TemporaryFolder(spark, f"{self.folder.path}/_staging", "write")
        try:
            self._write(rows, staging.path)
            if (
                skip_empty
                and spark.read.schema(rows.schema).parquet(staging.path).isEmpty()
            ):
                return False
            staging.move_to(self.folder / self._next_name(committed_paths, label))
        finally:
            staging.discard()
        self.schema = rows.schema
        return True

    def _next_name(self, committed_paths: dict[str, str], label: str | None) -> str:
        latest_path = next(reversed(committed_paths.values()), f"{self._prefix}0")
        last_sequence = int(latest_path.rpartition(self._prefix)[2].split("-")[0])
        return f"{self._prefix}{last_sequence + 1:09d}-{label or uuid.uuid4().hex[:12]}"


class SnapshotTable(_PublishedTable):
    """A table that is fully overwritten on each write; its folder holds only the current version.

    Previous versions are archived under `_superseded` next to the folder. If `name` is registered
    in the catalog, its location is updated to the new version before the old one is archived.
    """

    _prefix = "version="

    def __init__(
        self,
        folder: HadoopFolder,
        schema: StructType | None = None,
        name: TableName | None = None,
    ) -> None:
        super().__init__(folder, schema)
        self._name = name

    def location(self) -> str | None:
        """Return the path of the current version, or None if there is none."""
        return next(reversed(self._paths().values()), None)

    def superseded(self) -> list[str]:
        """Return the paths of archived versions, oldest first. A retention policy may expire them."""
        archive = self.folder.beside(_ARCHIVE_DIR)
        return [f"{archive.path}/{name}" for name in archive.names(self._prefix)]

    def read(self) -> DataFrame:
        """Read the current version. The result is valid until the table is next replaced."""
        return self._read(list(self._paths().values())[-1:])

    def read_or(self, initial: DataFrame | None) -> DataFrame:
        """Read the current version, falling back to `initial`, if given, when none exists yet."""
        return self.read() if initial is None or self.exists() else initial

    def replace(
        self, rows: DataFrame, label: str | None = None, skip_empty: bool = False
    ) -> bool:
        """Overwrite the table with `rows` and return whether a new version was committed.

        The write is skipped if `label` is the current one, or if `skip_empty` is set and `rows` is empty.
        """
        return self._publish(rows, label, skip_empty)

    def _publish(
        self, rows: DataFrame, label: str | None, skip_empty: bool = False
    ) -> bool:
        published = super()._publish(rows, label, skip_empty)
        # Archive even if nothing was written, in case a previous run failed at this point.
        if old_versions := self.folder.names(self._prefix)[:-1]:
            if self._name is not None and self._name.exists():
                self._name.point_at(self.location(), self.read().schema)
            archive = self.folder.beside(_ARCHIVE_DIR)
            archive.create()
            for version in old_versions:
                (self.folder / version).move_to(archive / version)
        return published


class BatchTable(_PublishedTable):
    """An append-only table in which each batch is committed atomically and at most once."""

    _prefix = "batch="

    def __init__(
        self,
        folder: HadoopFolder,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(folder, schema)
        self._partition_by = list(partition_by)

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the batches with the given `labels`, or all batches by default."""
        paths = self._paths()
        if labels is None:
            return self._read([self.folder.path] if paths else []).drop("batch")
        return self._read([paths[label] for label in labels])

    def labels_after(self, seen: Iterable[str]) -> list[str]:
        """Return the labels of the batches committed after the latest one in `seen`, oldest first."""
        seen = set(seen)
        return list(
            takewhile(lambda label: label not in seen, reversed(self.labels()))
        )[::-1]

    def read_last(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there is none."""
        return self._read(list(self._paths().values())[-1:])

    def append(
        self, rows: DataFrame, label: str | None = None, skip_empty: bool = False
    ) -> bool:
        """Append `rows` as one batch and return whether it was committed.

        The write is skipped if `label` already exists, or if `skip_empty` is set and `rows` is empty.
        """
        return self._publish(rows, label, skip_empty)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(self._partition_by).parquet(path)


class IncrementalSummary:
    """An incremental aggregate of a batch table that can be read without scanning every batch.

    `aggregate` must return the same result whether or not some input rows are pre-aggregated.
    """

    def __init__(
        self,
        source: BatchTable,
        snapshot: SnapshotTable,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._source = source
        self._stored = snapshot
        self._summarize = aggregate

    def read(self) -> DataFrame:
        """Return the summary of all batches by merging the stored snapshot with newer batches."""
        return self._with(self._source.labels_after(self._stored.labels()))

    def maintain(self) -> None:
        """Merge pending batches into the snapshot once there are at least `BATCHES_PER_FOLD`."""
        pending_labels = self._source.labels_after(self._stored.labels())
        if len(pending_labels) >= BATCHES_PER_FOLD:
            self._stored.replace(
                self._with(pending_labels).hint("rebalance"), label=pending_labels[-1]
            )

    def _with(self, labels: list[str]) -> DataFrame:
        snapshot_df = self._stored.read()
        return self._summarize(
            snapshot_df.union(self._source.read(labels).select(snapshot_df.columns))
        )


class DayRange:
    """The inclusive range of `dt` values in a DataFrame, computed lazily and cached."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    @cached_property
    def bounds(self) -> tuple[date, date] | None:
        """The minimum and maximum `dt`, or None if there are no rows."""
        min_date, max_date = self._rows.agg(F.min("dt"), F.max("dt")).first()
        return None if min_date is None else (min_date, max_date)

    def select_from(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to those whose `dt` is within the range."""
        return rows.filter(
            F.col("dt").between(*self.bounds) if self.bounds else F.lit(False)
        )


class DailyTable:
    """An insert-only table whose rows are unique by `dt` and `keys`.

    Appends skip existing keys, regardless of how the input was split across runs, and check only
    the affected dates. If `partitioned` is set, the table is partitioned by `dt`; otherwise each
    append is written to a single folder named after its maximum date.
    """

    def __init__(
        self,
        folder: HadoopFolder,
        schema: StructType,
        keys: Sequence[str],
        partitioned: bool = True,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._keys = ["dt", *keys]
        self._partitioned = partitioned

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._read([self.folder.path] if self.folder.exists() else [])

    def read_days(self, days: DayRange) -> DataFrame:
        """Read the rows in a date range, pruning partitions before their files are listed."""
        if not self.folder.exists() or days.bounds is None:
            return self._read([])
        min_date, max_date = days.bounds
        if self._partitioned:
            partitions = (
                n
                for n in self.folder.names("dt=")
                if f"dt={min_date}" <= n <= f"dt={max_date}"
            )
        else:
            partitions = (
                n for n in self.folder.names("until=") if f"until={min_date}" <= n
            )
        return days.select_from(
            self._read([f"{self.folder.path}/{name}" for name in partitions])
        )

    def append_new(self, rows: DataFrame, days: DayRange | None = None) -> None:
        """Append the rows whose key is not yet stored. `days`, if given, must cover all their dates."""
        days = days or DayRange(rows)
        path = self.folder.path
        if self.folder.exists():
            rows = rows.join(self.read_days(days), self._keys, "left_anti")
        rows = rows.select(self.schema.names)
        if self._partitioned:
            # Unlike repartition, rebalance splits a skewed date across multiple tasks.
            writer = rows.hint("rebalance", "dt").write.partitionBy("dt")
        elif days.bounds is None:
            return
        else:
            writer = rows.write
            path = f"{path}/until={days.bounds[1]}"
        # Use a random attempt ID so Hadoop does not also commit task output left by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
        )
        writer.mode("append").parquet(path)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)
