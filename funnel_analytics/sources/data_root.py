"""Storage layout of the root folder that holds all job output for one deployment.

raw/          unmodified requests, spend files and video pulls, by day
queue/        lead messages and their processing outcomes
processed/    bookings, spend, leads and the three video tables
marts/        reporting tables
outbox/       alerts and alarms, for a separate sender to deliver
audit/        rejected requests, skipped files, conflicts and change reports
state/        cursors and ledgers for incremental jobs
models/       fitted models and their quality metrics
checkpoints/  streaming checkpoints
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from funnel_analytics import schemas
from funnel_analytics.session import configure
from funnel_analytics.sources.filesystem import HadoopFolder
from funnel_analytics.sources.names import TableName
from funnel_analytics.sources.scratch import create_scratch_folder
from funnel_analytics.sources.tables import BatchTable, DailyTable, SnapshotTable

DEFAULT_DATABASE = "marketing"

# The engagement and events tables have no fixed schema; their columns come from the source files.
REBUILT_TABLES = {
    "bookings": schemas.BOOKINGS_SCHEMA,
    "spend": schemas.SPEND_SCHEMA,
    "media_metadata": schemas.MEDIA_METADATA_SCHEMA,
    "media_engagement": None,
    "video_events": None,
}


class DataRoot:
    """Provides access to the tables under one folder. `database` is their catalog database."""

    def __init__(
        self, spark: SparkSession, path: str, database: str = DEFAULT_DATABASE
    ) -> None:
        if not path or not str(path).strip():
            raise ValueError(
                "a data root is required: name the folder that holds the tables"
            )
        self.spark = configure(spark)
        self.folder = HadoopFolder(spark, str(path))
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> DataRoot:
        """Create an empty data root with its own database, isolated from other runs."""
        path = create_scratch_folder(spark, purpose).path
        return cls(spark, path, database=f"scratch_{path[-12:]}")

    def path(self, name: str) -> str:
        """Return the full path of `name` under the root."""
        return f"{self.folder.path}/{name}"

    def snapshot(self, name: str, schema: StructType | None = None) -> SnapshotTable:
        """Return a table that is fully replaced on each write."""
        return SnapshotTable(self.folder / name, schema)

    def named_snapshot(
        self, name: str, schema: StructType | None = None
    ) -> SnapshotTable:
        """Return a snapshot table whose catalog name, if registered, is its last path segment."""
        table_name = TableName(self.spark, self.database, name.rpartition("/")[2])
        return SnapshotTable(self.folder / name, schema, table_name)

    def batches(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> BatchTable:
        """Return a table that is appended to in whole batches."""
        return BatchTable(self.folder / name, schema, partition_by)

    def daily(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        partitioned: bool = True,
    ) -> DailyTable:
        """Return an insert-only table of keyed rows, organized by day."""
        return DailyTable(self.folder / name, schema, keys, partitioned)

    def processed(self, name: str) -> SnapshotTable:
        """Return one of the five processed tables that are rebuilt from raw files."""
        return self.named_snapshot(f"processed/{name}", REBUILT_TABLES[name])

    def leads(self) -> BatchTable:
        """Return the processed leads table, which holds each lead as it was first stored."""
        return self.batches("processed/leads", schemas.LEADS_SCHEMA)

    def mart(self, name: str, schema: StructType | None = None) -> SnapshotTable:
        """Return a reporting table."""
        return self.named_snapshot(f"marts/{name}", schema)
