"""External tables in the session catalog. Catalog changes never modify the underlying files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from funnel_analytics.functions.text import quote_identifier


class TableName:
    """The fully qualified catalog name of an external Parquet table."""

    def __init__(self, spark: SparkSession, database: str, name: str) -> None:
        self._spark = spark
        self.sql = f"{quote_identifier(database)}.{quote_identifier(name)}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(self.sql)

    def point_at(self, path: str, schema: StructType) -> None:
        """Create or update the table to read `path`. All files must be readable with `schema`."""
        spark, table = self._spark, self.sql
        if self.exists():
            # Dropping a managed table would delete its data.
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table")
            if spark.table(table).schema.simpleString() == schema.simpleString():
                # Switch the location atomically so that readers never see a missing table.
                spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :path", args={"path": path}
                )
                spark.catalog.refreshTable(table)
                return
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(
            table, path, "parquet", schema, recursiveFileLookup="true"
        )
