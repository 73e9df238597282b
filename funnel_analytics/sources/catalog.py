"""Register Parquet folders as tables in the session catalog so they can be queried with SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from funnel_analytics.functions.text import quote_identifier
from funnel_analytics.schemas import LONG, STRING, struct
from funnel_analytics.sources import drift
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.names import TableName
from funnel_analytics.sources.tables import SnapshotTable, empty_dataframe

_PROFILE_SCHEMA = struct(
    table_name=STRING,
    column_name=STRING,
    value_kind=STRING,
    row_count=LONG,
    null_count=LONG,
)
_VALUE_KINDS = (
    (NumericType, "number"),
    (BooleanType, "boolean"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


class Catalog:
    """Manages the external tables in a data root's database."""

    def __init__(self, root: DataRoot) -> None:
        self._root = root
        self._spark = root.spark
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(root.database)} LOCATION :folder",
            args={"folder": root.path("warehouse")},
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, fully qualified table name for use in SQL."""
        return self._name(name).sql

    def has(self, name: str) -> bool:
        """Return whether the table is registered."""
        return self._name(name).exists()

    def register(self, name: str, path: str, schema: StructType) -> None:
        """Register an external table at `path`. All files must be readable with `schema`."""
        self._name(name).point_at(path, schema)

    def register_snapshot(self, name: str, table: SnapshotTable) -> bool:
        """Register the table's current version. Return False if it has none."""
        if location := table.location():
            self.register(name, location, table.schema or table.read().schema)
        return location is not None

    def register_folder(
        self, name: str, path: str, declared_schema: StructType | None = None
    ) -> bool:
        """Register a folder as a single table with the merged schema of its current files.

        If column types conflict between files or with `declared_schema`, register a conformed copy
        instead. If the folder has no files, leave any existing entry unchanged and return False.
        """
        declared_types = {field.name: field.dataType for field in declared_schema or []}
        reader = self._spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        try:
            merged_schema = reader.parquet(path).schema
        except Exception as error:
            # The exception type depends on whether the conflict occurs in a task or the final merge.
            if re.search("PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA", str(error)):
                return False
            if "CANNOT_MERGE" not in str(error):
                raise
            merged_schema = None
        if merged_schema is None or _has_type_conflict(merged_schema, declared_types):
            conformed_table = self._root.named_snapshot(f"state/conformed/{name}")
            drift.compact(path, conformed_table, declared_schema)
            return self.register_snapshot(name, conformed_table)
        extra_fields = [
            field for field in merged_schema if field.name not in declared_types
        ]
        self.register(name, path, StructType([*(declared_schema or []), *extra_fields]))
        return True

    def profile(self, names: Iterable[str]) -> DataFrame:
        """Return each column's type category and null count, in one scan per non-empty table."""
        empty_df = empty_dataframe(self._spark, _PROFILE_SCHEMA)
        return reduce(DataFrame.union, map(self._profile, names), empty_df)

    def _name(self, name: str) -> TableName:
        return TableName(self._spark, self._root.database, name)

    def _profile(self, name: str) -> DataFrame:
        df = self._spark.table(self.full_name(name))
        column_stats = (
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(_value_kind(field.dataType)).alias("value_kind"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(quote_identifier(field.name))).alias("null_count"),
            )
            for field in df.schema
        )
        return (
            df.agg(F.array(*column_stats).alias("columns"))
            .select(F.lit(name).alias("table_name"), F.inline("columns"))
            .filter(F.col("row_count") > 0)
        )


def _has_type_conflict(schema: StructType, declared_types: dict[str, DataType]) -> bool:
    return any(
        declared_types.get(field.name, field.dataType) != field.dataType
        for field in schema
    )


def _value_kind(data_type: DataType) -> str:
    return next(
        (name for types, name in _VALUE_KINDS if isinstance(data_type, types)), "text"
    )
