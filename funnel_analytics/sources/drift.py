"""Read a folder of Parquet files with schema drift as a single table.

A writer that infers types stores an all-null string column as integers. Spark can merge schemas
with different columns, but not with conflicting types. Tasks therefore read the files with PyArrow,
into one column per (name, type) variant, and Spark then casts and coalesces each name's variants.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from funnel_analytics.sources.tables import SnapshotTable, empty_dataframe
from funnel_analytics.sources.trees import FileTree, list_files, resolve_file_tree

# Writers stage uncommitted output under names that start with an underscore or a dot.
_HIDDEN_PATH_PATTERN = "(^|/)[_.]"


def read_with_schema_drift(
    spark: SparkSession, path: str, declared_schema: StructType | None = None
) -> DataFrame:
    """Read all Parquet files under `path` into a unified schema.

    Declared columns come first and keep their declared types. Any other column keeps its type if
    the files agree, is widened to long or double if all types are numeric, or else becomes a string.
    """
    tree, name = resolve_file_tree(spark, path), F.col("path")
    files = list_files(spark, tree).where(
        name.endswith(".parquet") & ~name.rlike(_HIDDEN_PATH_PATTERN)
    )
    variants = _find_column_variants(tree, files)
    schema = StructType(list(declared_schema or []))
    for name, _ in variants:
        if name not in schema.names:
            schema.add(
                name,
                _common_type(
                    {
                        data_type
                        for variant_name, data_type in variants
                        if variant_name == name
                    }
                ),
            )
    if not variants:
        return empty_dataframe(spark, schema)

    def coalesce_variants(field: StructField) -> Column:
        field_variants = (
            (i, data_type)
            for i, (name, data_type) in enumerate(variants)
            if name == field.name
        )
        casts = (
            _cast(F.col(str(i)), data_type, field.dataType)
            for i, data_type in field_variants
        )
        return F.coalesce(*casts, F.lit(None).cast(field.dataType)).alias(field.name)

    return _read_column_variants(tree, files, variants).select(
        *map(coalesce_variants, schema)
    )


def compact(
    path: str, target: SnapshotTable, declared_schema: StructType | None = None
) -> DataFrame:
    """Compact a folder with schema drift into `target` as evenly sized files with one schema.

    The source folder is never modified, so it stays intact if the rewrite is interrupted.
    """
    target.replace(
        read_with_schema_drift(target.folder.spark, path, declared_schema).hint(
            "rebalance"
        )
    )
    return target.read()


def _find_column_variants(
    tree: FileTree, files: DataFrame
) -> list[tuple[str, DataType]]:
    """Return the distinct (name, type) pairs in the Parquet footers, ordered by column position."""

    def read_footer_fields(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, seen = tree.connect(), set()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            schema = parquet.read_schema(path, filesystem=fs)
            seen.update(
                (position, field.name, field.type)
                for position, field in enumerate(schema)
            )
        for position, name, arrow_type in seen:
            field_json = StructField(name, from_arrow_type(arrow_type)).json()
            yield pa.record_batch({"place": [position], "field": [field_json]})

    fields_df = (
        files.mapInArrow(read_footer_fields, "place long, field string")
        .groupBy("field")
        .min("place")
    )
    sorted_fields = sorted(
        (position, field_json) for field_json, position in fields_df.collect()
    )
    fields = (
        StructField.fromJson(json.loads(field_json)) for _, field_json in sorted_fields
    )
    return [(field.name, field.dataType) for field in fields]


def _read_column_variants(
    tree: FileTree, files: DataFrame, variants: list[tuple[str, DataType]]
) -> DataFrame:
    """Read all rows into one column per variant, named by index and null where a file lacks it."""
    variant_schema = StructType(
        [StructField(str(i), data_type) for i, (_, data_type) in enumerate(variants)]
    )
    arrow_schema = to_arrow_schema(variant_schema)

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            pa.nulls(len(batch), arrow_type) for arrow_type in arrow_schema.types
        ]
        for field, values in zip(batch.schema, batch.columns):
            i = variants.index((field.name, from_arrow_type(field.type)))
            columns[i] = values.cast(arrow_schema.types[i], safe=False)
        return pa.record_batch(columns, arrow_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"filesystem": tree.connect(), "coerce_int96_timestamp_unit": "us"}
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with parquet.ParquetFile(path, **options) as file:
                yield from map(align_batch, file.iter_batches())

    return files.mapInArrow(read_files, variant_schema)


def _common_type(data_types: set[DataType]) -> DataType:
    data_types = data_types - {NullType()}
    if len(data_types) == 1:
        return next(iter(data_types))
    if data_types and all(
        isinstance(data_type, IntegralType) for data_type in data_types
    ):
        return LongType()
    if data_types and all(
        isinstance(data_type, NumericType) for data_type in data_types
    ):
        return DoubleType()
    return StringType()


def _cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return column
    # Cast via string, which converts to every atomic type; integers, for example, do not.
    is_nested = not isinstance(source_type, (AtomicType, NullType))
    return (F.to_json(column) if is_nested else column.cast("string")).cast(target_type)
