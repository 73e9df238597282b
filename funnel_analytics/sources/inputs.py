"""Load input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnel_analytics import schemas
from funnel_analytics.session import configure


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder of files."""
    reader = configure(spark).read.schema(schemas.INPUT_TABLES[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [load_table(spark, data_dir, name) for name in names]
