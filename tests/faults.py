"""Fault injection helpers that fail a job at a chosen write to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def failing_writes(table: str) -> Iterator[None]:
    """Make every Parquet write under the `table` directory fail within the block."""
    original_parquet = DataFrameWriter.parquet

    def failing_parquet(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" in f"{path}/":
            raise OSError(f"stopped before writing {table}")
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", failing_parquet):
        yield


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject a failure at the first write to `table` and assert that the block raises it."""
    with failing_writes(table), pytest.raises(
        Exception, match="stopped before writing"
    ):
        yield
