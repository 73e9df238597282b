"""Tests for file tree reads, schema drift, atomic table writes and catalog registration."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from funnel_analytics import schemas
from funnel_analytics.sources import drift, tables
from funnel_analytics.sources.catalog import Catalog
from funnel_analytics.sources.data_root import DataRoot
from funnel_analytics.sources.filesystem import HadoopFolder
from funnel_analytics.sources.scratch import (
    materialize,
    create_scratch_folder,
    tidy_scratch,
)
from funnel_analytics.sources.trees import read_file_tree
from tests.builders import at, make_df
from tests.comparison import assert_rows, rows_of
from tests.faults import stopping_before


def write_parquet(path: Path, **columns: pa.Array | list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.table(columns), path)


@pytest.fixture
def drifted(tmp_path: Path) -> Path:
    """Write lead files in which `lead_owner` is a string, an all-null integer, or missing."""
    folder = tmp_path / "old leads"
    write_parquet(folder / "a.parquet", lead_id=["a"], lead_owner=[""], score=[1])
    write_parquet(
        folder / "m=1/b.parquet", lead_id=["b"], lead_owner=pa.array([None], pa.int32())
    )
    write_parquet(folder / "m=1/c.parquet", score=[0.5], lead_id=["c"])
    return folder


@pytest.mark.parametrize("path", ["", " ", None])
def test_data_root_is_required(spark, path):
    with pytest.raises(ValueError, match="data root is required"):
        DataRoot(spark, path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_scratch_cleanup_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(2), "test")
    with tidy_scratch(spark):
        file, *_ = materialize(spark.range(3), "test").inputFiles()
        assert HadoopFolder(spark, file).exists()
    assert not HadoopFolder(spark, file).exists()
    assert outer_df.count() == 2


def test_file_tree_returns_one_row_per_file_with_relative_paths(spark, tmp_path):
    base_dir = tmp_path / "my lake"
    contents = {
        "raw/media_id=007/dt=2026-01-01/a.json": '{\r\n "é": 1}\n'.encode(),
        "raw/a b+c%20.json": b"[]",
        "raw/empty %2B+.json": b"",
        "raw/latin.json": b'"\xe9"',
        "raw/_b.json": b"1",
        "raw/.c.json": b"2",
        "raw/_old/d.json.gz": b"3",
        "elsewhere/x.json": b"1",
    }
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    assert dict(rows_of(read_file_tree(spark, str(base_dir), "raw"))) == {
        "raw/media_id=007/dt=2026-01-01/a.json": '{\r\n "é": 1}\n',
        "raw/a b+c%20.json": "[]",
        "raw/empty %2B+.json": "",
        "raw/latin.json": "",
        "raw/_b.json": "1",
        "raw/.c.json": "2",
        "raw/_old/d.json.gz": "3",
    }


def test_path_filter_prunes_files_without_opening_them(spark, tmp_path):
    for name in ("a.json", "b.tmp"):
        (tmp_path / name).write_text("{}")
    files = read_file_tree(spark, str(tmp_path))
    (tmp_path / "b.tmp").unlink()
    assert_rows(files.filter("source_file LIKE '%.json'"), [("a.json", "{}")])


def test_empty_or_missing_file_tree_returns_no_rows(spark, tmp_path):
    assert read_file_tree(spark, str(tmp_path)).isEmpty()
    assert read_file_tree(spark, str(tmp_path), "missing").isEmpty()


def test_snapshot_replace_is_atomic(spark, root):
    table = root.snapshot("numbers")
    table.replace(spark.range(3))

    failing_df = spark.range(100).select(
        F.when(F.col("id") > 90, F.raise_error("lost")).cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.toDF("id"))
    assert not table.replace(spark.range(0), skip_empty=True)
    assert_rows(table.read(), [(0,), (1,), (2,)])

    table.replace(table.read().filter("id = 1"))
    assert_rows(table.read(), [(1,)])
    assert_rows(spark.read.parquet(table.folder.path).select("id"), [(1,)])
    assert spark.read.parquet(*table.superseded()).count() == 3


def test_catalog_table_tracks_snapshot_after_interrupted_replace(
    spark, root, monkeypatch
):
    table = root.mart("numbers")
    name = f"{root.database}.numbers"
    table.replace(spark.range(3))
    Catalog(root).register_snapshot("numbers", table)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(HadoopFolder, "create", lambda _: 1 / 0)
        table.replace(spark.range(5), "second")
    assert spark.table(name).count() == table.read().count() == 5

    assert not table.replace(spark.range(5), "second")
    assert (
        spark.table(name).count() == spark.read.parquet(table.folder.path).count() == 5
    )


def test_downstream_table_processes_each_batch_once(spark, root):
    source = root.batches("source")
    doubled = root.batches("doubled")
    assert source.append(spark.range(1, 2), "first")
    assert not source.append(spark.range(5), "first")
    source.append(spark.range(2, 3))
    for _ in range(2):
        doubled.follow(source, lambda batch: batch.selectExpr("id * 2 AS id"))
    assert_rows(doubled.read(), [(2,), (4,)])


def test_summary_counts_each_batch_once_and_reads_only_recent_batches(
    spark, root, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 3)
    schema = schemas.struct(id=schemas.LONG)
    source = root.batches("source", schema)
    snapshot = root.snapshot("total", schema)
    total = tables.IncrementalSummary(
        source, snapshot, lambda df: df.agg(F.sum("id").alias("id"))
    )
    for value in range(1, 8):
        source.append(spark.range(value, value + 1, numPartitions=1))
        total.maintain()
    assert_rows(total.read(), [(28,)])
    assert len(total.read().inputFiles()) == 2


@pytest.mark.parametrize("partitioned", [True, False])
def test_daily_table_skips_existing_rows(spark, root, partitioned):
    rows = [(1, date(2026, 1, 1)), (2, date(2026, 1, 2)), (2, date(2026, 1, 3))]
    table = root.daily(
        "days", schemas.struct(id=schemas.LONG, dt=schemas.DATE), ["id"], partitioned
    )
    for batch in (rows[:2], rows[1:], rows):
        table.append_new(make_df(spark, "id dt", batch))
    assert_rows(table.read(), rows)
    last_day = table.read_days(tables.DayRange(make_df(spark, "id dt", rows[2:])))
    assert all("=2026-01-03/" in file for file in last_day.inputFiles())


def test_uncommitted_files_from_killed_append_are_ignored(spark, root, tmp_path):
    row = {"id": [1], "dt": [date(2026, 1, 1)]}
    orphan_file = "_temporary/0/task_2026_0001_m_000000/part.parquet"
    write_parquet(tmp_path / "root/days/until=2026-01-01" / orphan_file, **row)
    table = root.daily(
        "days", schemas.struct(id=schemas.LONG, dt=schemas.DATE), ["id"], False
    )
    table.append_new(spark.createDataFrame(pa.table(row)))
    assert table.read().count() == 1


def test_compaction_reconciles_columns_and_types(root, drifted):
    target = root.snapshot("compacted")
    with stopping_before("compacted"):
        drift.compact(str(drifted), target, schemas.LEADS_SCHEMA)
    compacted = drift.compact(str(drifted), target, schemas.LEADS_SCHEMA)

    assert compacted.columns == [*schemas.LEADS_SCHEMA.names, "score"]
    assert_rows(
        compacted.select("lead_id", "lead_owner", "score"),
        [("a", "", 1.0), ("b", None, None), ("c", None, 0.5)],
    )
    assert len(compacted.inputFiles()) == 1
    assert len(list(drifted.rglob("*.parquet"))) == 3


def test_schema_drift_read_preserves_values_and_skips_staging_files(spark, tmp_path):
    nanoseconds = pa.array([at(microseconds=7)], pa.timestamp("ns", "UTC"))
    write_parquet(
        tmp_path / "a.parquet",
        seen=nanoseconds,
        extra=[{"n": [1]}],
        nothing=pa.nulls(1),
    )
    write_parquet(
        tmp_path / "b.parquet",
        seen=[at()],
        extra=pa.array(["text"]).dictionary_encode(),
    )
    write_parquet(tmp_path / "_staging/c.parquet", seen=[at()])
    assert_rows(
        drift.read_with_schema_drift(spark, str(tmp_path)),
        [(at(microseconds=7), '{"n":[1]}', None), (at(), "text", None)],
    )


def test_folder_with_schema_drift_registers_as_one_table(spark, root, drifted):
    Catalog(root).register_folder("leads", str(drifted))
    assert [table.name for table in spark.catalog.listTables(root.database)] == [
        "leads"
    ]
    owners = spark.sql(
        f"SELECT typeof(lead_owner), count(*) FROM {root.database}.leads GROUP BY 1"
    )
    assert_rows(owners, [("string", 3)])


def test_catalog_refresh_discovers_new_files_and_ignores_empty_folder(root, tmp_path):
    catalog = Catalog(root)
    folder = tmp_path / "events"
    write_parquet(folder / "1.parquet", key=["a"])
    catalog.register_folder("events", str(folder))
    write_parquet(folder / "2.parquet", **{"key": [""], "stats.plays": [4]})
    catalog.register_folder("events", str(folder))
    catalog.register_folder("events", str(tmp_path / "nothing"))
    assert_rows(
        catalog.profile(["events"]),
        [("events", "key", "text", 2, 0), ("events", "stats.plays", "number", 2, 1)],
    )


def test_register_does_not_overwrite_managed_table(spark, root, drifted):
    catalog = Catalog(root)
    spark.range(2).write.saveAsTable(catalog.full_name("leads"))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register("leads", str(drifted), schemas.LEADS_SCHEMA)
    assert spark.table(catalog.full_name("leads")).count() == 2
