"""Distributed listing and reading of directory trees with any number of files.

Spark's built-in file sources collect all paths on the driver, and skip empty files and names that
start with `_` or `.`. This module keeps paths in a DataFrame instead. Tasks access the files through
PyArrow, which takes its credentials from the executor environment.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnel_analytics.session import configure
from funnel_analytics.sources.filesystem import HadoopFolder
from funnel_analytics.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each small file costs a round trip, so tasks read several concurrently.
_MAX_CONCURRENT_READS = 16


@dataclass(frozen=True)
class FileTree:
    """A serializable folder reference for use in tasks. File paths are relative to the folder."""

    uri: str

    def connect(self) -> fs.FileSystem:
        """Return a PyArrow file system rooted at this folder."""
        filesystem, base_path = fs.FileSystem.from_uri(self.uri)
        return fs.SubTreeFileSystem(base_path, filesystem)


def resolve_file_tree(spark: SparkSession, path: str) -> FileTree:
    """Resolve `path` to a `FileTree` using the session's Hadoop file system."""
    return FileTree(
        re.sub("^s3[an]:", "s3:", quote(HadoopFolder(spark, path).path, "/:@"))
    )


def list_files(spark: SparkSession, tree: FileTree, subfolder: str = "") -> DataFrame:
    """Return the `path` of every file under `subfolder`, repartitioned across tasks.

    The tree is traversed breadth-first, listing each level's folders in parallel. A missing
    subfolder yields no rows.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = tree.connect()
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            if entries := filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            ):
                paths = [entry.path for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch({"path": paths, "folder": is_folder})

    folders = spark.range(1, numPartitions=1).select(F.lit(subfolder).alias("path"))
    num_partitions = spark.sparkContext.defaultParallelism
    levels = []
    while not levels or not levels[-1].filter("folder").isEmpty():
        level = folders.mapInArrow(list_entries, "path string, folder boolean")
        levels.append(materialize(level, "listing"))
        folders = levels[-1].filter("folder").repartition(num_partitions, "path")
    files = reduce(DataFrame.union, levels).filter("NOT folder").select("path")
    return files.repartition(num_partitions, "path")


def read_file_tree(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """Read every file under `root/subfolder` as one `(source_file, body)` row.

    Paths are relative to `root`. Empty or non-UTF-8 files get an empty body and are reported as
    unreadable downstream. A missing or empty tree yields no rows. Path filters are applied before
    files are opened.
    """
    tree = resolve_file_tree(configure(spark), root)

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem = tree.connect()

        def read_file(path: str) -> bytes:
            with filesystem.open_input_file(path) as file:
                return file.read()

        with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
            for paths in batches:
                for start in range(0, len(paths), _MAX_CONCURRENT_READS):
                    chunk = paths[start : start + _MAX_CONCURRENT_READS].to_pylist()
                    yield pa.array(list(pool.map(read_file, chunk)), pa.binary())

    body = F.coalesce(
        F.try_validate_utf8(read_contents("path").cast("string")), F.lit("")
    )
    return (
        list_files(spark, tree, subfolder)
        .select("path", body)
        .toDF("source_file", "body")
    )
