"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Fully qualify the path, since the catalog resolves relative paths against its warehouse.
        self._location = self._system.makeQualified(hadoop_path)
        self.path = self._location.toString().rstrip("/")

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def beside(self, name: str) -> HadoopFolder:
        """Return `<parent>/<name>/<basename>` for this folder's `<parent>/<basename>`."""
        parent, _, basename = self.path.rpartition("/")
        return HadoopFolder(self.spark, f"{parent}/{name}/{basename}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """List the sorted entry names that start with `prefix`; empty if the folder is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since a Py4J call per entry would cost more than the listing.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._location)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if name.startswith(prefix))

    def move_to(self, target: HadoopFolder) -> None:
        """Rename the folder. The target must not exist, so nothing is ever overwritten."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")


class TemporaryFolder(HadoopFolder):
    """A uniquely named folder under `parent`. The library deletes no other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the folder and its contents."""
        self._system.delete(self._location, True)
