"""Directory operations on the cluster's shared file system."""

import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def find(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        file_system, path = (self / pattern).resolve()
        statuses = file_system.globStatus(path)
        jvm = self.spark._jvm
        if not statuses:
            return []
        # Fetch all paths from the JVM as a single string to avoid one Py4J round trip per path.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        scala_paths = getattr(jvm, "scala.Predef").genericWrapArray(paths)
        return scala_paths.mkString("\0").split("\0")

    def numbered(self, partition_column: str, holding: str | None = None) -> list[int]:
        """Return the values of the ``<partition_column>=<number>`` subdirectories in ascending order.

        If ``holding`` is given, include only subdirectories that contain an entry with that name.
        """
        paths = self.find(
            f"{partition_column}=*/{holding}" if holding else f"{partition_column}=*"
        )
        return sorted(
            int(re.findall(rf"/{partition_column}=(-?\d+)", path)[-1]) for path in paths
        )

    def read_text(self) -> str:
        """Read the entire file at this path as text. Intended for small files."""
        file_system, path = self.resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def date_in_order(self, file_names: Sequence[str]) -> None:
        """Set increasing modification times on the files in the given order, starting from the first file's time."""
        file_system, first_path = (self / file_names[0]).resolve()
        base_mtime_ms = file_system.getFileStatus(first_path).getModificationTime()
        for mtime_ms, name in enumerate(file_names[1:], base_mtime_ms + 1):
            file_system.setTimes((self / name).resolve()[1], mtime_ms, -1)

    def move_to(self, target: "Folder") -> None:
        """Rename the directory. The target's parent must exist."""
        file_system, path = self.resolve()
        if not file_system.rename(path, target.resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
