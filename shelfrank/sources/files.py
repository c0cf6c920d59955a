"""Basic file system operations for any storage that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop-compatible file system, accessed using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path, which may be a glob, matches any file or folder."""
        return bool(self._system.globStatus(self._location))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._system.exists(self._location):
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> HadoopFolder:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._location)
        return self

    def touch(self, name: str) -> None:
        """Create an empty file in the folder; fail if it already exists."""
        self._system.create((self / name)._location, False).close()

    def move_to(self, target: HadoopFolder) -> None:
        """Move the folder to ``target`` on the same file system."""
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the input path doesn't exist."""
    if not HadoopFolder(spark, path).exists():
        raise FileNotFoundError(f"Input path does not exist: {path}")
