"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def partition_numbers(self, column: str) -> list[int]:
        """Return the partition value N of each `column=N` subdirectory, in ascending order."""
        if not self.exists():
            return []
        prefix = f"{column}="
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename the directory to `target`, which must be on the same file system."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller has just created."""
        self._files.delete(self._location, True)
