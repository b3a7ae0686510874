"""Versioned Parquet tables that support repeated updates and tolerate replays and crashes."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from topicpulse.operators.frames import create_literal_df
from topicpulse.storage.folders import Folder

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table with each version stored under `root/<column>=N/attempt=K`.

    Data is never overwritten. Rewriting a version adds an attempt, which supersedes the previous
    one only once Spark has committed it, so readers never see a partial or missing version.

    If `keep` is set, an instance deletes the versions it created once they are `keep` versions
    behind. The last two are always retained, because a replay reads the previous version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        column: str = "batch_id",
        keep: int | None = None,
    ):
        self.schema = StructType.fromDDL(schema)
        self._spark = spark
        self._root = Folder(spark, root)
        self._column = column
        self._keep = keep
        self._created: deque[int] = deque()

    def versions(self, after: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those above `after`."""
        all_versions = self._root.partition_numbers(self._column)
        return [
            n for n in all_versions if (after is None or n > after) and self._current(n)
        ]

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or None."""
        versions_desc = reversed(self._root.partition_numbers(self._column))
        candidates = (n for n in versions_desc if before is None or n < before)
        return next(filter(self._current, candidates), None)

    def read(self, version: int | None) -> DataFrame:
        """Read one version, or return an empty DataFrame if `version` is None."""
        if version is None:
            return create_literal_df(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(self._path(version))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below `before`, if given). Empty if there is no such version."""
        return self.read(self.latest_version(before))

    def history(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all by default, including the version column."""
        schema = StructType(self.schema.fields.copy()).add(self._column, LongType())
        paths = [
            self._path(n) for n in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return create_literal_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(*paths).select(*schema.names)

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as the given version."""
        version_dir = self._folder(version)
        is_new = not version_dir.exists()
        attempt = max(version_dir.partition_numbers("attempt"), default=0) + 1
        writer = df.select(*self.schema.names).write.option(_MARK_SUCCESS, "true")
        writer.parquet(f"{version_dir.path}/attempt={attempt}")
        if is_new and self._keep is not None:
            self._created.append(version)
            while len(self._created) > 2 and self._created[0] <= version - self._keep:
                self._folder(self._created.popleft()).remove()

    def _folder(self, version: int) -> Folder:
        return self._root / f"{self._column}={version}"

    def _current(self, version: int) -> Folder | None:
        """Return the directory of the version's latest committed attempt, if any."""
        version_dir = self._folder(version)
        attempts = (
            version_dir / f"attempt={n}"
            for n in reversed(version_dir.partition_numbers("attempt"))
        )
        return next(
            (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
        )

    def _path(self, version: int) -> str:
        attempt_dir = self._current(version)
        if attempt_dir is None:
            raise FileNotFoundError(
                f"{self._root.path} has no complete version {version}"
            )
        return attempt_dir.path
