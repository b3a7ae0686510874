"""A partitioned Parquet table whose upserts rewrite only the affected partitions."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicpulse.operators.frames import create_literal_df
from topicpulse.storage.folders import Folder

_COMMIT_MARKER = "_complete"
# Retain superseded versions for this many upserts, for readers that already listed their files.
_GRACE_UPSERTS = 30


class PartitionedTable:
    """A table stored under `root/part=P/version=V`, where P is the integer expression `part`.

    Spark's partition overwrite deletes before it renames, so a crash in between loses data. This
    class instead writes a new version next to the old one, visible only once it is committed.
    An instance deletes only superseded versions that it wrote itself.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, part: Column):
        self.schema = StructType.fromDDL(schema)
        self.part = part.cast("bigint").alias("part")
        self._spark = spark
        self._root = Folder(spark, root)
        self._own: dict[int, Folder] = {}
        self._outdated: deque[list[Folder]] = deque()

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of `rows`, in ascending order."""
        return sorted(row.part for row in rows.select(self.part).distinct().collect())

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        partitions = (
            self._root.partition_numbers("part") if partitions is None else partitions
        )
        paths = [
            version_dir.path
            for part in partitions
            if (version_dir := self._current(part))
        ]
        if not paths:
            return create_literal_df(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> list[int]:
        """Idempotently upsert `updates_df` on `keys`. The input must already be materialized.

        Returns the partitions that were rewritten.
        """
        partitions = self.parts_of(updates_df)
        if partitions:
            join_key = F.struct(*keys).alias("_key")
            unchanged_df = (
                self.read(partitions)
                .select("*", join_key)
                .join(updates_df.select(join_key), "_key", "anti")
            )
            columns = self.schema.names
            self._replace(
                unchanged_df.select(*columns).union(updates_df.select(*columns)),
                partitions,
            )
        return partitions

    def _replace(self, rows: DataFrame, partitions: list[int]) -> None:
        staging_dir = self._root / f"_staging-{uuid.uuid4().hex}"
        superseded_dirs = []
        try:
            rebalanced_df = rows.select("*", self.part).hint("rebalance", "part")
            rebalanced_df.write.partitionBy("part").parquet(staging_dir.path)
            for part in partitions:
                partition_dir = self._root / f"part={part}"
                next_version = (
                    max(partition_dir.partition_numbers("version"), default=0) + 1
                )
                version_dir = partition_dir / f"version={next_version}"
                partition_dir.create()
                (staging_dir / f"part={part}").move_to(version_dir)
                (version_dir / _COMMIT_MARKER).create()
                if part in self._own:
                    superseded_dirs.append(self._own[part])
                self._own[part] = version_dir
        finally:
            staging_dir.remove()
        self._outdated.append(superseded_dirs)
        if len(self._outdated) > _GRACE_UPSERTS:
            for version_dir in self._outdated.popleft():
                version_dir.remove()

    def _current(self, part: int) -> Folder | None:
        partition_dir = self._root / f"part={part}"
        versions = (
            partition_dir / f"version={n}"
            for n in reversed(partition_dir.partition_numbers("version"))
        )
        return next(
            (version for version in versions if (version / _COMMIT_MARKER).exists()),
            None,
        )
