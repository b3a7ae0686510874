"""Batch and streaming readers for a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.sources.locations import stream_reader
from topicpulse.sources.schemas import SCHEMAS
from topicpulse.storage.folders import Folder

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
# Tables that are much more expensive to process than to read, mapped to the on-disk size above
# which the extra parallelism is worth a shuffle.
_REPARTITION_THRESHOLD_BYTES = {
    "posts": 1 << 20,
    "raw_messages": 1 << 20,
    "post_lines": 1 << 20,
    "payloads": 1 << 18,
}


class Tables:
    """Catalog of the tables in `SCHEMAS`, each a file or directory `<base_path>/<name>.parquet`.

    Tables are exposed as attributes, such as `tables.posts`, and loaded lazily, so only those that
    a job reads need to exist. A DataFrame passed by keyword overrides the stored table.
    """

    def __init__(
        self, spark: SparkSession, base_path: str | None = None, **overrides: DataFrame
    ):
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self._folder = base_path
        self._opened = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            df = self._read(name)
            self._opened[name] = self._spread_if_small(df, df, name)
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a stored table as a stream: existing files first, then new files as they arrive."""
        path = self._path(name)
        if Folder(self.spark, path).is_file():
            # The file source rejects a single-file path, but accepts a glob that matches one file.
            path = self._path(f"{{{name}}}")
        stream_df = stream_reader(self.spark).schema(SCHEMAS[name]).parquet(path)
        return self._spread_if_small(stream_df, self._read(name), name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise LookupError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{str(self._folder).rstrip('/')}/{name}.parquet"

    def _spread_if_small(
        self, df: DataFrame, batch_df: DataFrame, name: str
    ) -> DataFrame:
        threshold_bytes = _REPARTITION_THRESHOLD_BYTES.get(name)
        if threshold_bytes and needs_repartition(batch_df, threshold_bytes):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df


def needs_repartition(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether a table exceeds `threshold_bytes` but is too small for one split per core.

    Uses the size statistics from Spark's file listing, so no files are accessed again.
    """
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return threshold_bytes < size_bytes < num_cores * _MIN_SPLIT_BYTES
