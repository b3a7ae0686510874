"""The scoring stream's append-only output table, with small-file compaction."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicpulse.functions.clock import utc_date
from topicpulse.operators.frames import create_literal_df
from topicpulse.storage.versions import VersionedTable

SCHEMA = (
    "post_id bigint, ts timestamp, post_date date, topic string, region string, "
    "compound double, polarity int"
)
DEFAULT_TARGET_BYTES = 128 << 20

_MERGED = "_merged"


class ScoredPostTable:
    """Spark file sink output at `location`, with compacted files read in place of their originals.

    The sink's metadata log is never modified, so the stream can keep appending during and after
    compaction. Compaction writes to a new directory, then commits a manifest that records which
    files were replaced. Readers see no change until that commit. No files are deleted:
    `obsolete_files` lists those that are safe to delete.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        manifest_path = f"{self._location}/{_MERGED}/manifest"
        self._manifest = VersionedTable(
            spark, manifest_path, "path string, is_live boolean", "version"
        )

    def read(self) -> DataFrame:
        """Read all posts scored so far."""
        return self._read(self._live_files()).select(*StructType.fromDDL(SCHEMA).names)

    def files(self) -> DataFrame:
        """Return the `file_count` and total `bytes` of the live files for each `post_date`."""
        return self._sizes(self._live_files())

    def obsolete_files(self) -> list[str]:
        """List the files replaced by compaction, which `read` no longer scans."""
        return [
            f"{self._location}/{path}"
            for path, is_live in self._listed().items()
            if not is_live
        ]

    def compact(self, target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
        """Compact files to about `target_bytes`, skipping unchanged or already compact dates."""
        manifest, live_files = self._listed(), self._live_files()
        changed_dates = {
            _parse_partition_date(path) for path in live_files if path not in manifest
        }
        target_file_counts = {
            post_date: math.ceil(total_bytes / target_bytes)
            for post_date, file_count, total_bytes in self._sizes(
                p for p in live_files if _parse_partition_date(p) in changed_dates
            ).collect()
            if file_count > math.ceil(total_bytes / target_bytes)
        }
        if not target_file_counts:
            return
        dates_to_compact = set(map(str, target_file_counts))
        input_files = [
            path
            for path in live_files
            if _parse_partition_date(path) in dates_to_compact
        ]
        plan_df = F.broadcast(
            create_literal_df(
                self._spark, target_file_counts.items(), "post_date date, pieces bigint"
            )
        )
        bucket = F.pmod(F.xxhash64("origin.file_path", "origin.row_index"), "pieces")
        output_dir = f"{_MERGED}/files-{uuid.uuid4().hex}"
        (
            self._read(input_files)
            .join(plan_df, "post_date")
            .select(*StructType.fromDDL(SCHEMA).names, bucket.alias("piece"))
            .repartition("piece", "post_date")
            .write.partitionBy("piece", "post_date")
            .parquet(f"{self._location}/{output_dir}")
        )
        compacted_files = (
            self._spark.read.schema(SCHEMA)
            .parquet(f"{self._location}/{output_dir}")
            .inputFiles()
        )
        manifest |= dict.fromkeys(input_files, False)
        manifest |= {
            f"{output_dir}/{_get_path_suffix(path, 3)}": True
            for path in compacted_files
        }
        manifest_df = create_literal_df(
            self._spark, manifest.items(), self._manifest.schema
        )
        self._manifest.write(manifest_df, (self._manifest.latest_version() or 0) + 1)

    def _listed(self) -> dict[str, bool]:
        return dict(self._manifest.latest().collect())

    def _live_files(self) -> list[str]:
        """List live files as relative paths. Spark holds a similar list to plan any table scan."""
        sink_files = (
            self._spark.read.schema(SCHEMA).parquet(self._location).inputFiles()
        )
        is_live_by_path = {
            _get_path_suffix(path, 2): True for path in sink_files
        } | self._listed()
        return [path for path, is_live in is_live_by_path.items() if is_live]

    def _sizes(self, paths: Iterable[str]) -> DataFrame:
        metadata_df = self._read(paths).select(
            "post_date", "origin.file_path", "origin.file_size"
        )
        agg_exprs = F.count("*").alias("file_count"), F.sum("file_size").alias("bytes")
        return metadata_df.distinct().groupBy("post_date").agg(*agg_exprs)

    def _read(self, paths: Iterable[str]) -> DataFrame:
        files = [f"{self._location}/{path}" for path in paths]
        if not files:
            origin_ddl = (
                "origin struct<file_path: string, file_size: bigint, row_index: bigint>"
            )
            return create_literal_df(self._spark, [], f"{SCHEMA}, {origin_ddl}")
        df = self._spark.read.schema(SCHEMA).parquet(*files, recursiveFileLookup=True)
        return df.withColumns(
            {"origin": F.col("_metadata"), "post_date": utc_date(F.col("ts"))}
        )


def _get_path_suffix(path: str, num_segments: int) -> str:
    return "/".join(path.split("/")[-num_segments:])


def _parse_partition_date(path: str) -> str:
    return path.split("/")[-2].removeprefix("post_date=")
