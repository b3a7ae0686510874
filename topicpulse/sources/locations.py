"""Batch and streaming readers for job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from topicpulse.sources.schemas import SCHEMAS
from topicpulse.storage.workspace import materialize


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return the base reader for all streams, which accepts new files regardless of their age.

    By default, Spark silently skips files modified over a week before the latest file it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def stream_lines(
    spark: SparkSession, location: str, source_format: str = "text", **options: str
) -> DataFrame:
    """Stream text lines (feed messages or relay output) into the `value` column.

    The 'text' source monitors a directory and can be replayed after a failure. The 'socket' source
    connects to `host:port`; it is not fault-tolerant, so use it only for testing.
    """
    reader = stream_reader(spark).format(source_format).options(**options)
    if source_format == "socket":
        host, _, port = location.rpartition(":")
        return reader.options(host=host, port=port).load()
    return reader.load(location)


def stream_table(
    spark: SparkSession,
    table: str,
    location: str,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files in a directory using the declared schema of `table`."""
    reader = stream_reader(spark).format(source_format).schema(SCHEMAS[table])
    return reader.options(**options).load(location)


def read_table(
    spark: SparkSession, table: str, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the files at `location` using the declared schema of `table`."""
    return spark.read.format(source_format).schema(SCHEMAS[table]).load(location)


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a text file, such as a lexicon revision, as `(line_no, value)` rows numbered from 1.

    Lines are numbered within each file split, so only the per-split counts are shuffled to a
    single partition to compute the offsets.
    """
    lines = spark.read.text(location, lineSep="\n").select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        "value",
    )
    lines = materialize(lines)
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset = F.sum("lines").over(Window.orderBy("split")) - F.col("last")
    lines_with_offset = lines.join(split_stats.withColumn("shift", offset), "split")
    return lines_with_offset.select(
        (F.col("serial") + F.col("shift")).alias("line_no"), "value"
    )
