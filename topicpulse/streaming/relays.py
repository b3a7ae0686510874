"""Stateless streaming jobs that append to an output directory.

Spark's file sink logs the files of each committed batch, so readers of the directory see every
row exactly once, even after restarts or retries.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from topicpulse.functions.clock import utc_date
from topicpulse.operators import relay
from topicpulse.storage.scored_posts import SCHEMA, ScoredPostTable
from topicpulse.streaming.job import StreamJob


class _Relay(StreamJob):
    @abstractmethod
    def _lines(self, messages: DataFrame) -> DataFrame:
        """Return one `line` per forwarded message."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self._lines(source)
            .writeStream.format("text")
            .option("path", self.run.output)
        )

    def result(self) -> DataFrame:
        """Return every `line` written so far."""
        return self.spark.read.text(self.run.output).toDF("line")


class NationalRelay(_Relay):
    """Converts raw feed messages to cleaned text lines, keeping only tracked posts."""

    def _lines(self, messages: DataFrame) -> DataFrame:
        return relay.national_lines(relay.national_posts(messages, self.rules))


class RegionalRelay(_Relay):
    """Converts raw feed messages to cleaned lines tagged with the author's region."""

    def _lines(self, messages: DataFrame) -> DataFrame:
        return relay.regional_lines(relay.regional_posts(messages, self.rules))


class PostScoringJob(StreamJob):
    """Scores posts as they arrive and appends them to a table partitioned by their UTC date."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        scored = self.rules.with_region(self.rules.score(source))
        with_post_date = scored.withColumn("post_date", utc_date(F.col("ts")))
        writer = with_post_date.select(
            *StructType.fromDDL(SCHEMA).names
        ).writeStream.format("parquet")
        return writer.partitionBy("post_date").option("path", self.run.output)

    def result(self) -> DataFrame:
        """Return all posts scored so far."""
        return ScoredPostTable(self.spark, self.run.output).read()
