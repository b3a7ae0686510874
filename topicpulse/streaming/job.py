"""Base classes for streaming jobs: output paths, triggers, restarts and output error handling."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicpulse.functions.clock import utc_date
from topicpulse.operators.frames import create_literal_df
from topicpulse.rules import Rules
from topicpulse.session import SHUFFLE_PARTITIONS, partition_count, session_settings
from topicpulse.storage.folders import Folder
from topicpulse.storage.partitions import PartitionedTable
from topicpulse.storage.versions import VersionedTable

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "2 seconds"

TOTALS_SCHEMA = "polarity_sum bigint, post_count bigint, sentiment double"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Output paths and runtime options for a streaming job.

    `checkpoint` stores the job's progress and state, and must not be shared with another job.
    `interval` is the trigger interval. `keep_going` logs a failure to write or publish a snapshot
    instead of stopping. `keep` is the retention, in batches, of this run's snapshots: 0 retains
    them indefinitely, and None uses the job's default.
    """

    output: str
    checkpoint: str
    interval: str = DEFAULT_INTERVAL
    keep_going: bool = False
    keep: int | None = None


class StreamJob(ABC):
    """A streaming query with persisted output. Restarting it resumes from its checkpoint."""

    # The number of shuffle partitions, or None to size it for the cluster.
    partitions: int | None = None
    # Whether to store state in RocksDB instead of on the heap, for state that grows with the data.
    state_on_disk = False
    # Default snapshot retention, in batches, for jobs whose result is only the latest snapshot.
    default_keep = 100

    def __init__(self, rules: Rules, run_config: RunConfig):
        self.rules = rules
        self.run = run_config
        self.spark = rules.tables.spark
        self._outputs: list[Folder] = []

    def start(self, source: DataFrame) -> StreamingQuery:
        """Start or resume the job on the stream `source`. It runs until it is stopped."""
        return self._start(source, processingTime=self.run.interval)

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data available in `source` since the checkpoint, then return `result`."""
        self._start(source, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Has no side effects."""

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    def _settings(self) -> dict[str, str]:
        """Return the session settings that apply only to this job's query."""
        settings = {
            SHUFFLE_PARTITIONS: str(self.partitions or partition_count(self.spark))
        }
        return settings | _ROCKSDB_STATE_CONF if self.state_on_disk else settings

    def _start(
        self, source: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        self._refuse_foreign_output()
        writer = self._writer(source).option("checkpointLocation", self.run.checkpoint)
        with session_settings(source.sparkSession, self._settings()):
            return writer.trigger(**trigger_options).start()

    def _folder(self, name: str) -> Folder:
        self._outputs.append(Folder(self.spark, self.run.output) / name)
        return self._outputs[-1]

    def _versioned(self, name: str, schema: str) -> VersionedTable:
        retention = self.default_keep if self.run.keep is None else self.run.keep
        return VersionedTable(
            self.spark, self._folder(name).path, schema, keep=retention or None
        )

    def _partitioned(
        self, name: str, schema: str, partition_expr: Column
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self._folder(name).path, schema, partition_expr
        )

    def _refuse_foreign_output(self) -> None:
        """Raise if output already exists but the checkpoint is new.

        Batch IDs restart with a new checkpoint, so the old output would shadow the new output.
        """
        is_resuming = (Folder(self.spark, self.run.checkpoint) / "offsets").exists()
        if not is_resuming and any(output_dir.exists() for output_dir in self._outputs):
            raise FileExistsError(
                f"{self.run.output} was written under another checkpoint"
            )


class SnapshotJob(StreamJob):
    """Maintains low-cardinality totals in Spark's state store and emits them all in every batch."""

    # Each task shuffles one row per key, so a few state partitions are enough at any input rate.
    # Each extra partition would add files to every batch.
    partitions = 4

    @abstractmethod
    def _totals(self, source: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def _output(self, totals_df: DataFrame, batch_id: int) -> None:
        """Write and publish non-empty totals. A batch may be replayed after a failure."""

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self._totals(source)
            .writeStream.outputMode("complete")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, totals_df: DataFrame, batch_id: int) -> None:
        totals_df.persist()
        try:
            if totals_df.count():
                with self._tolerating_errors(batch_id):
                    self._output(totals_df, batch_id)
        finally:
            totals_df.unpersist()

    @contextmanager
    def _tolerating_errors(self, batch_id: int) -> Iterator[None]:
        try:
            yield
        except Exception:
            if not self.run.keep_going:
                raise
            log.exception(
                "batch %d was not delivered; the next snapshot will cover it", batch_id
            )


class IncrementalCountJob(StreamJob):
    """Counts posts over an unbounded key space, without the per-batch cost growing with it.

    Aggregates are kept in Spark's on-disk state store with no watermark, so a late post still
    updates its key. Each batch appends only the changed aggregates to their date partitions.
    `post_count` never decreases, so the highest value per key is current and replays are harmless.
    """

    state_on_disk = True
    # The output schema, its key columns, and the timestamp column used for date partitioning.
    schema: str
    keys: tuple[str, ...]
    dated_by: str

    def __init__(self, rules: Rules, run_config: RunConfig):
        super().__init__(rules, run_config)
        self._changes = self._folder("tallies")

    @abstractmethod
    def _tallies(self, source: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def _current(self) -> DataFrame:
        """Return the latest aggregate for each key."""
        empty_df = create_literal_df(self.spark, [], self.schema)
        if not self._changes.exists():
            return empty_df
        changelog_df = self.spark.read.schema(self.schema).parquet(self._changes.path)
        latest_values = [
            F.max_by(name, "post_count").alias(name)
            for name in empty_df.drop(*self.keys).columns
        ]
        return (
            changelog_df.groupBy(*self.keys)
            .agg(*latest_values)
            .select(*empty_df.columns)
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self._tallies(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        with_date_df = updates_df.withColumn("date", utc_date(F.col(self.dated_by)))
        with_date_df.write.mode("append").partitionBy("date").parquet(
            self._changes.path
        )
