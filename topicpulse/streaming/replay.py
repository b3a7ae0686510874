"""Replay an archive to a streaming job in chunks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from topicpulse.sources.locations import stream_reader
from topicpulse.storage.folders import Folder
from topicpulse.storage.workspace import scratch_folder


class ArchiveReplayer:
    """Replays an archive to `stream` one chunk at a time. `instalments` holds the chunk IDs.

    The archive is staged once with a distributed write, partitioned by `instalment`. Releasing a
    chunk moves its partition into the stream's input directory with a rename, so a chunk can have
    any size and number of files.
    """

    def __init__(self, archive: DataFrame, instalment: Column, work_dir: Folder):
        self._waiting = work_dir / "waiting"
        self._inbox = work_dir / "inbox"
        chunked = archive.withColumn("instalment", instalment.cast("bigint"))
        chunked.write.partitionBy("instalment").parquet(self._waiting.path)
        self._inbox.create()
        self.instalments = self._waiting.partition_numbers("instalment")
        reader = stream_reader(archive.sparkSession).schema(archive.schema)
        self.stream = reader.option("recursiveFileLookup", "true").parquet(
            self._inbox.path
        )

    def release(self, chunk_id: int) -> None:
        """Move one chunk into the stream's input directory. No-op if the chunk has no rows."""
        if chunk_id in self.instalments:
            (self._waiting / f"instalment={chunk_id}").move_to(
                self._inbox / str(chunk_id)
            )


@contextmanager
def replaying(archive: DataFrame, instalment: Column) -> Iterator[ArchiveReplayer]:
    """Yield an `ArchiveReplayer` backed by a new temporary directory that is deleted on exit."""
    with scratch_folder(archive.sparkSession, "replay") as work_dir:
        yield ArchiveReplayer(archive, instalment, work_dir)
