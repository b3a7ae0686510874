"""Compute corpus-wide n-gram statistics and join them back to the source documents.

This is a group-by and join on the n-gram, a key that occurs once per word of the corpus. Two
optimizations reduce the shuffle cost. The n-grams that a chunk sends to a hash bucket are packed
into one row of arrays, which avoids most of the per-row size and time overhead. Each chunk also
emits an n-gram only once, however many of its documents contain it, which prevents hot keys.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from topicpulse.llm.arrays import to_list_array, iter_chunks, run_starts
from topicpulse.llm.corpus import limit_arrow_batch_size
from topicpulse.session import partition_count
from topicpulse.storage.workspace import materialize_with_shuffle_cleanup

Columns = Mapping[str, np.ndarray | pa.Array]

# Bytes of input text per hash bucket. Bounds the memory used by each reduce task.
_BUCKET_BYTES = 8 << 20
_MIN_BUCKET_BYTES = 1 << 18
_CHUNK_ID_BITS = 20


class MapReduceJob(ABC):
    """An n-gram aggregation with map (`ask`), reduce (`answer`) and finalize (`conclude`) steps.

    `questions`, `answers` and `notes` declare the array element types of the map output, reduce
    output and chunk metadata, respectively. `result` is the output schema.
    """

    questions: Mapping[str, pa.DataType]
    answers: Mapping[str, pa.DataType]
    notes: Mapping[str, pa.DataType]
    result: pa.Schema

    @abstractmethod
    def ask(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Columns, Columns]:
        """Return a partition hash and map output per distinct n-gram, plus the chunk metadata."""

    @abstractmethod
    def answer(
        self, bucket: pa.Table, chunk_ids: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        """Reduce a bucket, returning the indices of entries that have output, and that output."""

    @abstractmethod
    def conclude(self, chunk: pa.Table) -> Columns:
        """Build a chunk's `result` columns from its metadata and reduce output."""


def run_map_reduce(job: MapReduceJob, texts: DataFrame) -> DataFrame:
    """Run `job` over `texts` and return the materialized result.

    The `text` column must be non-null. Rows in each chunk are sorted by all input columns.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BUCKET_BYTES + 2
    )
    num_buckets = max(parallelism, math.ceil(total_bytes / _BUCKET_BYTES))
    map_schema = _build_arrow_schema({**job.questions, **job.notes}).insert(
        0, pa.field("bucket", pa.int32())
    )
    reduce_schema = _build_arrow_schema({**job.answers, **job.notes})

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for chunk_id, chunk in enumerate(
            iter_chunks(batches), partition_id << _CHUNK_ID_BITS
        ):
            partition_hashes, map_output, metadata = job.ask(chunk)
            bucket_ids = (partition_hashes % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            rows = _group_by_target("bucket", bucket_ids, map_output)
            yield _build_record_batch(
                map_schema, {**rows, "piece": np.full(len(rows["bucket"]), chunk_id)}
            )
            # Chunk metadata passes through the first shuffle in separate buckets with negative IDs.
            metadata_row = {
                name: to_list_array(values, [len(values)])
                for name, values in metadata.items()
            }
            metadata_bucket = -1 - hash((partition_id, chunk_id)) % num_buckets
            yield _build_record_batch(
                map_schema,
                {"bucket": [metadata_bucket], "piece": [chunk_id], **metadata_row},
            )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() < 0:
            rows = {
                name: bucket[name].combine_chunks() for name in ["piece", *job.notes]
            }
        else:
            lengths = pc.list_value_length(bucket[next(iter(job.questions))]).to_numpy()
            chunk_ids = np.repeat(bucket["piece"].to_numpy(), lengths)
            output_indices, reduce_output = job.answer(bucket, chunk_ids)
            rows = _group_by_target("piece", chunk_ids[output_indices], reduce_output)
        return pa.Table.from_batches([_build_record_batch(reduce_schema, rows)])

    def finalize_chunk(chunk: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_build_record_batch(job.result, job.conclude(chunk))]
        )

    # Sort so that a retried task produces the same chunks regardless of input row order.
    result = (
        texts.sortWithinPartitions(*texts.columns)
        .mapInArrow(map_partition, from_arrow_schema(map_schema))
        .repartitionById(min(num_buckets, 4 * partition_count(spark)), "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, from_arrow_schema(reduce_schema))
        .groupBy("piece")
        .applyInArrow(finalize_chunk, from_arrow_schema(job.result))
    )
    with limit_arrow_batch_size(spark):
        return materialize_with_shuffle_cleanup(result)


def _build_arrow_schema(element_types: Mapping[str, pa.DataType]) -> pa.Schema:
    list_types = {
        name: pa.list_(element_type) for name, element_type in element_types.items()
    }
    return pa.schema({"piece": pa.int64(), **list_types})


def _group_by_target(key: str, targets: np.ndarray, columns: Columns) -> Columns:
    """Return one row per distinct target, collecting its values from each column into an array."""
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    starts = run_starts(targets)
    lengths = np.diff(starts, append=len(targets))
    list_columns = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return {key: targets[starts], **list_columns}


def _build_record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    """Build a record batch cast to `schema`, filling missing columns with nulls."""
    null_column = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        {name: columns.get(name, null_column) for name in schema.names}
    ).cast(schema)
