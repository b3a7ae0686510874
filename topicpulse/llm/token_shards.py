"""Sharded storage of a corpus as a single token id stream, with one wavelet matrix per shard.

Each shard is a compressed Parquet file with a single row containing its bit-planes and the id and
length of each document. Spark's own writer commits the files, so a lost executor leaves no partial
shard. A small `parts` table, with one row per write task, stores each partition's start position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicpulse.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    iter_chunks,
    release_memory,
)
from topicpulse.llm.columns import text_or_empty
from topicpulse.llm.corpus import limit_arrow_batch_size
from topicpulse.llm.encoding import TextEncoder, WordEncoder
from topicpulse.llm.wavelet import WaveletMatrix
from topicpulse.operators.frames import broadcast_if_small

_SHARD_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, planes binary"
_PART_SCHEMA = "part int, part_start long"
# Target bytes of text for each task to sort and encode.
_PART_BYTES = 192 << 20


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    eos_token_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    word_by_word: bool = False,
    tokens_per_shard: int = 1 << 21,
) -> TokenShards:
    """Tokenize each text, append `eos_token_id` and write the stream to a new `output_dir`.

    Documents are sorted ascending by `order`. A shard ends with the document that brings it to at
    least `tokens_per_shard` tokens. `word_by_word` selects the faster `WordEncoder`.

    A null or empty text produces only the EOS token, and long texts are never split across shards.
    Nulls sort first. Ties are broken by `doc_id` and then by a hash of the text, and duplicate rows
    are preserved. Empty input produces an empty stream, and other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if word_by_word else TextEncoder
    # Instantiate on the driver so that an unsupported tokenizer fails before any task starts.
    encoder_cls(tokenizer_json)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        encoded = _encode_batches(
            batches, lambda: encoder_cls(tokenizer_json), eos_token_id
        )
        for shard in _split_into_shards(encoded, tokens_per_shard):
            yield _build_shard_row(shard, offset)
            offset += int(shard["length"].to_numpy().sum())
        # The tokenizer is not freed until the generator is exhausted.
        release_memory()

    keyed_docs = documents.select(
        F.struct(*order).alias("order"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("tie"),
        text_or_empty().alias("text"),
    )
    text_bytes = keyed_docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / tokens_per_shard)
    )
    sort_keys = "order", "doc_id", "tie"
    writer = (
        keyed_docs.repartitionByRange(
            max(min_partitions, math.ceil(text_bytes / _PART_BYTES)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .write.options(maxRecordsPerFile=1, compression="zstd")
        .option("parquet.enable.dictionary", False)
    )
    with limit_arrow_batch_size(spark):
        writer.parquet(f"{output_dir}/shards")
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{output_dir}/shards")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts.select("part", start.alias("part_start")).write.parquet(f"{output_dir}/parts")
    return TokenShards(spark, output_dir)


class TokenShards:
    """Reader for a stored token stream. Positions are zero-based, and tasks read whole shards."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        parts = spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        self._shards = shards.join(broadcast_if_small(parts), "part").withColumn(
            "start", F.col("part_start") + F.col("offset")
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids`, including the EOS token.

        `ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
        """

        def decode_shard(shard: _Shard) -> dict:
            ids = shard.matrix.decode().astype("<i4")
            lengths = np.diff(shard.bounds)
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer(shard.bounds * ids.itemsize),
                    pa.py_buffer(ids),
                ]
                ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": lengths,
                "ids": (
                    ids.cast(pa.binary()) if as_bytes else to_list_array(ids, lengths)
                ),
            }

        ids_type = "binary" if as_bytes else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return _map_shards(self._shards, decode_shard, schema)

    def checksums(self) -> DataFrame:
        """Return `documents` with `ids` replaced by `ids_crc32`, the CRC-32 of the packed ids."""
        return (
            self.documents(as_bytes=True)
            .withColumn("ids_crc32", F.crc32("ids"))
            .drop("ids")
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the `position` and `token_id` of each token in the range [`start`, `end`)."""

        def read_tokens(shard: _Shard) -> dict:
            local_positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.bounds[-1])
            )
            return {
                "position": shard.start + local_positions,
                "token_id": shard.matrix.access(local_positions),
            }

        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return _map_shards(
            self._shards.where(overlaps_range),
            read_tokens,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the `count` of each given `token_id`, using two rank queries per plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict:
            counts = list(map(shard.matrix.count, unique_ids))
            return {
                "token_id": pa.array(unique_ids, pa.int64()),
                "count": pa.array(counts, pa.int64()),
            }

        shard_counts = _map_shards(
            self._shards, count_tokens, "token_id long, count long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: _Shard) -> dict:
            local_positions = shard.matrix.occurrences(token_id)
            doc_indices = (
                np.searchsorted(shard.bounds, local_positions, side="right") - 1
            )
            return {
                "position": shard.start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": local_positions - shard.bounds[doc_indices],
            }

        return _map_shards(
            self._shards, find_occurrences, "position long, doc_id long, offset long"
        )


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def _map_shards(
    shards: DataFrame, read_shard: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, planes in zip(*batch.columns):
                bounds = lengths_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(planes.as_py(), int(bounds[-1]))
                yield pa.record_batch(
                    read_shard(_Shard(start.as_py(), doc_ids.values, bounds, matrix))
                )
        release_memory()

    return shards.select("start", "doc_ids", "lengths", "planes").mapInArrow(
        map_partition, schema
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encoder_factory: Callable[[], TextEncoder],
    eos_token_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in iter_chunks(batches):
        encoder = encoder or encoder_factory()
        ids, counts = encoder.encode(chunk["text"])
        ids_with_eos = to_list_array(
            np.insert(ids, np.cumsum(counts), eos_token_id), counts + 1
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "length": counts + 1, "ids": ids_with_eos}
        )


def _split_into_shards(
    encoded: Iterator[pa.RecordBatch], tokens_per_shard: int
) -> Iterator[pa.Table]:
    buffered = []
    remaining_capacity = tokens_per_shard
    for batch in encoded:
        while batch.num_rows:
            end_offsets = np.cumsum(batch["length"].to_numpy())
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_capacity)) + 1,
                batch.num_rows,
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_capacity = remaining_capacity - end_offsets[n_rows - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(buffered)
                buffered = []
                remaining_capacity = tokens_per_shard
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shard_row(shard: pa.Table, offset: int) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(flatten_list_array(shard["ids"]))
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(
                shard["doc_id"].combine_chunks(), [shard.num_rows]
            ),
            "lengths": to_list_array(
                shard["length"].combine_chunks(), [shard.num_rows]
            ),
            "planes": [matrix.planes],
        }
    )
