"""Corpus table loading and default training settings."""

from __future__ import annotations

import os
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm.arrays import CHUNK_BYTES
from topicpulse.session import session_settings
from topicpulse.sources.tables import needs_repartition

# Token id appended to every document in a token stream.
END_OF_DOCUMENT = 2

_MIN_REPARTITION_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning if a single file would leave cores idle."""
    table = spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    if (
        needs_repartition(table, _MIN_REPARTITION_BYTES)
        and len(table.inputFiles()) == 1
    ):
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits each Arrow batch sent to Python to about one chunk.

    Spark's default batches of 10,000 documents would need several batch-sized off-heap buffers.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 7 // 8)}
    return session_settings(spark, settings)


def get_default_tokenizer_path(folder: str | None = None) -> Path:
    """Return the path of the word-level BPE file in `folder` (default: `TOKENIZER_DIR`)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from all model training. Null ids are also held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
