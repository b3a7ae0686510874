"""From raw documents to token shards that are ready for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES REPORT

`TABLES` contains `documents.parquet` and `benchmark.parquet`. Each stage's output is materialized
in the shared directory and read by the next, so executor loss never recomputes an earlier stage.

Every stage handles nulls in any column, empty and very long texts, duplicate rows and empty
input, as documented by its operator. All stages but the last preserve the input columns,
regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse import build_session
from topicpulse.llm.corpus import (
    END_OF_DOCUMENT,
    read_table,
    get_default_tokenizer_path,
)
from topicpulse.llm.curriculum import STANDARD_MIXTURE, mix_documents
from topicpulse.llm.decontamination import drop_contaminated
from topicpulse.llm.jaccard import JaccardJoin
from topicpulse.llm.language import filter_by_predicted_language, train_language_model
from topicpulse.llm.token_shards import write_token_shards
from topicpulse.storage.workspace import new_run_path, scratch_folder, write_and_reload


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and drop texts without a confident prediction."""
    return filter_by_predicted_language(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return JaccardJoin(docs).distinct_documents()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire item, with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the standard mixture, in training order."""
    return mix_documents(docs, STANDARD_MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and write them as token shards in storage order.

    Returns `doc_id`, `start`, `n_tokens` and `ids_crc32` as read back from the shards, plus their
    `folder`. Documents that are not read directly from files are ordered by `doc_id`.
    """
    shards = write_token_shards(
        docs,
        new_run_path(spark, "token-shards"),
        get_default_tokenizer_path(),
        END_OF_DOCUMENT,
        order=_storage_order_columns(docs),
        word_by_word=True,
    )
    return shards.checksums().withColumn("folder", F.lit(shards.folder))


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus-stages") as folder:
        for name, stage in preprocessing_stages:
            docs = write_and_reload(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        return write_and_reload(
            final_stage(spark, docs, sf_dir), new_run_path(spark, "token-index")
        )


def _storage_order_columns(docs: DataFrame) -> list[Column]:
    """Return sort keys that restore storage order, or `doc_id` if there is no file metadata.

    Spark numbers a sorted table's part files sequentially, so file name and row index suffice.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return [F.col("doc_id")]
    file_name = metadata["file_name"]
    return [F.length(file_name), file_name, metadata["row_index"]]


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("report", help="new folder for the index of the token stream")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.report)


if __name__ == "__main__":
    main()
