"""Per-stage and end-to-end tests for the corpus pipeline on a synthetic corpus."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import to_multiset, documents, generate_language_text
from topicpulse.llm.token_shards import TokenShards
from topicpulse.operators.frames import create_literal_df
from topicpulse.storage.workspace import write_and_reload

BENCHMARK_TEXT = generate_language_text("aa", 999, 25)
CLEAN_ROWS = [
    (doc_id, generate_language_text(lang, doc_id, 120), lang, source)
    for doc_id, (lang, source) in enumerate(
        [("aa", "web"), ("bb", "books"), ("cc", None)] * 20
    )
]
CLEAN_EDGE_CASE_ROWS = [
    (None, generate_language_text("aa", 500, 120), None, "web"),
    (90, generate_language_text("bb", 501, 30_000), "bb", "long"),
]
NON_ALPHABETIC_ROWS = [
    (100, None, "aa", "web"),
    (101, "", None, None),
    (102, "12 34 !", "aa", "web"),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (110, *CLEAN_ROWS[1][1:]),
    (111, f"{CLEAN_ROWS[2][1]} leon", "cc", "web"),
]
CONTAMINATED_ROWS = [
    (120, f"{generate_language_text('aa', 502, 100)} {BENCHMARK_TEXT}", "aa", "web")
]


@pytest.fixture
def folder(spark, tmp_path):
    write_and_reload(
        create_literal_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"),
        f"{tmp_path}/benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = (
        CLEAN_ROWS
        + CLEAN_EDGE_CASE_ROWS
        + CONTAMINATED_ROWS
        + DUPLICATE_ROWS
        + NON_ALPHABETIC_ROWS
    )
    stage_dfs = [
        write_and_reload(documents(spark, rows), f"{folder}/documents.parquet")
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_and_reload(stage(spark, stage_dfs[-1], folder), f"{folder}/{name}")
        )
    source_df, filtered_df, deduped_df, clean_df, mixed_df, encoded_df = stage_dfs
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs[:-1])
    for df, dropped_rows in [
        (filtered_df, NON_ALPHABETIC_ROWS),
        (deduped_df, DUPLICATE_ROWS),
        (clean_df, CONTAMINATED_ROWS),
    ]:
        rows = rows[: -len(dropped_rows)]
        assert to_multiset(
            df.select("doc_id", "text", "lang", "source")
        ) == to_multiset(rows)

    ordered_rows = mixed_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert (
        set(ordered_rows) <= set(clean_df.collect())
        and max(Counter(ordered_rows).values()) == 2
    )
    index_rows = encoded_df.orderBy("start").collect()
    assert [row.doc_id for row in index_rows] == [row.doc_id for row in ordered_rows]
    assert TokenShards(spark, index_rows[0].folder).counts([2]).first()["count"] == len(
        index_rows
    )
    assert to_multiset(
        corpus_pipeline.run(spark, folder).drop("folder")
    ) == to_multiset(encoded_df.drop("folder"))


def test_empty_corpus_passes_through_every_stage(spark, folder):
    write_and_reload(documents(spark, []), f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_in_memory_documents_are_encoded_in_doc_id_order(spark, folder):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, documents(spark, NON_ALPHABETIC_ROWS[::-1]), folder
    )
    assert to_multiset(encoded_df.select("doc_id", "start")) == to_multiset(
        [(100, 0), (101, 1), (102, 2)]
    )
