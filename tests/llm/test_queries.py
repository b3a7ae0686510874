"""Tests for the built-in corpus reports on the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import to_multiset, normalized_words, spaced_words
from tests.llm.test_personal_data import reference_spans
from tests.support import assert_same_rows, run_sql
from topicpulse.llm import queries, queries_sql
from topicpulse.llm.__main__ import main
from topicpulse.llm.corpus import get_default_tokenizer_path

SQL_BY_QUERY = {
    queries.repeated_passage_report: queries_sql.REPEATED_PASSAGES_SQL,
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.contamination_report: queries_sql.CONTAMINATION_SQL,
}


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def rows(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row for row in table.to_pylist()}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(SQL_BY_QUERY[query], folder))


def test_cli_writes_personal_data_report(spark, folder, rows, tmp_path):
    main(["personal_data_report", f"--data={folder}", f"--output={tmp_path}/report"])
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert len(report) == len(rows) and any(row.n_card for row in report)
    for row in report:
        spans = reference_spans(rows[row.doc_id]["text"])
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:5] == tuple(map(row.spans.count, ("email", "ip", "card", "phone")))


def test_token_stream_matches_tokenizer_output(spark, folder, rows):
    tokenizer = Tokenizer.from_file(str(get_default_tokenizer_path()))
    start = 0
    expected = []
    for doc_id, row in rows.items():
        ids = np.array(
            tokenizer.encode(row["text"], add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.token_stream_report(spark, folder)) == to_multiset(
        expected
    )


def test_each_source_is_sampled_close_to_its_target(spark, folder, rows):
    report = queries.mixture_report(spark, folder).toPandas()
    assert list(report["size"]) == [
        len(spaced_words(rows[n]["text"])) for n in report.doc_id
    ]
    assert report.first_position.dropna().is_monotonic_increasing
    assert (report.taken <= 2 * report["size"]).all()
    by_source = report.groupby([rows[doc_id]["source"] for doc_id in report.doc_id])
    assert by_source.target.first().sum() == pytest.approx(1.5 * report["size"].sum())
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()


def test_licence_report_counts_names_and_preserves_base_labels(spark, folder, rows):
    names = {
        "apache": "apache  license",
        "gpl": "general  public  license",
        "mit": "mit  license",
    }
    for row in queries.licence_report(spark, folder).collect():
        words = normalized_words(rows[row.doc_id]["text"])
        padded = "".join(f" {word} " for word in words)
        counts = {label: padded.count(f" {name} ") for label, name in names.items()}
        assert (row.n_words, row.n_base) == (len(words), sum(counts.values()))
        assert row.base_labels == ",".join(filter(counts.get, counts))
        assert set(filter(counts.get, counts)) <= set(row.labels.split(","))
        assert (row.first_word is None) == (row.n_base == 0)
        assert row.score == bool(row.labels)


def test_language_report_is_accurate_on_held_out_documents(spark, folder, rows):
    report = queries.language_report(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report
    )
    is_correct = [
        row.lang_pred == rows[row.doc_id]["lang"] for row in report if row.held_out
    ]
    assert np.mean(is_correct) > 0.95
