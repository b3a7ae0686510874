"""Tests for batch and streaming sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, make_post, make_posts_df, collect_sorted_rows
from topicpulse import Rules, Tables
from topicpulse.operators import frames
from topicpulse.sources.locations import stream_lines
from topicpulse.sources.presets import canada_2019
from topicpulse.streaming.job import RunConfig
from topicpulse.streaming.totals import TopicTotalsJob


def test_lookup_tables_can_be_provided_without_data_dir(spark):
    tables = Tables(spark, **canada_2019(spark))
    matched_df = Rules(tables).relevant(make_posts_df(spark, ["#CPC", "weather"]))
    assert collect_sorted_rows(matched_df, "post_id", "topic") == [(0, "Conservatives")]
    with pytest.raises(LookupError, match="no folder"):
        tables.stream("posts")


def test_partitioned_table_supports_batch_and_streaming_reads(spark, rules, tmp_path):
    posts = [
        make_post(1, "ndp good"),
        make_post(2, "ndp", 86_400),
        make_post(3, "ndp", lang="fr"),
    ]
    posts_df = make_df(spark, "posts", posts).withColumn("day", F.to_date("ts"))
    posts_df.write.partitionBy("day", "lang").parquet(str(tmp_path / "posts.parquet"))
    tables = Tables(spark, str(tmp_path))
    job = TopicTotalsJob(
        rules, RunConfig(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    )
    assert rules.score(tables.posts).count() == 2
    assert collect_sorted_rows(job.catch_up(tables.stream("posts"))) == [
        ("NDP", 1, 2, 0.5)
    ]


def test_unknown_table_name_is_rejected(spark):
    with pytest.raises(ValueError, match="keyword"):
        Tables(spark, keyword=spark.range(1))


def test_socket_and_file_sources_have_same_schema(spark, tmp_path):
    # The stream is never started, so no connection is made to this placeholder host.
    socket_df = stream_lines(spark, "relay.example:9000", "socket")
    assert socket_df.isStreaming
    assert socket_df.dtypes == stream_lines(spark, str(tmp_path)).dtypes


def test_oversized_dimension_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "DIMENSION_LIMIT", 3)
    assert (
        frames.cross_join_dimension(make_posts_df(spark, ["a"]), spark.range(3)).count()
        == 3
    )
    with pytest.raises(ValueError, match="over 3 values"):
        frames.cross_join_dimension(make_posts_df(spark, ["a"]), spark.range(4))
