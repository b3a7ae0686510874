"""Tests for skewed joins: one key has a third of the rows and no table can be fully broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from topicpulse.operators import frames, skew
from topicpulse.operators.forests import find_roots
from topicpulse.operators.skew import SkewedLookup, join_skewed_references, join_salted
from topicpulse.plans import audits, insights, learning

ROW_COUNT = 30_000


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def treat_tables_as_large(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", 0)
    monkeypatch.setattr(skew, "FREQUENT_KEYS", 20)


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(1, ROW_COUNT + 1, numPartitions=16).withColumn("key", key)


def assert_balanced_partitions(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_lookup_keeps_partitions_balanced(unaided, monkeypatch, how):
    treat_tables_as_large(monkeypatch)
    skewed_df = make_skewed_df(unaided)
    lookup_df = skewed_df.groupBy("key").count().where("key % 7 <> 1")
    joined_df = SkewedLookup(lookup_df, "key", "count").join(skewed_df, how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert_balanced_partitions(joined_df)


def test_salted_join_keeps_partitions_balanced(unaided, monkeypatch):
    treat_tables_as_large(monkeypatch)
    skewed_df = make_skewed_df(unaided)
    right_df = unaided.range(9000).select(
        (F.col("id") % 4500).alias("key"), F.col("id").alias("n")
    )
    joined_df = join_salted(
        skewed_df, right_df, "key", skewed_df.groupBy("key").count(), F.col("id")
    )
    assert_same_rows(joined_df, skewed_df.join(right_df, "key"))
    assert_balanced_partitions(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_reference_join_keeps_partitions_balanced(unaided, monkeypatch, how):
    treat_tables_as_large(monkeypatch)
    skewed_df = make_skewed_df(unaided).withColumn("key", F.nullif("key", F.lit(7)))
    targets_df = unaided.range(4500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("n")
    )
    joined_df = join_skewed_references(skewed_df, targets_df, "key", "id", how)
    assert_same_rows(joined_df, skewed_df.join(targets_df, "key", how))
    assert_balanced_partitions(joined_df)


def test_find_roots_handles_high_degree_node(unaided, monkeypatch):
    treat_tables_as_large(monkeypatch)
    parent = (
        F.when(F.col("id") <= 4, F.col("id") - 1)
        .when(F.col("key") == 0, 4)
        .otherwise(-F.col("id"))
    )
    edges_df = make_skewed_df(unaided).select("id", parent.alias("parent"))
    counts_by_depth = dict(
        collect_sorted_rows(
            find_roots(edges_df, "id", "parent")
            .where("root = 0")
            .groupBy("hops")
            .count()
        )
    )
    assert counts_by_depth == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: edges_df.where("parent = 4").count(),
    }


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_topic,
        learning.theme_discovery,
        audits.hashtag_topic_propagation,
        insights.thread_topic_inheritance,
        insights.cascade_sentiment,
    ],
    ids=lambda query: query.__name__,
)
def test_results_do_not_depend_on_broadcast_strategy(
    spark, sample_data, monkeypatch, query
):
    data_dir = str(sample_data / "sf0.01")
    expected = query(spark, data_dir).toArrow()
    assert expected.num_rows > 0
    treat_tables_as_large(monkeypatch)
    assert_same_rows(query(spark, data_dir), expected)
