"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from topicpulse import Tables
from topicpulse.plans import feed, insights, posts, summaries


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    """Return a function that captures a query's formatted physical plan.

    At the default scale, tables are read without repartitioning.
    """

    def explain(query, scale="sf0.001"):
        query(spark, str(sample_data / scale)).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scoring_is_single_pass_without_shuffle_or_python_udf(plan_of):
    assert set(extract_operators(plan_of(posts.score_posts))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


def test_totals_prune_columns_and_shuffle_only_partial_sums(plan_of):
    plan = plan_of(summaries.score_to_text)
    assert "ReadSchema: struct<lang:string,text:string>" in plan
    assert "EqualTo(lang,en)" in plan
    assert extract_operators(plan).count("Exchange") == 1
    assert plan.index("partial_sum") < plan.index("hashpartitioning")


def test_filters_do_not_repeat_expensive_expressions(plan_of):
    assert plan_of(summaries.region_slice).count("split(") == 2
    assert plan_of(posts.location_gate).count("regexp_replace(") == 2


def test_messages_are_parsed_once_and_only_failures_use_python_udf(plan_of):
    before_udf, udf_node, after_udf = plan_of(feed.parse_post_json).partition(
        ") ArrowEvalPython\n"
    )
    assert (
        udf_node and before_udf.count("parseJson") == after_udf.count("parseJson") == 1
    )
    assert re.search(
        r"outlines\(CASE WHEN isnull\(_direct#\d+\) THEN value#\d+ END\)", after_udf
    )
    assert re.search(r"parseJson\(concat\(\[, (pythonUDF|_outline)", after_udf)


def test_repartitioning_small_table_adds_one_shuffle_after_filter_pushdown(
    spark, plan_of
):
    plan = plan_of(summaries.score_to_text, "sf0.1")
    assert (
        "ReadSchema: struct<lang:string,text:string>" in plan
        and "EqualTo(lang,en)" in plan
    )
    expected_repartitions = int(spark.sparkContext.defaultParallelism > 1)
    assert plan.count("RoundRobinPartitioning") == expected_repartitions
    assert extract_operators(plan).count("Exchange") == expected_repartitions + 1


def test_grid_is_built_without_cross_join(plan_of):
    operators = extract_operators(plan_of(summaries.region_leader))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_rankings_apply_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(insights.top_hashtags))


def test_table_with_fewer_splits_than_cores_is_repartitioned(spark, sample_data):
    posts_df = Tables(spark, str(sample_data / "sf0.1")).posts
    assert posts_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
