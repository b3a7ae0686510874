"""Polarity aggregates, mean sentiment and region-by-topic reporting grids.

Totals are always kept as `polarity_sum` and `post_count` and divided last. They are additive across
tasks, batches and loads, so each task shuffles at most one row per key regardless of skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.leaders import leader_columns, leader_sort_key
from topicpulse.functions.text import composite_key
from topicpulse.operators.frames import cross_join_dimension

# Sentinel values for a rollup over all regions or topics, and for posts with no region.
ALL = "ALL"
NO_REGION = "NONE"

TOTAL_COLUMNS = ("polarity_sum", "post_count", "sentiment")
RANK_COLUMNS = ("topic", "tie_rank", "leader_code")


def mean_polarity(
    polarity_sum: Column | str = "polarity_sum", post_count: Column | str = "post_count"
) -> Column:
    """Return the net sentiment from -1 to 1, including neutral posts, or 0.0 with no posts."""
    return F.coalesce(F.try_divide(polarity_sum, post_count), F.lit(0.0))


def sentiment_totals(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate scored posts into `TOTAL_COLUMNS`, grouped by `keys`."""
    totals = scored.groupBy(*keys).agg(
        F.sum("polarity").alias("polarity_sum"), F.count("*").alias("post_count")
    )
    return totals.withColumn("sentiment", mean_polarity())


def merge_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate rows of `TOTAL_COLUMNS` into one row for each combination of `keys`."""
    merged = totals.groupBy(*keys).agg(*sum_columns("polarity_sum", "post_count"))
    return merged.withColumn("sentiment", mean_polarity())


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def polarity_counts(scored: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `positive_count`, `neutral_count` and `negative_count`, grouped by `keys`."""
    return scored.groupBy(*keys).agg(
        F.count_if(F.col("polarity") == 1).alias("positive_count"),
        F.count_if(F.col("polarity") == 0).alias("neutral_count"),
        F.count_if(F.col("polarity") == -1).alias("negative_count"),
    )


def region_or_default() -> Column:
    """Return the `region` column with nulls replaced by `NO_REGION`."""
    return F.coalesce("region", F.lit(NO_REGION)).alias("region")


def grid_cells(regions: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per reported region and topic, with the `region_name`."""
    return cross_join_dimension(
        regions.select("region", "region_name"), topics.select("topic")
    )


def ranked_cells(regions: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the `grid_cells` with the `RANK_COLUMNS` used to select the leading topic."""
    return cross_join_dimension(
        regions.select("region", "region_name"), topics.select(*RANK_COLUMNS)
    )


def fill_missing_topics(metrics: DataFrame, topics: DataFrame) -> DataFrame:
    """Left join `topics` to `metrics`, filling nulls with zero. Other topics are dropped."""
    return topics.join(metrics, "topic", "left").fillna(0)


def fill_missing_cells(metrics: DataFrame, cells: DataFrame) -> DataFrame:
    """Left join `grid_cells` rows to `metrics`, filling nulls with zero. Other keys are dropped."""
    return cells.join(metrics, ["region", "topic"], "left").fillna(0)


def find_leaders(means: DataFrame, *keys: str) -> DataFrame:
    """Return the `best_sentiment`, its `leader` and the `leader_code`, grouped by `keys`.

    `means` must contain each topic's `RANK_COLUMNS` and `sentiment`.
    """
    return (
        means.groupBy(*keys)
        .agg(
            F.max("sentiment").alias("best_sentiment"), _leader_sort_key().alias("best")
        )
        .select(*keys, "best_sentiment", *leader_columns(F.col("best")))
    )


def with_leader(grid: DataFrame) -> DataFrame:
    """Add the region's `leader` and `leader_code` to each row of a filled `ranked_cells` grid."""
    ranked = grid.withColumn(
        "best", _leader_sort_key().over(Window.partitionBy("region"))
    )
    return ranked.select(
        "region", "topic", "region_name", *TOTAL_COLUMNS, *leader_columns(F.col("best"))
    )


def _leader_sort_key() -> Column:
    return F.min(leader_sort_key(F.col("sentiment"), F.struct(*RANK_COLUMNS)))


def keyed_by_cell(totals: DataFrame) -> DataFrame:
    """Return regional means as `(topic, sentiment)`, with composite keys such as 'IN_Lanterns'."""
    key = composite_key(F.col("region"), F.col("topic"))
    return totals.where(F.col("region").isNotNull()).select(
        key.alias("topic"), "sentiment"
    )


def keyed_by_topic_and_cell(totals: DataFrame) -> DataFrame:
    """Return both national and regional means from totals that include a null region."""
    keys = F.array_compact(
        F.array("topic", composite_key(F.col("region"), F.col("topic")))
    )
    per_key = totals.select(F.posexplode(keys).alias("level", "topic"), *TOTAL_COLUMNS)
    return merge_totals(per_key, "level", "topic").select("topic", "sentiment")


def preview(means: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` keyed means in key order, as `(topic_key, row_no, sentiment)`."""
    first_rows = means.orderBy("topic").limit(num_rows)
    collected = first_rows.agg(
        F.sort_array(F.collect_list(F.struct("topic", "sentiment"))).alias("means")
    )
    return collected.select(F.posexplode("means").alias("index", "mean")).select(
        F.col("mean.topic").alias("topic_key"),
        (F.col("index") + 1).alias("row_no"),
        "mean.sentiment",
    )
