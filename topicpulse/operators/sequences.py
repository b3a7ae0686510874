"""Next-row lookups and range splitting for ordered series too long for a single task.

A series is partitioned into blocks of consecutive positions. Row-level windows stay within a
block, and a window over one summary row per block handles the block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.functions.clock import floor_div
from topicpulse.operators.frames import repartition_fixed

BLOCK_LENGTH = 1024


def block_index(position: Column) -> Column:
    """Return the index of the block that contains `position`."""
    return floor_div(position, BLOCK_LENGTH)


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_col: str, *value_cols: str
) -> DataFrame:
    """Add `next`, a struct of the following row's `order_col` and `value_cols`, or null.

    `order_col` must be an integer column that is unique within `keys`. The input is read twice.
    """
    block_keys = [*keys, "_block"]
    with_block = df.withColumn("_block", block_index(F.col(order_col)))
    row_struct = F.struct(order_col, *value_cols)
    next_block_first_rows = (
        with_block.groupBy(*block_keys)
        .agg(F.min(row_struct).alias("_head"))
        .withColumn(
            "_head", F.lead("_head").over(Window.partitionBy(*keys).orderBy("_block"))
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order_col)
    return (
        with_block.withColumn("next", F.lead(row_struct).over(block_window))
        .join(next_block_first_rows, block_keys)
        .withColumn("next", F.coalesce("next", "_head"))
        .drop("_block", "_head")
    )


def split_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each inclusive range from `start_col` to `end_col` into chunks of at most one block.

    The chunks are repartitioned across all tasks, ready to be exploded to one row per position.
    """
    chunk_starts = F.sequence(start_col, end_col, F.lit(BLOCK_LENGTH).cast("bigint"))
    chunk_end = F.least(F.col(end_col), F.col(start_col) + (BLOCK_LENGTH - 1))
    return repartition_fixed(
        df.withColumn(start_col, F.explode(chunk_starts)).withColumn(end_col, chunk_end)
    )
