"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from topicpulse.session import partition_count

# Maximum row count for a dimension table, such as topics, regions or parameter values.
DIMENSION_LIMIT = 100_000
# Maximum row count for broadcasting a narrow table (a few short columns) in a join.
BROADCAST_LIMIT = 500_000


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but prevent predicate pushdown from duplicating an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It does not push a filter below the generator that produces its column, so passing
    the value through a single-element `explode` ensures it is evaluated once per row.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def collect_if_small(table: DataFrame, limit: int) -> list[Row] | None:
    """Collect `table`, or return None if it has more than `limit` rows."""
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_dimension(table: DataFrame) -> list[Row]:
    """Collect a report dimension, such as topics. Raise ValueError above `DIMENSION_LIMIT` rows."""
    rows = collect_if_small(table, DIMENSION_LIMIT)
    if rows is None:
        raise ValueError(
            f"a report cannot have over {DIMENSION_LIMIT} values of {table.columns}"
        )
    return rows


def typed_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a typed literal from nested lists and dicts. Spark parses it once, at planning time."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Unlike `createDataFrame`, reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(records, ArrayType(struct_type)))
    )
    # An always-false filter lets the optimizer prune an empty table from unions and joins.
    return df if records else df.where(F.lit(False))


def inline_dimension(dimension: DataFrame) -> DataFrame:
    """Collect a small table and embed it in the query plan, so its files can change afterwards."""
    return create_literal_df(
        dimension.sparkSession, collect_dimension(dimension), dimension.schema
    )


def to_array_literal(dimension: DataFrame) -> Column:
    """Convert a small table to a literal array of structs."""
    records = [row.asDict() for row in collect_dimension(dimension)]
    return typed_literal(records, ArrayType(dimension.schema))


def cross_join_dimension(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join `rows` with a small `dimension` by exploding it as an array literal."""
    return rows.select("*", F.inline(to_array_literal(dimension)))


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a broadcast join for narrow, materialized `rows` if small, else a sort-merge join.

    Triggers a count unless the caller supplies `count`.
    """
    count = rows.count() if count is None else count
    return F.broadcast(rows) if count <= BROADCAST_LIMIT else rows.hint("merge")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so large groups are not fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition into a fixed number of partitions, by `keys` or round-robin if none are given.

    Adaptive query execution sizes partitions by input bytes, so it would assign a small input
    with a large fan-out to a single task.
    """
    return rows.repartition(partition_count(rows.sparkSession), *keys)
