"""Helpers for building small test tables and comparing results.

All test posts are synthetic, including those that name a real party or politician.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.sources.schemas import SCHEMAS

START = datetime(2024, 5, 13, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **offset)


def make_arrow_table(table_name: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or (partial) dicts."""
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name]) for column, type_name in fields
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame with the named table's schema. See `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_post(
    post_id: int, text: str | None, seconds: float = 0, **overrides: object
) -> dict:
    """Build a `posts` row, defaulting to an English post received at its event time."""
    defaults = {
        "ts": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
        "lang": "en",
        "kind": "post",
    }
    return {"post_id": post_id, "text": text, **defaults, **overrides}


def make_posts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with one post per text and sequential IDs starting at 0."""
    return make_df(
        spark, "posts", (make_post(post_id, text) for post_id, text in enumerate(texts))
    )


def append_rows(data_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Append a Parquet part file to each named table in `data_dir`."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), part_path)
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps normalized to UTC."""
    if columns:
        result = result.select(list(columns))
    values = [column.to_pylist() for column in _to_normalized_arrow(result).columns]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    with duckdb.connect() as connection:
        actual_rel = connection.from_arrow(actual)
        expected_rel = connection.from_arrow(expected)
        extra = actual_rel.except_(expected_rel).to_arrow_table()
        missing = expected_rel.except_(actual_rel).to_arrow_table()
    for got, wanted in zip(
        collect_sorted_rows(extra), collect_sorted_rows(missing), strict=True
    ):
        assert all(map(_is_close, got, wanted)), (got, wanted)


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], values: Sequence
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    input_df = spark.createDataFrame(
        pa.table({"place": range(len(values)), "value": values})
    )
    result_df = input_df.repartition(2).select(
        "place", function(F.col("value")).alias("result")
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema(
            (field.name, _normalize_arrow_type(field.type)) for field in table.schema
        )
    )


def _normalize_arrow_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return _ARROW_TYPES["timestamp"]
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 7) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
