"""Tests for versioned tables and the shared working directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from topicpulse.operators.frames import create_literal_df
from topicpulse.session import session_settings
from topicpulse.storage import partitions
from topicpulse.storage.partitions import PartitionedTable
from topicpulse.storage.versions import VersionedTable
from topicpulse.storage.workspace import scratch_folder, get_shared_dir

SCHEMA = "key string, amount bigint"


def make_amount_df(spark, amount):
    return create_literal_df(spark, [("a", amount)], SCHEMA)


def test_overwrite_replaces_only_target_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert (
        collect_sorted_rows(table.latest())
        == collect_sorted_rows(table.history())
        == []
    )
    for version, amount in [(0, 1), (1, 10), (0, 2)]:
        table.write(make_amount_df(spark, amount), version)
    assert collect_sorted_rows(table.history()) == [("a", 2, 0), ("a", 10, 1)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.write(make_amount_df(spark, 1), 0)
    failing_df = make_amount_df(spark, 2).withColumn(
        "amount", F.raise_error("lost").cast("bigint")
    )
    for version in (0, 1):
        with pytest.raises(Exception, match="lost"):
            table.write(failing_df, version)
    assert (table.versions(), collect_sorted_rows(table.latest())) == ([0], [("a", 1)])
    table.write(make_amount_df(spark, 2), 1)
    assert collect_sorted_rows(table.latest()) == [("a", 2)]


def test_retention_preserves_versions_from_previous_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).write(make_amount_df(spark, 0), 0)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, keep=2)
    for version in range(5):
        table.write(make_amount_df(spark, version), version)
    assert table.versions() == [0, 3, 4]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def upsert(table, *rows):
        return table.upsert(create_literal_df(spark, rows, SCHEMA), ["key"])

    monkeypatch.setattr(partitions, "_GRACE_UPSERTS", 1)
    partition_expr = F.coalesce(F.length("key"), F.lit(0))
    previous_table, table = (
        PartitionedTable(spark, str(tmp_path), SCHEMA, partition_expr) for _ in range(2)
    )
    assert upsert(previous_table) == collect_sorted_rows(previous_table.read()) == []
    assert upsert(previous_table, ("a", 1), ("b", 2), ("cc", 3), (None, 4)) == [0, 1, 2]
    # Simulate an uncommitted version directory left by a crash.
    (tmp_path / "part=2" / "version=2").mkdir()
    for _ in range(3):
        assert upsert(table, ("a", 10), (None, 40)) == [0, 1]
    assert collect_sorted_rows(table.read()) == [
        (None, 40),
        ("a", 10),
        ("b", 2),
        ("cc", 3),
    ]
    assert sorted(
        version_dir.name[-1] for version_dir in tmp_path.glob("part=1/*")
    ) == ["1", "3", "4"]
    upsert(table, ("cc", 30))
    assert sorted(
        version_dir.name[-1] for version_dir in tmp_path.glob("part=1/*")
    ) == ["1", "4"]


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folder_is_removed_on_failure_without_affecting_others(spark):
    with scratch_folder(spark, "trial") as other_dir:
        with pytest.raises(KeyError), scratch_folder(spark, "trial") as failed_dir:
            raise KeyError
        assert failed_dir.path.startswith(get_shared_dir(spark))
        assert (other_dir.exists(), failed_dir.exists()) == (True, False)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "topicpulse.trial": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("topicpulse.trial", None) is None
