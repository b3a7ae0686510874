"""Queries that reconstruct dashboard history from the log of published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.batch import exports
from topicpulse.operators.dashboards import find_outages
from topicpulse.operators.payloads import PayloadDecoder
from topicpulse.sources.tables import Tables
from topicpulse.storage.workspace import new_run_path


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sentiment values from every accepted form-encoded or JSON payload."""
    tables = Tables(spark, data_dir)
    decoded = PayloadDecoder(tables.topic_dim, tables.region_dim).decode(
        tables.payloads
    )
    cells = decoded.select("*", F.inline("cells"))
    return cells.select(
        "payload_id", "region", "topic", "dashboard_id", "received_at", "sentiment"
    )


def national_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each national dashboard's time series, sampled every 5 seconds."""
    tables = Tables(spark, data_dir)
    return exports.national_charts(
        tables.payloads, tables, new_run_path(spark, "charts")
    )


def regional_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each regional dashboard's time series, sampled every 10 seconds."""
    tables = Tables(spark, data_dir)
    return exports.regional_charts(
        tables.payloads, tables, new_run_path(spark, "charts")
    )


def leader_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each regional dashboard's leader map, sampled every 10 seconds."""
    tables = Tables(spark, data_dir)
    return exports.leader_maps(
        tables.payloads, tables, new_run_path(spark, "leader-maps")
    )


def dashboard_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a dashboard showed stale data because no valid snapshot arrived."""
    tables = Tables(spark, data_dir)
    return find_outages(
        tables.payloads, PayloadDecoder(tables.topic_dim, tables.region_dim)
    )
