"""Readers for the staged feed tables (one Parquet dataset per feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staged feeds and the bronze table each one loads into.
FEEDS = {
    "events": "export_events",
    "events_list": "event_types",
    "cohorts": "cohorts",
    "average_session_length": "session_length_daily",
    "annotations": "annotations",
    "active_users": "active_users_daily",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one staged table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_events")


def event_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_types")
