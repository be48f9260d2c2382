"""Stored tables of a data folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of the current monthly files, with the file each row came in."""
    return read_table(spark, folder, "shop_events")


def archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """Older events as read with inferred types (numeric ids are integers)."""
    return read_table(spark, folder, "archive_events")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the newest file, every field as text, keyed by ``line_id``."""
    return read_table(spark, folder, "event_lines")


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cluster feature means of earlier user clustering runs."""
    return read_table(spark, folder, "cluster_profiles")
