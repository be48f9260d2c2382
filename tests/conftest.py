"""Shared fixtures: one local Spark session, the test data folder and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("shop_events", "archive_events", "event_lines", "cluster_profiles")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the small odd copy)."""
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shopper-insights-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopper-insights-test-"))
    yield session


@pytest.fixture
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="shopper-insights-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return connection


def _normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=_sort_key)


DUCK_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
    "array<double>": "DOUBLE[]",
}


def assert_same_as_sql(spark_df, folder: str, sql: str) -> None:
    """The DataFrame equals the SQL result: same column names and types, same multiset of rows."""
    relation = duck(folder).sql(sql)
    assert spark_df.columns == relation.columns
    spark_types = [DUCK_TYPES.get(t, t) for _, t in spark_df.dtypes]
    assert spark_types == [str(t) for t in relation.types]
    expected = normal_rows(relation.fetchall())
    actual = normal_rows(spark_df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
