"""Delivered event files: comma-separated with a header, one file per month named ``YYYY-Mon.csv``.

A quote inside a text is doubled. An empty field is NULL, an empty text stands in quotes. Texts may hold line breaks
if the reader is told so (``multi_line``); each file, or part of a file, is then read by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import file_period
from ..schema import EVENT_SCHEMA
from .conform import conform_events

#: How the files write an event time: whole seconds followed by `` UTC``.
FILE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss z"


#: Stands for an empty field while reading, so that NULL and empty text stay apart; no text is equal to it.
EMPTY_FIELD = "\0"


#: How delivered files are read, whether at once or as a stream of arriving ones.
TEXT_OPTIONS = {"header": True, "escape": '"', "nullValue": EMPTY_FIELD}
FILE_OPTIONS = {**TEXT_OPTIONS, "timestampFormat": FILE_TIMESTAMP_FORMAT}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_events(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Event files with the fixed schema; a field that does not fit its type reads as NULL."""
    reader = spark.read.options(**FILE_OPTIONS, mode="PERMISSIVE", multiLine=multi_line).schema(EVENT_SCHEMA)
    return reader.csv(_paths(paths))


def file_name():
    """The name of the file each row was read from. A file may be stored as a folder of parts, which then has its name.

    The path is cut at its slashes before anything is decoded: this runs for every row, and a pattern that looks for the
    name in a long path takes several times as long as reading the row.
    """
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    named = F.when(folder.endswith(".csv") & (folder != ".csv"), folder).otherwise(F.substring_index(path, "/", -1))
    return F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B")))


def read_event_files(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Many monthly files (a list or a glob) as one table, with the name of each row's file."""
    return read_events(spark, paths, multi_line).withColumn("source_file", file_name())


def read_events_inferred(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Event files with inferred types (costs a full pass), conformed to the fixed schema, with each row's file.

    A text column whose every value reads as a number or a time loses its spelling, such as leading zeros.
    """
    read = spark.read.options(**FILE_OPTIONS, inferSchema=True, multiLine=multi_line).csv(_paths(paths))
    return conform_events(read.withColumn("source_file", file_name()), keep=["source_file"])


def read_events_raw(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Event files with every field as text, as written, with each row's file."""
    read = spark.read.options(**TEXT_OPTIONS, multiLine=multi_line).csv(_paths(paths))
    return read.withColumn("source_file", file_name())


def schemaless_events(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Event files read without a schema in both ways (``reading``: ``inferred``, ``text``), in the fixed schema."""
    text = conform_events(read_events_raw(spark, paths, multi_line), keep=["source_file"])
    readings = {"inferred": read_events_inferred(spark, paths, multi_line), "text": text}
    one, two = (read.select(F.lit(name).alias("reading"), "*") for name, read in readings.items())
    return one.unionByName(two)


def with_source_period(events: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Add ``period`` (``yyyy-MM``) taken from the month in each row's file name."""
    return events.withColumn("period", file_period(file_column))
