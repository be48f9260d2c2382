"""Streams of arriving event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import DELIVERED_SCHEMA, EVENT_SCHEMA
from ..sources.files import FILE_OPTIONS


def event_file_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema=DELIVERED_SCHEMA,
) -> DataFrame:
    """Rows of the event files arriving in ``folder`` (optionally only names matching ``glob``).

    The schema is fixed, so nothing is inferred per file. CSV files are read with
    the options of all delivered files, and ``source_file`` is the name of the
    file each row arrived in.
    """
    delivered_csv = fmt == "csv" and schema is DELIVERED_SCHEMA
    reader = spark.readStream.schema(EVENT_SCHEMA if delivered_csv else schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.options(**FILE_OPTIONS)
    stream = reader.load(folder)
    if delivered_csv:
        stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    return stream
