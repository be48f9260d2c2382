"""Append arriving events to the month-partitioned event table exactly once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ..operators.filters import with_period
from ..schema import DELIVERED_COLUMNS

#: Months that a task writes side by side, so that it need not sort its rows first; only rows of further months are sorted.
OPEN_MONTHS = 24
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def stream_event_files(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> DataFrame:
    """Append every arriving row, with ``period``, to a Parquet table partitioned by period.

    The file sink records each committed micro-batch in the table's own log and
    the source offsets in ``checkpoint``; after a stop at any moment a restart
    resumes from the last committed batch, so no row is lost or written twice.
    No watermark is set: late rows are accepted and land in their own month.
    Returns the stored table (read through the sink's log) once the available
    input is processed; with ``available_now=False`` it returns immediately
    after starting a continuously running query.
    """
    spark = stream.sparkSession
    dated = with_period(stream)
    writer = (
        dated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("period")
        .outputMode("append")
    )
    if available_now:
        before = spark.conf.get(OPEN_FILES)
        spark.conf.set(OPEN_FILES, OPEN_MONTHS)
        try:
            writer.trigger(availableNow=True).start(table_path).awaitTermination()
        finally:
            spark.conf.set(OPEN_FILES, before)
    else:
        writer.start(table_path)
    try:
        stored = spark.read.parquet(table_path)
    except AnalysisException:
        # Nothing has arrived yet, so no batch has written the table.
        stored = spark.createDataFrame([], dated.schema)
    return stored.select(*[c for c in DELIVERED_COLUMNS if c in stored.columns], "period")


# DuckDB SQL (tables as views named after them) stating the final table; the tests compare the stream with it.

STREAM_EVENT_FILES_SQL = "SELECT *, strftime(timezone('UTC', event_time), '%Y-%m') AS period FROM shop_events"
