"""Distinct visitors of spans of days, estimated from one mergeable summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date

#: Base-2 logarithm of a summary's size; 14 keeps the standard error of an estimate below 1%.
SUMMARY_SIZE = 14


def daily_visitor_summaries(events: DataFrame) -> DataFrame:
    """One HyperLogLog summary of the users seen on each UTC ``date``.

    Repeated rows and rows without a user change nothing; rows without a time belong to no day and are left out.
    """
    dated = events.where(F.col("event_time").isNotNull()).select(utc_date("event_time").alias("date"), "user_id")
    return dated.groupBy("date").agg(F.hll_sketch_agg("user_id", F.lit(SUMMARY_SIZE)).alias("visitors"))


def merge_visitor_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per ``date`` from any number of them; merging one twice changes nothing."""
    return summaries.groupBy("date").agg(F.hll_union_agg("visitors").alias("visitors"))


def rolling_visitors(summaries: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """For every date from the first to the last, the visitors of the last 7, 30 ... days, that date included.

    Every summary goes to the dates that it counts for, so the work depends on the number of days alone.
    Dates without events are returned too. A table without summaries gives no rows.
    """
    first_last = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    dates = first_last.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("date"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    counted = summaries.select("date", "visitors", ages).withColumn("date", F.date_add("date", F.col("age")))
    merged = counted.groupBy("date").agg(
        *[F.hll_union_agg(F.when(F.col("age") < span, F.col("visitors"))).alias(f"visitors_{span}_days") for span in spans]
    )
    names = [f"visitors_{span}_days" for span in spans]
    estimates = [F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("bigint").alias(name) for name in names]
    return dates.join(merged, "date", "left").select("date", *estimates)
