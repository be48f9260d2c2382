"""When things happen: purchases and discounted purchases by UTC hour and day, peaks, file lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import rows
from ..functions.text import file_period
from ..functions.time import utc_day_of_month, utc_hour, utc_period
from ..schema import DISCOUNT_PURCHASE, PURCHASE
from .filters import of_type
from .ranking import top_rows


def time_histogram(events: DataFrame, bucket: Column, name: str, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Rows per time bucket; empty buckets have no row, NULL times are skipped."""
    result = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(*by, bucket.alias(name))
        .agg(rows().alias("count"))
    )
    return result.orderBy(*by, name) if ordered else result


def by_hour(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    return time_histogram(events, utc_hour("event_time"), "hour", by, ordered)


def by_day(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    return time_histogram(events, utc_day_of_month("event_time"), "day", by, ordered)


def purchases_by_hour(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Purchases per UTC hour of day; months pool together unless ``by`` separates them."""
    return by_hour(of_type(events, PURCHASE), by, ordered)


def purchases_by_day(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Purchases per UTC day of month."""
    return by_day(of_type(events, PURCHASE), by, ordered)


def discounts_by_hour(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """``discount_purchase`` events per UTC hour of day."""
    return by_hour(of_type(events, DISCOUNT_PURCHASE), by, ordered)


def discounts_by_day(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """``discount_purchase`` events per UTC day of month."""
    return by_day(of_type(events, DISCOUNT_PURCHASE), by, ordered)


def peak_purchase_hours(events: DataFrame, n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` busiest purchase hours; the earlier hour wins a tie."""
    hours = purchases_by_hour(events, by, ordered=False)
    return top_rows(hours, n, [F.desc("count"), F.asc("hour")], by, position="position")


def peak_purchase_days(events: DataFrame, n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` busiest purchase days of the month; the earlier day wins a tie."""
    days = purchases_by_day(events, by, ordered=False)
    return top_rows(days, n, [F.desc("count"), F.asc("day")], by, position="position")


def timing_table(hours: DataFrame, days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hour and day histograms stacked as ``kind``, ``bucket``, ``count``."""
    return hours.select(*by, F.lit("hour").alias("kind"), F.col("hour").alias("bucket"), "count").unionByName(
        days.select(*by, F.lit("day").alias("kind"), F.col("day").alias("bucket"), "count")
    )


def file_period_reconciliation(events: DataFrame) -> DataFrame:
    """Rows per delivered file and UTC event month, flagging rows that arrived a month late or more."""
    counted = events.groupBy("source_file", utc_period("event_time").alias("event_period")).agg(
        rows().alias("row_count")
    )
    named = file_period("source_file")
    return counted.select(
        "source_file",
        "event_period",
        named.alias("file_period"),
        "row_count",
        (F.col("event_period") < named).alias("is_late"),
    )


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.


def _histogram_sql(event_type: str, part: str, name: str) -> str:
    return f"""
SELECT {part}(timezone('UTC', event_time))::INTEGER AS {name}, count(*) AS count
FROM shop_events WHERE event_type = '{event_type}' AND event_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


PURCHASES_BY_HOUR_SQL = _histogram_sql("purchase", "hour", "hour")
PURCHASES_BY_DAY_SQL = _histogram_sql("purchase", "day", "day")
DISCOUNTS_BY_HOUR_SQL = _histogram_sql("discount_purchase", "hour", "hour")
DISCOUNTS_BY_DAY_SQL = _histogram_sql("discount_purchase", "day", "day")

PEAK_PURCHASE_HOURS_SQL = f"""
SELECT hour, count, (row_number() OVER (ORDER BY count DESC, hour))::INTEGER AS position
FROM ({PURCHASES_BY_HOUR_SQL}) QUALIFY position <= 3
"""

PEAK_PURCHASE_DAYS_SQL = f"""
SELECT day, count, (row_number() OVER (ORDER BY count DESC, day))::INTEGER AS position
FROM ({PURCHASES_BY_DAY_SQL}) QUALIFY position <= 3
"""

FILE_PERIOD_RECONCILIATION_SQL = """
WITH counted AS (
  SELECT source_file, strftime(timezone('UTC', event_time), '%Y-%m') AS event_period, count(*) AS row_count
  FROM shop_events GROUP BY 1, 2
), named AS (
  SELECT *, list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                          regexp_extract(source_file, '^([0-9]{4})-([A-Za-z]{3})\\.csv$', 2)) AS month_number,
         regexp_extract(source_file, '^([0-9]{4})-([A-Za-z]{3})\\.csv$', 1) AS year_text
  FROM counted
)
SELECT source_file, event_period,
       CASE WHEN month_number > 0 THEN year_text || '-' || lpad(month_number::VARCHAR, 2, '0') END AS file_period,
       row_count,
       event_period < (CASE WHEN month_number > 0 THEN year_text || '-' || lpad(month_number::VARCHAR, 2, '0') END) AS is_late
FROM named
"""
