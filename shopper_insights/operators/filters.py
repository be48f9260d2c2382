"""Row filters over the event table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import month_bounds, time_of_day_micros, utc_micros_of_day, utc_period
from ..schema import DELIVERED_COLUMNS

#: Night runs from midnight through six in the morning, both ends included.
NIGHT_START, NIGHT_END = "00:00:00", "06:00:00"


def of_type(events: DataFrame, *types: str) -> DataFrame:
    """Rows whose event type is exactly one of ``types``; a NULL type never matches."""
    return events.where(F.col("event_type").isin(list(types)))


def night_events(events: DataFrame, start: str = NIGHT_START, end: str = NIGHT_END) -> DataFrame:
    """Rows whose UTC time of day lies in ``[start, end]``."""
    micros = utc_micros_of_day("event_time")
    return events.where(micros.between(time_of_day_micros(start), time_of_day_micros(end)))


def in_month(events: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one UTC calendar month (half-open range, so it reaches the Parquet scan)."""
    start, end = month_bounds(year, month)
    return events.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))


def with_period(events: DataFrame) -> DataFrame:
    """Add ``period``, the ``yyyy-MM`` UTC month of the event."""
    return events.withColumn("period", utc_period("event_time"))


def head_events(events: DataFrame, n: int = 1000, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by time and then every other column, NULLs last: a repeatable sample."""
    if order is None:
        order = ["event_time", "user_id", "user_session", "product_id", "event_type", "price",
                 "category_id", "category_code", "brand", "source_file"]
        order = [c for c in order if c in events.columns]
        order += [c for c in events.columns if c not in order]
    return events.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def event_columns(events: DataFrame) -> list[str]:
    """The delivered columns present in ``events``, in file order."""
    return [c for c in DELIVERED_COLUMNS if c in events.columns]


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

NIGHT_EVENTS_SQL = """
SELECT * FROM shop_events WHERE CAST(timezone('UTC', event_time) AS TIME) <= TIME '06:00:00'
"""

MONTH_EVENTS_SQL = """
SELECT * FROM shop_events
WHERE event_time >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

EVENTS_OF_TYPE_SQL = "SELECT * FROM shop_events WHERE event_type IN ('purchase', 'discount_purchase')"

HEAD_EVENTS_SQL = """
SELECT * FROM shop_events
ORDER BY event_time, user_id, user_session, product_id, event_type, price, category_id, category_code, brand,
         source_file NULLS LAST
LIMIT 1000
"""
