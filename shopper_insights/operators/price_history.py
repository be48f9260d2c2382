"""Periods in which a product kept its price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date, utc_period


def price_points(events: DataFrame) -> DataFrame:
    """The price of each product at each instant it was seen with one, with its ``period`` (month).

    0.0 is a price. Rows without a product, a time or a price are left out. Repeated rows and several prices of one
    instant stay until ``merge_price_points`` brings them together, so that stored and new points are grouped only once.
    """
    return events.select("product_id", "event_time", "price").dropna().withColumn("period", utc_period("event_time"))


def merge_price_points(points: DataFrame) -> DataFrame:
    """One point per product and instant, with the lowest price, from any number of them; repeated rows change nothing.

    The month follows from the time, so it's added to the grouped points instead of being a part of every group's key.
    """
    lowest = points.groupBy("product_id", "event_time").agg(F.min("price").alias("price"))
    return lowest.withColumn("period", utc_period("event_time"))


def _changes(points: DataFrame, *by: str | Column) -> DataFrame:
    """The first point of each group ``by`` and every later one whose price differs from the one before."""
    before = F.lag("price").over(Window.partitionBy(*by).orderBy("event_time"))
    return points.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("price"))).drop("before")


def daily_price_changes(points: DataFrame) -> DataFrame:
    """Each product's first price of every day and its changes within the day, so a hot product is split by day."""
    return _changes(points, "product_id", utc_date("event_time"))


def price_periods(changes: DataFrame) -> DataFrame:
    """Unbroken periods of one price from the changes of all days; a product's last period has no end.

    A day's last change names the price that the next day starts from, so no other points are needed.
    """
    until = F.lead("event_time").over(Window.partitionBy("product_id").orderBy("event_time"))
    starts = _changes(changes, "product_id")
    return starts.select("product_id", "price", F.col("event_time").alias("valid_from"), until.alias("valid_to"))


# DuckDB SQL (tables as views named after them) stating the history of all events.


def _product_price_history_sql() -> str:
    from ..sources.history import EVENT_HISTORY_SQL

    return f"""
WITH points AS (SELECT product_id, event_time, min(price) AS price FROM ({EVENT_HISTORY_SQL}) WHERE price IS NOT NULL GROUP BY 1, 2),
     starts AS (SELECT * FROM points
                QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time))
SELECT product_id, price, event_time AS valid_from, lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to
FROM starts
"""


PRODUCT_PRICE_HISTORY_SQL = _product_price_history_sql()
