"""Stored summaries that a new event file extends, renewing only the days or months it touches.

Merging the same rows again changes nothing, so a stopped run is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import price_history, visitors
from ..sources.sinks import kept, read_written, write_partitioned, write_table


def renew(new: DataFrame, path: str, by: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``new`` rows into the table at ``path``, partitioned by ``by``; returns the touched partitions as stored now.

    A first delivery is written straight to ``path``. Later ones are first written elsewhere, so the table is never read
    while its partitions are replaced. Only names of touched partitions reach the driver, so that no other one is read.
    """
    try:
        held = read_written(new.sparkSession, path, schema=new.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        merged = merge(new)
        write_partitioned(merged.hint("rebalance", by), path, by=[by])
        return read_written(new.sparkSession, path, schema=merged.schema)
    new = kept(new, "new_rows")
    touched = [value for (value,) in new.select(by).distinct().collect()]
    renewed = kept(merge(new.unionByName(held.where(F.col(by).isin(touched)))), "renewed_rows")
    write_partitioned(renewed.hint("rebalance", by), path, by=[by])
    return renewed


def rolling_visitors(events: DataFrame, path: str) -> DataFrame:
    """Visitors of the last 7 and 30 days for every date, after ``events`` were added to the daily summaries at ``path``.

    Events of earlier calls aren't needed again.
    """
    summaries = visitors.daily_visitor_summaries(events)
    renew(summaries, path, "date", visitors.merge_visitor_summaries)
    return visitors.rolling_visitors(read_written(events.sparkSession, path, schema=summaries.schema))


def product_price_history(events: DataFrame, path: str) -> DataFrame:
    """Every product's price periods, after ``events`` were added to the history stored at ``path``.

    ``points`` has the price of each instant and ``changes`` those that differ from the one before on their day, both by
    month. Only touched months are renewed there; ``periods`` is then written anew from all changes.
    """
    points = renew(price_history.price_points(events), f"{path}/points", "period", price_history.merge_price_points)
    changes = price_history.daily_price_changes(points)
    write_partitioned(changes.hint("rebalance", "period"), f"{path}/changes", by=["period"])
    periods = price_history.price_periods(read_written(events.sparkSession, f"{path}/changes", schema=changes.schema))
    write_table(periods, f"{path}/periods")
    return read_written(events.sparkSession, f"{path}/periods", schema=periods.schema)
