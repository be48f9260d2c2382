"""One event history across the archive, the current files and newly parsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_period
from ..schema import EVENT_COLUMNS
from .conform import conform_archive_events
from .lines import parse_event_lines


def event_history(archive: DataFrame, current: DataFrame, lines: DataFrame) -> DataFrame:
    """Union, repeats kept, of the three sources with ``period`` and ``origin``."""
    parts = [
        conform_archive_events(archive).withColumn("origin", F.lit("archive")),
        current.select(*EVENT_COLUMNS).withColumn("origin", F.lit("shop")),
        parse_event_lines(lines).select(*EVENT_COLUMNS).withColumn("origin", F.lit("lines")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.select(*EVENT_COLUMNS, utc_period("event_time").alias("period"), "origin")


def union_events(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` of event tables matched by column name; repeats stay."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# DuckDB SQL (tables as views named after them) stating the same result; the tests compare the function with it.


def _event_history_sql() -> str:
    from .conform import CONFORM_ARCHIVE_EVENTS_SQL
    from .lines import PARSE_EVENT_LINES_SQL

    columns = ", ".join(EVENT_COLUMNS)
    return f"""
SELECT {columns}, strftime(timezone('UTC', event_time), '%Y-%m') AS period, origin FROM (
  SELECT {columns}, 'archive' AS origin FROM ({CONFORM_ARCHIVE_EVENTS_SQL})
  UNION ALL SELECT {columns}, 'shop' AS origin FROM shop_events
  UNION ALL SELECT {columns}, 'lines' AS origin FROM ({PARSE_EVENT_LINES_SQL})
)
"""


EVENT_HISTORY_SQL = _event_history_sql()
