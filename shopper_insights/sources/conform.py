"""Bring events read in other ways to the fixed event schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import utc_time_prefix
from ..schema import EVENT_SCHEMA


def conform_events(df: DataFrame, mapping: Mapping[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and cast columns to the nine fixed event columns, in order, before those to ``keep`` as they are.

    ``mapping`` names the input column for an event column when they differ.
    Numbers become their decimal text, text times are read as UTC
    ``yyyy-MM-dd HH:mm:ss``, and a value that does not fit becomes NULL.
    """
    mapping = dict(mapping or {})
    columns = []
    for field in EVENT_SCHEMA.fields:
        source = mapping.get(field.name, field.name)
        value = F.col(source) if source in df.columns else F.lit(None)
        source_type = df.schema[source].dataType if source in df.columns else T.NullType()
        if isinstance(field.dataType, T.TimestampType) and isinstance(source_type, T.StringType):
            value = utc_time_prefix(value)
        elif isinstance(field.dataType, T.StringType):
            value = value.cast("string")
        else:
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns, *keep)


def conform_archive_events(archive: DataFrame) -> DataFrame:
    """Archived events with integer ids, as the fixed event schema (ids become decimal text)."""
    return conform_events(archive)


# DuckDB SQL (tables as views named after them) stating the same result; the tests compare the function with it.

CONFORM_ARCHIVE_EVENTS_SQL = """
SELECT event_time, event_type, product_id::VARCHAR AS product_id, category_id::VARCHAR AS category_id,
       category_code, brand, price, user_id::VARCHAR AS user_id, user_session
FROM archive_events
"""
