"""Text rules for raw event lines and delivered file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Layout of an event time in the files; what follows the 19 characters (" UTC") is ignored.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_WIDTH = 19

#: White space trimmed from raw fields: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

#: A plain decimal number: digits, an optional leading minus, an optional point followed by digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

#: English month abbreviations used in delivered file names such as ``2023-Oct.csv``.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

#: Delivered file names: four-digit year, a hyphen, a month abbreviation, ``.csv``.
FILE_NAME_PATTERN = r"^([0-9]{4})-([A-Za-z]{3})\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def trimmed_or_null(c: str | Column) -> Column:
    """Text without surrounding white space; empty text becomes NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def utc_time_prefix(c: str | Column) -> Column:
    """The first 19 characters read as ``yyyy-MM-dd HH:mm:ss`` in UTC; NULL if they are not a real time."""
    prefix = F.substring(_col(c), 1, EVENT_TIME_WIDTH)
    return F.when(
        F.length(prefix) == EVENT_TIME_WIDTH,
        F.try_to_timestamp(F.concat(prefix, F.lit(" +0000")), F.lit(EVENT_TIME_FORMAT + " Z")),
    )


def is_plain_decimal(c: str | Column) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def session_number(c: str | Column) -> Column:
    """The first 15 hex digits of the MD5 of the text, as an unsigned number (0 to 16^15-1)."""
    return F.conv(F.substring(F.md5(_col(c)), 1, 15), 16, 10).cast("bigint")


def file_period(c: str | Column = "source_file") -> Column:
    """``yyyy-MM`` named by a file called ``YYYY-Mon.csv``; NULL for any other name.

    The pattern is matched once, as this runs for every row: only a name that fits it has a month in the map.
    """
    months = F.create_map(*[F.lit(text) for number, name in enumerate(MONTH_ABBREVIATIONS, 1) for text in (name, f"{number:02}")])
    month = F.try_element_at(months, F.regexp_extract(_col(c), FILE_NAME_PATTERN, 2))
    return F.concat(F.substring(_col(c), 1, 4), F.lit("-"), month)
