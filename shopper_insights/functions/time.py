"""UTC calendar parts of an event time.

Every part is computed from the instant's epoch seconds, so results are the same
whatever ``spark.sql.session.timeZone`` the caller runs with: an hour of day is
always a UTC hour and a period is always a UTC calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def _col(ts: str | Column) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def epoch_seconds(ts: str | Column = "event_time") -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC (floor)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: str | Column = "event_time") -> Column:
    """The UTC calendar date of an instant, as a ``DateType``."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column = "event_time") -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_micros_of_day(ts: str | Column = "event_time") -> Column:
    """Microseconds since the last UTC midnight."""
    return F.pmod(F.unix_micros(_col(ts)), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))


def utc_day_of_month(ts: str | Column = "event_time") -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_month(ts: str | Column = "event_time") -> Column:
    return F.month(utc_date(ts))


def utc_year(ts: str | Column = "event_time") -> Column:
    return F.year(utc_date(ts))


def utc_period(ts: str | Column = "event_time") -> Column:
    """The ``yyyy-MM`` UTC month of an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def month_number(ts: str | Column = "event_time") -> Column:
    """Consecutive number of the UTC month, 12 * year + month, so that months can be counted back."""
    return utc_year(ts) * 12 + utc_month(ts)


def hour_window_start(ts: str | Column = "event_time") -> Column:
    """Start of the whole UTC hour containing the instant."""
    seconds = epoch_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def time_of_day_micros(text: str) -> int:
    """``HH:mm:ss`` as microseconds after midnight."""
    hours, minutes, seconds = (int(part) for part in text.split(":"))
    return ((hours * 60 + minutes) * 60 + seconds) * MICROS_PER_SECOND


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the next one, in UTC."""
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end
