"""Counts, sums and ratios with the NULL rules the reports use.

Price sums are taken over exact decimals and only then turned back into a
double: the result does not depend on the order rows reach the aggregate, so it
is the same on every partitioning and rerun, and a spend tier is decided on the
exact total. A price that is exactly a whole number of ten-thousandths (every
shop price) is summed as a count of those units in a long, which costs little
more than a double sum; only other values take the slower decimal cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: One price as an exact decimal: sixteen integer digits, ten decimals.
EXACT_DECIMAL = T.DecimalType(26, 10)
#: Prices with at most this many decimals are summed as whole units in a long.
UNIT_DECIMALS = 4
#: Below this magnitude, distinct numbers of ten-thousandths are distinct doubles.
UNIT_LIMIT = 1e11
#: Units are summed in two parts, of which the lower has this many bits.
LOW_BITS = 20


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))


def type_count(event_type: str, column: str = "event_type") -> Column:
    """Rows whose event type is exactly ``event_type`` (case and spaces matter)."""
    return F.count_if(F.col(column) == F.lit(event_type))


def zero_as_null(c: str | Column) -> Column:
    return F.nullif(_col(c), F.lit(0))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def decimal_sum(c: str | Column) -> Column:
    """Exact sum of non-NULL values as a decimal; NULL when there are none.

    A value equal to ``rint(x * 10^4) / 10^4`` (and below ``UNIT_LIMIT``) is
    exactly that many ten-thousandths, so those units are summed as longs, their
    high and low bits apart so that neither sum can overflow; the remaining
    values are cast to decimals. All parts are exact.
    """
    x = _col(c)
    units = F.rint(x * float(10**UNIT_DECIMALS))
    whole = (F.abs(x) < F.lit(UNIT_LIMIT)) & (units / float(10**UNIT_DECIMALS) == x)
    units = F.when(whole, units).cast("long")
    high = F.sum(F.shiftright(units, LOW_BITS)).cast(T.DecimalType(20, 0)) * F.lit(1 << LOW_BITS).cast(T.DecimalType(7, 0))
    low = F.sum(units.bitwiseAND(F.lit((1 << LOW_BITS) - 1))).cast(T.DecimalType(20, 0))
    unit_total = (high + low).cast(T.DecimalType(24, 0)) / F.lit(10**UNIT_DECIMALS).cast(T.DecimalType(5, 0))
    other_total = F.sum(F.when(~whole, x.cast(EXACT_DECIMAL)))
    return F.when(F.count(x) > 0, F.coalesce(unit_total, F.lit(0)) + F.coalesce(other_total, F.lit(0)))


def exact_sum(c: str | Column) -> Column:
    """Exact sum of non-NULL values, as a double; NULL when there are none."""
    return decimal_sum(c).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of non-NULL values from their exact sum; NULL when there are none."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))


def when_type(event_type: str, value: str | Column, column: str = "event_type") -> Column:
    """``value`` on rows of the given type, NULL elsewhere; feeds filtered aggregates."""
    return F.when(F.col(column) == F.lit(event_type), _col(value))
