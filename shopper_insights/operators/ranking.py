"""Deterministic top-k, overall or within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, n: int, order: Sequence[Column], by: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (within each ``by`` group), optionally numbered from 1.

    Without groups this is a sort with a limit, which Spark runs as a per-partition
    top-k; with groups it is ``row_number() <= n``, which Spark pre-filters on the
    map side before the shuffle.
    """
    if by:
        number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = df.withColumn("_position", number).where(F.col("_position") <= n)
        if position:
            return ranked.withColumnRenamed("_position", position)
        return ranked.drop("_position")
    limited = df.orderBy(*order).limit(n)
    if position:
        # At most n rows reach this window.
        limited = limited.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return limited
