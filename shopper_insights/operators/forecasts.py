"""Forecasts of product interest from earlier months."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import rows
from ..functions.time import month_number
from ..schema import CART, VIEW
from .filters import of_type

#: Earlier months that a way of forecasting is tried on.
TRIAL_MONTHS = 3


@dataclass(frozen=True)
class Blend:
    """One way to forecast: an average of earlier months, moved along with the product's category.

    A month counts ``keep`` times as much as the one after it (1: all alike, 0: only the last). ``follow`` is the share
    of the category's own movement, its last month against its average, that each of its products is taken to join.
    """

    keep: float
    follow: float


BLENDS = [Blend(keep, follow) for keep, follow in product((1.0, 0.8, 0.5, 0.2), (0.0, 0.5, 1.0))]


def monthly_interest(events: DataFrame) -> DataFrame:
    """Views and cart additions per product, category and UTC month."""
    return of_type(events, VIEW, CART).groupBy("product_id", "category_id", month_number("event_time").alias("month")).agg(rows().alias("interest"))


def blended_forecasts(interest: DataFrame, months: list[int], blends: list[Blend]) -> DataFrame:
    """Interest in every known product in each of the ``months`` (``actual``) and its forecast by each blend.

    A forecast for a month uses earlier months alone; the columns are ``forecast_0`` and so on.
    """
    first = F.lit(interest.agg(F.min("month")).first()[0])
    seen = interest.withColumn("target", F.explode(F.lit(months))).where("month <= target")
    lag = F.col("target") - F.col("month")
    keeps = sorted({blend.keep for blend in blends})

    def level(keep: float) -> Column:
        weights = F.aggregate(F.sequence(F.lit(1), F.col("target") - first), F.lit(0.0), lambda total, n: total + F.pow(F.lit(keep), n - 1))
        return F.sum(F.when(lag >= 1, F.pow(F.lit(keep), lag - 1) * F.col("interest"))) / weights

    products = seen.groupBy("product_id", "category_id", "target").agg(
        F.coalesce(F.sum(F.when(lag == 0, F.col("interest"))), F.lit(0)).alias("actual"),
        F.coalesce(F.sum(F.when(lag == 1, F.col("interest"))), F.lit(0)).alias("last"),
        *(level(keep).alias(f"level_{i}") for i, keep in enumerate(keeps)),
    ).where("level_0 is not null")
    movement = [F.coalesce(F.try_divide(F.sum("last"), F.sum(f"level_{i}")), F.lit(1.0)).alias(f"movement_{i}") for i in range(len(keeps))]
    categories = products.groupBy("category_id", "target").agg(*movement)
    same = F.col("products.category_id").eqNullSafe(F.col("categories.category_id")) & (F.col("products.target") == F.col("categories.target"))
    both = products.alias("products").join(categories.alias("categories"), same)
    forecasts = [
        (F.col(f"level_{i}") * F.pow(f"movement_{i}", F.lit(blend.follow))).alias(f"forecast_{number}")
        for number, blend in enumerate(blends) for i in [keeps.index(blend.keep)]
    ]
    return both.select("product_id", "products.category_id", "products.target", "actual", *forecasts)


def best_blend(interest: DataFrame, month: int) -> Blend:
    """The blend whose forecasts for the months before ``month`` were off by the least in all.

    Without a month to try them on it is the plain average.
    """
    first = interest.agg(F.min("month")).first()[0]
    months = list(range(max(month - TRIAL_MONTHS, first + 1), month)) if first is not None else []
    if not months:
        return BLENDS[0]
    tried = blended_forecasts(interest.where(F.col("month") < month), months, BLENDS)
    errors = tried.agg(*(F.sum(F.abs(F.col("actual") - F.col(f"forecast_{i}"))) for i in range(len(BLENDS)))).first()
    return BLENDS[min(range(len(BLENDS)), key=lambda i: errors[i] or 0.0)]


def forecast_interest(interest: DataFrame, month: int, blend: Blend) -> DataFrame:
    """Every product known before the month, with its ``actual_interest`` (0 if none) and ``forecast_interest``."""
    found = blended_forecasts(interest, [month], [blend])
    return found.select("product_id", "category_id", F.col("actual").alias("actual_interest"), F.col("forecast_0").alias("forecast_interest"))
