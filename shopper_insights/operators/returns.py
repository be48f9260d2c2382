"""Which users come back, or buy again, in a month: learned from what they did in the months before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import rows, type_count
from ..functions.time import SECONDS_PER_DAY, epoch_seconds, month_number, utc_date
from ..schema import CART, PURCHASE

#: Months before the one to predict that a model learns from, and how far back it sees single months.
TRAINING_MONTHS = 3
SINGLE_MONTHS = 3

COUNTS = ("events", "days", "carts", "purchases")
FEATURES = (*(f"{name}_{lag}" for name in COUNTS for lag in range(1, SINGLE_MONTHS + 1)), *COUNTS, "months", "idle_days", "known_days")


def monthly_activity(events: DataFrame) -> DataFrame:
    """One row per user and UTC month: events, days with events, carts, purchases, first and last day of activity.

    Everything a model needs is summed from these rows, so events are read once.
    """
    return events.groupBy("user_id", month_number("event_time").alias("month")).agg(
        rows().alias("events"),
        F.count_distinct(utc_date("event_time")).alias("days"),
        type_count(CART).alias("carts"),
        type_count(PURCHASE).alias("purchases"),
        F.min(epoch_seconds("event_time")).alias("first_second"),
        F.max(epoch_seconds("event_time")).alias("last_second"),
    )


def user_histories(activity: DataFrame, months: Sequence[int], counted: str) -> DataFrame:
    """Every user's ``FEATURES`` before each of the ``months``, and whether the user ``returned`` in it.

    ``counted`` is ``events`` or ``purchases``: only users with some before the month have a row, and only they count
    as a return. All features but the last come from earlier months; counts are logarithms.
    """
    rows_seen = activity.withColumn("target", F.explode(F.lit(list(months)))).where("month <= target")
    lag = F.col("target") - F.col("month")
    start = F.unix_seconds(F.make_timestamp_ltz(F.floor((F.col("target") - 1) / 12), (F.col("target") - 1) % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))

    def total(name: str, when):
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))

    earlier = lag >= 1
    singles = [F.log1p(total(name, lag == n)).alias(f"{name}_{n}") for name in COUNTS for n in range(1, SINGLE_MONTHS + 1)]
    histories = rows_seen.groupBy("user_id", "target").agg(
        total(counted, earlier).alias("counted"),
        (total(counted, lag == 0) > 0).alias("returned"),
        *singles,
        *(F.log1p(total(name, earlier)).alias(name) for name in COUNTS),
        F.count_if(earlier).cast("double").alias("months"),
        F.log1p((F.min(start) - F.max(F.when(earlier, F.col("last_second")))) / SECONDS_PER_DAY).alias("idle_days"),
        F.log1p((F.min(start) - F.min(F.when(earlier, F.col("first_second")))) / SECONDS_PER_DAY).alias("known_days"),
    )
    return histories.where("counted > 0").drop("counted")


def fit_returns(activity: DataFrame, month: int, counted: str) -> PipelineModel:
    """A logistic regression on the months before ``month``, each predicted from the ones before it.

    Where there is no earlier month to learn from, the model says one half for every user.
    """
    first = activity.agg(F.min("month")).first()[0]
    months = range(max(month - TRAINING_MONTHS, month if first is None else first + 1), month)
    known = user_histories(activity.where(F.col("month") < month), months, counted) if months else None
    if known is None or known.isEmpty():
        schema = ", ".join(f"{name} double" for name in FEATURES) + ", returned boolean"
        known = activity.sparkSession.createDataFrame([(0.0,) * len(FEATURES) + (outcome,) for outcome in (False, True)], schema)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="label", regParam=1e-3, predictionCol="expected")
    known = vectors.transform(known.withColumn("label", F.col("returned").cast("double"))).select("features", "label")
    return PipelineModel(stages=[vectors, regression.fit(known)])


def return_probabilities(model: PipelineModel, activity: DataFrame, month: int, counted: str) -> DataFrame:
    """``user_id``, whether the user ``returned`` in the month, and the ``probability`` given before it."""
    scored = model.transform(user_histories(activity, [month], counted))
    return scored.select("user_id", "returned", vector_to_array("probability")[1].alias("probability"))
