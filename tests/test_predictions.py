"""Predictions keep their laws, use earlier months alone, and come back from a saved model."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopper_insights.operators import forecasts, products, returns
from shopper_insights.plans import predictions
from shopper_insights.sources.sinks import kept
from shopper_insights.sources.tables import shop_events

from .conftest import data_folder

TARGET = 2024 * 12 + 2
TARGET_START = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def ranked_right(outcome: np.ndarray, probability: np.ndarray) -> float:
    """Share of pairs of a true and a false outcome in which the true one is thought likelier."""
    true, false = probability[outcome], probability[~outcome]
    return float(((true[:, None] > false).mean() + (true[:, None] >= false).mean()) / 2)


@pytest.fixture(scope="module")
def events(spark):
    return shop_events(spark, data_folder("sf0.01"))


@pytest.mark.parametrize("job, counted, outcome, least", [
    (predictions.churn_prediction, "events", "churned", 0.65),
    (predictions.repeat_purchase_prediction, "purchases", "bought_again", 0.6),  # only 38 users bought again here
])
def test_returns_are_predicted(spark, events, scratch, job, counted, outcome, least):
    found = job(events, f"{scratch}/model", f"{scratch}/coming").toPandas()
    said = found[outcome.replace("churned", "churn").replace("bought_again", "repeat") + "_probability"].to_numpy()
    happened = found[outcome].to_numpy()
    known = events.where(F.col("event_time") < TARGET_START)
    now = events.where(F.col("event_time") >= TARGET_START)
    if counted == "purchases":
        known, now = (part.where("event_type = 'purchase'") for part in (known, now))
    users, again = ({r[0] for r in part.select("user_id").distinct().collect()} for part in (known, now))
    assert found["user_id"].is_unique and set(found["user_id"]) == users
    assert all(flag == ((user in again) == (counted == "purchases")) for user, flag in zip(found["user_id"], happened))
    assert said.min() >= 0 and said.max() <= 1
    assert abs(said.mean() - happened.mean()) < 0.1
    assert ranked_right(happened, said) >= least

    activity = kept(returns.monthly_activity(events), "activity")
    again = returns.return_probabilities(PipelineModel.load(f"{scratch}/model"), activity, TARGET, counted).toPandas()
    again = again.set_index("user_id")["probability"].reindex(found["user_id"]).to_numpy()
    assert np.allclose(again if counted == "purchases" else 1 - again, said)
    coming = spark.read.parquet(f"{scratch}/coming")
    everyone = events if counted == "events" else events.where("event_type = 'purchase'")
    assert coming.count() == everyone.select("user_id").distinct().count()
    assert coming.where(F.col(coming.columns[1]).isNull()).count() == 0


def test_probabilities_do_not_see_the_target_month(events):
    activity = returns.monthly_activity(events)
    changed = activity.where((F.col("month") < TARGET) | (F.hash("user_id") % 2 == 0))
    one, two = (returns.return_probabilities(returns.fit_returns(a, TARGET, "events"), a, TARGET, "events") for a in (activity, changed))
    one, two = ({r.user_id: r.probability for r in part.collect()} for part in (one, two))
    assert one.keys() == two.keys() and all(one[u] == pytest.approx(two[u], rel=1e-6) for u in one)


def test_predictions_without_earlier_months(spark, events, scratch):
    first = events.where(F.col("event_time") < dt.datetime(2023, 10, 10, tzinfo=dt.timezone.utc))
    found = predictions.churn_prediction(first, f"{scratch}/model", f"{scratch}/coming")
    assert {round(r[0], 6) for r in found.select("churn_probability").distinct().collect()} == {0.5}
    assert predictions.churn_prediction(events.limit(0), f"{scratch}/model", f"{scratch}/coming").count() == 0
    assert predictions.product_interest_forecast(events.limit(0), f"{scratch}/interest").count() == 0


def test_interest_is_forecast_better_than_by_the_last_month(spark, events, scratch):
    found = predictions.product_interest_forecast(events, f"{scratch}/coming").toPandas().set_index(["product_id", "category_id"])
    interest = forecasts.monthly_interest(events).toPandas().set_index(["product_id", "category_id"])
    earlier, now, last = (interest[when] for when in (interest.month < TARGET, interest.month == TARGET, interest.month == TARGET - 1))
    assert found.index.is_unique and set(found.index) == set(earlier.index)
    assert (found.actual_interest == now.interest.reindex(found.index).fillna(0)).all()
    assert (found.forecast_interest >= 0).all()
    naive = (found.actual_interest - last.interest.reindex(found.index).fillna(0)).abs().sum()
    assert (found.actual_interest - found.forecast_interest).abs().sum() < naive
    assert spark.read.parquet(f"{scratch}/coming").count() == len(set(interest.index))


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_also_bought_products_of_heavy_buyers(spark, block):
    pick = random.Random(8)
    bought = {("heavy", p) for p in range(60)} | {(f"u{pick.randint(0, 20)}", pick.randint(0, 70)) for _ in range(200)}
    rows = [(user, f"p{p}", kind) for user, p in bought for kind in ("purchase", "purchase", "view")] + [("heavy", "seen", "view"), (None, "p1", "purchase")]
    found = products.also_bought_products(spark.createDataFrame(rows, "user_id string, product_id string, event_type string"), n=4, block=block)
    buyers = {}
    for user, p in bought:
        buyers.setdefault(f"p{p}", set()).add(user)
    expected = set()
    for one, mine in buyers.items():
        shared = sorted((-len(mine & theirs), two) for two, theirs in buyers.items() if two != one and mine & theirs)
        expected |= {(one, i, two, -n) for i, (n, two) in enumerate(shared[:4], 1)}
    assert {tuple(r) for r in found.collect()} == expected
