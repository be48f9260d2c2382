"""Features and clustering checked against their definitions with NumPy on small data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from shopper_insights.sources.tables import shop_events

from .conftest import data_folder


@pytest.fixture(scope="module")
def events(spark):
    return shop_events(spark, data_folder("sf0.001"))


def _scored_arrays(scored):
    rows = scored.select(vector_to_array("scaled_features").alias("v"), "cluster").collect()
    return np.array([r["v"] for r in rows]), np.array([r["cluster"] for r in rows])


def test_approx_daily_visitors_close_to_exact(spark):
    from shopper_insights.operators import conversion

    table = shop_events(spark, data_folder("sf0.1"))
    exact = {r["date"]: r["unique_visitors"] for r in conversion.daily_visitors(table).collect()}
    approx = {r["date"]: r["unique_visitors"] for r in conversion.approx_daily_visitors(table).collect()}
    assert exact.keys() == approx.keys()
    for day, count in exact.items():
        if count < 100:
            assert approx[day] == count
        else:
            assert abs(approx[day] - count) <= 0.05 * count


def test_approx_quartiles_are_near_rank(spark):
    from shopper_insights.operators import prices

    table = shop_events(spark, data_folder("sf0.01"))
    quartiles = {r["category_id"]: r for r in prices.approx_category_price_quartiles(table).collect()}
    observed = table.where("price IS NOT NULL").groupBy("category_id").agg(F.sort_array(F.collect_list("price")).alias("p"))
    for row in observed.collect():
        values, n = row["p"], len(row["p"])
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            target = math.ceil(q * n)
            value = quartiles[row["category_id"]][name]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
