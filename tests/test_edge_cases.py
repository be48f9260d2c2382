"""Operators on hand-written rows whose answers were worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopper_insights.operators import (
    cleaning,
    conversion,
    filters,
    prices,
    products,
    segments,
    sessions,
    timing,
)

from . import fixtures


@pytest.fixture
def january(spark):
    return fixtures.events(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_month_keeps_its_own_rows(spark):
    both = fixtures.events(spark, with_february=True)
    assert fixtures.row_numbers(filters.in_month(both, 2024, 1)) == list(range(1, 15))


def test_night_includes_six_oclock_exactly(january):
    assert fixtures.row_numbers(filters.night_events(january)) == [1, 2, 3, 5, 6, 9]


def test_null_profile(january):
    profile = cleaning.null_profile(january).first().asDict()
    assert profile == {"event_time": 0, "event_type": 0, "product_id": 0, "category_id": 0, "category_code": 2,
                       "brand": 2, "price": 1, "user_id": 0, "user_session": 2, "source_file": 0}


def test_dedupe_removes_the_repeated_view(january):
    assert cleaning.dedupe_events(january).count() == 13


def test_lowest_price_events_keep_ties(january):
    lowest = prices.lowest_price_events(january)
    assert fixtures.row_numbers(lowest) == [5, 6, 10, 11, 13, 14]
    assert lowest.where(F.col("price") != F.col("min_price")).count() == 0


def test_cart_to_view_keeps_null_counts(january):
    rows = {r["category_id"]: r for r in conversion.cart_to_view(january).collect()}
    assert (rows["c1"]["view"], rows["c1"]["cart"], rows["c1"]["cart2viewratio"]) == (4, 1, 0.25)
    for category in ("c2", "c3"):
        assert (rows[category]["view"], rows[category]["cart"], rows[category]["cart2viewratio"]) == (None, None, None)
    assert conversion.cart_to_view(january).first()["category_id"] == "c1"


def test_night_brand_conversion_and_top_brand(january):
    rows = {r["brand"]: r for r in conversion.night_brand_conversion(january).collect()}
    assert (rows["acme"]["view"], rows["acme"]["purchase"]) == (3, 1)
    assert rows["acme"]["purchase2viewratio"] == pytest.approx(1 / 3)
    assert (rows["bolt"]["view"], rows["bolt"]["purchase"], rows["bolt"]["purchase2viewratio"]) == (None, 1, None)
    assert conversion.top_night_brand(january).first()["brand"] == "acme"
    drill = conversion.brand_drilldown(january).collect()
    assert {r["brand"] for r in drill} == {"acme"}


def test_category_revenue(january):
    revenue = as_dict(conversion.category_revenue(january), "category_id", "revenue")
    assert revenue == {"c1": 1000.0, "c2": 999.99, "c3": 20.0}


def test_category_brand_funnel(january):
    rows = {(r["category_code"], r["brand"]): r for r in conversion.category_brand_funnel(january).collect()}
    desk = rows[("home.desk", "bolt")]
    assert (desk["view"], desk["cart"], desk["purchase"], desk["remove_from_cart"]) == (0, 0, 2, 1)
    assert (desk["cart_to_view_ratio"], desk["purchase_to_view_ratio"], desk["remove_from_cart_to_cart_ratio"]) == (None,) * 3
    phone = rows[("tech.phone", "acme")]
    assert (phone["view"], phone["cart"], phone["purchase"], phone["remove_from_cart"]) == (4, 1, 3, 0)
    assert (phone["cart_to_view_ratio"], phone["purchase_to_view_ratio"], phone["remove_from_cart_to_cart_ratio"]) == (0.25, 0.75, 0.0)
    unknown = rows[(None, None)]
    assert (unknown["view"], unknown["cart"], unknown["purchase"], unknown["remove_from_cart"]) == (0, 0, 2, 0)


def test_purchase_hours_and_peaks(january):
    assert as_dict(timing.purchases_by_hour(january), "hour", "count") == {4: 1, 6: 2, 12: 3, 13: 1}
    peaks = timing.peak_purchase_hours(january).orderBy("position").collect()
    assert [(r["hour"], r["position"]) for r in peaks] == [(12, 1), (6, 2), (4, 3)]
    assert as_dict(timing.discounts_by_day(january), "day", "count") == {31: 1}


def test_repriced_products(january):
    assert sorted(r[0] for r in prices.repriced_products(january).collect()) == ["p1", "p2", "p3", "p4"]
    assert sorted(r[0] for r in prices.repriced_products(january, distinct=True).collect()) == ["p1", "p2", "p3"]


def test_spend_tiers_use_the_exact_sum(january):
    tiers = {r["user_id"]: (r["spend_segment"], r["total_spend"]) for r in segments.spend_segments(january).collect()}
    assert tiers == {"u1": ("High", 1000.0), "u2": ("Medium", 500.0), "u3": ("Low", 499.99), "u4": ("Low", 20.0)}


def test_spend_tier_at_a_sum_that_floats_round_below(spark):
    # Made-up prices whose double sum is 999.9999999999999 in any order while the decimal sum is exactly 1000.
    spent = [689.31, 33.61, 277.08]
    rows = [(fixtures._t("2024-01-01 10:00:00"), "purchase", "p", "c", "x", "b", p, "u", "s", "f") for p in spent]
    df = spark.createDataFrame(rows, fixtures.DELIVERED_SCHEMA).repartition(3)
    assert sum(spent) < 1000
    assert segments.spend_segments(df).first()["spend_segment"] == "High"


def test_loyalty_classes(january):
    classes = {r["user_id"]: r["customer_type"] for r in segments.loyalty_segments(january).collect()}
    assert classes == {"u1": "Loyal", "u2": "Potential", "u3": "Non-Loyal", "u4": "Non-Loyal"}
    u4 = segments.loyalty_segments(january).where("user_id = 'u4'").first()
    assert (u4["categories"], u4["brands"], u4["total_spend"]) == ("", "", 20.0)


def test_price_bands(january):
    bands = prices.price_bands(january).collect()
    by_row = dict(zip(fixtures.row_numbers(prices.price_bands(january)), [None] * 14))
    assert len(bands) == 14 and len(by_row) == 14
    expected = [5, 5, 5, 5, 1, 1, 2, 3, 5, 5, 5, 5, 4, 4]
    keyed = {}
    for row in bands:
        key = (row["event_time"], row["event_type"], row["product_id"], row["price"])
        keyed.setdefault(key, []).append(row["price_group"])
    for number, band in enumerate(expected, start=1):
        r = fixtures.ROWS[number - 1]
        key = (fixtures._t(r[0]).replace(tzinfo=None), r[1], r[2], r[6])
        assert band in keyed[key]


def test_preferred_band_lowest_wins(january):
    bands = prices.preferred_price_band(prices.user_price_bands(january))
    u2 = bands.where("user_id = 'u2'").first()
    assert (u2["preferred_group"], u2["preferred_count"]) == (1, 2)


def test_top_products_share_ranks(january):
    ranks = {r["product_id"]: r["rank"] for r in products.top_products(january).where("category_id = 'c1'").collect()}
    assert ranks == {"p1": 1, "p2": 1, "p5": 3}


def test_session_basket(january):
    basket = sessions.session_baskets(january).where("user_session = 's1'").first()
    assert [basket[f"product_id_{i}"] for i in range(1, 13)] == ["p1", "p1", "p1", "p3"] + [None] * 8
    listed = sessions.session_products(january).where("user_session = 's1'").first()["product_list"]
    assert listed == ["p1", "p1", "p1", "p3"]


def test_fill_sessions_is_unique_and_deterministic(january):
    doubled = january.unionByName(january)
    filled = cleaning.fill_sessions(doubled)
    new = [r["user_session"] for r in filled.collect() if r["user_session"].startswith(cleaning.FILLED_SESSION_PREFIX)]
    assert len(new) == 4 and len(set(new)) == 4
    again = [r["user_session"] for r in cleaning.fill_sessions(doubled.repartition(7)).collect()]
    assert sorted(new) == sorted(s for s in again if s.startswith(cleaning.FILLED_SESSION_PREFIX))


def test_by_period_equals_separate_months(spark):
    both = filters.with_period(fixtures.events(spark, with_february=True))
    together = {(r["period"], r["category_id"]): r["view"] for r in conversion.cart_to_view(both, ["period"]).collect()}
    for year, month in ((2024, 1), (2024, 2)):
        alone = conversion.cart_to_view(filters.in_month(both, year, month)).collect()
        for r in alone:
            assert together[(f"{year}-{month:02d}", r["category_id"])] == r["view"]
