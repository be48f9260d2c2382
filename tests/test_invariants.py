"""Relations that must hold between analyses, whatever the data."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from shopper_insights.operators import conversion, filters, prices, segments, timing
from shopper_insights.plans import standard
from shopper_insights.sources.tables import shop_events

from .conftest import data_folder, normal_rows


@pytest.fixture(scope="module")
def events(spark):
    return shop_events(spark, data_folder("odd"))


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_hour_and_day_totals_equal_purchases(events):
    purchases = filters.of_type(events, "purchase").count()
    assert total(timing.purchases_by_hour(events), "count") == purchases
    assert total(timing.purchases_by_day(events), "count") == purchases


def test_revenue_agrees_across_groupings(events):
    by_category = total(conversion.category_revenue(events), "revenue")
    by_brand = total(segments.brand_revenue(events), "total_revenue")
    by_user = total(segments.spend_segments(events), "total_spend")
    assert by_category == pytest.approx(by_brand, rel=1e-12)
    assert by_category == pytest.approx(by_user, rel=1e-12)


def test_band_counts_add_up(events):
    bands = prices.user_price_bands(events)
    assert total(bands.select(sum(F.col(f"band_{i}") for i in range(1, 6)).alias("n")), "n") == events.count()
    assert prices.price_bands(events).count() == events.count()


def test_monthly_grouping_equals_separate_months(events):
    dated = filters.with_period(events)
    together = normal_rows(conversion.category_brand_funnel(dated, ["period"]).collect())
    months = sorted(r[0] for r in dated.select("period").distinct().collect())
    separate = []
    for month in months:
        year, number = int(month[:4]), int(month[5:])
        alone = conversion.category_brand_funnel(filters.in_month(events, year, number))
        separate += [(month, *row) for row in alone.collect()]
    assert together == normal_rows(separate)


@pytest.mark.parametrize("name", ["category_brand_funnel", "spend_segments", "lowest_price_events", "session_baskets",
                                  "user_profile", "fill_sessions", "top_products"])
def test_repartitioning_changes_nothing(spark, events, name, monkeypatch):
    expected = normal_rows(getattr(standard, name)(spark, data_folder("odd")).collect())
    shuffled = events.repartition(7)
    monkeypatch.setattr(standard, "shop_events", lambda *_: shuffled)
    assert normal_rows(getattr(standard, name)(spark, data_folder("odd")).collect()) == expected


@pytest.mark.parametrize(
    "name",
    ["purchases_by_hour", "purchases_by_day", "daily_visitors", "monthly_kpis", "night_events", "month_events",
     "product_interest", "parse_event_time", "file_period_reconciliation", "cohort_retention"],
)
def test_session_time_zone_does_not_matter(spark, name):
    folder = data_folder("odd")
    in_utc = normal_rows(getattr(standard, name)(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = normal_rows(getattr(standard, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc


def _plan(spark, name):
    return getattr(standard, name)(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark):
    plan = _plan(spark, "month_events")
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(spark, "category_brand_funnel")
    assert "ReadSchema: struct<event_type:string,category_code:string,brand:string>" in plan


@pytest.mark.parametrize("name", ["session_baskets", "top_products"])
def test_group_limits_run_before_the_shuffle(spark, name):
    plan = _plan(spark, name)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    partial = plan.index("Partial")
    assert plan.rfind("Exchange", 0, partial) >= 0 or plan.find("Exchange") < partial


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
