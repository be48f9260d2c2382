"""Operators against their SQL on generated tables full of NULLs, repeats, stray spellings and boundary values.

The rows are made up by Hypothesis for the test.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopper_insights.operators import conversion, prices, products, segments, sessions, timing
from shopper_insights.schema import DELIVERED_COLUMNS, DELIVERED_SCHEMA

from .conftest import normal_rows

UTC = dt.timezone.utc
TIMES = [
    dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC),
    dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=UTC),
    dt.datetime(2024, 2, 1, 6, 0, 0, tzinfo=UTC),
    dt.datetime(2024, 2, 1, 6, 0, 1, tzinfo=UTC),
    dt.datetime(2024, 2, 29, 12, 30, 0, tzinfo=UTC),
    dt.datetime(2023, 12, 31, 23, 0, 0, tzinfo=UTC),
]
TYPES = ["view", "cart", "purchase", "remove_from_cart", "discount_purchase", "View", "purchase ", None]
PRICES = [None, 0.0, 0.1, 10.0, 99.99, 500.0, 999.99, 1000.0, 333.33, 689.31, 33.61, 277.08]

row = st.tuples(
    st.sampled_from(TIMES),
    st.sampled_from(TYPES),
    st.sampled_from(["p1", "p2", "p3", None]),
    st.sampled_from(["c1", "c2", None]),
    st.sampled_from(["tech.phone", "home.desk", "", None]),
    st.sampled_from(["acme", "Acme", "bolt ", None]),
    st.sampled_from(PRICES),
    st.sampled_from(["u1", "u2", "u3", None]),
    st.sampled_from(["s1", "s2", None]),
    st.sampled_from(["2024-Jan.csv", "2024-Feb.csv"]),
)
# Repeats matter: each drawn row may be duplicated.
tables = st.lists(st.tuples(row, st.integers(min_value=1, max_value=3)), min_size=1, max_size=25).map(
    lambda drawn: [r for r, copies in drawn for _ in range(copies)]
)

CASES = {
    "cart_to_view": (lambda e: conversion.cart_to_view(e), conversion.CART_TO_VIEW_SQL),
    "night_brand_conversion": (lambda e: conversion.night_brand_conversion(e), conversion.NIGHT_BRAND_CONVERSION_SQL),
    "category_brand_funnel": (conversion.category_brand_funnel, conversion.CATEGORY_BRAND_FUNNEL_SQL),
    "category_revenue": (lambda e: conversion.category_revenue(e), conversion.CATEGORY_REVENUE_SQL),
    "purchases_by_hour": (lambda e: timing.purchases_by_hour(e), timing.PURCHASES_BY_HOUR_SQL),
    "spend_segments": (segments.spend_segments, segments.SPEND_SEGMENTS_SQL),
    "loyalty_segments": (segments.loyalty_segments, segments.LOYALTY_SEGMENTS_SQL),
    "price_bands": (prices.price_bands, prices.PRICE_BANDS_SQL),
    "lowest_price_events": (prices.lowest_price_events, prices.LOWEST_PRICE_EVENTS_SQL),
    "top_products": (products.top_products, products.TOP_PRODUCTS_SQL),
    "session_baskets": (sessions.session_baskets, sessions.SESSION_BASKETS_SQL),
    "user_profile": (segments.user_profile, segments.USER_PROFILE_SQL),
}


def _duck(rows):
    frame = pd.DataFrame(rows, columns=list(DELIVERED_COLUMNS)).astype({"price": "float64"})
    frame["event_time"] = pd.to_datetime(frame["event_time"], utc=True)
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    connection.register("frame", frame)
    connection.execute("CREATE VIEW shop_events AS SELECT * FROM frame")
    return connection


@pytest.mark.parametrize("name", sorted(CASES))
def test_generated_tables_match_sql(spark, name):
    operator, sql = CASES[name]

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(tables)
    def check(rows):
        events = spark.createDataFrame(rows, DELIVERED_SCHEMA)
        expected = normal_rows(_duck(rows).sql(sql).fetchall())
        assert normal_rows(operator(events).collect()) == expected

    check()


LINE_TIMES = [
    "2024-03-01 10:00:00 UTC", " 2024-03-01 10:00:00 UTC ", "2024-02-30 10:00:00 UTC", "2024-03-01T10:00:00Z",
    "03/14/2024 09:12", "N/A", "", "   ", "event_time", "2024-03-01 10:00:00", "2024-03-01 23:59:59 junk",
    "2024-03-1", "2024-03-01 25:10:00 UTC", None,
]
LINE_PRICES = ["12.50", " 7 ", "-3", "-0.5", "abc", "12,50", "", "1.", ".5", "1e5", "price", "  ", None]
line = st.tuples(
    st.sampled_from(LINE_TIMES),
    st.sampled_from(["view", " cart ", "View", "clicked", "", None]),
    st.sampled_from(["101", " 102", "", None]),
    st.sampled_from(["c1", "", None]),
    st.sampled_from(["tech.phone", " ", None]),
    st.sampled_from(["acme", "bolt ", "", None]),
    st.sampled_from(LINE_PRICES),
    st.sampled_from(["600", "0", "user?", " ", None]),
    st.sampled_from(["s1", "", None]),
)


@pytest.mark.parametrize("which", ["parse", "quarantine"])
def test_generated_lines_match_sql(spark, which):
    from shopper_insights.sources import lines as line_rules

    columns = ["event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id",
               "user_session"]
    schema = "line_id bigint, source_file string, " + ", ".join(f"{c} string" for c in columns)
    operator = line_rules.parse_event_lines if which == "parse" else line_rules.quarantine_event_lines
    sql = line_rules.PARSE_EVENT_LINES_SQL if which == "parse" else line_rules.QUARANTINE_EVENT_LINES_SQL

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line, min_size=1, max_size=30))
    def check(drawn):
        rows = [(i, "2024-Mar.csv", *r) for i, r in enumerate(drawn)]
        frame = pd.DataFrame(rows, columns=["line_id", "source_file", *columns])
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        connection.register("frame", frame)
        connection.execute("CREATE VIEW event_lines AS SELECT * FROM frame")
        expected = normal_rows(connection.sql(sql).fetchall())
        assert normal_rows(operator(spark.createDataFrame(rows, schema)).collect()) == expected

    check()


def test_user_profile_agrees_with_its_parts(spark):
    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(tables)
    def check(rows):
        events = spark.createDataFrame(rows, DELIVERED_SCHEMA)
        profile = {r["user_id"]: r for r in segments.user_profile(events).collect()}
        tiers = {r["user_id"]: r["spend_segment"] for r in segments.spend_segments(events).collect()}
        classes = {r["user_id"]: r["customer_type"] for r in segments.loyalty_segments(events).collect()}
        bands = {r["user_id"]: r["preferred_group"] for r in prices.preferred_price_band(prices.user_price_bands(events)).collect()}
        assert profile.keys() == bands.keys()
        for user, row in profile.items():
            assert row["spend_segment"] == tiers.get(user)
            assert row["customer_type"] == classes.get(user)
            assert row["preferred_group"] == bands[user]

    check()


def test_grouping_by_month_equals_separate_months(spark):
    from shopper_insights.operators import filters

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(tables)
    def check(rows):
        dated = filters.with_period(spark.createDataFrame(rows, DELIVERED_SCHEMA))
        months = [m for (m,) in dated.select("period").distinct().collect()]

        def month(m):
            return dated.where(dated.period == m).drop("period")

        for operator in (conversion.category_brand_funnel, segments.spend_segments):
            together = normal_rows(operator(dated, by=["period"]).collect())
            assert together == normal_rows([(m, *r) for m in months for r in operator(month(m)).collect()])
        # Bands keep every event column, period included, so compare them without it.
        together = normal_rows(prices.price_bands(dated, by=["period"]).drop("period").collect())
        assert together == normal_rows([tuple(r) for m in months for r in prices.price_bands(month(m)).collect()])

    check()
