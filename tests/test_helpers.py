"""Helpers that the analyses are built from, checked against the analyses they mirror."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopper_insights.operators import cleaning, sessions
from shopper_insights.sources.history import union_events
from shopper_insights.sources.tables import shop_events

from .conftest import data_folder, normal_rows


@pytest.fixture(scope="module")
def events(spark):
    return shop_events(spark, data_folder("odd"))


def test_session_sequence_is_the_session_list_as_rows(events):
    listed = {r["user_session"]: r["product_list"] for r in sessions.session_products(events).collect()}
    sequence = {}
    for row in sessions.session_product_sequence(events).collect():
        sequence.setdefault(row["user_session"], {})[row["position"]] = row["product_id"]
    for session, products in listed.items():
        positions = sequence.get(session, {})
        assert [positions[i] for i in range(1, len(positions) + 1)] == products


def test_union_keeps_repeats(events):
    assert union_events(events, events).count() == 2 * events.count()


def test_row_session_key_matches_the_session_table(events):
    keyed = cleaning.with_session_key(events).where(F.col("user_session").isNotNull())
    pairs = keyed.select("user_session", "session_key").distinct()
    assert normal_rows(pairs.collect()) == normal_rows(cleaning.session_keys(events).collect())
    assert cleaning.with_session_key(events).where(F.col("user_session").isNull() & F.col("session_key").isNotNull()).count() == 0


def test_fill_sessions_from_a_row_key(spark):
    lines = spark.read.parquet(f"{data_folder('odd')}/event_lines.parquet").select(
        "line_id", F.nullif(F.col("user_session"), F.lit("")).alias("user_session")
    )
    filled = cleaning.fill_sessions(lines, key="line_id")
    assert filled.where(F.col("user_session").isNull()).count() == 0
    new = filled.where(F.col("user_session").startswith(cleaning.FILLED_SESSION_PREFIX))
    assert new.count() == lines.where(F.col("user_session").isNull()).count() == new.select("user_session").distinct().count()
