"""Stored summaries extended file by file, and sessions rebuilt from pauses, equal a fresh count of everything."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from shopper_insights.operators import price_history, sessions
from shopper_insights.plans import summaries
from shopper_insights.sources.sinks import kept
from shopper_insights.sources.tables import shop_events
from shopper_insights.streaming import aggregates
from shopper_insights.streaming.sources import event_file_stream

from .conftest import data_folder, duck, normal_rows

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
EXACT_VISITORS = """
WITH days AS (SELECT DISTINCT timezone('UTC', event_time)::DATE AS date, user_id FROM shop_events),
     dates AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days)
SELECT d.date, count(DISTINCT user_id) FILTER (WHERE days.date > d.date - 7), count(DISTINCT user_id)
FROM dates d LEFT JOIN days ON days.date BETWEEN d.date - 29 AND d.date GROUP BY d.date
"""


def assert_close(found, exact) -> None:
    assert [r[0] for r in found] == [r[0] for r in exact]
    for mine, true in zip(found, exact):
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(mine[1:], true[1:])), (mine, true)


def test_rolling_visitors_with_a_late_file(spark, scratch):
    events = shop_events(spark, data_folder("sf0.01"))
    late = (F.col("source_file") == "2023-Nov.csv") & (F.hash("user_id") % 2 == 0)
    exact = sorted(duck(data_folder("sf0.01")).sql(EXACT_VISITORS).fetchall())
    summaries.rolling_visitors(events.where(~late), scratch)
    for _ in range(2):  # the second delivery changes nothing
        found = summaries.rolling_visitors(events.where(late), scratch)
        assert_close(sorted(tuple(r) for r in found.collect()), exact)
    assert spark.read.parquet(scratch).count() == events.select(F.to_date("event_time")).distinct().count()


def test_rolling_visitors_of_days_without_events(spark, scratch):
    rows = [(START, "a"), (START, "b"), (START + dt.timedelta(days=40), "a"), (START + dt.timedelta(days=40), None), (None, "c")]
    found = summaries.rolling_visitors(spark.createDataFrame(rows, "event_time timestamp, user_id string"), scratch).orderBy("date").collect()
    assert [r[1] for r in found] == [2] * 7 + [0] * 33 + [1] and [r[2] for r in found] == [2] * 30 + [0] * 10 + [1]


def test_rolling_visitors_of_nothing(spark, scratch):
    empty = spark.createDataFrame([], "event_time timestamp, user_id string")
    assert summaries.rolling_visitors(empty, scratch).count() == 0


def plain_periods(rows):
    """Price periods by walking through each product's instants."""
    lowest = {}
    for product, time, price in rows:
        if None not in (product, time, price):
            lowest[product, time] = min(price, lowest.get((product, time), price))
    periods = []
    for (product, time), price in sorted(lowest.items()):
        last = periods[-1] if periods and periods[-1][0] == product else None
        if last is None or last[1] != price:
            if last is not None:
                last[3] = time
            periods.append([product, price, time, None])
    return [tuple(p) for p in periods]


def test_price_history_extended_file_by_file(spark, scratch):
    pick = random.Random(12)
    rows = [(f"p{pick.randint(0, 3)}", START + dt.timedelta(hours=pick.randint(0, 200)), float(pick.randint(0, 2))) for _ in range(500)]
    rows += [("p1", START, None), (None, START, 1.0), ("p1", None, 1.0), *rows[:20]]
    pick.shuffle(rows)
    schema = "product_id string, event_time timestamp, price double"
    for end in (200, 350, len(rows), len(rows)):  # the last file arrives twice
        found = summaries.product_price_history(spark.createDataFrame(rows[max(end - 200, 0) : end], schema), scratch)
        assert normal_rows(found.collect()) == normal_rows(plain_periods(rows[:end]))


def test_price_history_of_nothing_yet(spark, scratch):
    schema = "product_id string, event_time timestamp, price double"
    assert summaries.product_price_history(spark.createDataFrame([], schema), scratch).count() == 0
    rows = [("p", START, 2.0), ("p", START, 1.0)]
    for _ in range(2):
        found = summaries.product_price_history(spark.createDataFrame(rows, schema), scratch)
        assert normal_rows(found.collect()) == normal_rows([("p", 1.0, START, None)])


def test_points_are_grouped_by_product_and_time_alone(spark):
    rows = [("p", START, 2.0), ("p", START, 1.0), ("p", START, 1.0), ("p", START, None), (None, START, 1.0)]
    events = spark.createDataFrame(rows, "product_id string, event_time timestamp, price double")
    points = price_history.merge_price_points(price_history.price_points(events))
    assert [r.asDict() for r in points.select("product_id", "price", "period").collect()] == [{"product_id": "p", "price": 1.0, "period": "2024-03"}]
    assert re.search(r"Aggregate \[product_id#\d+, event_time#\d+\],", points._jdf.queryExecution().optimizedPlan().toString())


def test_first_delivery_is_stored_without_copies(spark, scratch, monkeypatch):
    copies = []
    monkeypatch.setattr(summaries, "kept", lambda df, name: copies.append(name) or kept(df, name))
    events = spark.createDataFrame([("p", START, 1.0, "u")], "product_id string, event_time timestamp, price double, user_id string")
    summaries.product_price_history(events, f"{scratch}/prices")
    summaries.rolling_visitors(events, f"{scratch}/visitors")
    assert copies == []
    summaries.product_price_history(events, f"{scratch}/prices")
    assert copies == ["new_rows", "renewed_rows"]


def test_only_touched_months_are_read_again(spark, scratch, monkeypatch):
    schema, later = "product_id string, event_time timestamp, price double", START + dt.timedelta(days=31)
    summaries.product_price_history(spark.createDataFrame([("p", START, 1.0), ("p", later, 2.0)], schema), scratch)
    plans = []
    monkeypatch.setattr(summaries, "kept", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or kept(df, name))
    found = summaries.product_price_history(spark.createDataFrame([("p", later, 1.0), ("q", later, 3.0)], schema), scratch)
    assert re.search(r"PartitionFilters: \[[^\]]*2024-04", plans[-1])
    assert normal_rows(found.collect()) == normal_rows([("p", 1.0, START, None), ("q", 3.0, later, None)])
    assert summaries.product_price_history(spark.createDataFrame([], schema), scratch).count() == 2


@pytest.fixture(scope="module")
def clicks():
    """Made-up events with pauses of exactly 30 minutes and a second more."""
    pick, rows = random.Random(13), []
    for user in ("a", "b", None):
        time = START
        for _ in range(150):
            time += dt.timedelta(seconds=pick.choice([0, 1, 900, 1799, 1800, 1801, 9000]))
            rows.append((time, pick.choice(["view", "purchase", "Purchase"]), user))
    pick.shuffle(rows)
    return rows


def plain_sessions(rows):
    found = {}
    for time, kind, user in sorted(rows, key=lambda r: r[0]):
        mine = found.setdefault(user, [])
        if not mine or time - mine[-1][1] > dt.timedelta(minutes=30):
            mine.append([time, time, 0, 0])
        mine[-1][1:] = [time, mine[-1][2] + 1, mine[-1][3] + (kind == "purchase")]
    return normal_rows((user, *session) for user, mine in found.items() for session in mine)


def test_sessions_end_after_the_pause(spark, clicks):
    events = spark.createDataFrame(clicks, "event_time timestamp, event_type string, user_id string")
    assert normal_rows(sessions.rebuilt_sessions(events).collect()) == plain_sessions(clicks)


def test_streamed_sessions_are_joined_by_late_events(spark, clicks, scratch):
    schema = "event_time timestamp, event_type string, user_id string"
    for i in range(3):  # each run goes on from the checkpoint of the one before
        spark.createDataFrame(clicks[i * 150 : i * 150 + 150], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = event_file_stream(spark, f"{scratch}/in", schema=schema)
        found = aggregates.rebuilt_sessions(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        assert normal_rows(found.collect()) == plain_sessions(clicks[: i * 150 + 150])
