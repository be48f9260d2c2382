"""How large inputs are dealt out to tasks, read from the plans of made-up events."""

from __future__ import annotations

import re

from shopper_insights.operators import cleaning, products, scorecards
from shopper_insights.plans import reports

from .fixtures import events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _before_first_shuffle(df) -> str:
    """The steps that run where the rows are read."""
    return _plan(df).rpartition("Exchange ")[2]


def test_repeats_are_removed_after_the_shuffle(spark):
    assert "HashAggregate" not in _before_first_shuffle(cleaning.dedupe_events(events(spark)))


def test_more_rows_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10)
    for copies in (1, 40):
        table = events(spark).crossJoin(spark.range(copies).select())
        for cleaned in (cleaning.dedupe_events(table), products.top_viewed_brands(table)):
            (tasks,) = re.findall(r"user_session#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(cleaned))
            assert int(tasks) == 1 + table.count() // 10


def test_both_zeros_are_one_price(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 1)
    # Made-up prices.
    rows = spark.createDataFrame([(p,) for p in (0.0, -0.0, float("nan"), float("nan"), None, None)], "price double").repartition(6)
    assert cleaning.dedupe_events(rows, ["price"]).count() == 3


def test_viewed_brands_remove_repeats_after_the_shuffle(spark):
    assert "HashAggregate" not in _before_first_shuffle(products.top_viewed_brands(events(spark)))


def test_exploration_report_removes_repeats_once(spark, scratch, monkeypatch):
    calls = []
    once = lambda *args, **options: calls.append(args) or dedupe(*args, **options)
    dedupe = cleaning.dedupe_events
    monkeypatch.setattr(cleaning, "dedupe_events", once)
    monkeypatch.setattr(products, "dedupe_events", once)
    reports.exploration_report(events(spark), scratch)
    assert len(calls) == 1
    found = spark.read.parquet(f"{scratch}/top_viewed_brands").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, products.top_viewed_brands(events(spark)).collect()))


def test_upper_categories_of_a_user_are_not_shuffled(spark):
    dealt = [line for line in _plan(scorecards.category_tree(events(spark))).splitlines() if "Exchange hashpartitioning" in line]
    users = [line for line in dealt if "user_id" in line and "category_code" not in line]
    assert len(users) == 1 and re.search(r"hashpartitioning\(period#\d+, user_id#\d+, ", users[0])
