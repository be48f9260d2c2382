"""Reruns, tables stored as folders, small months and large totals."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopper_insights.functions.measures import exact_sum
from shopper_insights.operators.scorecards import monthly_kpis
from shopper_insights.plans import jobs, reports, standard
from shopper_insights.sources.history import event_history
from shopper_insights.sources.tables import archive_events, event_lines, shop_events

from .conftest import data_folder, normal_rows


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """A table folder whose events are stored as several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    shop_events(spark, data_folder("sf0.001")).repartition(3).write.parquet(f"{folder}/shop_events.parquet")
    return folder


@pytest.mark.parametrize(
    "name", ["stream_event_files", "streaming_category_funnel", "streaming_hourly_purchases", "streaming_session_summary"]
)
def test_streams_read_tables_of_several_files(spark, parts, name):
    stream = getattr(standard, name)
    rows = normal_rows(stream(spark, parts).collect())
    assert rows and rows == normal_rows(stream(spark, data_folder("sf0.001")).collect())


def test_redelivered_lines_replace_all_earlier_ones(spark, scratch):
    raw = event_lines(spark, data_folder("odd")).withColumn("source_file", F.concat(F.lit("part "), F.col("line_id") % 2, F.lit(".csv")))
    paths = f"{scratch}/events", f"{scratch}/quarantine"
    jobs.ingest_event_lines(raw, *paths)
    # The same file again with made-up corrections: some lines are gone, all others now have an impossible time.
    again = raw.where("source_file = 'part 1.csv' and line_id % 4 = 1").withColumn("event_time", F.lit("2024-02-30 10:00:00 UTC"))
    assert jobs.ingest_event_lines(again, *paths).count() == 0
    events, rejected = (spark.read.parquet(p) for p in paths)
    assert events.where("source_file = 'part 1.csv'").count() == 0
    assert rejected.where("source_file = 'part 1.csv'").count() == again.count()
    other = raw.where("source_file = 'part 0.csv'").count()
    assert events.count() + rejected.where("source_file = 'part 0.csv'").count() == other


def test_top_products_replace_everything_in_dynamic_mode(spark, scratch):
    events = shop_events(spark, data_folder("sf0.001"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        jobs.top_products_job(events, f"{scratch}/top")
        month = jobs.top_products_job(events.where("month(event_time) = 12"), f"{scratch}/top")
        assert {r["month"] for r in month.select("month").distinct().collect()} == {12}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_beyond_one_long_are_exact(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        prices = spark.range(30_000).select(F.lit(9e10).alias("price")).union(spark.range(3).select(F.lit(-0.25)))
        assert prices.agg(exact_sum("price")).first()[0] == 30_000 * 9e10 - 0.75
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_reports_drop_what_a_month_no_longer_has(spark, scratch):
    events = shop_events(spark, data_folder("sf0.001"))
    reports.spend_report(events, scratch)
    unsold = events.where("month(event_time) = 12 and event_type != 'purchase'")
    again = {r["table_name"]: r["row_count"] for r in reports.spend_report(unsold, scratch).collect()}
    assert again == {"spend_segments": 0, "spend_segment_summary": 0, "brand_revenue": 0}
    assert spark.read.parquet(f"{scratch}/brand_revenue").where("period != '2023-12'").count() > 0


def test_files_load_one_by_one(spark, scratch):
    events = shop_events(spark, data_folder("sf0.001"))
    for (name,) in events.select("source_file").distinct().collect() * 2:
        jobs.load_event_files(events.where(F.col("source_file") == name), f"{scratch}/events")
    table = spark.read.parquet(f"{scratch}/events").select(*events.columns)
    assert table.exceptAll(events).count() == events.exceptAll(table).count() == 0


def test_events_of_one_kind_form_one_cluster(spark, scratch):
    events = shop_events(spark, data_folder("sf0.001")).withColumns({"brand": F.lit("a"), "category_code": F.lit("b")})
    measures = jobs.event_cluster_job(events, f"{scratch}/model", f"{scratch}/scored").first()
    assert measures["silhouette"] is None and measures["wssse"] == 0


def test_scored_events_are_written_and_the_model_scores_alike(spark, scratch):
    events = shop_events(spark, data_folder("sf0.001"))
    scored = jobs.cluster_events(events, f"{scratch}/model", f"{scratch}/scored")
    written = spark.read.option("header", True).csv(f"{scratch}/scored")
    assert written.count() == scored.count() and "scaled_features" in written.columns
    loaded = PipelineModel.load(f"{scratch}/model").transform(scored.drop("cluster")).select(*scored.columns)
    assert loaded.exceptAll(scored).count() == 0
    with pytest.raises(AnalysisException):
        jobs.cluster_events(events, f"{scratch}/model", f"{scratch}/scored")


def test_refreshed_figures_equal_those_computed_afresh(spark, scratch):
    folder = data_folder("sf0.001")
    events = event_history(archive_events(spark, folder), shop_events(spark, folder), event_lines(spark, folder))
    figures = standard.monthly_refresh_job(spark, folder)
    assert normal_rows(figures.drop("refreshed").select(*monthly_kpis(events).columns).collect()) == normal_rows(monthly_kpis(events).collect())
    touched = {r[0] for r in events.where("origin = 'lines'").select("period").distinct().collect()}
    assert {r["period"] for r in figures.where("refreshed").collect()} == touched
