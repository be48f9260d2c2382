"""Written results: reruns replace, restarts resume exactly once, rejected lines are set aside."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopper_insights.operators import conversion
from shopper_insights.plans import jobs, reports
from shopper_insights.sources import lines as line_rules
from shopper_insights.sources.tables import event_lines, shop_events
from shopper_insights.streaming import aggregates, ingest
from shopper_insights.streaming.sources import event_file_stream

from .conftest import data_folder, normal_rows
from .fixtures import events


def _split_by_file(spark, table, folder):
    """Write each delivered file's rows as its own Parquet file, as they would arrive."""
    names = sorted(r[0] for r in table.select("source_file").distinct().collect())
    for i, name in enumerate(names):
        table.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{folder}/part-{i:02d}")
    return names


def _arrive(scratch, parts):
    """Move delivered files into the landing folder one group at a time (renames are atomic)."""
    landing = f"{scratch}/landing"
    os.makedirs(landing, exist_ok=True)
    for part in parts:
        for name in os.listdir(f"{scratch}/delivered/{part}"):
            if name.endswith(".parquet"):
                os.rename(f"{scratch}/delivered/{part}/{name}", f"{landing}/{part}-{name}")
    return landing


def test_load_rerun_replaces_months(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    first = jobs.load_event_files(table, f"{scratch}/events").count()
    again = jobs.load_event_files(table, f"{scratch}/events")
    assert first == again.count() == table.count()
    assert normal_rows(again.drop("period").collect()) == normal_rows(table.collect())


def test_report_rerun_replaces_a_month(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    before = normal_rows(reports.conversion_report(table, scratch).collect())
    january = table.where((F.col("event_time") >= "2024-01-01") & (F.col("event_time") < "2024-02-01"))
    reports.conversion_report(january, scratch)
    after = normal_rows(
        spark.read.parquet(f"{scratch}/cart_to_view").groupBy("period").count().collect()
    )
    expected = normal_rows(
        conversion.cart_to_view(table.withColumn("period", F.date_format("event_time", "yyyy-MM")), ["period"])
        .groupBy("period").count().collect()
    )
    assert after == expected
    assert len(before) == 5 * len(expected)


def test_stream_ingest_resumes_exactly_once(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    parts = _split_by_file(spark, table, f"{scratch}/delivered")
    landing = _arrive(scratch, [f"part-{i:02d}" for i in range(2)])
    target, checkpoint = f"{scratch}/events", f"{scratch}/checkpoint"
    stream = event_file_stream(spark, landing, max_files_per_trigger=1)
    partial = ingest.stream_event_files(stream, target, checkpoint).count()
    assert 0 < partial < table.count()
    _arrive(scratch, [f"part-{i:02d}" for i in range(2, len(parts))])
    stream = event_file_stream(spark, landing, max_files_per_trigger=1)
    final = ingest.stream_event_files(stream, target, checkpoint)
    assert normal_rows(final.drop("period").collect()) == normal_rows(table.collect())


def test_stream_ingest_writes_months_side_by_side(spark, scratch, monkeypatch):
    events(spark, with_february=True).write.parquet(f"{scratch}/in")
    name, seen, start = "spark.sql.maxConcurrentOutputFileWriters", [], DataStreamWriter.start
    before = spark.conf.get(name)
    monkeypatch.setattr(DataStreamWriter, "start", lambda *a, **b: (seen.append(int(spark.conf.get(name))), start(*a, **b))[1])
    table = ingest.stream_event_files(event_file_stream(spark, f"{scratch}/in"), f"{scratch}/table", f"{scratch}/progress")
    assert seen and min(seen) >= 12 and spark.conf.get(name) == before
    assert table.count() == events(spark, with_february=True).count()


def test_streaming_aggregates_restart_without_double_counting(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    parts = _split_by_file(spark, table, f"{scratch}/delivered")
    landing = _arrive(scratch, ["part-00"])
    runs = {
        "funnel": (aggregates.streaming_category_funnel, conversion.category_brand_funnel(table)),
        "sessions": (aggregates.streaming_session_summary, None),
        "hours": (aggregates.streaming_hourly_purchases, None),
    }
    for name, (run, _) in runs.items():
        run(event_file_stream(spark, landing), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")
    _arrive(scratch, [f"part-{i:02d}" for i in range(1, len(parts))])
    results = {
        name: run(event_file_stream(spark, landing, max_files_per_trigger=2), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint")
        for name, (run, _) in runs.items()
    }
    assert normal_rows(results["funnel"].collect()) == normal_rows(runs["funnel"][1].collect())
    sessions = results["sessions"]
    assert sessions.count() == table.where("user_session IS NOT NULL").select("user_session").distinct().count()
    assert sessions.agg(F.sum("events")).first()[0] == table.where("user_session IS NOT NULL").count()
    hours = results["hours"]
    assert hours.agg(F.sum("purchases")).first()[0] == table.where("event_type = 'purchase'").count()


def test_line_ingest_is_idempotent_and_complete(spark, scratch):
    raw = event_lines(spark, data_folder("odd"))
    first = jobs.ingest_event_lines(raw, f"{scratch}/events", f"{scratch}/quarantine").count()
    again = jobs.ingest_event_lines(raw, f"{scratch}/events", f"{scratch}/quarantine").count()
    valid = line_rules.parse_event_lines(raw).count()
    rejected = spark.read.parquet(f"{scratch}/quarantine").count()
    assert first == again == valid
    assert valid + rejected == raw.count()


def test_lines_of_one_file_stay_in_many_tasks(spark, scratch):
    # Made-up lines of one file, too many for Spark to send them to every task.
    schema = "line_id bigint, source_file string, " + ", ".join(f"{c} string" for c in line_rules.TEXT_FIELDS)
    row = ("2024-Mar.csv", "2024-03-01 10:00:00 UTC", "view", "1", "c", None, None, "1.50", "7", "s")
    raw = spark.createDataFrame([(i, *row) for i in range(40)], schema).repartition(4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = jobs.ingest_event_lines(raw, f"{scratch}/events", f"{scratch}/quarantine")
        tasks = [r[0] for r in table.select(F.spark_partition_id()).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(tasks) == 40 and len(set(tasks)) > 1


def test_quarantine_reasons_in_order(spark):
    # Made-up raw lines, one per rule, plus a repeated header line.
    rows = [
        (1, "f.csv", "2024-03-01 10:00:00 UTC", "view", "1", "c", None, None, "1.50", "7", "s"),
        (2, "f.csv", "2024-02-30 10:00:00 UTC", "view", "1", "c", None, None, "1.50", "7", "s"),
        (3, "f.csv", " 2024-03-01 10:00:00 UTC ", " ", "1", "c", None, None, "abc", "7", "s"),
        (4, "f.csv", "2024-03-01 10:00:00 UTC", "view", "1", "c", None, None, "12,50", "7", "s"),
        (5, "f.csv", "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"),
        (6, "f.csv", "2024-03-01 10:00:00 UTC", "View", "1", "c", "", "", " -3.5 ", "0", ""),
    ]
    raw = spark.createDataFrame(
        rows,
        "line_id bigint, source_file string, event_time string, event_type string, product_id string, category_id string, "
        "category_code string, brand string, price string, user_id string, user_session string",
    )
    reasons = {r["line_id"]: r["reason"] for r in line_rules.quarantine_event_lines(raw).collect()}
    assert reasons == {2: "bad_time", 3: "missing_field", 4: "bad_price", 5: "bad_time"}
    kept = {r["line_id"]: r for r in line_rules.parse_event_lines(raw).collect()}
    assert sorted(kept) == [1, 6]
    assert (kept[6]["event_type"], kept[6]["price"], kept[6]["brand"], kept[6]["user_session"]) == ("View", -3.5, None, None)


def test_csv_files_stream_into_the_event_table(spark, scratch):
    from .test_sources import _deliver

    table = shop_events(spark, data_folder("sf0.001"))
    _deliver(table, f"{scratch}/landing")
    stream = event_file_stream(spark, f"{scratch}/landing", fmt="csv", glob="*.csv", max_files_per_trigger=2)
    stored = ingest.stream_event_files(stream, f"{scratch}/events", f"{scratch}/checkpoint")
    expected = table.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("category_code", "brand", "user_session")})
    assert normal_rows(stored.drop("period").collect()) == normal_rows(expected.collect())


def test_hourly_stream_with_a_watermark_keeps_on_time_rows(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    _split_by_file(spark, table, f"{scratch}/delivered")
    landing = _arrive(scratch, ["part-00"])
    hours = aggregates.streaming_hourly_purchases(
        event_file_stream(spark, landing), f"{scratch}/hours", f"{scratch}/checkpoint", watermark="3650 days"
    )
    first_file = table.where(F.col("source_file") == sorted(r[0] for r in table.select("source_file").distinct().collect())[0])
    assert hours.agg(F.sum("purchases")).first()[0] == first_file.where("event_type = 'purchase'").count()


def test_streams_without_files_give_empty_tables(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    funnel = aggregates.streaming_category_funnel(event_file_stream(spark, landing), f"{scratch}/f", f"{scratch}/fc")
    assert funnel.count() == 0 and "cart_to_view_ratio" in funnel.columns
    sessions = aggregates.streaming_session_summary(event_file_stream(spark, landing), f"{scratch}/s", f"{scratch}/sc")
    assert sessions.count() == 0 and dict(sessions.dtypes)["revenue"] == "double"


def test_ingest_without_files_gives_an_empty_table(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    stored = ingest.stream_event_files(event_file_stream(spark, landing), f"{scratch}/events", f"{scratch}/checkpoint")
    assert stored.count() == 0 and stored.columns[-1] == "period"


def test_reports_and_jobs_accept_an_empty_input(spark, scratch):
    empty = shop_events(spark, data_folder("sf0.001")).limit(0)
    for name in ("conversion_report", "spend_report", "loyalty_report", "purchase_timing_report",
                 "discount_timing_report", "lowest_price_timing_report", "price_band_report"):
        assert getattr(reports, name)(empty, f"{scratch}/{name}").count() == 0
    assert jobs.load_event_files(empty, f"{scratch}/events").count() == 0
    assert jobs.top_products_job(empty, f"{scratch}/top").count() == 0


def test_compacted_streams_read_the_same_and_keep_counting(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    parts = _split_by_file(spark, table, f"{scratch}/delivered")
    landing = _arrive(scratch, ["part-00", "part-01"])
    path, checkpoint = f"{scratch}/sessions", f"{scratch}/checkpoint"
    before = aggregates.streaming_session_summary(event_file_stream(spark, landing, max_files_per_trigger=1), path, checkpoint)
    expected_before = normal_rows(before.collect())
    schema = aggregates.session_totals(event_file_stream(spark, landing)).schema
    assert aggregates.compact(spark, path, ["user_session"], schema) is not None
    compacted = aggregates.current(spark, path, ["user_session"], schema).select(*before.columns)
    assert normal_rows(compacted.withColumn("revenue", F.col("revenue").cast("double")).collect()) == expected_before
    _arrive(scratch, [f"part-{i:02d}" for i in range(2, len(parts))])
    after = aggregates.streaming_session_summary(event_file_stream(spark, landing, max_files_per_trigger=2), path, checkpoint)
    assert after.agg(F.sum("events")).first()[0] == table.where("user_session IS NOT NULL").count()
