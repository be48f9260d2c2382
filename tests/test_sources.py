"""Delivered CSV files read back exactly; file names give the month; sinks write what they are given."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from shopper_insights.schema import EVENT_COLUMNS
from shopper_insights.sources import files, sinks
from shopper_insights.sources.tables import shop_events
from shopper_insights.streaming.sources import event_file_stream

from .conftest import data_folder, normal_rows


def _deliver(table, folder):
    """Write each month's rows as one ``YYYY-Mon.csv`` file with `` UTC`` times, as the shop delivers them."""
    os.makedirs(folder, exist_ok=True)
    as_text = table.select(
        F.date_format("event_time", "yyyy-MM-dd HH:mm:ss 'UTC'").alias("event_time"),
        *[c for c in EVENT_COLUMNS if c != "event_time"],
        "source_file",
    )
    names = sorted(r[0] for r in table.select("source_file").distinct().collect())
    for name in names:
        staging = f"{folder}/_{name}"
        as_text.where(F.col("source_file") == name).drop("source_file").coalesce(1).write.options(**sinks.EXACT_CSV).csv(staging)
        (part,) = glob.glob(f"{staging}/part-*.csv")
        os.rename(part, f"{folder}/{name}")
    return names


def test_fixed_schema_round_trip(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    names = _deliver(table, f"{scratch}/files")
    read = files.read_event_files(spark, [f"{scratch}/files/{n}" for n in names])
    assert read.columns == [*EVENT_COLUMNS, "source_file"]
    # Empty text is written as an empty field and read back as NULL, as CSV cannot tell them apart.
    expected = table.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("category_code", "brand", "user_session")})
    assert normal_rows(read.collect()) == normal_rows(expected.collect())


def test_file_names_give_the_period(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    _deliver(table, f"{scratch}/files")
    read = files.with_source_period(files.read_event_files(spark, f"{scratch}/files/*.csv"))
    pairs = {(r["source_file"], r["period"]) for r in read.select("source_file", "period").distinct().collect()}
    assert ("2023-Oct.csv", "2023-10") in pairs and ("2024-Feb.csv", "2024-02") in pairs
    assert all(period is not None for _, period in pairs)


def test_period_of_odd_file_names_with_one_match(spark):
    months = {"2023-Oct.csv": "2023-10", "0001-Jan.csv": "0001-01", "2024-Dec.csv\n": "2024-12"}
    others = ["", None, "2023-oct.csv", "2023-Abc.csv", "2023-.csv", "x2023-Oct.csv", "2023-Oct.csv.gz", "23-Oct.csv", "2023-Octo.csv"]
    names = spark.createDataFrame([(name,) for name in [*months, *others]], "source_file string")
    read = files.with_source_period(names)
    assert {tuple(r) for r in read.collect()} == {*months.items(), *((name, None) for name in others)}
    assert read._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1


def test_file_names_are_cut_from_paths_without_a_pattern(spark, scratch):
    """Names of all kinds, of files and of folders of parts; both are made up for the test."""
    row = spark.createDataFrame([("x",)], "brand string")
    for name in ("2023-Oct.csv", "a +b%20é.csv"):
        row.write.options(**sinks.EXACT_CSV).csv(f"{scratch}/parts/{name}")
    os.makedirs(f"{scratch}/files")
    for name in ("2023-Nov.csv", "c +d%2B.csv", "plain", ".csv"):
        with open(f"{scratch}/files/{name}", "w") as file:
            file.write("brand\nx\n")
    parts = files.read_events_raw(spark, f"{scratch}/parts/*")
    assert {r["source_file"] for r in parts.collect()} == {"2023-Oct.csv", "a +b%20é.csv"}
    single = files.read_events_raw(spark, f"{scratch}/files")
    assert {r["source_file"] for r in single.collect()} == {"2023-Nov.csv", "c +d%2B.csv", "plain"}
    assert "regexp" not in single._jdf.queryExecution().optimizedPlan().toString()


def test_inferred_and_raw_readings(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001"))
    names = _deliver(table, f"{scratch}/files")
    inferred = files.read_events_inferred(spark, f"{scratch}/files/{names[0]}")
    assert dict(inferred.dtypes)["product_id"] == "string" and dict(inferred.dtypes)["price"] == "double"
    assert inferred.count() == table.where(F.col("source_file") == names[0]).count()
    raw = files.read_events_raw(spark, f"{scratch}/files/{names[0]}")
    assert set(dict(raw.dtypes).values()) == {"string"}
    assert raw.first()["event_time"].endswith(" UTC")


def test_report_and_csv_sinks(spark, scratch):
    table = shop_events(spark, data_folder("sf0.001")).withColumn("period", F.date_format("event_time", "yyyy-MM"))
    counts = table.groupBy("period", "event_type").count()
    sinks.write_report({"counts": counts}, f"{scratch}/report")
    assert normal_rows(spark.read.parquet(f"{scratch}/report/counts").select("period", "event_type", "count").collect()) == normal_rows(
        counts.collect()
    )
    sinks.write_csv(counts, f"{scratch}/csv")
    assert spark.read.option("header", True).csv(f"{scratch}/csv").count() == counts.count()


def test_fixed_schema_turns_bad_fields_into_null(spark, scratch):
    # A made-up delivered file with one unreadable price and one unreadable time.
    path = f"{scratch}/2024-Mar.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n")
        handle.write("2024-03-01 10:00:00 UTC,view,1,2,tech.phone,acme,abc,7,s1\n")
        handle.write("N/A,cart,1,2,tech.phone,acme,12.50,7,s1\n")
    rows = sorted(files.read_event_files(spark, path).collect(), key=lambda r: r["event_type"])
    assert (rows[0]["event_type"], rows[0]["event_time"], rows[0]["price"]) == ("cart", None, 12.5)
    assert rows[1]["price"] is None and rows[1]["event_time"] is not None
    assert {r["source_file"] for r in rows} == {"2024-Mar.csv"}


def test_streamed_files_keep_quotes_and_empty_texts(spark, scratch):
    """A stream reads the texts of a delivered file as a batch read does; the rows are made up."""
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
    with open(f"{scratch}/2023-Oct.csv", "w") as file:
        file.write(header + '2023-10-01 00:00:00 UTC,view,1,2,,"say ""hi"", all",3.5,4,""\n')
    stream = event_file_stream(spark, scratch, fmt="csv").writeStream.format("memory").queryName("arrived").trigger(availableNow=True).start()
    stream.awaitTermination()
    expected = files.read_event_files(spark, scratch).collect()
    assert spark.table("arrived").collect() == expected
    assert (expected[0]["brand"], expected[0]["category_code"], expected[0]["user_session"]) == ('say "hi", all', None, "")
