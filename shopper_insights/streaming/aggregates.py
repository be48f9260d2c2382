"""Aggregates kept up to date from the event stream: category funnel, hourly purchases, sessions.

The running aggregate lives in the query's state store under its checkpoint.
Each micro-batch writes the rows it changed to ``updates/batch_id=N`` in a
folder of its own attempt. A batch replayed after a restart carries the same
rows and state, so a second attempt repeats identical values and nothing is
ever deleted; the current table is the latest update of every key, which is
the same however many attempts a batch had. :func:`compact` writes that table
as a snapshot so later reads start from it instead of from the first batch.
For very many keys (sessions at scale) run the session with the RocksDB state
store provider, which keeps state on local disk instead of the JVM heap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.measures import decimal_sum, ratio, rows, type_count, when_type
from ..operators.sessions import PAUSE, activity_stretches, sessions_of_stretches
from ..schema import CART, PURCHASE, REMOVE_FROM_CART, VIEW


def maintain(aggregated: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> None:
    """Run a streaming aggregate in update mode, writing each batch's changed rows idempotently."""
    updates = f"{path.rstrip('/')}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{updates}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch covered by a compacted snapshot, if any."""
    try:
        marks = spark.read.parquet(f"{path.rstrip('/')}/snapshots")
    except AnalysisException:
        return None
    return marks.agg(F.max("through")).first()[0]


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The latest written value of every key (an aggregate, combined on the map side).

    Reads the newest compacted snapshot, if any, and only the batch folders after
    it (pruned on the ``batch_id`` partition column). Before the first
    micro-batch with rows nothing is written, and the table is empty with the
    aggregate's ``schema``.
    """
    root = path.rstrip("/")
    through = _latest_snapshot(spark, root)
    try:
        updates = spark.read.parquet(f"{root}/updates")
        if through is not None:
            updates = updates.where(F.col("batch_id") > F.lit(through))
        updates = updates.drop("attempt")
    except AnalysisException:
        updates = None
    if through is not None:
        snapshot = spark.read.parquet(f"{root}/snapshots").where(F.col("through") == F.lit(through))
        snapshot = snapshot.withColumnRenamed("through", "batch_id")
        updates = snapshot if updates is None else snapshot.unionByName(updates)
    if updates is None:
        return spark.createDataFrame([], schema)
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, *[F.col("latest")[c].alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> int | None:
    """Write the current table as a snapshot covering every batch so far; returns that batch number.

    Later reads start from the snapshot, so their cost stops growing with the
    number of batches. Nothing is deleted: older folders stay and are skipped.
    """
    root = path.rstrip("/")
    try:
        last = spark.read.parquet(f"{root}/updates").agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        return None
    if last is None or last == _latest_snapshot(spark, root):
        return last
    table = current(spark, root, keys, schema)
    table.write.mode("errorifexists").parquet(f"{root}/snapshots/through={last}")
    return last


def funnel_counts(stream: DataFrame) -> DataFrame:
    """Running view, cart, purchase and removal counts per category code and brand."""
    return stream.groupBy("category_code", "brand").agg(
        type_count(VIEW).alias("view"),
        type_count(CART).alias("cart"),
        type_count(PURCHASE).alias("purchase"),
        type_count(REMOVE_FROM_CART).alias("remove_from_cart"),
    )


def hourly_purchases(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running purchases and revenue per whole UTC hour.

    Without ``watermark`` every late row still counts and the state keeps one row
    per hour ever seen (small: 8,760 a year). With a delay such as ``"2 days"``
    Spark drops hours older than the delay from the state and ignores rows that
    arrive later than that.
    """
    window = F.window("event_time", "1 hour")
    if watermark:
        stream = stream.withWatermark("event_time", watermark)
    return (
        stream.where(F.col("event_type") == F.lit(PURCHASE))
        .groupBy(window.alias("window"))
        .agg(rows().alias("purchases"), decimal_sum("price").alias("revenue"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "purchases", "revenue")
    )


def session_totals(stream: DataFrame) -> DataFrame:
    """Running span, events, purchases and purchase revenue per session."""
    return (
        stream.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            rows().alias("events"),
            type_count(PURCHASE).alias("purchases"),
            decimal_sum(when_type(PURCHASE, "price")).alias("revenue"),
        )
    )


def _money(c: str) -> Column:
    return F.col(c).cast("double").alias(c)


def streaming_category_funnel(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Keep the category and brand funnel current; returns it with its three ratios."""
    counted = funnel_counts(stream)
    maintain(counted, path, checkpoint)
    counts = current(stream.sparkSession, path, ["category_code", "brand"], counted.schema)
    return counts.select(
        "category_code", "brand", "view", "cart", "purchase", "remove_from_cart",
        ratio("cart", "view").alias("cart_to_view_ratio"),
        ratio("purchase", "view").alias("purchase_to_view_ratio"),
        ratio("remove_from_cart", "cart").alias("remove_from_cart_to_cart_ratio"),
    )


def streaming_hourly_purchases(stream: DataFrame, path: str, checkpoint: str, watermark: str | None = None) -> DataFrame:
    """Keep purchases and revenue per clock hour current, late arrivals included unless ``watermark`` is set."""
    counted = hourly_purchases(stream, watermark)
    maintain(counted, path, checkpoint)
    hours = current(stream.sparkSession, path, ["window_start"], counted.schema)
    return hours.select("window_start", "window_end", "purchases", _money("revenue"))


def streaming_session_summary(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Keep every session's span, events, purchases and revenue current."""
    counted = session_totals(stream)
    maintain(counted, path, checkpoint)
    sessions = current(stream.sparkSession, path, ["user_session"], counted.schema)
    return sessions.select("user_session", "first_event_time", "last_event_time", "events", "purchases", _money("revenue"))


def rebuilt_sessions(stream: DataFrame, path: str, checkpoint: str, pause: int = PAUSE) -> DataFrame:
    """Keep sessions told apart by pauses current, whatever order the events arrive in.

    The state holds short stretches of activity, which only ever grow. Sessions are joined from them when read, so a
    late event between two sessions makes them one, and none is dropped.
    """
    counted = activity_stretches(stream, pause)
    maintain(counted, path, checkpoint)
    return sessions_of_stretches(current(stream.sparkSession, path, ["user_id", "stretch"], counted.schema), pause)


# DuckDB SQL (tables as views named after them) stating each final table; the tests compare the streams with it.

STREAMING_HOURLY_PURCHASES_SQL = """
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(event_time) / 3600) * 3600 + 3600) AS window_end,
       count(*) AS purchases, sum(price::DECIMAL(28, 10))::DOUBLE AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY 1, 2
"""

STREAMING_SESSION_SUMMARY_SQL = """
SELECT user_session, min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       (sum(price::DECIMAL(28, 10)) FILTER (WHERE event_type = 'purchase'))::DOUBLE AS revenue
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""
