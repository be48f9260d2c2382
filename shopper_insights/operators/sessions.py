"""Sessions: the products touched in each session, as a list and as a fixed-width basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import rows, type_count
from ..functions.time import epoch_seconds, utc_period
from ..schema import PURCHASE


def session_products(events: DataFrame) -> DataFrame:
    """Every product of each session in the order touched (time, then product), NULL products skipped.

    Partial lists are built per partition and merged; only the merge for one
    session meets in one task, which the one-row-per-session result requires.
    """
    touched = F.when(F.col("product_id").isNotNull(), F.struct("event_time", "product_id"))
    return (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.array_sort(F.collect_list(touched)).alias("touched"))
        .select("user_session", F.transform("touched", lambda t: t["product_id"]).alias("product_list"))
    )


def session_baskets(events: DataFrame, max_products: int = 12) -> DataFrame:
    """The first ``max_products`` products of each session spread over ``product_id_1`` ... columns.

    Only the first products of a session are needed, so a ``row_number() <= k``
    filter lets Spark drop the rest on the map side; a session of millions of
    events never gathers more than ``k`` rows per partition.
    """
    order = Window.partitionBy("user_session").orderBy(
        F.col("product_id").isNull(), F.col("event_time"), F.col("product_id")
    )
    first = (
        events.where(F.col("user_session").isNotNull())
        .select("user_session", "event_time", "product_id")
        .withColumn("slot", F.row_number().over(order))
        .where(F.col("slot") <= max_products)
    )
    return first.groupBy("user_session").agg(
        *[F.max(F.when(F.col("slot") == i, F.col("product_id"))).alias(f"product_id_{i}") for i in range(1, max_products + 1)]
    )



def session_product_sequence(events: DataFrame) -> DataFrame:
    """The products of every session as rows ``(user_session, position, product_id)``, positions from 1.

    The long form of :func:`session_products`. Rows are numbered within each hour
    of a session and moved on by the number of rows in its earlier hours, so no
    task sorts the whole of a long session.
    """
    hour = F.coalesce(F.floor(epoch_seconds() / 3600), F.lit(-(2**62)))  # rows without a time come first
    touched = events.where(F.col("user_session").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_session", "event_time", "product_id", hour.alias("hour")
    )
    earlier = Window.partitionBy("user_session").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = touched.groupBy("user_session", "hour").agg(rows().alias("n"))
    hours = hours.select("user_session", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("user_session", "hour").orderBy("event_time", "product_id"))
    numbered = touched.withColumn("within", within).join(hours, ["user_session", "hour"])
    return numbered.select("user_session", (F.col("before") + F.col("within")).cast("int").alias("position"), "product_id")


#: Funnel stages from deepest to shallowest; a session's stage is the deepest it reached.
STAGES = ("purchase", "cart", "view")


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session: views, carts and purchases, and the deepest funnel stage reached (``none`` if no such event)."""
    per_session = events.where(F.col("user_session").isNotNull()).groupBy("user_session").agg(
        type_count("view").alias("views"), type_count("cart").alias("carts"), type_count("purchase").alias("purchases")
    )
    stage = (
        F.when(F.col("purchases") > 0, F.lit("purchase"))
        .when(F.col("carts") > 0, F.lit("cart"))
        .when(F.col("views") > 0, F.lit("view"))
        .otherwise(F.lit("none"))
    )
    return per_session.withColumn("deepest_stage", stage)


def session_stage_summary(events: DataFrame) -> DataFrame:
    """Sessions per deepest funnel stage and their share of all sessions."""
    counts = session_funnel(events).groupBy("deepest_stage").agg(F.count(F.lit(1)).alias("sessions"))
    total = counts.select(F.sum("sessions")).scalar()
    return counts.withColumn("share", F.col("sessions") / total)


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Carted products never purchased in the same session, per category and month of the first cart.

    A (session, product) pair is carted when the session has a ``cart`` row for
    the product and abandoned when it has no ``purchase`` row for it. Pairs are
    aggregated first, so a long session collapses on the map side.
    """
    pairs = (
        events.where(F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("user_session", "product_id", "category_id")
        .agg(
            F.min(F.when(F.col("event_type") == F.lit("cart"), F.col("event_time"))).alias("first_cart"),
            type_count("purchase").alias("purchases"),
        )
        .where(F.col("first_cart").isNotNull())
    )
    return (
        pairs.groupBy(utc_period("first_cart").alias("period"), "category_id")
        .agg(F.count(F.lit(1)).alias("carted"), F.count_if(F.col("purchases") == 0).alias("abandoned"))
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("carted"))
    )

#: Seconds after which a user's next event starts a new session.
PAUSE = 30 * 60


def activity_stretches(events: DataFrame, pause: int = PAUSE) -> DataFrame:
    """First and last event, events and purchases of each user in every stretch of ``pause`` seconds of the clock.

    No two events of a stretch lie further apart than the pause, so a stretch never has to be split again. The
    order of events doesn't matter, and a user's busiest stretch is combined before it is shuffled. Rows without a
    time are left out.
    """
    stretch = F.floor(F.unix_micros("event_time") / F.lit(pause * 1_000_000)).alias("stretch")
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy("user_id", stretch)
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            rows().alias("events"),
            type_count(PURCHASE).alias("purchases"),
        )
    )


def sessions_of_stretches(stretches: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sessions from stretches: one goes on while the next event follows within the pause, the exact pause included.

    A user has at most one stretch per pause of time, however many events there are.
    """
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    idle = F.unix_micros("first_event_time") - F.unix_micros(F.lag("last_event_time").over(in_order))
    starts = F.coalesce((idle > pause * 1_000_000).cast("int"), F.lit(1))
    numbered = stretches.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("first_event_time").alias("session_start"),
            F.max("last_event_time").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session")
    )


def rebuilt_sessions(events: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sessions told apart by the pauses between a user's events alone; the site's session keys aren't read."""
    return sessions_of_stretches(activity_stretches(events, pause), pause)


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

SESSION_PRODUCTS_SQL = """
SELECT user_session,
       coalesce(list(product_id ORDER BY event_time, product_id) FILTER (WHERE product_id IS NOT NULL), []::VARCHAR[])
         AS product_list
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
"""

SESSION_BASKETS_SQL = f"""
SELECT user_session, {", ".join(f"product_list[{i}] AS product_id_{i}" for i in range(1, 13))}
FROM ({SESSION_PRODUCTS_SQL})
"""


SESSION_FUNNEL_SQL = """
SELECT user_session, views, carts, purchases,
       CASE WHEN purchases > 0 THEN 'purchase' WHEN carts > 0 THEN 'cart' WHEN views > 0 THEN 'view' ELSE 'none' END
         AS deepest_stage
FROM (
  SELECT user_session,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session
)
"""

SESSION_STAGE_SUMMARY_SQL = f"""
SELECT deepest_stage, count(*) AS sessions, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({SESSION_FUNNEL_SQL}) GROUP BY deepest_stage
"""


CART_ABANDONMENT_SQL = """
SELECT strftime(timezone('UTC', first_cart), '%Y-%m') AS period, category_id, count(*) AS carted,
       count(*) FILTER (WHERE purchases = 0) AS abandoned,
       (count(*) FILTER (WHERE purchases = 0))::DOUBLE / count(*) AS abandonment_rate
FROM (
  SELECT user_session, product_id, category_id,
         min(event_time) FILTER (WHERE event_type = 'cart') AS first_cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL
  GROUP BY user_session, product_id, category_id
) WHERE first_cart IS NOT NULL
GROUP BY 1, 2
"""

SESSION_PRODUCT_SEQUENCE_SQL = """
SELECT user_session, (row_number() OVER (PARTITION BY user_session ORDER BY event_time, product_id))::INTEGER AS position,
       product_id
FROM shop_events WHERE user_session IS NOT NULL AND product_id IS NOT NULL
"""

REBUILT_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTES, true)::INTEGER AS starts
  FROM shop_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""
