"""One-row-per-entity summaries: brands, categories and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import decimal_sum, exact_sum, ratio, rows, type_count, when_type
from ..functions.time import utc_period
from ..schema import CART, PURCHASE, VIEW


def brand_scorecard(events: DataFrame) -> DataFrame:
    """Traffic, conversion, buyers and revenue per brand, numbered by revenue.

    The numbering window sees one row per brand, not events.
    """
    per_brand = events.groupBy("brand").agg(
        type_count(VIEW).alias("views"),
        type_count(CART).alias("carts"),
        type_count(PURCHASE).alias("purchases"),
        F.coalesce(exact_sum(when_type(PURCHASE, "price")), F.lit(0.0)).alias("revenue"),
        F.count_distinct(when_type(PURCHASE, "user_id")).alias("buyers"),
    )
    order = Window.orderBy(F.desc("revenue"), F.asc_nulls_last("brand"))
    return per_brand.select(
        "brand",
        "views",
        "carts",
        "purchases",
        "revenue",
        "buyers",
        ratio("purchases", "views").alias("purchase_to_view_ratio"),
        F.row_number().over(order).alias("revenue_rank"),
    )


def category_scorecard(events: DataFrame) -> DataFrame:
    """Traffic, carts, purchases, revenue, price range and assortment per category."""
    return events.groupBy("category_id").agg(
        type_count(VIEW).alias("views"),
        type_count(CART).alias("carts"),
        type_count(PURCHASE).alias("purchases"),
        F.coalesce(exact_sum(when_type(PURCHASE, "price")), F.lit(0.0)).alias("revenue"),
        ratio(type_count(CART), type_count(VIEW)).alias("cart_to_view_ratio"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("product_id").alias("products"),
    )


def monthly_kpis(events: DataFrame) -> DataFrame:
    """Headline figures per UTC month: events, visitors, sessions, views, purchases, buyers, revenue."""
    return (
        events.groupBy(utc_period("event_time").alias("period"))
        .agg(
            rows().alias("events"),
            F.count_distinct("user_id").alias("visitors"),
            F.count_distinct("user_session").alias("sessions"),
            type_count(VIEW).alias("views"),
            type_count(PURCHASE).alias("purchases"),
            F.count_distinct(when_type(PURCHASE, "user_id")).alias("buyers"),
            F.coalesce(exact_sum(when_type(PURCHASE, "price")), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("purchase_to_view_ratio", ratio("purchases", "views"))
    )


def category_tree(events: DataFrame) -> DataFrame:
    """Traffic and sales per UTC month of every node of the category tree, from the whole shop (level 0) down.

    The parts of a category code, split at its dots, are the levels. Events are summed by user before they are passed
    up the tree, so each visitor counts once in every node above the categories they saw. All categories of a user meet
    in one of as many tasks as a shuffle has, so the rows of the upper nodes, several for each category, are never
    shuffled, nor do many of them gather in a task because what they are made from is small.
    """
    users = events.groupBy(utc_period("event_time").alias("period"), "category_code", "user_id").agg(
        rows().alias("events"), type_count(PURCHASE).alias("purchases"), decimal_sum(when_type(PURCHASE, "price")).alias("revenue")
    )
    parts = F.coalesce(F.split("category_code", r"\."), F.array().cast("array<string>"))
    nodes = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("level"), F.array_join(F.slice(parts, 1, n), ".").alias("node")))
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    users = users.repartition(tasks, "period", "user_id")
    nodes = users.withColumn("at", F.explode(nodes)).groupBy("period", "at.level", "at.node", "user_id")
    sums = [F.sum(name).alias(name) for name in ("events", "purchases", "revenue")]
    return nodes.agg(*sums).groupBy("period", "level", "node").agg(
        F.sum("events").alias("events"),
        F.count("user_id").alias("visitors"),
        F.sum("purchases").alias("purchases"),
        F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

BRAND_SCORECARD_SQL = """
SELECT brand, views, carts, purchases, revenue, buyers,
       CASE WHEN views = 0 THEN NULL ELSE purchases::DOUBLE / views END AS purchase_to_view_ratio,
       (row_number() OVER (ORDER BY revenue DESC, brand ASC NULLS LAST))::INTEGER AS revenue_rank
FROM (
  SELECT brand,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         coalesce(sum(price::DECIMAL(28, 10)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM shop_events GROUP BY brand
)
"""

CATEGORY_SCORECARD_SQL = """
SELECT category_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price::DECIMAL(28, 10)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE event_type = 'cart'))::DOUBLE / count(*) FILTER (WHERE event_type = 'view')
       END AS cart_to_view_ratio,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT product_id) AS products
FROM shop_events GROUP BY category_id
"""

MONTHLY_KPIS_SQL = """
SELECT period, events, visitors, sessions, views, purchases, buyers, revenue,
       CASE WHEN views = 0 THEN NULL ELSE purchases::DOUBLE / views END AS purchase_to_view_ratio
FROM (
  SELECT strftime(timezone('UTC', event_time), '%Y-%m') AS period, count(*) AS events,
         count(DISTINCT user_id) AS visitors, count(DISTINCT user_session) AS sessions,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
         coalesce(sum(price::DECIMAL(28, 10)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue
  FROM shop_events GROUP BY 1
)
"""

CATEGORY_TREE_SQL = """
WITH parts AS (SELECT *, string_split(category_code, '.') AS parts FROM shop_events),
     nodes AS (SELECT *, unnest(range(coalesce(len(parts), 0) + 1))::INTEGER AS level FROM parts)
SELECT strftime(timezone('UTC', event_time), '%Y-%m') AS period, level,
       CASE WHEN level = 0 THEN '' ELSE array_to_string(parts[1:level], '.') END AS node, count(*) AS events,
       count(DISTINCT user_id) AS visitors, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       coalesce(sum(price::DECIMAL(28, 10)) FILTER (WHERE event_type = 'purchase'), 0)::DOUBLE AS revenue
FROM nodes GROUP BY 1, 2, 3
"""
