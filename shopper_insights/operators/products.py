"""Products, brands and categories ranked by interest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import rows
from ..functions.time import utc_month, utc_year
from ..schema import CART, EVENT_COLUMNS, PURCHASE, VIEW
from .cleaning import dedupe_events, fill_unknown
from .filters import of_type
from .ranking import top_rows


def product_interest(events: DataFrame) -> DataFrame:
    """Views plus carts, equally weighted, per product, category and UTC calendar month."""
    return (
        of_type(events, VIEW, CART)
        .groupBy("product_id", "category_id", utc_month("event_time").alias("month"), utc_year("event_time").alias("year"))
        .agg(rows().alias("interest_count"))
    )


def top_products(events: DataFrame, n: int = 10) -> DataFrame:
    """Products with interest rank ``<= n`` in their category and month; ties share a rank.

    ``rank() <= n`` lets Spark keep only each group's leaders on the map side
    before shuffling, so a large category never travels whole.
    """
    rank = F.rank().over(Window.partitionBy("category_id", "month", "year").orderBy(F.desc("interest_count")))
    return product_interest(events).withColumn("rank", rank).where(F.col("rank") <= n)


def also_bought_products(events: DataFrame, n: int = 10, block: int = 1000) -> DataFrame:
    """For every product the ``n`` others that most of its buyers also bought, ``rank`` 1 first; ties by id.

    ``buyers`` is the number of users who bought both, at any time. A user's products are dealt into parts of about
    ``block``, and each task pairs one part with another, so a user who bought much of the catalogue is spread over
    many tasks. Each pair is counted once and then returned in both directions.
    """
    bought = of_type(events, PURCHASE).where("user_id is not null and product_id is not null").select("user_id", "product_id").distinct()
    buyers = bought.groupBy("user_id").agg(rows().alias("products")).where("products > 1")
    parts = F.floor(F.col("products") / block) + 1
    dealt = bought.join(buyers, "user_id").select("user_id", "product_id", F.pmod(F.xxhash64("product_id"), parts).alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    one = dealt.select("user_id", F.col("part").alias("first"), F.col("other").alias("second"), F.col("product_id").alias("product"))
    two = dealt.select("user_id", F.col("other").alias("first"), F.col("part").alias("second"), F.col("product_id").alias("also"))
    pairs = one.join(two, ["user_id", "first", "second"]).where("product < also").groupBy("product", "also").agg(rows().alias("buyers"))
    ways = F.explode(F.array(F.struct("product", "also"), F.struct(F.col("also").alias("product"), F.col("product").alias("also")))).alias("way")
    both = pairs.select(ways, "buyers").select(F.col("way.product").alias("product_id"), F.col("way.also").alias("also_bought_product_id"), "buyers")
    ranked = top_rows(both, n, [F.desc("buyers"), F.asc("also_bought_product_id")], ["product_id"], position="rank")
    return ranked.select("product_id", "rank", "also_bought_product_id", "buyers")


def top_purchased_brands(events: DataFrame, n: int = 25, by: Sequence[str] = ()) -> DataFrame:
    """Brands by purchases, NULL brand counted as ``unknown``; ties by brand."""
    counts = (
        of_type(fill_unknown(events, ("brand",)), PURCHASE).groupBy(*by, "brand").agg(rows().alias("count"))
    )
    return top_rows(counts, n, [F.desc("count"), F.asc("brand")], by)


def top_categories(events: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Category codes by events of any type; NULL is a category that can rank (last among ties)."""
    counts = events.groupBy(*by, "category_code").agg(rows().alias("interaction_count"))
    return top_rows(counts, n, [F.desc("interaction_count"), F.asc_nulls_last("category_code")], by)


def top_viewed_brands(
    events: DataFrame, n: int = 10, types: Sequence[str] | None = None, by: Sequence[str] = (), clean: bool = False
) -> DataFrame:
    """Brands by events after filling unknowns and removing repeated rows.

    Every event type counts unless ``types`` narrows it (``["view"]`` gives true views). ``clean`` events have been
    through both cleaning steps already, which would change nothing but shuffle every row once more.
    """
    cleaned = events if clean else dedupe_events(fill_unknown(events), [*by, *EVENT_COLUMNS])
    if types:
        cleaned = cleaned.where(F.col("event_type").isin(list(types)))
    counts = cleaned.groupBy(*by, "brand").agg(rows().alias("view_count"))
    return top_rows(counts, n, [F.desc("view_count"), F.asc("brand")], by)


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

PRODUCT_INTEREST_SQL = """
SELECT product_id, category_id, month(timezone('UTC', event_time))::INTEGER AS month,
       year(timezone('UTC', event_time))::INTEGER AS year, count(*) AS interest_count
FROM shop_events WHERE event_type IN ('view', 'cart') GROUP BY 1, 2, 3, 4
"""

TOP_PRODUCTS_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY category_id, month, year ORDER BY interest_count DESC))::INTEGER AS rank
FROM ({PRODUCT_INTEREST_SQL}) QUALIFY rank <= 10
"""

TOP_PURCHASED_BRANDS_SQL = """
SELECT coalesce(brand, 'unknown') AS brand, count(*) AS count FROM shop_events
WHERE event_type = 'purchase' GROUP BY 1 ORDER BY count DESC, brand LIMIT 25
"""

TOP_CATEGORIES_SQL = """
SELECT category_code, count(*) AS interaction_count FROM shop_events
GROUP BY category_code ORDER BY interaction_count DESC, category_code ASC NULLS LAST LIMIT 10
"""

TOP_VIEWED_BRANDS_SQL = """
SELECT brand, count(*) AS view_count FROM (
  SELECT DISTINCT event_time, event_type, product_id, category_id, coalesce(category_code, 'unknown'),
         coalesce(brand, 'unknown') AS brand, price, user_id, user_session
  FROM shop_events
) GROUP BY brand ORDER BY view_count DESC, brand LIMIT 10
"""

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH bought AS (SELECT DISTINCT user_id, product_id FROM shop_events WHERE event_type = 'purchase'),
     pairs AS (SELECT a.product_id, b.product_id AS also_bought_product_id, COUNT(*) AS buyers
               FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY buyers DESC, also_bought_product_id) AS INTEGER) AS rank,
       also_bought_product_id, buyers
FROM pairs QUALIFY rank <= 10
"""
