"""Traffic and conversion: event counts, visitors, view-to-cart and view-to-purchase ratios, revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_sum, ratio, rows, type_count, zero_as_null
from ..functions.time import utc_date
from ..schema import CART, PURCHASE, REMOVE_FROM_CART, VIEW
from .filters import night_events, of_type


def event_types(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct event types, compared exactly; NULL is one value."""
    return events.select(*by, "event_type").distinct()


def unique_visitors(events: DataFrame) -> DataFrame:
    """Distinct users over the whole input; a NULL user counts as one visitor."""
    return events.select("user_id").distinct().agg(rows().alias("visitors"))


def daily_visitors(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct non-NULL users per UTC date."""
    return events.groupBy(*by, utc_date("event_time").alias("date")).agg(
        F.count_distinct("user_id").alias("unique_visitors")
    )


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct users per UTC date from a HyperLogLog sketch, for inputs too large to dedupe.

    The sketch is within a few ``rsd`` of the truth; days whose estimate is small
    (below twice ``exact_below``) are recounted exactly, which is cheap because
    those days are small, so any day under ``exact_below`` visitors is exact.
    """
    dated = events.select(utc_date("event_time").alias("date"), "user_id")
    sketch = dated.groupBy("date").agg(F.approx_count_distinct("user_id", rsd).alias("estimate"))
    small_days = sketch.where(F.col("estimate") < 2 * exact_below).select("date")
    exact = (
        dated.join(small_days, "date", "left_semi")
        .groupBy("date")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    return sketch.join(exact, "date", "left").select(
        "date", F.coalesce("exact", "estimate").cast("bigint").alias("unique_visitors")
    )


def category_event_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per category and event type."""
    return events.groupBy(*by, "category_id", "event_type").agg(rows().alias("counts"))


def cart_to_view(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Carts per view for every category; absent counts and their ratio are NULL, not 0."""
    result = (
        events.groupBy(*by, "category_id")
        .agg(zero_as_null(type_count(VIEW)).alias("view"), zero_as_null(type_count(CART)).alias("cart"))
        .withColumn("cart2viewratio", ratio("cart", "view"))
    )
    if ordered:
        result = result.orderBy(*by, F.desc_nulls_last("cart2viewratio"), F.asc_nulls_last("category_id"))
    return result


def brand_activity(events: DataFrame, with_category: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Rows per second, event type and brand (and category on request)."""
    keys = [*by, "event_time", "event_type", "brand"] + (["category_id"] if with_category else [])
    return events.groupBy(*keys).agg(rows().alias("counts"))


def _night_conversion(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        night_events(events)
        .groupBy(*keys)
        .agg(zero_as_null(type_count(VIEW)).alias("view"), zero_as_null(type_count(PURCHASE)).alias("purchase"))
        .withColumn("purchase2viewratio", ratio("purchase", "view"))
    )


def night_brand_conversion(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Night-time purchases per view for each brand; zero counts and their ratio are NULL."""
    result = _night_conversion(events, [*by, "brand"])
    if ordered:
        result = result.orderBy(*by, F.desc_nulls_last("purchase2viewratio"), F.asc_nulls_last("brand"))
    return result


def night_brand_category_conversion(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Night-time purchases per view for each brand and category."""
    return _night_conversion(events, [*by, "brand", "category_id"])


def top_night_brand(events: DataFrame) -> DataFrame:
    """The brand with the best night conversion (ties to the first brand, NULL brand last)."""
    return (
        night_brand_conversion(events, ordered=False)
        .orderBy(F.desc_nulls_last("purchase2viewratio"), F.asc_nulls_last("brand"))
        .limit(1)
    )


def brand_drilldown(events: DataFrame, brand: str | None = None) -> DataFrame:
    """Night conversion by category for one brand, by default the top night brand."""
    conversions = night_brand_category_conversion(events)
    if brand is not None:
        chosen = conversions.where(F.col("brand") == F.lit(brand))
    else:
        # One row by construction, so broadcasting it is always safe.
        top = F.broadcast(top_night_brand(events).select(F.col("brand").alias("chosen_brand")))
        chosen = conversions.join(top, conversions["brand"].eqNullSafe(top["chosen_brand"])).drop("chosen_brand")
    return chosen.orderBy(F.desc_nulls_last("purchase2viewratio"), F.asc_nulls_last("category_id"))


def category_revenue(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Sum of purchase prices per category, highest first."""
    result = (
        of_type(events, PURCHASE)
        .groupBy(*by, "category_id")
        .agg(exact_sum("price").alias("revenue"))
        .select(*by, "category_id", F.lit(PURCHASE).alias("event_type"), "revenue")
    )
    if ordered:
        result = result.orderBy(*by, F.desc_nulls_last("revenue"), F.asc_nulls_last("category_id"))
    return result


def category_brand_funnel(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Views, carts, purchases and removals per category code and brand, with three ratios.

    Counts ignore event order, so a ratio can exceed 1; a ratio is NULL when its
    denominator is 0.
    """
    return (
        events.groupBy(*by, "category_code", "brand")
        .agg(
            type_count(VIEW).alias("view"),
            type_count(CART).alias("cart"),
            type_count(PURCHASE).alias("purchase"),
            type_count(REMOVE_FROM_CART).alias("remove_from_cart"),
        )
        .withColumns(
            {
                "cart_to_view_ratio": ratio("cart", "view"),
                "purchase_to_view_ratio": ratio("purchase", "view"),
                "remove_from_cart_to_cart_ratio": ratio("remove_from_cart", "cart"),
            }
        )
    )


def purchases_per_user(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Purchase rows per buyer."""
    return of_type(events, PURCHASE).groupBy(*by, "user_id").agg(rows().alias("count"))


# DuckDB SQL (tables as views named after them) stating the same results; the
# tests compare each operator with it. Time parts are taken in UTC, price sums over exact decimals.

EVENT_TYPES_SQL = "SELECT DISTINCT event_type FROM shop_events"

UNIQUE_VISITORS_SQL = "SELECT count(*) AS visitors FROM (SELECT DISTINCT user_id FROM shop_events)"

DAILY_VISITORS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, count(DISTINCT user_id) AS unique_visitors
FROM shop_events GROUP BY 1
"""

CATEGORY_EVENT_COUNTS_SQL = """
SELECT category_id, event_type, count(*) AS counts FROM shop_events GROUP BY category_id, event_type
"""

CART_TO_VIEW_SQL = """
SELECT category_id, view, cart, cart::DOUBLE / view::DOUBLE AS cart2viewratio
FROM (
  SELECT category_id,
         nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view,
         nullif(count(*) FILTER (WHERE event_type = 'cart'), 0) AS cart
  FROM shop_events GROUP BY category_id
)
ORDER BY cart2viewratio DESC NULLS LAST, category_id
"""

BRAND_ACTIVITY_SQL = """
SELECT event_time, event_type, brand, count(*) AS counts FROM shop_events GROUP BY event_time, event_type, brand
"""

NIGHT_BRAND_CONVERSION_SQL = """
SELECT brand, view, purchase, purchase::DOUBLE / view::DOUBLE AS purchase2viewratio
FROM (
  SELECT brand,
         nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view,
         nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase
  FROM shop_events WHERE CAST(timezone('UTC', event_time) AS TIME) <= TIME '06:00:00'
  GROUP BY brand
)
ORDER BY purchase2viewratio DESC NULLS LAST, brand
"""

NIGHT_BRAND_CATEGORY_CONVERSION_SQL = """
SELECT brand, category_id, view, purchase, purchase::DOUBLE / view::DOUBLE AS purchase2viewratio
FROM (
  SELECT brand, category_id,
         nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view,
         nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase
  FROM shop_events WHERE CAST(timezone('UTC', event_time) AS TIME) <= TIME '06:00:00'
  GROUP BY brand, category_id
)
"""

TOP_NIGHT_BRAND_SQL = f"""
SELECT * FROM ({NIGHT_BRAND_CONVERSION_SQL})
ORDER BY purchase2viewratio DESC NULLS LAST, brand ASC NULLS LAST LIMIT 1
"""

BRAND_DRILLDOWN_SQL = f"""
SELECT c.* FROM ({NIGHT_BRAND_CATEGORY_CONVERSION_SQL}) c
JOIN ({TOP_NIGHT_BRAND_SQL}) t ON c.brand IS NOT DISTINCT FROM t.brand
ORDER BY c.purchase2viewratio DESC NULLS LAST, c.category_id ASC NULLS LAST
"""

CATEGORY_REVENUE_SQL = """
SELECT category_id, 'purchase' AS event_type, sum(price::DECIMAL(28, 10))::DOUBLE AS revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY category_id
ORDER BY revenue DESC NULLS LAST, category_id
"""

CATEGORY_BRAND_FUNNEL_SQL = """
SELECT category_code, brand, view, cart, purchase, remove_from_cart,
       CASE WHEN view = 0 THEN NULL ELSE cart::DOUBLE / view END AS cart_to_view_ratio,
       CASE WHEN view = 0 THEN NULL ELSE purchase::DOUBLE / view END AS purchase_to_view_ratio,
       CASE WHEN cart = 0 THEN NULL ELSE remove_from_cart::DOUBLE / cart END AS remove_from_cart_to_cart_ratio
FROM (
  SELECT category_code, brand,
         count(*) FILTER (WHERE event_type = 'view') AS view,
         count(*) FILTER (WHERE event_type = 'cart') AS cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
         count(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart
  FROM shop_events GROUP BY category_code, brand
)
"""

PURCHASES_PER_USER_SQL = """
SELECT user_id, count(*) AS count FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id
"""
