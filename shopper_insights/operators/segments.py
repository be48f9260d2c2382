"""Customers: spend tiers, brand revenue, purchase profiles, loyalty classes and a per-user profile."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import decimal_sum, exact_mean, exact_sum, ratio, rows, type_count, when_type
from ..functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_period
from ..schema import PURCHASE, VIEW
from .filters import of_type
from .prices import BAND_COUNT, band_counts, preferred_band, price_bands

#: Spend tier labels, highest first.
HIGH, MEDIUM, LOW = "High", "Medium", "Low"
#: Loyalty class labels.
LOYAL, POTENTIAL, NON_LOYAL = "Loyal", "Potential", "Non-Loyal"


def spend_tier(spend: Column, medium: float = 500, high: float = 1000) -> Column:
    """``High`` from ``high`` up, ``Medium`` from ``medium`` up, ``Low`` otherwise (NULL spend too)."""
    return F.when(spend >= F.lit(high), F.lit(HIGH)).when(spend >= F.lit(medium), F.lit(MEDIUM)).otherwise(F.lit(LOW))


def loyalty_predicates(orders: Column, brands: Column, categories: Column) -> tuple[Column, Column]:
    """(is_loyal, is_potential): repeat buyers across brands and categories, or loyal to one of either."""
    repeat = orders >= 2
    is_loyal = repeat & (brands > 1) & (categories > 1)
    is_potential = repeat & ((brands == 1) | (categories == 1))
    return is_loyal, is_potential


def loyalty_class(orders: Column, brands: Column, categories: Column) -> Column:
    is_loyal, is_potential = loyalty_predicates(orders, brands, categories)
    return F.when(is_loyal, F.lit(LOYAL)).when(is_potential, F.lit(POTENTIAL)).otherwise(F.lit(NON_LOYAL))


def spend_segments(events: DataFrame, medium: float = 500, high: float = 1000, by: Sequence[str] = ()) -> DataFrame:
    """Buyers with purchase count, spend and tier; the tier is decided on the exact decimal spend."""
    totals = of_type(events, PURCHASE).groupBy(*by, "user_id").agg(
        rows().alias("purchase_count"), decimal_sum("price").alias("spend")
    )
    return totals.select(
        *by,
        "user_id",
        "purchase_count",
        F.col("spend").cast("double").alias("total_spend"),
        spend_tier(F.col("spend"), medium, high).alias("spend_segment"),
    )


def spend_segment_summary(segments: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Mean spend and mean purchase count of each tier's buyers."""
    result = segments.groupBy(*by, "spend_segment").agg(
        exact_mean("total_spend").alias("avg_spend"),
        F.avg("purchase_count").alias("avg_purchase_count"),
    )
    return result.orderBy(*by, "spend_segment") if ordered else result


def brand_revenue(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    """Purchases and revenue per brand, highest revenue first."""
    result = of_type(events, PURCHASE).groupBy(*by, "brand").agg(
        rows().alias("purchase_count"), exact_sum("price").alias("total_revenue")
    )
    if ordered:
        result = result.orderBy(*by, F.desc_nulls_last("total_revenue"), F.asc_nulls_last("brand"))
    return result


def purchase_profile(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per buyer: order count, spend and the sorted sets of category codes and brands bought.

    The sets hold distinct values only, so their size is bounded by the catalogue,
    and they are merged partially on the map side.
    """
    profile = of_type(events, PURCHASE).groupBy(*by, "user_id").agg(
        F.array_sort(F.collect_set("category_code")).alias("categories"),
        F.array_sort(F.collect_set("brand")).alias("brands"),
        rows().alias("order_count"),
        exact_sum("price").alias("total_spend"),
    )
    return profile.select(
        *by,
        "user_id",
        F.size("categories").cast("bigint").alias("distinct_categories"),
        "categories",
        F.size("brands").cast("bigint").alias("distinct_brands"),
        "order_count",
        "total_spend",
        "brands",
    )


def loyalty_flags(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``is_loyal`` and ``is_potential`` to a purchase profile (one projection, no self-join)."""
    is_loyal, is_potential = loyalty_predicates(
        F.col("order_count"), F.col("distinct_brands"), F.col("distinct_categories")
    )
    return profile.select(
        *by,
        "user_id",
        "order_count",
        "distinct_brands",
        "distinct_categories",
        is_loyal.alias("is_loyal"),
        is_potential.alias("is_potential"),
        *[c for c in ("total_spend", "categories", "brands") if c in profile.columns],
    )


def loyalty_segments(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each buyer's class (Loyal, Potential, Non-Loyal), spend and the categories and brands bought."""
    flags = loyalty_flags(purchase_profile(events, by), by)
    customer_type = (
        F.when(F.col("is_loyal"), F.lit(LOYAL)).when(F.col("is_potential"), F.lit(POTENTIAL)).otherwise(F.lit(NON_LOYAL))
    )
    return flags.select(
        *by,
        "user_id",
        customer_type.alias("customer_type"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
        F.concat_ws(", ", "categories").alias("categories"),
        F.concat_ws(", ", "brands").alias("brands"),
    )


def loyalty_summary(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Buyers per loyalty class."""
    return segments.groupBy(*by, "customer_type").agg(rows().alias("customer_count"))


def user_profile(events: DataFrame, medium: float = 500, high: float = 1000) -> DataFrame:
    """One row per user: events, spend tier, loyalty class and preferred price band.

    Everything comes out of a single aggregation by user after the banding join,
    so the user key is shuffled once instead of once per joined table.
    """
    banded = price_bands(events)
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    per_user = banded.groupBy("user_id").agg(
        rows().alias("events"),
        *band_counts(F.col("price_group")),
        F.count_if(is_purchase).alias("orders"),
        decimal_sum(when_type(PURCHASE, "price")).alias("spend"),
        F.size(F.collect_set(when_type(PURCHASE, "brand"))).alias("brands"),
        F.size(F.collect_set(when_type(PURCHASE, "category_code"))).alias("categories"),
    )
    buyer = F.col("orders") > 0
    group, _ = preferred_band([F.col(f"band_{i}") for i in range(1, BAND_COUNT + 1)])
    return per_user.select(
        "user_id",
        "events",
        F.when(buyer, spend_tier(F.col("spend"), medium, high)).alias("spend_segment"),
        F.when(buyer, loyalty_class(F.col("orders"), F.col("brands"), F.col("categories"))).alias("customer_type"),
        group.alias("preferred_group"),
    )




def repeat_purchase_interval(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repeat buyers with their first and last purchase and the mean days between consecutive purchases.

    The mean of consecutive gaps telescopes to (last - first) / (purchases - 1), so
    one aggregate per buyer answers it; no window has to sort a buyer's purchases.
    A purchase logged twice (a row repeated in every field) counts once.
    """
    seconds = F.unix_seconds(F.col("event_time"))
    per_buyer = (
        of_type(events, PURCHASE)
        .where(F.col("event_time").isNotNull())
        .distinct()
        .groupBy(*by, "user_id")
        .agg(
            rows().alias("purchases"),
            F.min("event_time").alias("first_purchase"),
            F.max("event_time").alias("last_purchase"),
            (F.max(seconds) - F.min(seconds)).alias("span"),
        )
        .where(F.col("purchases") >= 2)
    )
    mean_days = F.col("span").cast("double") / (F.col("purchases") - 1) / 86400.0
    return per_buyer.select(*by, "user_id", "purchases", "first_purchase", "last_purchase", mean_days.alias("avg_days_between"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Buyers grouped by month of first purchase, and how many of them buy in each later month.

    Each buyer's set of purchase months (at most one entry per month) is built on
    the map side; the share window sees one row per cohort and month.
    """
    period = utc_period("event_time")
    months = (
        of_type(events, PURCHASE)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set(period)).alias("periods"))
    )
    active = months.select(F.col("periods")[0].alias("cohort"), F.explode("periods").alias("period"))
    counts = active.groupBy("cohort", "period").agg(rows().alias("buyers"))

    def month_number(c: str) -> Column:
        return F.substring(F.col(c), 1, 4).cast("int") * 12 + F.substring(F.col(c), 6, 2).cast("int")

    size = F.max(F.when(F.col("period") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort",
        "period",
        (month_number("period") - month_number("cohort")).alias("months_since_first"),
        "buyers",
        (F.col("buyers") / size).alias("share"),
    )


def crawler_users(events: DataFrame, min_event_share: float = 0.01, min_product_share: float = 0.5) -> DataFrame:
    """Every user's share of all events and products, and whether its traffic is automated.

    It is where both shares reach their limits and the user bought nothing. Limits are compared as exact decimals.
    """
    all_events = events.select(rows()).scalar()
    all_products = F.greatest(events.select(F.count_distinct("product_id")).scalar(), F.lit(1))
    reaches = lambda count, limit, total: F.col(count) >= F.lit(Decimal(str(limit))) * total
    users = events.groupBy("user_id").agg(
        rows().alias("events"), F.count_distinct("product_id").alias("products"), type_count(PURCHASE).alias("purchases")
    )
    automated = reaches("events", min_event_share, all_events) & reaches("products", min_product_share, all_products)
    return users.select(
        "user_id",
        "events",
        ratio("events", all_events).alias("event_share"),
        ratio("products", all_products).alias("product_share"),
        "purchases",
        (automated & (F.col("purchases") == 0)).alias("is_automated"),
    )


def top_traffic_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most events, their share of all events, sessions, products and purchases.

    Automated traffic shows as a user with a large share, many products and no
    purchases. The total is a scalar subquery, so no window spans all users;
    ties go to the smaller user id, NULL user last.
    """
    total = events.select(rows()).scalar()
    per_user = events.groupBy("user_id").agg(
        rows().alias("events"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_distinct("product_id").alias("products"),
        type_count(PURCHASE).alias("purchases"),
    )
    ranked = per_user.orderBy(F.desc("events"), F.asc_nulls_last("user_id")).limit(n)
    return ranked.select(
        "user_id", "events", (F.col("events") / total).alias("share_of_events"), "sessions", "products", "purchases"
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """How many users are still waiting after each number of full days between first view and next purchase.

    Users who haven't bought yet count as waiting until the last event of the table, then leave without a purchase.
    ``share_waiting`` multiplies, over the days so far, the share of those at risk who did not buy. The windows see
    one row per number of days.
    """
    views = of_type(events, VIEW).where("user_id is not null").groupBy("user_id").agg(F.min("event_time").alias("viewed"))
    purchases = of_type(events, PURCHASE).select("user_id", "event_time").distinct().join(views, "user_id").where("event_time >= viewed")
    bought = purchases.groupBy("user_id").agg(F.min("event_time").alias("bought"))
    end = F.coalesce("bought", events.select(F.max("event_time")).scalar())
    days = F.floor((F.unix_micros(end) - F.unix_micros("viewed")) / (SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int").alias("days")
    waits = views.join(bought, "user_id", "left").groupBy(days).agg(rows().alias("users"), F.count("bought").alias("purchased"))
    at_risk = F.sum("users").over(Window.orderBy(F.desc("days"))).alias("at_risk")
    waiting = F.product(1 - F.col("purchased") / F.col("at_risk")).over(Window.orderBy("days"))
    return waits.select("days", at_risk, "purchased").withColumn("share_waiting", waiting)


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

SPEND_SEGMENTS_SQL = """
SELECT user_id, count(*) AS purchase_count, sum(price::DECIMAL(28, 10))::DOUBLE AS total_spend,
       CASE WHEN sum(price::DECIMAL(28, 10)) >= 1000 THEN 'High'
            WHEN sum(price::DECIMAL(28, 10)) >= 500 THEN 'Medium' ELSE 'Low' END AS spend_segment
FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id
"""

SPEND_SEGMENT_SUMMARY_SQL = f"""
SELECT spend_segment,
       sum(total_spend::DECIMAL(28, 10))::DOUBLE / count(total_spend)::DOUBLE AS avg_spend,
       avg(purchase_count) AS avg_purchase_count
FROM ({SPEND_SEGMENTS_SQL}) GROUP BY spend_segment ORDER BY spend_segment
"""

BRAND_REVENUE_SQL = """
SELECT brand, count(*) AS purchase_count, sum(price::DECIMAL(28, 10))::DOUBLE AS total_revenue
FROM shop_events WHERE event_type = 'purchase' GROUP BY brand
ORDER BY total_revenue DESC NULLS LAST, brand
"""

PURCHASE_PROFILE_SQL = """
SELECT user_id, len(categories)::BIGINT AS distinct_categories, categories,
       len(brands)::BIGINT AS distinct_brands, order_count, total_spend, brands
FROM (
  SELECT user_id,
         coalesce(list_sort(list_distinct(list(category_code) FILTER (WHERE category_code IS NOT NULL))), []::VARCHAR[]) AS categories,
         coalesce(list_sort(list_distinct(list(brand) FILTER (WHERE brand IS NOT NULL))), []::VARCHAR[]) AS brands,
         count(*) AS order_count,
         sum(price::DECIMAL(28, 10))::DOUBLE AS total_spend
  FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id
)
"""

LOYALTY_FLAGS_SQL = f"""
SELECT user_id, order_count, distinct_brands, distinct_categories,
       order_count >= 2 AND distinct_brands > 1 AND distinct_categories > 1 AS is_loyal,
       order_count >= 2 AND (distinct_brands = 1 OR distinct_categories = 1) AS is_potential
FROM ({PURCHASE_PROFILE_SQL})
"""

LOYALTY_SEGMENTS_SQL = f"""
SELECT user_id,
       CASE WHEN order_count >= 2 AND distinct_brands > 1 AND distinct_categories > 1 THEN 'Loyal'
            WHEN order_count >= 2 AND (distinct_brands = 1 OR distinct_categories = 1) THEN 'Potential'
            ELSE 'Non-Loyal' END AS customer_type,
       coalesce(total_spend, 0.0::DOUBLE) AS total_spend,
       array_to_string(categories, ', ') AS categories,
       array_to_string(brands, ', ') AS brands
FROM ({PURCHASE_PROFILE_SQL})
"""

LOYALTY_SUMMARY_SQL = f"""
SELECT customer_type, count(*) AS customer_count FROM ({LOYALTY_SEGMENTS_SQL}) GROUP BY customer_type
"""

USER_PROFILE_SQL = """
WITH maxima AS (SELECT category_code, max(price) AS category_max FROM shop_events GROUP BY category_code),
banded AS (
  SELECT e.*,
         CASE WHEN e.price <= 0.2::DOUBLE * m.category_max THEN 1
              WHEN e.price <= 0.4::DOUBLE * m.category_max THEN 2
              WHEN e.price <= 0.6::DOUBLE * m.category_max THEN 3
              WHEN e.price <= 0.8::DOUBLE * m.category_max THEN 4 ELSE 5 END AS band
  FROM shop_events e JOIN maxima m ON e.category_code IS NOT DISTINCT FROM m.category_code
),
per_user AS (
  SELECT user_id, count(*) AS events,
         count(*) FILTER (WHERE band = 1) AS b1, count(*) FILTER (WHERE band = 2) AS b2,
         count(*) FILTER (WHERE band = 3) AS b3, count(*) FILTER (WHERE band = 4) AS b4,
         count(*) FILTER (WHERE band = 5) AS b5,
         count(*) FILTER (WHERE event_type = 'purchase') AS orders,
         sum(price::DECIMAL(28, 10)) FILTER (WHERE event_type = 'purchase') AS spend,
         count(DISTINCT brand) FILTER (WHERE event_type = 'purchase') AS brands,
         count(DISTINCT category_code) FILTER (WHERE event_type = 'purchase') AS categories
  FROM banded GROUP BY user_id
)
SELECT user_id, events,
       CASE WHEN orders > 0 THEN CASE WHEN spend >= 1000 THEN 'High' WHEN spend >= 500 THEN 'Medium' ELSE 'Low' END END
         AS spend_segment,
       CASE WHEN orders > 0 THEN
         CASE WHEN orders >= 2 AND brands > 1 AND categories > 1 THEN 'Loyal'
              WHEN orders >= 2 AND (brands = 1 OR categories = 1) THEN 'Potential' ELSE 'Non-Loyal' END END
         AS customer_type,
       (CASE WHEN b1 = greatest(b1, b2, b3, b4, b5) THEN 1 WHEN b2 = greatest(b1, b2, b3, b4, b5) THEN 2
             WHEN b3 = greatest(b1, b2, b3, b4, b5) THEN 3 WHEN b4 = greatest(b1, b2, b3, b4, b5) THEN 4
             ELSE 5 END)::INTEGER AS preferred_group
FROM per_user
"""


REPEAT_PURCHASE_INTERVAL_SQL = """
SELECT user_id, count(*) AS purchases, min(event_time) AS first_purchase, max(event_time) AS last_purchase,
       (epoch(max(event_time)) - epoch(min(event_time))) / (count(*) - 1) / 86400.0 AS avg_days_between
FROM (SELECT DISTINCT * FROM shop_events WHERE event_type = 'purchase' AND event_time IS NOT NULL)
GROUP BY user_id HAVING count(*) >= 2
"""


COHORT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT user_id, strftime(timezone('UTC', event_time), '%Y-%m') AS period FROM shop_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (SELECT user_id, min(period) AS cohort FROM months GROUP BY user_id),
counted AS (
  SELECT c.cohort, m.period, count(*) AS buyers FROM months m JOIN cohorts c USING (user_id) GROUP BY 1, 2
)
SELECT cohort, period,
       (substr(period, 1, 4)::INTEGER * 12 + substr(period, 6, 2)::INTEGER)
         - (substr(cohort, 1, 4)::INTEGER * 12 + substr(cohort, 6, 2)::INTEGER) AS months_since_first,
       buyers, buyers::DOUBLE / max(buyers) FILTER (WHERE period = cohort) OVER (PARTITION BY cohort) AS share
FROM counted
"""


TOP_TRAFFIC_USERS_SQL = """
SELECT user_id, count(*) AS events, count(*)::DOUBLE / (SELECT count(*) FROM shop_events) AS share_of_events,
       count(DISTINCT user_session) AS sessions, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events GROUP BY user_id ORDER BY events DESC, user_id ASC NULLS LAST LIMIT 10
"""

CRAWLER_USERS_SQL = """
WITH total AS (SELECT count(*) AS events, greatest(count(DISTINCT product_id), 1) AS products FROM shop_events),
users AS (
  SELECT user_id, count(*) AS events, count(DISTINCT product_id) AS products,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events GROUP BY user_id
)
SELECT u.user_id, u.events, u.events::DOUBLE / t.events AS event_share, u.products::DOUBLE / t.products AS product_share,
       u.purchases, u.events * 100 >= t.events AND u.products * 2 >= t.products AND u.purchases = 0 AS is_automated
FROM users u CROSS JOIN total t
"""

TIME_TO_PURCHASE_SQL = """
WITH views AS (SELECT user_id, min(event_time) AS viewed FROM shop_events WHERE event_type = 'view' GROUP BY user_id),
     waits AS (SELECT user_id, viewed, min(event_time) AS bought
               FROM views LEFT JOIN (SELECT user_id, event_time FROM shop_events WHERE event_type = 'purchase') USING (user_id)
               WHERE event_time >= viewed GROUP BY ALL),
     days AS (SELECT floor((epoch_us(coalesce(bought, (SELECT max(event_time) FROM shop_events))) - epoch_us(viewed)) / 86400e6)::INTEGER AS days,
                     count(*) AS users, count(bought) AS purchased
              FROM views LEFT JOIN waits USING (user_id, viewed) GROUP BY 1),
     risk AS (SELECT days, (sum(users) OVER (ORDER BY days DESC))::BIGINT AS at_risk, purchased FROM days)
SELECT *, product(1 - purchased / at_risk) OVER (ORDER BY days) AS share_waiting FROM risk
"""
