"""Prices: lowest prices and the events at them, repricing, price bands and quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import ratio, rows, type_count
from ..functions.time import utc_date
from ..schema import DISCOUNT_PURCHASE, PURCHASE, VIEW
from ..sources.sinks import kept
from .filters import event_columns, of_type
from .timing import by_day, by_hour

#: Band limits as fractions of the category's highest price: band 1 to 4 for the first limit the price
#: does not exceed, band 5 above the last (and for a missing price).
BAND_LIMITS = (0.2, 0.4, 0.6, 0.8)
BAND_COUNT = len(BAND_LIMITS) + 1


def product_min_price(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lowest non-NULL price of every product over all event types."""
    return events.groupBy(*by, "product_id").agg(F.min("price").alias("min_price"))


def lowest_price_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events at their product's lowest price, every tie and repeat kept, with ``min_price``.

    An equi-join on (product, price): a popular product's rows spread over
    its price values, and the small side of minima is broadcast when runtime
    statistics show it fits (adaptive execution), shuffled otherwise.
    """
    minima = (
        events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy(*by, "product_id")
        .agg(F.min("price").alias("price"))
    )
    columns = event_columns(events)
    extra = [c for c in events.columns if c not in columns]
    return events.join(minima, [*by, "product_id", "price"], "inner").select(
        *columns, *extra, F.col("price").alias("min_price")
    )


def repriced_products(events: DataFrame, distinct: bool = False) -> DataFrame:
    """Products with more than one non-NULL price observation (distinct prices with ``distinct=True``)."""
    counter = F.count_distinct("price") if distinct else F.count("price")
    return (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(counter.alias("price_count"))
        .where(F.col("price_count") > 1)
    )


def repriced_product_events(events: DataFrame, distinct: bool = False) -> DataFrame:
    """Every event of a repriced product, NULL prices included (a semi-join, nothing collected)."""
    return events.join(repriced_products(events, distinct).select("product_id"), "product_id", "left_semi").select(
        *events.columns
    )


def lowest_price_by_hour(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    return by_hour(lowest_price_events(events, by), by, ordered)


def lowest_price_by_day(events: DataFrame, by: Sequence[str] = (), ordered: bool = True) -> DataFrame:
    return by_day(lowest_price_events(events, by), by, ordered)


def price_band(price: Column, highest: Column) -> Column:
    """Band 1 to 5 of a price against its category's highest price; a NULL price is band 5."""
    band = F.when(price <= F.lit(BAND_LIMITS[0]) * highest, F.lit(1))
    for number, limit in enumerate(BAND_LIMITS[1:], start=2):
        band = band.when(price <= F.lit(limit) * highest, F.lit(number))
    return band.otherwise(F.lit(BAND_COUNT))


def price_bands(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every event with ``price_group``, its band against the highest price of its category code.

    The maxima are one row per category code, written first and joined back
    NULL-safely (NULL codes share one maximum). As their size is known then, the
    planner broadcasts them where they are small, and no event is shuffled.
    """
    keys = [*by, "category_code"]
    maxima = kept(events.groupBy(*keys).agg(F.max("price").alias("category_max")), "category_maxima")
    left, right = events.alias("event"), maxima.alias("maximum")
    condition = [F.col(f"event.{k}").eqNullSafe(F.col(f"maximum.{k}")) for k in keys]
    joined = left.join(right, condition, "inner")
    return joined.select(
        *[F.col(f"event.{c}") for c in events.columns],
        price_band(F.col("event.price"), F.col("maximum.category_max")).alias("price_group"),
    )


def band_counts(band: Column) -> list[Column]:
    """``band_1`` to ``band_5``: rows in each band, 0 when absent."""
    return [F.count_if(band == F.lit(i)).alias(f"band_{i}") for i in range(1, BAND_COUNT + 1)]


def user_price_bands(events: DataFrame, types: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Events per user in each price band (all event types unless ``types`` narrows them)."""
    banded = price_bands(events, by)
    if types:
        banded = banded.where(F.col("event_type").isin(list(types)))
    return banded.groupBy(*by, "user_id").agg(*band_counts(F.col("price_group")))


def preferred_band(counts: Sequence[Column]) -> tuple[Column, Column]:
    """(band number holding the largest count, that count); the lowest band wins a tie."""
    largest = F.greatest(*counts)
    band = F.when(counts[0] == largest, F.lit(1))
    for number, count in enumerate(counts[1:], start=2):
        band = band.when(count == largest, F.lit(number))
    return band, largest


def preferred_price_band(bands: DataFrame) -> DataFrame:
    """Add ``preferred_group`` (the user's most frequent band) and ``preferred_count``."""
    group, count = preferred_band([F.col(f"band_{i}") for i in range(1, BAND_COUNT + 1)])
    return bands.withColumns({"preferred_group": group, "preferred_count": count})


def approx_category_price_quartiles(events: DataFrame, accuracy: int = 1000, by: Sequence[str] = ()) -> DataFrame:
    """Approximate p25, p50 and p75 of price per category from a mergeable quantile sketch.

    Each value is an observed price whose rank is within ``1/accuracy`` of the
    exact rank; the sketch is built per partition and merged, so no category's
    prices are ever gathered in one place.
    """
    quartiles = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        events.where(F.col("price").isNotNull())
        .groupBy(*by, "category_id")
        .agg(quartiles.alias("q"))
        .select(*by, "category_id", *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))])
    )


def price_before_purchase(events: DataFrame) -> DataFrame:
    """Every purchase beside the last price its product showed before that instant, on an event of any kind.

    Of several prices at one time the lowest counts. Products are handled day by day, and the last price of earlier
    days is carried over from a table with one row per product and day, so a popular product is no single group.
    """
    columns = ["event_time", "event_type", "product_id", "user_id", "user_session", "price"]
    day = utc_date("event_time").alias("day")
    shown = events.where("price is not null and product_id is not null").groupBy("product_id", "event_time").agg(F.min("price").alias("price"))
    shown = shown.select("product_id", "event_time", day, F.struct("event_time", "price").alias("shown"), F.lit(None).alias("purchase"))
    purchases = of_type(events, PURCHASE, DISCOUNT_PURCHASE)
    purchases = purchases.select("product_id", "event_time", day, F.lit(None).alias("shown"), F.struct(*columns).alias("purchase"))
    both = shown.union(purchases)
    before = Window.partitionBy("product_id", "day").orderBy(F.unix_micros("event_time")).rangeBetween(Window.unboundedPreceding, -1)
    placed = both.withColumn("today", F.last("shown", ignorenulls=True).over(before)).where("purchase is not null")
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("product_id", "day").agg(F.max("shown").alias("last_shown"))
    days = days.withColumn("carried", F.last("last_shown", ignorenulls=True).over(earlier)).drop("last_shown")
    previous = F.coalesce("today", "carried")
    found = placed.join(days, ["product_id", "day"], "left")
    found = found.select("purchase.*", previous["event_time"].alias("previous_time"), previous["price"].alias("previous_price"))
    return found.withColumn("price_change", F.col("price") - F.col("previous_price"))


def discount_effect(events: DataFrame) -> DataFrame:
    """Purchases per view of each category at usual and at reduced prices, and how much better the latter sell.

    A product's usual price is the one on most of its rows, the higher of two equally frequent ones. Rows are first
    counted by product and price, so what is joined has the size of the catalogue.
    """
    counts = events.where("price is not null").groupBy("product_id", "category_id", "price").agg(
        rows().alias("rows"), type_count(VIEW).alias("views"), (type_count(PURCHASE) + type_count(DISCOUNT_PURCHASE)).alias("purchases")
    )
    usual = counts.groupBy("product_id", "price").agg(F.sum("rows").alias("rows")).groupBy("product_id").agg(F.max(F.struct("rows", "price"))["price"].alias("usual_price"))
    priced = counts.alias("counts").join(usual.alias("usual"), F.col("counts.product_id").eqNullSafe(F.col("usual.product_id")))
    reduced = F.col("price") < F.col("usual_price")
    totals = [
        F.coalesce(F.sum(F.when(which, F.col(count))), F.lit(0)).alias(f"{name}_{count}")
        for name, which in (("regular", ~reduced), ("reduced", reduced)) for count in ("views", "purchases")
    ]
    ratios = [ratio(f"{name}_purchases", f"{name}_views").alias(f"{name}_ratio") for name in ("regular", "reduced")]
    return priced.groupBy("category_id").agg(*totals).select("*", *ratios).withColumn("lift", ratio("reduced_ratio", "regular_ratio"))


# DuckDB SQL (tables as views named after them) stating the same results; the tests compare each operator with it.

PRODUCT_MIN_PRICE_SQL = "SELECT product_id, min(price) AS min_price FROM shop_events GROUP BY product_id"

REPRICED_PRODUCTS_SQL = """
SELECT product_id, count(price) AS price_count FROM shop_events
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(price) > 1
"""

LOWEST_PRICE_EVENTS_SQL = """
SELECT e.*, m.min_price FROM shop_events e
JOIN (SELECT product_id, min(price) AS min_price FROM shop_events
      WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id) m
  ON e.product_id = m.product_id AND e.price = m.min_price
"""

REPRICED_PRODUCT_EVENTS_SQL = f"""
SELECT * FROM shop_events WHERE product_id IN (SELECT product_id FROM ({REPRICED_PRODUCTS_SQL}))
"""


def _lowest_price_histogram_sql(part: str, name: str) -> str:
    return f"""
SELECT {part}(timezone('UTC', event_time))::INTEGER AS {name}, count(*) AS count
FROM ({LOWEST_PRICE_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


LOWEST_PRICE_BY_HOUR_SQL = _lowest_price_histogram_sql("hour", "hour")
LOWEST_PRICE_BY_DAY_SQL = _lowest_price_histogram_sql("day", "day")

PRICE_BANDS_SQL = """
SELECT e.*,
       (CASE WHEN e.price <= 0.2::DOUBLE * m.category_max THEN 1
             WHEN e.price <= 0.4::DOUBLE * m.category_max THEN 2
             WHEN e.price <= 0.6::DOUBLE * m.category_max THEN 3
             WHEN e.price <= 0.8::DOUBLE * m.category_max THEN 4
             ELSE 5 END)::INTEGER AS price_group
FROM shop_events e
JOIN (SELECT category_code, max(price) AS category_max FROM shop_events GROUP BY category_code) m
  ON e.category_code IS NOT DISTINCT FROM m.category_code
"""

USER_PRICE_BANDS_SQL = f"""
SELECT user_id,
       count(*) FILTER (WHERE price_group = 1) AS band_1,
       count(*) FILTER (WHERE price_group = 2) AS band_2,
       count(*) FILTER (WHERE price_group = 3) AS band_3,
       count(*) FILTER (WHERE price_group = 4) AS band_4,
       count(*) FILTER (WHERE price_group = 5) AS band_5
FROM ({PRICE_BANDS_SQL}) GROUP BY user_id
"""

PREFERRED_PRICE_BAND_SQL = f"""
SELECT *,
       (CASE WHEN band_1 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 1
             WHEN band_2 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 2
             WHEN band_3 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 3
             WHEN band_4 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 4
             ELSE 5 END)::INTEGER AS preferred_group,
       greatest(band_1, band_2, band_3, band_4, band_5) AS preferred_count
FROM ({USER_PRICE_BANDS_SQL})
"""

PRICE_BEFORE_PURCHASE_SQL = """
WITH shown AS (SELECT product_id, event_time, min(price) AS price FROM shop_events WHERE price IS NOT NULL GROUP BY ALL)
SELECT p.event_time, p.event_type, p.product_id, p.user_id, p.user_session, p.price,
       s.event_time AS previous_time, s.price AS previous_price, p.price - s.price AS price_change
FROM (SELECT * FROM shop_events WHERE event_type IN ('purchase', 'discount_purchase')) p
ASOF LEFT JOIN shown s ON p.product_id = s.product_id AND p.event_time > s.event_time
"""

DISCOUNT_EFFECT_SQL = """
WITH priced AS (SELECT * FROM shop_events WHERE price IS NOT NULL),
     usual AS (SELECT product_id, price AS usual_price FROM priced GROUP BY product_id, price
               QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, price DESC) = 1),
     totals AS (
       SELECT category_id,
              count(*) FILTER (WHERE price >= usual_price AND event_type = 'view') AS regular_views,
              count(*) FILTER (WHERE price >= usual_price AND event_type IN ('purchase', 'discount_purchase')) AS regular_purchases,
              count(*) FILTER (WHERE price < usual_price AND event_type = 'view') AS reduced_views,
              count(*) FILTER (WHERE price < usual_price AND event_type IN ('purchase', 'discount_purchase')) AS reduced_purchases
       FROM priced JOIN usual USING (product_id) GROUP BY category_id),
     ratios AS (SELECT *, regular_purchases::DOUBLE / nullif(regular_views, 0) AS regular_ratio,
                       reduced_purchases::DOUBLE / nullif(reduced_views, 0) AS reduced_ratio FROM totals)
SELECT *, reduced_ratio / nullif(regular_ratio, 0) AS lift FROM ratios
"""
