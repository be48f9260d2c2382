"""Monthly reports: sets of result tables computed for every month in one pass and written per month.

Each report adds ``period`` (the UTC ``yyyy-MM`` of the event, so late rows
count in the month they happened) and runs its operators with
``by=["period"]``; every table is written partitioned by period, and rerunning
replaces exactly the months present in the input, also in tables that no longer
have rows for them. The returned summary is computed from what was written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import decimal_sum, ratio, zero_as_null
from ..functions.time import time_of_day_micros, utc_day_of_month, utc_hour, utc_micros_of_day
from ..operators import clustering, cleaning, conversion, filters, prices, products, scorecards, segments, timing
from ..operators.filters import with_period
from ..schema import CART, PURCHASE, VIEW
from ..session import checkpointed
from ..sources.sinks import kept, read_written, stored, write_partitioned, write_table

BY = ["period"]


def _table_counts(periods: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows each stored table has per period, 0 where a table has none for a period."""
    parts = []
    for name, table in tables.items():
        written = table.groupBy("period").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            periods.alias("p").join(written.alias("w"), F.col("p.period").eqNullSafe(F.col("w.period")), "left").select(
                "p.period", F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count")
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _periods(dated: DataFrame) -> DataFrame:
    """The periods a report covers, found once."""
    return checkpointed(dated.select("period").distinct())


def _store_all(tables: Mapping[str, DataFrame], path: str, periods: DataFrame) -> dict[str, DataFrame]:
    return {name: stored(table, f"{path}/{name}", covers=periods) for name, table in tables.items()}


def conversion_summary(dated: DataFrame) -> DataFrame:
    """Rows and exact price totals per period, category, brand, event type and night flag.

    Its size is bounded by the catalogue (categories x brands x types x months x 2),
    not by the events, and every table of the conversion report is a regrouping of it.
    """
    night = utc_micros_of_day("event_time").between(
        time_of_day_micros(filters.NIGHT_START), time_of_day_micros(filters.NIGHT_END)
    )
    return dated.groupBy("period", "category_id", "brand", "event_type", night.alias("night")).agg(
        F.count(F.lit(1)).alias("n"), decimal_sum("price").alias("spent")
    )


def _typed(event_type: str) -> Column:
    return F.sum(F.when(F.col("event_type") == F.lit(event_type), F.col("n")))


def conversion_report(events: DataFrame, path: str) -> DataFrame:
    """Event types, cart-to-view by category, night brand conversion (two ways) and category revenue.

    The events are read once into :func:`conversion_summary`, which is
    checkpointed; the five tables regroup that small table, with the same NULL
    rules as their operators (absent counts and their ratios are NULL).
    """
    summary = checkpointed(conversion_summary(with_period(events)))

    def night_conversion(keys: list[str]) -> DataFrame:
        return (
            summary.where(F.col("night"))
            .groupBy(*keys)
            .agg(zero_as_null(_typed(VIEW)).alias("view"), zero_as_null(_typed(PURCHASE)).alias("purchase"))
            .withColumn("purchase2viewratio", ratio("purchase", "view"))
        )

    tables = {
        "event_types": summary.select("period", "event_type").distinct(),
        "cart_to_view": summary.groupBy("period", "category_id")
        .agg(zero_as_null(_typed(VIEW)).alias("view"), zero_as_null(_typed(CART)).alias("cart"))
        .withColumn("cart2viewratio", ratio("cart", "view")),
        "night_brand_conversion": night_conversion(["period", "brand"]),
        "night_brand_category_conversion": night_conversion(["period", "brand", "category_id"]),
        "category_revenue": summary.where(F.col("event_type") == F.lit(PURCHASE))
        .groupBy("period", "category_id")
        .agg(F.sum("spent").cast("double").alias("revenue"))
        .select("period", "category_id", F.lit(PURCHASE).alias("event_type"), "revenue"),
    }
    periods = _periods(summary)
    return _table_counts(periods, _store_all(tables, path, periods))


def spend_report(events: DataFrame, path: str, medium: float = 500, high: float = 1000) -> DataFrame:
    """Buyer spend tiers, tier averages and brand revenue per month.

    The tier table is written first and the averages read it back, so the
    per-buyer aggregation runs once.
    """
    dated = with_period(events)
    periods = _periods(dated)
    tiers = stored(segments.spend_segments(dated, medium, high, BY), f"{path}/spend_segments", covers=periods)
    tables = {
        "spend_segment_summary": segments.spend_segment_summary(tiers, BY, ordered=False),
        "brand_revenue": segments.brand_revenue(dated, BY, ordered=False),
    }
    return _table_counts(periods, {"spend_segments": tiers, **_store_all(tables, path, periods)})


def loyalty_report(events: DataFrame, path: str) -> DataFrame:
    """Each buyer's loyalty class per month (written) and the class counts (written and returned)."""
    dated = with_period(events)
    periods = _periods(dated)
    buyers = stored(segments.loyalty_segments(dated, BY), f"{path}/loyalty_segments", covers=periods)
    summary = stored(segments.loyalty_summary(buyers, BY), f"{path}/loyalty_summary", covers=periods)
    return _of_periods(summary, periods).select("period", "customer_type", "customer_count")


def _of_periods(table: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows of the periods that a run covers; the stored table may hold others of earlier runs."""
    return table.alias("t").join(periods.alias("p"), F.col("t.period").eqNullSafe(F.col("p.period")), "left_semi")


def _timing_report(events: DataFrame, path: str, event_type: str) -> DataFrame:
    """Hour and day histograms per period, both regrouped from one (period, hour, day) count."""
    dated = with_period(events)
    counts = _hour_and_day_counts(filters.of_type(dated, event_type).where(F.col("event_time").isNotNull()))
    periods = _periods(dated)
    written = _store_all(_histograms(counts), path, periods)
    hours, days = (_of_periods(written[name], periods) for name in ("by_hour", "by_day"))
    return timing.timing_table(hours, days, BY).select("period", "kind", "bucket", "count")


def _hour_and_day_counts(dated: DataFrame) -> DataFrame:
    """Rows per period, hour and day: a small table, computed once for both histograms."""
    keys = ["period", utc_hour().alias("hour"), utc_day_of_month().alias("day")]
    return checkpointed(dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))


def _histograms(counts: DataFrame) -> dict[str, DataFrame]:
    return {f"by_{part}": counts.groupBy("period", part).agg(F.sum("n").alias("count")) for part in ("hour", "day")}


def purchase_timing_report(events: DataFrame, path: str) -> DataFrame:
    """Purchases per UTC hour of day and per day of month, for every month."""
    return _timing_report(events, path, "purchase")


def discount_timing_report(events: DataFrame, path: str) -> DataFrame:
    """``discount_purchase`` events per UTC hour of day and per day of month, for every month."""
    return _timing_report(events, path, "discount_purchase")


def lowest_price_timing_report(events: DataFrame, path: str, top: int = 10) -> DataFrame:
    """When events at a product's lowest price of the month happen, with the month's top categories.

    The lowest-price join runs once into a (period, hour, day) count that both
    histograms regroup.
    """
    dated = with_period(events)
    periods = _periods(dated)
    counts = _hour_and_day_counts(prices.lowest_price_events(dated, BY))
    written = _store_all({**_histograms(counts), "top_categories": products.top_categories(dated, top, BY)}, path, periods)
    hours, days, categories = (_of_periods(written[name], periods) for name in ("by_hour", "by_day", "top_categories"))
    return (
        hours.select("period", F.lit("hour").alias("kind"), F.col("hour").cast("string").alias("bucket"), "count")
        .unionByName(days.select("period", F.lit("day").alias("kind"), F.col("day").cast("string").alias("bucket"), "count"))
        .unionByName(
            categories.select(
                "period", F.lit("category").alias("kind"), F.col("category_code").alias("bucket"),
                F.col("interaction_count").alias("count"),
            )
        )
    )


def category_brand_funnel_report(events: DataFrame, path: str) -> DataFrame:
    """The category and brand funnel of each month, written as one CSV dataset per month."""
    funnel = checkpointed(conversion.category_brand_funnel(with_period(events), BY))
    write_partitioned(funnel, path, by=BY, fmt="csv")
    return funnel


def category_tree_report(events: DataFrame, path: str) -> DataFrame:
    """Traffic and sales at every level of the category tree, written per month and returned as stored."""
    tree = scorecards.category_tree(events)
    return stored(tree, path, by=BY).select(*tree.columns)


def price_band_report(events: DataFrame, path: str) -> DataFrame:
    """Per month: each user's events in each price band (against that month's category maxima) and preferred band."""
    bands = kept(prices.preferred_price_band(prices.user_price_bands(with_period(events), by=BY)), "price_band_report")
    write_partitioned(bands, path, by=BY, fmt="csv")
    return bands


def user_cluster_report(events: DataFrame, path: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Cluster each month's users, profile the clusters, label them with personas; CSV per month."""
    assigned = clustering.cluster_users(events, k=k, seed=seed)
    profile = clustering.label_clusters(clustering.cluster_profile(assigned))
    write_partitioned(profile, path, by=BY, fmt="csv")
    return read_written(events.sparkSession, path, fmt="csv", schema=_profile_schema()).select(*profile.columns)


def _profile_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("prediction", T.IntegerType()),
            T.StructField("num_users", T.LongType()),
            T.StructField("avg_activity", T.DoubleType()),
            T.StructField("avg_unique_products", T.DoubleType()),
            T.StructField("avg_spend", T.DoubleType()),
            T.StructField("avg_unique_brands", T.DoubleType()),
            T.StructField("behavior", T.StringType()),
            T.StructField("strategy", T.StringType()),
            T.StructField("period", T.StringType()),
        ]
    )


def exploration_report(events: DataFrame, path: str) -> DataFrame:
    """Clean the events and write the exploration summaries; returns each summary's row count.

    Cleaning is fill_sessions, then fill_unknown, then removal of rows repeated in
    all nine event columns. The cleaned table is written once and the summaries
    read it back, so they do not recompute the cleaning. Filling keeps the number of rows.
    """
    spark = events.sparkSession
    cleaned = cleaning.dedupe_events(cleaning.fill_unknown(cleaning.fill_sessions(events)), size=events.count())
    write_table(cleaned, f"{path}/cleaned_events")
    clean = read_written(spark, f"{path}/cleaned_events")
    tables = {
        "null_profile": cleaning.null_profile(events),
        "unique_visitors": conversion.unique_visitors(clean),
        "daily_visitors": conversion.daily_visitors(clean),
        "top_purchased_brands": products.top_purchased_brands(clean, 25),
        "top_categories": products.top_categories(clean, 10),
        "top_viewed_brands": products.top_viewed_brands(clean, 10, clean=True),
    }
    counts = []
    for name, table in tables.items():
        write_table(table, f"{path}/{name}")
        counts.append(
            read_written(spark, f"{path}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# DuckDB SQL (tables as views named after them) stating what each report returns; the tests compare the reports with it.

_PERIOD = "strftime(timezone('UTC', event_time), '%Y-%m')"
_NIGHT = "CAST(timezone('UTC', event_time) AS TIME) <= TIME '06:00:00'"


def _counts_sql(tables: dict[str, str]) -> str:
    names = ", ".join(f"('{name}')" for name in tables)
    counted = " UNION ALL ".join(
        f"SELECT period, '{name}' AS table_name, count(*) AS n FROM ({sql}) GROUP BY period" for name, sql in tables.items()
    )
    return f"""
WITH periods AS (SELECT DISTINCT {_PERIOD} AS period FROM shop_events),
names AS (SELECT * FROM (VALUES {names}) AS t(table_name)),
counted AS ({counted})
SELECT p.period, n.table_name, coalesce(c.n, 0)::BIGINT AS row_count
FROM periods p CROSS JOIN names n
LEFT JOIN counted c ON c.period = p.period AND c.table_name = n.table_name
"""


_DATED = f"(SELECT *, {_PERIOD} AS period FROM shop_events)"

CONVERSION_REPORT_SQL = _counts_sql(
    {
        "event_types": f"SELECT DISTINCT period, event_type FROM {_DATED}",
        "cart_to_view": f"SELECT DISTINCT period, category_id FROM {_DATED}",
        "night_brand_conversion": f"SELECT DISTINCT period, brand FROM {_DATED} WHERE {_NIGHT}",
        "night_brand_category_conversion": f"SELECT DISTINCT period, brand, category_id FROM {_DATED} WHERE {_NIGHT}",
        "category_revenue": f"SELECT DISTINCT period, category_id FROM {_DATED} WHERE event_type = 'purchase'",
    }
)

SPEND_REPORT_SQL = _counts_sql(
    {
        "spend_segments": f"SELECT DISTINCT period, user_id FROM {_DATED} WHERE event_type = 'purchase'",
        "spend_segment_summary": f"""
            SELECT DISTINCT period,
                   CASE WHEN s >= 1000 THEN 'High' WHEN s >= 500 THEN 'Medium' ELSE 'Low' END AS tier
            FROM (SELECT period, user_id, sum(price::DECIMAL(28, 10)) AS s FROM {_DATED}
                  WHERE event_type = 'purchase' GROUP BY period, user_id)""",
        "brand_revenue": f"SELECT DISTINCT period, brand FROM {_DATED} WHERE event_type = 'purchase'",
    }
)

LOYALTY_REPORT_SQL = f"""
SELECT period, customer_type, count(*) AS customer_count FROM (
  SELECT period, user_id,
         CASE WHEN count(*) >= 2 AND count(DISTINCT brand) > 1 AND count(DISTINCT category_code) > 1 THEN 'Loyal'
              WHEN count(*) >= 2 AND (count(DISTINCT brand) = 1 OR count(DISTINCT category_code) = 1) THEN 'Potential'
              ELSE 'Non-Loyal' END AS customer_type
  FROM {_DATED} WHERE event_type = 'purchase' GROUP BY period, user_id
) GROUP BY period, customer_type
"""


def _timing_sql(event_type: str) -> str:
    return f"""
SELECT period, 'hour' AS kind, hour(timezone('UTC', event_time))::INTEGER AS bucket, count(*) AS count
FROM {_DATED} WHERE event_type = '{event_type}' GROUP BY 1, 2, 3
UNION ALL
SELECT period, 'day' AS kind, day(timezone('UTC', event_time))::INTEGER AS bucket, count(*) AS count
FROM {_DATED} WHERE event_type = '{event_type}' GROUP BY 1, 2, 3
"""


PURCHASE_TIMING_REPORT_SQL = _timing_sql("purchase")
DISCOUNT_TIMING_REPORT_SQL = _timing_sql("discount_purchase")

LOWEST_PRICE_TIMING_REPORT_SQL = f"""
WITH dated AS {_DATED},
minima AS (SELECT period, product_id, min(price) AS min_price FROM dated
           WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY period, product_id),
lowest AS (SELECT d.* FROM dated d JOIN minima m
           ON d.period = m.period AND d.product_id = m.product_id AND d.price = m.min_price)
SELECT period, 'hour' AS kind, hour(timezone('UTC', event_time))::VARCHAR AS bucket, count(*) AS count
FROM lowest GROUP BY 1, 2, 3
UNION ALL
SELECT period, 'day' AS kind, day(timezone('UTC', event_time))::VARCHAR AS bucket, count(*) AS count
FROM lowest GROUP BY 1, 2, 3
UNION ALL
SELECT period, 'category' AS kind, category_code AS bucket, n AS count FROM (
  SELECT period, category_code, count(*) AS n FROM dated GROUP BY period, category_code
) QUALIFY row_number() OVER (PARTITION BY period ORDER BY n DESC, category_code ASC NULLS LAST) <= 10
"""

CATEGORY_BRAND_FUNNEL_REPORT_SQL = f"""
SELECT period, category_code, brand, view, cart, purchase, remove_from_cart,
       CASE WHEN view = 0 THEN NULL ELSE cart::DOUBLE / view END AS cart_to_view_ratio,
       CASE WHEN view = 0 THEN NULL ELSE purchase::DOUBLE / view END AS purchase_to_view_ratio,
       CASE WHEN cart = 0 THEN NULL ELSE remove_from_cart::DOUBLE / cart END AS remove_from_cart_to_cart_ratio
FROM (
  SELECT period, category_code, brand,
         count(*) FILTER (WHERE event_type = 'view') AS view,
         count(*) FILTER (WHERE event_type = 'cart') AS cart,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
         count(*) FILTER (WHERE event_type = 'remove_from_cart') AS remove_from_cart
  FROM {_DATED} GROUP BY period, category_code, brand
)
"""

PRICE_BAND_REPORT_SQL = f"""
WITH dated AS {_DATED},
maxima AS (SELECT period, category_code, max(price) AS category_max FROM dated GROUP BY period, category_code),
banded AS (
  SELECT d.period, d.user_id,
         CASE WHEN d.price <= 0.2::DOUBLE * m.category_max THEN 1
              WHEN d.price <= 0.4::DOUBLE * m.category_max THEN 2
              WHEN d.price <= 0.6::DOUBLE * m.category_max THEN 3
              WHEN d.price <= 0.8::DOUBLE * m.category_max THEN 4 ELSE 5 END AS band
  FROM dated d JOIN maxima m ON d.period = m.period AND d.category_code IS NOT DISTINCT FROM m.category_code
),
counted AS (
  SELECT period, user_id,
         count(*) FILTER (WHERE band = 1) AS band_1, count(*) FILTER (WHERE band = 2) AS band_2,
         count(*) FILTER (WHERE band = 3) AS band_3, count(*) FILTER (WHERE band = 4) AS band_4,
         count(*) FILTER (WHERE band = 5) AS band_5
  FROM banded GROUP BY period, user_id
)
SELECT *,
       (CASE WHEN band_1 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 1
             WHEN band_2 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 2
             WHEN band_3 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 3
             WHEN band_4 = greatest(band_1, band_2, band_3, band_4, band_5) THEN 4 ELSE 5 END)::INTEGER AS preferred_group,
       greatest(band_1, band_2, band_3, band_4, band_5) AS preferred_count
FROM counted
"""

EXPLORATION_REPORT_SQL = """
SELECT 'null_profile' AS table_name, 1::BIGINT AS row_count
UNION ALL SELECT 'unique_visitors', 1::BIGINT
UNION ALL SELECT 'daily_visitors', count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) FROM shop_events
UNION ALL SELECT 'top_purchased_brands', least(25, count(DISTINCT coalesce(brand, 'unknown')))
          FROM shop_events WHERE event_type = 'purchase'
UNION ALL SELECT 'top_categories', least(10, count(DISTINCT coalesce(category_code, 'unknown'))) FROM shop_events
UNION ALL SELECT 'top_viewed_brands', least(10, count(DISTINCT coalesce(brand, 'unknown'))) FROM shop_events
"""
