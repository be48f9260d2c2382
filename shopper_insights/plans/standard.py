"""The standard analyses, each reading the stored tables of one data folder.

Every function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (one Parquet dataset per table) and returns the result DataFrame
unevaluated, so the caller decides whether to show, write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, cleaning, conversion, features, filters, prices, products, scorecards, segments, sessions, timing
from ..schema import DISCOUNT_PURCHASE, EVENT_COLUMNS, PURCHASE
from ..sources import conform, history, lines
from ..session import fresh_folder
from ..sources.sinks import read_written
from ..sources.tables import archive_events, cluster_profiles, event_lines, shop_events, table_path
from ..streaming import aggregates, ingest
from ..streaming.sources import event_file_stream
from . import jobs, predictions, reports, summaries


# Cleaning and filters


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_unknown(shop_events(spark, folder))


def fill_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_sessions(shop_events(spark, folder))


def session_keys(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.session_keys(shop_events(spark, folder))


def impute_price(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.impute_price(shop_events(spark, folder))


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_events(shop_events(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.null_profile(shop_events(spark, folder))


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.column_cardinality(shop_events(spark, folder))


def night_events(spark: SparkSession, folder: str) -> DataFrame:
    return filters.night_events(shop_events(spark, folder))


def month_events(spark: SparkSession, folder: str, year: int = 2024, month: int = 1) -> DataFrame:
    return filters.in_month(shop_events(spark, folder), year, month)


def events_of_type(spark: SparkSession, folder: str, types: tuple[str, ...] = (PURCHASE, DISCOUNT_PURCHASE)) -> DataFrame:
    return filters.of_type(shop_events(spark, folder), *types)


def head_events(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return filters.head_events(shop_events(spark, folder), n)


# Raw lines and other sources


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return lines.parse_event_time(event_lines(spark, folder))


def parse_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The event table that the valid lines were written to; the others go to a quarantine beside it."""
    run = fresh_folder(spark, "parse_event_lines")
    return jobs.ingest_event_lines(event_lines(spark, folder), f"{run}/events", f"{run}/quarantine").drop("period")


def quarantine_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.quarantine_event_lines(event_lines(spark, folder))


def conform_archive_events(spark: SparkSession, folder: str) -> DataFrame:
    return conform.conform_archive_events(archive_events(spark, folder))


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.event_history(archive_events(spark, folder), shop_events(spark, folder), event_lines(spark, folder))


def file_period_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return timing.file_period_reconciliation(shop_events(spark, folder))


# Traffic and conversion


def event_types(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.event_types(shop_events(spark, folder))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.unique_visitors(shop_events(spark, folder))


def daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.daily_visitors(shop_events(spark, folder))


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.approx_daily_visitors(shop_events(spark, folder))


def category_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.category_event_counts(shop_events(spark, folder))


def cart_to_view(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.cart_to_view(shop_events(spark, folder))


def brand_activity(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.brand_activity(shop_events(spark, folder))


def night_brand_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.night_brand_conversion(shop_events(spark, folder))


def night_brand_category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.night_brand_category_conversion(shop_events(spark, folder))


def top_night_brand(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.top_night_brand(shop_events(spark, folder))


def brand_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.brand_drilldown(shop_events(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.category_revenue(shop_events(spark, folder))


def category_brand_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.category_brand_funnel(shop_events(spark, folder))


def purchases_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.purchases_per_user(shop_events(spark, folder))


# Timing


def purchases_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return timing.purchases_by_hour(shop_events(spark, folder))


def purchases_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return timing.purchases_by_day(shop_events(spark, folder))


def discounts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return timing.discounts_by_hour(shop_events(spark, folder))


def discounts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return timing.discounts_by_day(shop_events(spark, folder))


def peak_purchase_hours(spark: SparkSession, folder: str) -> DataFrame:
    return timing.peak_purchase_hours(shop_events(spark, folder))


def peak_purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    return timing.peak_purchase_days(shop_events(spark, folder))


# Prices


def product_min_price(spark: SparkSession, folder: str) -> DataFrame:
    return prices.product_min_price(shop_events(spark, folder))


def repriced_products(spark: SparkSession, folder: str) -> DataFrame:
    return prices.repriced_products(shop_events(spark, folder))


def lowest_price_events(spark: SparkSession, folder: str) -> DataFrame:
    return prices.lowest_price_events(shop_events(spark, folder))


def repriced_product_events(spark: SparkSession, folder: str) -> DataFrame:
    return prices.repriced_product_events(shop_events(spark, folder))


def lowest_price_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return prices.lowest_price_by_hour(shop_events(spark, folder))


def lowest_price_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return prices.lowest_price_by_day(shop_events(spark, folder))


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_bands(shop_events(spark, folder))


def user_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    return prices.user_price_bands(shop_events(spark, folder))


def preferred_price_band(spark: SparkSession, folder: str) -> DataFrame:
    return prices.preferred_price_band(prices.user_price_bands(shop_events(spark, folder)))


def approx_category_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return prices.approx_category_price_quartiles(shop_events(spark, folder))


# Customers


def spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.spend_segments(shop_events(spark, folder))


def spend_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.spend_segment_summary(segments.spend_segments(shop_events(spark, folder)))


def brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return segments.brand_revenue(shop_events(spark, folder))


def purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.purchase_profile(shop_events(spark, folder))


def loyalty_flags(spark: SparkSession, folder: str) -> DataFrame:
    profile = segments.purchase_profile(shop_events(spark, folder))
    return segments.loyalty_flags(profile).select(
        "user_id", "order_count", "distinct_brands", "distinct_categories", "is_loyal", "is_potential"
    )


def loyalty_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.loyalty_segments(shop_events(spark, folder))


def loyalty_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.loyalty_summary(segments.loyalty_segments(shop_events(spark, folder)))


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.user_profile(shop_events(spark, folder))


# Products and sessions


def product_interest(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_interest(shop_events(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products(shop_events(spark, folder))


def top_purchased_brands(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_purchased_brands(shop_events(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_categories(shop_events(spark, folder))


def top_viewed_brands(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_viewed_brands(shop_events(spark, folder))


def session_products(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_products(shop_events(spark, folder))


def session_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_baskets(shop_events(spark, folder))


def session_product_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_product_sequence(shop_events(spark, folder))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_funnel(shop_events(spark, folder))


def session_stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_stage_summary(shop_events(spark, folder))


def brand_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.brand_case_variants(shop_events(spark, folder))


def event_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.event_type_variants(shop_events(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return segments.repeat_purchase_interval(shop_events(spark, folder))


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.cart_abandonment(shop_events(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return segments.cohort_retention(shop_events(spark, folder))


def crawler_users(spark: SparkSession, folder: str) -> DataFrame:
    return segments.crawler_users(shop_events(spark, folder))


def top_traffic_users(spark: SparkSession, folder: str) -> DataFrame:
    return segments.top_traffic_users(shop_events(spark, folder))


# Scorecards


def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.brand_scorecard(shop_events(spark, folder))


def category_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.category_scorecard(shop_events(spark, folder))


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return scorecards.monthly_kpis(shop_events(spark, folder))


# Features and clustering


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_features(shop_events(spark, folder))


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    return features.category_index(shop_events(spark, folder))


def event_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return features.event_feature_vectors(shop_events(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.train_test_split(shop_events(spark, folder))


def cluster_users(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_users(shop_events(spark, folder))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cluster_profile(clustering.cluster_users(shop_events(spark, folder)))


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.label_clusters(cluster_profiles(spark, folder))


def kmeans_elbow_search(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.kmeans_elbow_search(shop_events(spark, folder))


def cluster_events(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "cluster_events")
    return jobs.cluster_events(shop_events(spark, folder), f"{run}/model", f"{run}/scored")


def silhouette_score(spark: SparkSession, folder: str) -> DataFrame:
    fitted = clustering.fit_event_clusters(shop_events(spark, folder))
    return spark.createDataFrame([(clustering.held_out_silhouette(fitted),)], "silhouette double")


def held_out_wssse(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.held_out_wssse(clustering.fit_event_clusters(shop_events(spark, folder)))


# Recommendations, price moves and waiting times


def also_bought_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.also_bought_products(shop_events(spark, folder))


def price_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_before_purchase(shop_events(spark, folder))


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    return prices.discount_effect(shop_events(spark, folder))


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return segments.time_to_purchase(shop_events(spark, folder))


# Predictions. Each run saves its model and writes the coming month's predictions under a new folder.


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "churn_prediction")
    return predictions.churn_prediction(shop_events(spark, folder), f"{run}/model", f"{run}/coming_month")


def repeat_purchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "repeat_purchase_prediction")
    return predictions.repeat_purchase_prediction(shop_events(spark, folder), f"{run}/model", f"{run}/coming_month")


def product_interest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.product_interest_forecast(shop_events(spark, folder), fresh_folder(spark, "product_interest_forecast"))


# Reports and jobs. Each run writes under a new folder in the shared root (spark.checkpoint.dir).


def conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conversion_report(shop_events(spark, folder), fresh_folder(spark, "conversion_report"))


def spend_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_report(shop_events(spark, folder), fresh_folder(spark, "spend_report"))


def loyalty_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loyalty_report(shop_events(spark, folder), fresh_folder(spark, "loyalty_report"))


def purchase_timing_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_timing_report(shop_events(spark, folder), fresh_folder(spark, "purchase_timing_report"))


def discount_timing_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discount_timing_report(shop_events(spark, folder), fresh_folder(spark, "discount_timing_report"))


def lowest_price_timing_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_price_timing_report(shop_events(spark, folder), fresh_folder(spark, "lowest_price_timing_report"))


def category_brand_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_brand_funnel_report(shop_events(spark, folder), fresh_folder(spark, "category_brand_funnel_report"))


def category_tree_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_tree_report(shop_events(spark, folder), fresh_folder(spark, "category_tree_report"))


def price_band_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_band_report(shop_events(spark, folder), fresh_folder(spark, "price_band_report"))


def user_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_cluster_report(shop_events(spark, folder), fresh_folder(spark, "user_cluster_report"))


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exploration_report(shop_events(spark, folder), fresh_folder(spark, "exploration_report"))


def load_event_files(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_event_files(shop_events(spark, folder), fresh_folder(spark, "event_table"))


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.top_products_job(shop_events(spark, folder), fresh_folder(spark, "top_products"))


def ingest_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Where every delivered line ended up: the event table (with its month) or the quarantine (with the reason)."""
    run = fresh_folder(spark, "ingest_event_lines")
    table = jobs.ingest_event_lines(event_lines(spark, folder), f"{run}/events", f"{run}/quarantine")
    missing = F.lit(None).cast("string")
    rejected = read_written(spark, f"{run}/quarantine", schema="line_id long, reason string, source_file string")
    return table.select("line_id", "source_file", "period", missing.alias("reason")).union(
        rejected.select("line_id", "source_file", missing.alias("period"), "reason")
    )


def monthly_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures of the archive and the current events, after the newest file of lines has arrived."""
    known = history.union_events(
        conform.conform_archive_events(archive_events(spark, folder)), shop_events(spark, folder).select(*EVENT_COLUMNS)
    )
    arrived = lines.parse_event_lines(event_lines(spark, folder))
    return jobs.refresh_monthly_figures(known, arrived, fresh_folder(spark, "monthly_figures"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods of the archive and the current events, extended by the newest file of lines."""
    everything = history.event_history(archive_events(spark, folder), shop_events(spark, folder), event_lines(spark, folder))
    path = fresh_folder(spark, "product_price_history")
    summaries.product_price_history(everything.where("origin != 'lines'"), path)
    return summaries.product_price_history(everything.where("origin = 'lines'"), path)


def rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rolling_visitors(shop_events(spark, folder), fresh_folder(spark, "daily_visitor_summaries"))


def event_cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "event_clusters")
    return jobs.event_cluster_job(shop_events(spark, folder), f"{run}/model", f"{run}/scored")


# Streaming: the stored event table read as a stream of arriving files.


def _shop_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of part files; a stream can't start from a plain file.
    return event_file_stream(spark, table_path(folder, "shop_events").removesuffix("t") + "[t]")


def stream_event_files(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "stream_event_files")
    return ingest.stream_event_files(_shop_event_stream(spark, folder), f"{run}/events", f"{run}/checkpoint")


def streaming_category_funnel(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "streaming_category_funnel")
    return aggregates.streaming_category_funnel(_shop_event_stream(spark, folder), f"{run}/funnel", f"{run}/checkpoint")


def streaming_hourly_purchases(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "streaming_hourly_purchases")
    return aggregates.streaming_hourly_purchases(_shop_event_stream(spark, folder), f"{run}/hours", f"{run}/checkpoint")


def streaming_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "streaming_session_summary")
    return aggregates.streaming_session_summary(_shop_event_stream(spark, folder), f"{run}/sessions", f"{run}/checkpoint")


def rebuilt_sessions(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_folder(spark, "rebuilt_sessions")
    return aggregates.rebuilt_sessions(_shop_event_stream(spark, folder), f"{run}/stretches", f"{run}/checkpoint")
