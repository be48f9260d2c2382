"""Every deterministic analysis equals SQL stating the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shopper_insights.operators import (
    conversion,
    filters,
    price_history,
    scorecards,
    sessions,
)
from shopper_insights.plans import jobs, reports, standard
from shopper_insights.streaming import aggregates, ingest

from .conftest import assert_same_as_sql, data_folder

# Reports, jobs and streams write under the shared folder before returning; checked on one folder.
WRITING_CASES = {
    "rebuilt_sessions": sessions.REBUILT_SESSIONS_SQL,
    "product_price_history": price_history.PRODUCT_PRICE_HISTORY_SQL,
    "conversion_report": reports.CONVERSION_REPORT_SQL,
    "spend_report": reports.SPEND_REPORT_SQL,
    "loyalty_report": reports.LOYALTY_REPORT_SQL,
    "purchase_timing_report": reports.PURCHASE_TIMING_REPORT_SQL,
    "discount_timing_report": reports.DISCOUNT_TIMING_REPORT_SQL,
    "lowest_price_timing_report": reports.LOWEST_PRICE_TIMING_REPORT_SQL,
    "category_brand_funnel_report": reports.CATEGORY_BRAND_FUNNEL_REPORT_SQL,
    "price_band_report": reports.PRICE_BAND_REPORT_SQL,
    "category_tree_report": scorecards.CATEGORY_TREE_SQL,
    "exploration_report": reports.EXPLORATION_REPORT_SQL,
    "load_event_files": jobs.LOAD_EVENT_FILES_SQL,
    "top_products_job": jobs.TOP_PRODUCTS_JOB_SQL,
    "stream_event_files": ingest.STREAM_EVENT_FILES_SQL,
    "streaming_category_funnel": conversion.CATEGORY_BRAND_FUNNEL_SQL,
    "streaming_hourly_purchases": aggregates.STREAMING_HOURLY_PURCHASES_SQL,
    "streaming_session_summary": aggregates.STREAMING_SESSION_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_written_results_match_sql(spark, name):
    path = data_folder("odd")
    assert_same_as_sql(getattr(standard, name)(spark, path), path, WRITING_CASES[name])
