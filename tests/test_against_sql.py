"""Every query job against SQL that states the same result, run by DuckDB on the same feeds."""

from __future__ import annotations

import pytest

from shoplens.operators import (baskets, carts, cohorts, customers, experiments, feed_quality, forecast,
                                funnel, journeys, orders, pricing, products, reports, rollups, sales, topk)
from shoplens.plans import jobs
from tests.conftest import assert_frames_match, duck

CASES = [
    ("fact_orders", jobs.fact_orders, orders.BUILD_FACT_ORDERS_SQL),
    ("load_products", jobs.load_products, products.LOAD_PRODUCTS_SQL),
    ("quarantined_orders", jobs.quarantined_orders, orders.QUARANTINED_ORDERS_SQL),
    ("kpis", jobs.kpis, sales.KPIS_SQL),
    ("kpis_in_range", jobs.kpis_in_range, sales.KPIS_IN_RANGE_SQL),
    ("kpi_growth", jobs.kpi_growth, sales.KPI_GROWTH_SQL),
    ("monthly_revenue", jobs.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    ("weekly_trend", jobs.weekly_trend, sales.WEEKLY_TREND_SQL),
    ("daily_revenue", jobs.daily_revenue, sales.DAILY_REVENUE_SQL),
    ("category_summary", jobs.category_summary, sales.CATEGORY_SUMMARY_SQL),
    ("category_monthly_revenue", jobs.category_monthly_revenue, sales.CATEGORY_MONTHLY_REVENUE_SQL),
    ("city_performance", jobs.city_performance, sales.CITY_PERFORMANCE_SQL),
    ("zone_tier_summary", jobs.zone_tier_summary, sales.ZONE_TIER_SUMMARY_SQL),
    ("payment_summary", jobs.payment_summary, sales.PAYMENT_SUMMARY_SQL),
    ("ab_summary", jobs.ab_summary, sales.AB_SUMMARY_SQL),
    ("category_share", jobs.category_share, sales.CATEGORY_SHARE_SQL),
    ("status_mix", jobs.status_mix, sales.STATUS_MIX_SQL),
    ("category_leaders", jobs.category_leaders, sales.CATEGORY_LEADERS_SQL),
    ("top_cities", jobs.top_cities, sales.TOP_CITIES_SQL),
    ("city_leaders", jobs.city_leaders, sales.CITY_LEADERS_SQL),
    ("recent_orders", jobs.recent_orders, topk.RECENT_ORDERS_SQL),
    ("top_products", jobs.top_products, topk.TOP_PRODUCTS_SQL),
    ("filter_orders", jobs.filter_orders, topk.FILTER_ORDERS_SQL),
    ("customer_dimension", jobs.customer_dimension, customers.CUSTOMER_DIMENSION_SQL),
    ("customer_rfm", jobs.customer_rfm, customers.CUSTOMER_RFM_SQL),
    ("customer_recency", jobs.customer_recency, customers.CUSTOMER_RECENCY_SQL),
    ("recency_monetary_scores", jobs.recency_monetary_scores,
     customers.RECENCY_MONETARY_SCORES_SQL),
    ("frequency_rank_score", jobs.frequency_rank_score, customers.FREQUENCY_RANK_SCORE_SQL),
    ("rfm_segments", jobs.rfm_segments, customers.RFM_SEGMENTS_SQL),
    ("rfm_summary", jobs.rfm_summary, customers.RFM_SUMMARY_SQL),
    ("segment_share", jobs.segment_share, customers.SEGMENT_SHARE_SQL),
    ("customer_profile", jobs.customer_profile, customers.CUSTOMER_PROFILE_SQL),
    ("segment_city_mix", jobs.segment_city_mix, customers.SEGMENT_CITY_MIX_SQL),
    ("cohort_counts", jobs.cohort_counts, cohorts.COHORT_COUNTS_SQL),
    ("cohort_retention", jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    ("cohort_revenue_retention", jobs.cohort_revenue_retention,
     cohorts.COHORT_REVENUE_RETENTION_SQL),
    ("revenue_forecast", jobs.revenue_forecast, forecast.REVENUE_FORECAST_SQL),
    ("actuals_and_forecast", jobs.actuals_and_forecast, forecast.ACTUALS_AND_FORECAST_SQL),
    ("forecast_outlook", jobs.forecast_outlook, forecast.FORECAST_OUTLOOK_SQL),
    ("grouped_revenue_forecast", jobs.grouped_revenue_forecast,
     forecast.GROUPED_REVENUE_FORECAST_SQL),
    ("ab_describe", jobs.ab_describe, experiments.AB_DESCRIBE_SQL),
    ("ab_effect", jobs.ab_effect, experiments.AB_EFFECT_SQL),
    ("ab_density", jobs.ab_density, experiments.AB_DENSITY_SQL),
    ("conversion_funnel", jobs.conversion_funnel, funnel.CONVERSION_FUNNEL_SQL),
    ("category_conversion_funnel", jobs.category_conversion_funnel,
     funnel.CATEGORY_CONVERSION_FUNNEL_SQL),
    ("session_summary", jobs.session_summary, funnel.SESSION_SUMMARY_SQL),
    ("product_funnel", jobs.product_funnel, funnel.PRODUCT_FUNNEL_SQL),
    ("flatten_carts", jobs.flatten_carts, carts.FLATTEN_CARTS_SQL),
    ("cart_lines_valued", jobs.cart_lines_valued, carts.CART_LINES_VALUED_SQL),
    ("cart_product_coverage", jobs.cart_product_coverage, carts.CART_PRODUCT_COVERAGE_SQL),
    ("late_arrival_report", jobs.late_arrival_report, feed_quality.LATE_ARRIVAL_REPORT_SQL),
    ("order_status_transitions", jobs.order_status_transitions,
     feed_quality.ORDER_STATUS_TRANSITIONS_SQL),
    ("warehouse_checks", jobs.warehouse_checks, reports.WAREHOUSE_CHECKS_SQL),
    ("build_warehouse", jobs.build_warehouse, orders.BUILD_FACT_ORDERS_SQL),
    ("export_orders", jobs.export_orders, topk.FILTER_ORDERS_SQL),
    ("incremental_order_upsert", jobs.incremental_order_upsert, orders.BUILD_FACT_ORDERS_SQL),
    ("stream_daily_revenue", jobs.stream_daily_revenue, sales.DAILY_REVENUE_SQL),
    ("stream_event_counts", jobs.stream_event_counts, funnel.STREAM_EVENT_COUNTS_SQL),
    ("stream_session_funnel", jobs.stream_session_funnel, funnel.CONVERSION_FUNNEL_SQL),
    ("orders_at_day_price", jobs.orders_at_day_price, pricing.ORDERS_AT_DAY_PRICE_SQL),
    ("payment_reconciliation", jobs.payment_reconciliation, pricing.PAYMENT_RECONCILIATION_SQL),
    ("abandoned_carts", jobs.abandoned_carts, journeys.ABANDONED_CARTS_SQL),
    ("channel_attribution", jobs.channel_attribution, journeys.CHANNEL_ATTRIBUTION_SQL),
    ("bought_together", jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    ("sales_cube", jobs.sales_cube, rollups.SALES_CUBE_SQL),
    ("revenue_as_known", jobs.revenue_as_known, rollups.REVENUE_AS_KNOWN_SQL),
    ("time_to_second_order", jobs.time_to_second_order, rollups.TIME_TO_SECOND_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, job, sql):
    assert_frames_match(job(spark, small_dir).toPandas(), duck(small_dir).execute(sql).df())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_frames_match(job(spark, odd_dir).toPandas(), duck(odd_dir).execute(sql).df())
