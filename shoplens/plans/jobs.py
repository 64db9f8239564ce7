"""Named query jobs over a landing folder of feeds.

Each job takes a session and the folder holding the landed feeds
(``order_feed.parquet``, ``product_feed.parquet``, ``city_geo.parquet``,
``cart_feed.parquet``, ``site_events.parquet``) and returns the result as a
lazy DataFrame. Jobs over order facts rebuild the fact rows from the feeds;
in a deployed warehouse read the stored fact table instead and call the
operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (approx, baskets, carts, cohorts, customers, experiments, feed_quality,
                                forecast, funnel, journeys, orders, pricing, products, propensity,
                                reports, rollups, sales, seasonal, topk)
from shoplens.plans import dashboard, warehouse
from shoplens.schemas import RUN_MANIFEST
from shoplens.session import run_dir, shared_dir
from shoplens.sources import export, staging
from shoplens.sources.feeds import load_feeds, read_feed, stream_feed
from shoplens.streaming import events_stream, orders_stream


def product_table(spark: SparkSession, folder: str) -> DataFrame:
    return products.load_products(read_feed(spark, folder, "product_feed"))


def built_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows computed from the landed feeds, as build_fact_orders defines them."""
    feeds = load_feeds(spark, folder)
    dim = products.load_products(feeds.products)
    return orders.build_fact_orders(feeds.orders, dim, feeds.geo)


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table of the feeds' current snapshot (built on first use).

    Analytics read the month-partitioned fact table, as a loaded warehouse
    serves its dashboard; the table is rebuilt whenever a feed file changes.
    """
    return warehouse.stored_fact_orders(spark, load_feeds(spark, folder), folder,
                                        f"{shared_dir(spark)}/fact-snapshots")


# Warehouse tables
def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return built_fact_rows(spark, folder)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return product_table(spark, folder)


def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.quarantined_orders(read_feed(spark, folder, "order_feed"),
                                     product_table(spark, folder))


# Sales summaries
def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.kpis(fact_rows(spark, folder))


def kpis_in_range(spark: SparkSession, folder: str) -> DataFrame:
    return sales.kpis(fact_rows(spark, folder), "2024-10-01", "2024-12-31")


def kpi_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.kpi_growth(fact_rows(spark, folder), recent_rows=25000)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue(fact_rows(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.weekly_trend(fact_rows(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_revenue(fact_rows(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_summary(fact_rows(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_monthly_revenue(fact_rows(spark, folder))


def city_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sales.city_performance(fact_rows(spark, folder))


def zone_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.zone_tier_summary(fact_rows(spark, folder))


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_summary(fact_rows(spark, folder))


def ab_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.ab_summary(fact_rows(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_share(fact_rows(spark, folder))


def status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.status_mix(fact_rows(spark, folder))


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_leaders(sales.category_summary(fact_rows(spark, folder)))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_cities(sales.city_performance(fact_rows(spark, folder)), 15)


def city_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return sales.city_leaders(top_cities(spark, folder))


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return topk.recent_orders(fact_rows(spark, folder), 20)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return topk.top_products(fact_rows(spark, folder), 10)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    return topk.filter_orders(fact_rows(spark, folder), "2024-10-01", "2024-12-31",
                              ["Electronics", "Beauty"], [], "Delivered")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.sales_cube(fact_rows(spark, folder))


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.revenue_as_known(read_feed(spark, folder, "order_feed"), product_table(spark, folder))


# Prices of the day and payments
def orders_at_day_price(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.orders_at_day_price(read_feed(spark, folder, "order_feed"), read_feed(spark, folder, "product_feed"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.payment_reconciliation(read_feed(spark, folder, "order_feed"), read_feed(spark, folder, "product_feed"),
                                          read_feed(spark, folder, "payment_feed"))


# Customers, RFM and cohorts
def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_dimension(fact_rows(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm(fact_rows(spark, folder))


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_recency(fact_rows(spark, folder))


def recency_monetary_scores(spark: SparkSession, folder: str) -> DataFrame:
    rfm = customers.with_recency(customers.customer_rfm(fact_rows(spark, folder)))
    return customers.recency_monetary_scores(rfm).select(
        "customer_id", "recency_days", "monetary", "r_score", "m_score")


def frequency_rank_score(spark: SparkSession, folder: str) -> DataFrame:
    return customers.frequency_rank_score(customers.customer_rfm(fact_rows(spark, folder)))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(fact_rows(spark, folder))


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_summary(customers.rfm_segments(fact_rows(spark, folder)))


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_share(customers.rfm_segments(fact_rows(spark, folder)))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_profile(fact_rows(spark, folder))


def segment_city_mix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_city_mix(customers.customer_profile(fact_rows(spark, folder)))


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_counts(fact_rows(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(cohorts.cohort_counts(fact_rows(spark, folder)))


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention with one column per months-since-first-order, for the heat map."""
    return cohorts.retention_matrix(cohorts.cohort_retention(
        cohorts.cohort_counts(fact_rows(spark, folder))))


def cohort_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(fact_rows(spark, folder))


def repeat_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    return propensity.repeat_purchase_scores(fact_rows(spark, folder), days=30)


def time_to_second_order(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.time_to_second_order(fact_rows(spark, folder))


def customers_in_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active customers, answered from stored daily sketches."""
    stored = rollups.store_daily_sketches(spark, fact_rows(spark, folder), run_dir(spark, "customer-sketches"))
    return rollups.customers_in_ranges(stored, (1, 7, 30))


# Forecast
def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_trend(fact_rows(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.revenue_forecast(fact_rows(spark, folder), periods=3)


def actuals_and_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.actuals_and_forecast(fact_rows(spark, folder), periods=3)


def forecast_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_outlook(actuals_and_forecast(spark, folder))


def grouped_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.grouped_revenue_forecast(fact_rows(spark, folder), ["category"], periods=3)


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.seasonal_forecast(fact_rows(spark, folder))


# A/B tests
def ab_describe(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_describe(fact_rows(spark, folder), "amount")


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.welch_test(fact_rows(spark, folder), "amount")


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.mann_whitney(fact_rows(spark, folder), "amount")


def ab_effect(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_effect(fact_rows(spark, folder), "amount")


def ab_test(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_test(fact_rows(spark, folder), "amount")


def ab_test_all(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_test_all(fact_rows(spark, folder))


def ab_test_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_test_by_category(fact_rows(spark, folder), "amount")


def ab_test_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_test_by_customer(fact_rows(spark, folder))


def ab_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_comparison(fact_rows(spark, folder))


def ab_density(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.ab_density(ab_describe(spark, folder))


def assign_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return experiments.assign_buckets(fact_rows(spark, folder), ["A", "B"], [0.5, 0.5], "exp-2025")


# Clickstream funnels
def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_funnel(read_feed(spark, folder, "site_events"))


def category_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.category_conversion_funnel(read_feed(spark, folder, "site_events"),
                                             product_table(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.session_summary(read_feed(spark, folder, "site_events"))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.product_funnel(read_feed(spark, folder, "site_events"))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.abandoned_carts(read_feed(spark, folder, "site_events"), product_table(spark, folder))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.channel_attribution(fact_rows(spark, folder), read_feed(spark, folder, "site_events"), lookback_days=30)


# Carts
def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(read_feed(spark, folder, "cart_feed"), product_table(spark, folder), top_n=10)


def flatten_carts(spark: SparkSession, folder: str) -> DataFrame:
    return carts.flatten_carts(read_feed(spark, folder, "cart_feed"))


def cart_lines_valued(spark: SparkSession, folder: str) -> DataFrame:
    feed = read_feed(spark, folder, "product_feed")
    return carts.cart_lines_valued(carts.flatten_carts(read_feed(spark, folder, "cart_feed")),
                                   products.load_products(feed))


def cart_product_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_product_coverage(cart_lines_valued(spark, folder))


# Feed quality
def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.late_arrival_report(read_feed(spark, folder, "order_feed"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.order_status_transitions(read_feed(spark, folder, "order_feed"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    feeds = load_feeds(spark, folder)
    table = products.load_products(feeds.products)
    latest = orders.latest_order_versions(feeds.orders.select(
        "order_id", "ingested_at", "status", "order_date", "product_id", "city"))
    return feed_quality.constraint_violations(
        feeds.orders, orders.classify_orders(latest, table, feeds.geo), feeds.products, table,
        carts.flatten_carts(feeds.carts))


# Approximate aggregates
def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_unique_customers(fact_rows(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_percentiles(fact_rows(spark, folder))


def approx_monetary_edges(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monetary_edges(customers.customer_rfm(fact_rows(spark, folder)))


# Reports
def inr_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inr_report(sales.category_summary(fact_rows(spark, folder)))


def warehouse_checks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.warehouse_checks(fact_rows(spark, folder))


# Loads, staging, export and refresh; each writes under a fresh folder of the
# shared checkpoint location.
def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.build_warehouse(spark, load_feeds(spark, folder), run_dir(spark, "warehouse"),
                                     api_source=folder)


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, load_feeds(spark, folder), root, api_source=folder)
    return spark.read.schema(RUN_MANIFEST).json(warehouse.WarehouseLayout(root).manifest)


def stage_feeds_csv(spark: SparkSession, folder: str) -> DataFrame:
    feeds = load_feeds(spark, folder)
    dim = products.load_products(feeds.products)
    fact = fact_rows(spark, folder)
    return staging.stage_feeds_csv(spark, dim, carts.flatten_carts(feeds.carts), fact,
                                   run_dir(spark, "staged"))


def export_orders(spark: SparkSession, folder: str) -> DataFrame:
    filtered = filter_orders(spark, folder)
    result = export.export_orders(spark, filtered, run_dir(spark, "export"),
                                  "2024-10-01", "2024-12-31")
    return result.rows


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_refresh(spark, fact_rows(spark, folder), run_dir(spark, "dashboard"),
                                       materialize=False)


# Streams: each runs over everything landed so far and returns its table.
def _upsert(spark: SparkSession, folder: str) -> str:
    root = run_dir(spark, "order-stream")
    feed = read_feed(spark, folder, "product_feed")
    products.load_products(feed).write.mode("overwrite").parquet(f"{root}/dim_products")
    query = orders_stream.start_order_upsert(
        stream_feed(spark, folder, "order_feed"), spark.read.parquet(f"{root}/dim_products"),
        read_feed(spark, folder, "city_geo"), f"{root}/fact_orders", f"{root}/quarantine",
        f"{root}/_checkpoint")
    query.awaitTermination()
    return f"{root}/fact_orders"


def incremental_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return orders_stream.read_upserted_orders(spark, _upsert(spark, folder))


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders_stream.read_daily(spark, _upsert(spark, folder))


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "event-counts")
    query = events_stream.start_event_counts(stream_feed(spark, folder, "site_events"),
                                             f"{root}/hourly", f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/hourly").orderBy("window_start", "event_type")


def stream_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "session-funnel")
    query = events_stream.start_session_funnel(stream_feed(spark, folder, "site_events"),
                                               f"{root}/visits", f"{root}/_checkpoint")
    query.awaitTermination()
    return events_stream.funnel_from_visits(spark, f"{root}/visits")
