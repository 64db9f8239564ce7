"""Physical plans: lookups are broadcast, scans are pruned, no Python runs on fact rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shoplens.operators import experiments, feed_quality, journeys, orders, rollups, sales, topk
from shoplens.plans import dashboard, jobs, warehouse
from shoplens.sources import staging
from shoplens.sources.feeds import load_feeds, read_feed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_broadcasts_lookups_and_stays_in_the_jvm(spark, small_dir):
    text = plan(sales.monthly_revenue(jobs.built_fact_rows(spark, small_dir)))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_summaries_read_only_needed_columns_of_the_stored_table(spark, small_dir):
    text = plan(sales.monthly_revenue(jobs.fact_rows(spark, small_dir)))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "amount" in schema and "description" not in schema and "city" not in schema


def test_ab_tests_reduce_to_value_counts_before_the_shuffle(spark, small_dir):
    text = plan(experiments.metric_value_counts(jobs.fact_rows(spark, small_dir),
                                                experiments.ALL_METRICS))
    assert "partial_count" in text
    assert "EvalPython" not in text


def test_feed_reports_read_only_the_columns_they_use(spark, small_dir):
    text = plan(feed_quality.late_arrival_report(read_feed(spark, small_dir, "order_feed")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "order_id" in schema and "ingested_at" in schema and "order_date" in schema
    assert "payment_method" not in schema and "discount" not in schema


def test_filter_on_stored_fact_table_prunes_months(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse.write_fact_orders(jobs.fact_rows(spark, small_dir), f"{root}/fact")
    stored = warehouse.read_fact_orders(spark, f"{root}/fact")
    filtered = topk.filter_orders(stored, "2024-10-01", "2024-12-31", ["Beauty"], [], "Delivered")
    text = plan(filtered)
    assert "PartitionFilters: [isnotnull(month" in text and "2024-10" in text
    assert "PushedFilters" in text


def test_order_versions_are_not_sorted_before_the_shuffle(spark, small_dir):
    text = plan(orders.latest_order_versions(read_feed(spark, small_dir, "order_feed")))
    assert text.count("Exchange") == 1
    assert "Sort" not in text.split("Exchange")[1]


def test_fact_rows_are_written_by_the_tasks_that_hold_them(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    month = jobs.fact_rows(spark, small_dir).where("month = '2024-10'").repartition(3)
    warehouse.write_fact_orders(month, f"{root}/fact")
    stored = warehouse.read_fact_orders(spark, f"{root}/fact")
    assert len(stored.inputFiles()) == 3 and stored.count() == month.count()


def test_fact_build_has_partitions_in_proportion_to_the_feed(spark, small_dir, monkeypatch):
    size = warehouse.feed_files(spark, small_dir, ["order_feed"]).first()["length"]
    monkeypatch.setattr(warehouse, "FEED_BYTES_PER_PARTITION", size // 6 + 1)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = warehouse.stored_fact_orders(spark, load_feeds(spark, small_dir), small_dir, root)
    files = stored.where("month = '2024-10'").select(F.input_file_name().alias("file"))
    assert files.distinct().count() == 6
    assert stored.count() == jobs.built_fact_rows(spark, small_dir).count()


def test_orders_are_priced_without_a_second_shuffle_or_sort(spark, small_dir, monkeypatch):
    feeds = load_feeds(spark, small_dir)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        short = orders.classify_orders(feeds.orders, warehouse.stored_price_list(spark, feeds.products), None)
        assert "BroadcastHashJoin" in plan(short) and "hashpartitioning" not in plan(short)
        monkeypatch.setattr(warehouse, "BROADCAST_PRODUCTS", 1)
        long = orders.classify_orders(feeds.orders, warehouse.stored_price_list(spark, feeds.products), None)
        assert "ShuffledHashJoin" in plan(long) and "Sort" not in plan(long)
        assert long.exceptAll(short).isEmpty() and long.count() == short.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_events_are_not_sorted_before_the_shuffle(spark, small_dir):
    text = plan(journeys.first_arrivals(read_feed(spark, small_dir, "site_events"), ["session_id", "event_ts"]))
    assert text.count("Exchange") == 1
    assert "Sort" not in text.split("Exchange")[1]


def test_dashboard_computes_shared_tables_once(spark, small_dir, monkeypatch):
    calls = []
    build = sales.city_performance
    monkeypatch.setattr(sales, "city_performance", lambda fact: calls.append(1) or build(fact))
    results = dashboard.dashboard_results(jobs.fact_rows(spark, small_dir))
    for name in ("city_performance", "top_cities", "city_leaders"):
        assert results[name]().count() > 0
    assert len(calls) == 1


def test_staged_csv_is_split_into_files_of_limited_length(spark, small_dir, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_FILE", 100)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = jobs.fact_rows(spark, small_dir).select(*staging.STAGED_ORDER_COLUMNS).limit(950).coalesce(1)
    staging.write_staged_csv(rows, f"{root}/orders")
    stored = staging.read_staged_csv(spark, f"{root}/orders", "orders")
    assert len(stored.inputFiles()) == 10 and stored.count() == 950


def test_customer_ab_test_keeps_one_row_per_customer_in_the_shuffle(spark, small_dir):
    text = plan(experiments.ab_test_by_customer(jobs.fact_rows(spark, small_dir)))
    assert "Exchange hashpartitioning(customer_id" in text
    assert "Exchange hashpartitioning(metric#" not in text.split("Exchange hashpartitioning(customer_id")[-1]


def test_sales_cube_copies_no_customers_to_its_levels(spark, small_dir):
    text = plan(rollups.sales_cube(jobs.fact_rows(spark, small_dir)))
    copies = [line for line in text.splitlines() if "Expand" in line]
    assert copies and not any("customer_id" in line for line in copies)
