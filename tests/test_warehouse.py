"""The warehouse load, staging, export and dashboard refresh."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import carts, orders, products, topk
from shoplens.plans import dashboard, jobs, warehouse
from shoplens.sources import export, staging
from shoplens.sources.feeds import load_feeds


def _without_clock(df):
    return df.drop("loaded_at")


def test_load_twice_gives_the_same_tables(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = load_feeds(spark, small_dir)
    first = _without_clock(warehouse.build_warehouse(spark, feeds, root, "test")).toPandas()
    layout = warehouse.WarehouseLayout(root)
    dims = {t: _without_clock(spark.read.parquet(p)).toPandas()
            for t, p in [("p", layout.products), ("c", layout.customers)]}
    second = _without_clock(warehouse.build_warehouse(spark, feeds, root, "test")).toPandas()
    key = ["order_id"]
    assert first.sort_values(key).reset_index(drop=True).equals(
        second.sort_values(key).reset_index(drop=True))
    for t, p in [("p", layout.products), ("c", layout.customers)]:
        again = _without_clock(spark.read.parquet(p)).toPandas()
        k = again.columns[0]
        assert dims[t].sort_values(k).reset_index(drop=True).equals(
            again.sort_values(k).reset_index(drop=True))
    views = {t.name for t in spark.catalog.listTables()}
    assert {"fact_orders", "monthly_revenue", "weekly_trend", "payment_summary"} <= views
    manifest_files = [f for f in os.listdir(layout.manifest) if f.endswith(".json")]
    record = json.loads(open(f"{layout.manifest}/{manifest_files[0]}").read())
    assert record["orders"] == len(second) and record["verification"]["Views created"] == "7"
    checks = spark.read.parquet(layout.violations).count()
    assert checks == 7
    quarantined = spark.read.parquet(layout.quarantine).count()
    assert quarantined + len(second) == load_feeds(spark, small_dir).orders \
        .select("order_id").distinct().count()


def test_guarded_load_keeps_an_existing_table(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = load_feeds(spark, small_dir)
    built = warehouse.build_warehouse(spark, feeds, root, "test", guarded=True)
    stamp = built.select(F.max("loaded_at")).first()[0]
    again = warehouse.build_warehouse(spark, feeds, root, "test", guarded=True)
    assert again.select(F.max("loaded_at")).first()[0] == stamp


def test_staged_csv_round_trip_is_exact(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds = load_feeds(spark, odd_dir)
    dim = products.load_products(feeds.products)
    lines = carts.flatten_carts(feeds.carts)
    fact = orders.build_fact_orders(feeds.orders, dim, feeds.geo)
    counts = {r.staged_file: r.row_count
              for r in staging.stage_feeds_csv(spark, dim, lines, fact, out).collect()}
    assert counts == {"products": dim.count(), "carts": lines.count(), "orders": fact.count()}
    for name, df in [("products", dim.select(*staging.STAGED_PRODUCT_COLUMNS)),
                     ("carts", lines), ("orders", fact.select(*staging.STAGED_ORDER_COLUMNS))]:
        back = staging.read_staged_csv(spark, f"{out}/{name}", name)
        assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_missing_orders_folder_is_an_error(spark):
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    with pytest.raises(Exception):
        staging.read_staged_csv(spark, missing, "orders").count()


def test_export_reads_back_the_filtered_rows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    filtered = topk.filter_orders(jobs.fact_rows(spark, small_dir), "2024-10-01", "2024-12-31",
                                  ["Electronics", "Beauty"], [], "Delivered")
    result = export.export_orders(spark, filtered, out, "2024-10-01", "2024-12-31")
    assert result.path.endswith("orders_2024-10-01_2024-12-31.csv")
    assert result.row_count == filtered.count()
    assert result.rows.exceptAll(filtered).count() == 0
    preview = [r.order_id for r in result.preview.collect()]
    assert preview == [r.order_id for r in filtered.limit(50).collect()]


def test_dashboard_refresh_writes_every_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fact = jobs.fact_rows(spark, small_dir)
    summary = {r.result: r.rows for r in dashboard.dashboard_refresh(spark, fact, out).collect()}
    assert set(summary) == set(dashboard.dashboard_results(fact))
    assert summary["kpis"] == 1 and summary["ab_test_all"] == 4
