"""Jobs that were stopped midway, and results that must have a row where there is nothing to count.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.formatting import format_inr, percent_label
from shoplens.operators import experiments, orders, products, sales
from shoplens.plans import warehouse
from shoplens.sources import staging
from shoplens.sources.feeds import load_feeds, read_feed
from shoplens.streaming import events_stream, orders_stream
from tests.builders import fact_table
from tests.conftest import assert_frames_match


def test_replayed_order_batches_change_nothing(spark, small_dir, scratch):
    feed, geo = read_feed(spark, small_dir, "order_feed"), read_feed(spark, small_dir, "city_geo")
    dim = products.load_products(read_feed(spark, small_dir, "product_feed"))
    # Later versions: one order moves to another month, one loses its date and so is rejected.
    first, second = [r.order_id for r in orders.build_fact_orders(feed, dim, geo).orderBy("order_id").limit(2).collect()]
    later = (feed.where(F.col("order_id").isin(first, second)).dropDuplicates(["order_id"])
             .withColumn("ingested_at", F.lit(dt.datetime(2030, 1, 1)))
             .withColumn("order_date", F.when(F.col("order_id") == first, F.add_months("order_date", 1))))
    early = feed.where("crc32(order_id) % 2 = 0")
    batches = [early, feed.where("crc32(order_id) % 2 = 1"), later]
    table, aside = f"{scratch}/replayed", f"{scratch}/replayed-aside"
    for epoch in (2, 0, 0, 1, 2):
        orders_stream.write_order_batch(batches[epoch], epoch, dim, geo, table, aside)
    expected = orders.build_fact_orders(feed.unionByName(later), dim, geo)
    assert_frames_match(orders_stream.read_upserted_orders(spark, table).toPandas(), expected.toPandas())
    assert_frames_match(orders_stream.read_daily(spark, table).toPandas(), sales.daily_revenue(expected).toPandas())
    assert orders_stream.read_upserted_orders(spark, table).where(F.col("order_id") == second).isEmpty()


def test_replayed_visit_batches_change_nothing(spark, scratch):
    path = f"{scratch}/visits-replayed"
    for epoch, stage in ((0, 3), (1, 4), (1, 4)):
        events_stream.write_visit_batch(spark.createDataFrame([("s-1", stage)], "session_id string, stage_reached int"), epoch, path)
    assert [tuple(r) for r in events_stream.read_visits(spark, path).collect()] == [("s-1", 4)]


def test_ab_results_have_a_row_without_values(spark):
    none = fact_table(spark, [{"ab_group": None, "category": "Books"}, {"ab_group": "holdout", "category": None}])
    row = experiments.ab_describe(none).first()
    assert (row.n_a, row.n_b, row.mean_a, row.median_b) == (0, 0, None, None)
    assert [r.metric for r in experiments.ab_test_all(none).collect()] == experiments.ALL_METRICS
    assert {r.category for r in experiments.ab_test_by_category(none).collect()} == {"Books", None}
    undelivered = fact_table(spark, [{"ab_group": g, "delivery_days": None, "amount": a} for g, a in (("A", 100), ("B", 150))])
    table = {r.metric: r for r in experiments.ab_comparison(undelivered).collect()}
    assert table["amount"].lift == "+50.00%" and table["delivery_days"].lift is None and len(table) == 4


def test_labels(spark):
    rows = spark.createDataFrame([(500_600_000.0,), (250_000.0,), (1500.0,), (999.9,), (None,)], "x double")
    assert [r[0] for r in rows.select(format_inr(F.col("x"))).collect()] == ["₹50.06 Cr", "₹2.5L", "₹1.5K", "₹999", "₹0"]
    rows = spark.createDataFrame([(1.25,), (-0.4,), (0.0,)], "x double")
    assert [r[0] for r in rows.select(percent_label(F.col("x"), 2, signed=True)).collect()] == ["+1.25%", "-0.40%", "+0.00%"]


def test_csv_keeps_empty_texts_marks_and_nulls_apart(spark, scratch):
    names = staging.STAGED_SCHEMAS["products"].fieldNames()
    texts = ["", "\\N", None, 'a "quoted", text', "two\nlines", " spaces "]
    rows = spark.createDataFrame([(i, "p", t, "c", 1.0, 83.0, None, None, "d") for i, t in enumerate(texts)],
                                 staging.STAGED_SCHEMAS["products"])
    staging.write_staged_csv(rows.select(names), f"{scratch}/texts")
    back = staging.read_staged_csv(spark, f"{scratch}/texts", "products").orderBy("product_id")
    assert [r.description for r in back.collect()] == texts


def test_guarded_load_runs_again_after_a_stop(spark, small_dir, scratch):
    feeds, root = load_feeds(spark, small_dir), f"{scratch}/stopped"
    layout = warehouse.WarehouseLayout(root)
    whole = warehouse.build_warehouse(spark, feeds, root, "test").count()
    # As a stop leaves it: part of the facts written and no manifest record.
    part = warehouse.read_fact_orders(spark, layout.fact_orders).limit(10).checkpoint()
    warehouse.write_fact_orders(part, layout.fact_orders)
    spark.createDataFrame([], warehouse.RUN_MANIFEST).write.mode("overwrite").json(layout.manifest)
    assert warehouse.build_warehouse(spark, feeds, root, "test", guarded=True).count() == whole
