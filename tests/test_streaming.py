"""Streams over feeds landed in several files, stopped midway and resumed, equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shoplens.operators import funnel, orders, products, sales
from shoplens.plans import jobs
from shoplens.sources.feeds import read_feed, stream_feed
from shoplens.streaming import events_stream, orders_stream
from tests.conftest import assert_frames_match

PARTS = 4


def land_in_parts(source: str, name: str, arrival: str, landing: str, parts: range,
                  total: int = PARTS) -> None:
    """Copy a feed into ``landing`` as numbered part files in arrival order (late rows land later)."""
    table = pq.read_table(f"{source}/{name}.parquet").sort_by(arrival)
    folder = f"{landing}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // total)
    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_order_upsert_resumes_to_the_batch_table(spark, small_dir, landing):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dim = products.load_products(read_feed(spark, small_dir, "product_feed"))
    dim.write.parquet(f"{work}/products")
    dim = spark.read.parquet(f"{work}/products")
    geo = read_feed(spark, small_dir, "city_geo")
    table = f"{work}/fact"

    def run():
        _run(orders_stream.start_order_upsert(
            stream_feed(spark, landing, "order_feed", max_files_per_trigger=1), dim, geo, table,
            f"{work}/quarantine", f"{work}/checkpoint"))

    land_in_parts(small_dir, "order_feed", "ingested_at", landing, range(0, 2))
    run()
    land_in_parts(small_dir, "order_feed", "ingested_at", landing, range(2, PARTS))
    run()
    run()  # nothing new: no change
    expected = orders.build_fact_orders(read_feed(spark, small_dir, "order_feed"), dim, geo)
    assert_frames_match(orders_stream.read_upserted_orders(spark, table).toPandas(),
                        expected.toPandas())
    assert_frames_match(orders_stream.read_daily(spark, table).toPandas(),
                        sales.daily_revenue(expected).toPandas())


def test_event_counts_and_funnel_resume(spark, small_dir, landing):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run():
        _run(events_stream.start_event_counts(
            stream_feed(spark, landing, "site_events", max_files_per_trigger=1),
            f"{work}/hourly", f"{work}/ck-hourly"))
        _run(events_stream.start_session_funnel(
            stream_feed(spark, landing, "site_events", max_files_per_trigger=1),
            f"{work}/visits", f"{work}/ck-visits"))

    land_in_parts(small_dir, "site_events", "received_at", landing, range(0, 3))
    run()
    land_in_parts(small_dir, "site_events", "received_at", landing, range(3, PARTS))
    run()
    events = read_feed(spark, small_dir, "site_events")
    from pyspark.sql import functions as F
    expected_counts = (events.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"),
                                      "event_type")
                       .agg(F.countDistinct("event_id").alias("events")))
    assert_frames_match(spark.read.parquet(f"{work}/hourly").toPandas(),
                        expected_counts.toPandas())
    assert_frames_match(events_stream.funnel_from_visits(spark, f"{work}/visits").toPandas(),
                        funnel.conversion_funnel(events).toPandas())


def test_registered_stream_jobs_run_once_over_the_landed_feed(spark, small_dir):
    got = jobs.stream_session_funnel(spark, small_dir).toPandas()
    assert list(got["stage_no"]) == [1, 2, 3, 4, 5]
    assert (got["sessions"].diff().dropna() <= 0).all()


def test_visit_stage_revised_by_late_earlier_events(spark, landing):
    from shoplens.schemas import SITE_EVENTS
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{landing}/site_events.parquet"
    os.makedirs(folder)

    def land(part, rows):
        ts = [dt.datetime(2025, 1, 1, 10, 0, s) for s in range(60)]
        spark.createDataFrame(
            [(i, sid, None, kind, None, ts[sec], ts[sec], None, None, None)
             for i, (sid, kind, sec) in enumerate(rows, start=part * 100)], SITE_EVENTS
        ).coalesce(1).write.mode("append").parquet(folder)

    def run():
        _run(events_stream.start_session_funnel(
            stream_feed(spark, landing, "site_events", max_files_per_trigger=1),
            f"{work}/visits", f"{work}/ck"))

    def stages():
        return {r.session_id: r.stage_reached
                for r in events_stream.read_visits(spark, f"{work}/visits").collect()}

    # Visit a skips product_view at first; visit b's product_view precedes its page_view;
    # visit c has no page_view; visit d buys twice.
    land(0, [("a", "page_view", 10), ("a", "add_to_cart", 30), ("b", "page_view", 50),
             ("b", "product_view", 45), ("c", "product_view", 5),
             ("d", "page_view", 1), ("d", "product_view", 2), ("d", "add_to_cart", 3),
             ("d", "checkout", 4), ("d", "purchase", 5), ("d", "purchase", 5)])
    run()
    assert stages() == {"a": 1, "b": 1, "c": 0, "d": 5}
    # The missing product_view of a and an earlier page_view of b arrive late.
    land(1, [("a", "product_view", 20), ("b", "page_view", 40), ("b", "checkout", 46)])
    run()
    assert stages() == {"a": 3, "b": 2, "c": 0, "d": 5}
