"""Joins and estimates over time, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import baskets, experiments, journeys, pricing, propensity, rollups, seasonal
from shoplens.schemas import CART_FEED, ORDER_FEED, PAYMENT_FEED, PRODUCT_FEED, SITE_EVENTS
from tests.builders import fact_table

NOON = dt.datetime(2024, 5, 10, 12, tzinfo=dt.timezone.utc)


def rows(spark, schema, values):
    """Rows with null for every column that a value doesn't name."""
    return spark.createDataFrame([tuple(v.get(name) for name in schema.fieldNames()) for v in values], schema)


def events(spark, visits):
    """Visits as {(session, customer): [(type, minutes after noon), ...]}, each event arriving twice."""
    found = [{"session_id": session, "customer_id": customer, "event_type": kind, "event_ts": NOON + dt.timedelta(minutes=at),
              "product_id": 1 if kind == "add_to_cart" else None, "traffic_source": "Direct"}
             for (session, customer), steps in visits.items() for kind, at in steps]
    return rows(spark, SITE_EVENTS, [{**e, "event_id": i, "received_at": NOON + dt.timedelta(days=1 + late)}
                                     for i, e in enumerate(found) for late in (0, 1)])


def test_reminders_stop_for_purchases_from_the_cart_to_the_due_time(spark):
    left = [("page_view", 0), ("product_view", 1), ("add_to_cart", 2), ("page_view", 10)]
    bought = lambda at: [("purchase", at)]
    products = spark.createDataFrame([(1, 99.5)], "product_id long, price_inr double")
    found = journeys.abandoned_carts(events(spark, {
        ("a", 1): left, ("a2", 1): bought(2), ("b", 2): left, ("b2", 2): bought(130), ("c", 3): left, ("c2", 3): bought(131),
        ("d", 4): left, ("d2", 4): bought(1), ("e", None): left, ("f", 5): left + bought(60),
        # A customer whose next purchase is on the next day, within and after the span.
        ("g", 6): [(kind, at + 715) for kind, at in left], ("g2", 6): bought(721), ("h", 7): left, ("h2", 7): bought(24 * 60)}), products)
    due = {r.session_id: r.mail_due_at is not None for r in found.collect()}
    assert due == {"a": False, "b": False, "c": True, "d": True, "e": False, "f": False, "g": False, "h": True}
    row = found.where("session_id = 'c'").withColumn("wait", F.col("mail_due_at") - F.col("abandoned_at")).first()
    assert row.product_ids == [1] and row.cart_value == 99.5 and row.wait == dt.timedelta(hours=2)


def test_orders_are_credited_within_the_lookback_only(spark):
    fact = fact_table(spark, [{"customer_id": c, "date": NOON.date() + dt.timedelta(days=d), "amount": 10 ** i}
                              for i, (c, d) in enumerate([(1, 0), (1, 30), (1, 31), (1, -1), (2, 0)])])
    got = {r.traffic_source: (r.total_orders, r.total_revenue) for r in
           journeys.channel_attribution(fact, events(spark, {("a", 1): [("page_view", 0)]})).collect()}
    assert got == {"Direct": (2, 11), None: (3, 11100)}


def test_orders_take_the_price_of_their_day(spark):
    day = lambda d, hour=0: dt.datetime(2024, 5, d, hour, tzinfo=dt.timezone.utc)
    feed = rows(spark, PRODUCT_FEED, [{"id": 1, "title": t, "price": p, "fetched_at": at} for t, p, at in [
        ("x", 1000 / 83.5, day(5, 1)), ("x", 2000 / 83.5, day(5, 9)), ("x", 3000 / 83.5, day(8)), ("x", None, day(7)), (None, 9.0, day(6))]])
    orders = rows(spark, ORDER_FEED, [{"order_id": str(d), "customer_id": 1, "product_id": 1, "order_date": dt.date(2024, 5, d),
                                       "status": "Returned" if d == 9 else "Delivered", "ingested_at": day(20)} for d in (4, 5, 7, 8, 9)])
    got = {r.order_id: (r.day_amount, r.price_known, r.amount) for r in pricing.orders_at_day_price(orders, feed).collect()}
    assert got == {"4": (1000, False, 3000), "5": (2000, True, 3000), "7": (2000, True, 3000), "8": (3000, True, 3000), "9": (3000, True, 3000)}

    payments = rows(spark, PAYMENT_FEED, [
        {"payment_id": i, "order_id": o, "kind": k, "state": s, "amount": a} for i, o, k, s, a in [
            (1, "4", "charge", "succeeded", 600), (1, "4", "charge", "succeeded", 600), (2, "4", "charge", "succeeded", 400),
            (3, "5", "charge", "failed", 2000), (4, "7", "charge", "succeeded", 1999), (5, "9", "charge", "succeeded", 3000),
            (6, None, "charge", "succeeded", 5), (7, None, "refund", "succeeded", 5)]])
    got = {r.order_id: (r.outcome, r.difference) for r in pricing.payment_reconciliation(orders, feed, payments).collect()}
    assert got == {"4": ("settled", 0), "5": ("unpaid", -2000), "7": ("underpaid", -1), "8": ("unpaid", -3000), "9": ("overpaid", 3000),
                   None: ("unknown order", None)}


def test_very_large_carts_count_like_small_ones(spark):
    carts = rows(spark, CART_FEED, [{"cart_id": c, "fetched_at": NOON, "products": [(i, None, 1) for i in items]}
                                    for c, items in enumerate([range(600), range(600), [1, 2, 2, 9999], [5], []])])
    products = spark.range(600).withColumnRenamed("id", "product_id")
    got = baskets.bought_together(carts, products, top_n=3).where("product_id = 1").orderBy("rank_no").collect()
    assert [(r.companion_id, r.carts, r.shared_carts) for r in got] == [(2, 3, 3), (0, 3, 2), (3, 3, 2)]
    assert got[0].lift == pytest.approx(3 * 4 / 9) and got[1].share_pct == pytest.approx(200 / 3)


def test_scores_learn_and_never_see_later_orders(spark):
    random.seed(3)
    start = dt.date(2024, 1, 1)
    # Every tenth customer orders every week; the others order once or twice.
    past = [{"customer_id": c, "date": start + dt.timedelta(days=d)} for c in range(200)
            for d in (range(c % 7, 120, 7) if c % 10 == 0 else random.sample(range(119), 1 + c % 2))]
    last = {"customer_id": 500, "date": start + dt.timedelta(days=120)}
    full = {r.customer_id: r for r in propensity.repeat_purchase_scores(fact_table(spark, past + [last])).collect()}
    early = [r for r in past if r["date"] <= start + dt.timedelta(days=90)]
    cut = {r.customer_id: r for r in propensity.repeat_purchase_scores(fact_table(spark, early + [last])).collect()}
    assert full[500].returned is None and full[500].backtest_probability is None
    for customer, row in cut.items():
        if row.returned is not None:
            assert row.backtest_probability == pytest.approx(full[customer].backtest_probability, abs=1e-6)
    assert np.mean([full[c].probability for c in range(0, 200, 10)]) > 0.8 > 0.5 > np.mean([full[c].probability for c in full if c % 10])
    few = propensity.repeat_purchase_scores(fact_table(spark, [{}])).first()
    assert 0 <= few.probability <= 1 and few.returned is None


def test_time_to_second_order_matches_a_table_by_hand(spark):
    day = lambda d: dt.date(2024, 4, 1 + d)
    fact = fact_table(spark, [{"customer_id": c, "date": day(d), "traffic_source": s} for c, d, s in [
        (1, 0, "Ads"), (1, 1, "x"), (1, 2, "x"), (2, 0, "Ads"), (2, 3, "x"), (3, 2, "Ads"), (4, 0, "Ads"), (5, 4, None)]])
    got = [tuple(r) for r in rollups.time_to_second_order(fact).orderBy("traffic_source", "days").collect()]
    # Customer 3 has been seen for two days and customer 4 for four.
    expected = [(None, 0, 1, 0, 0.0), ("Ads", 0, 4, 0, 0.0), ("Ads", 1, 4, 1, 25.0), ("Ads", 2, 3, 0, 25.0), ("Ads", 3, 2, 1, 62.5), ("Ads", 4, 1, 0, 62.5)]
    assert [r[:4] for r in got] == [r[:4] for r in expected] and [r[4] for r in got] == pytest.approx([r[4] for r in expected])


def test_customer_level_error_matches_resampling(spark):
    rng = np.random.default_rng(2)
    made = [(c, "AB"[int(rng.integers(2))], int(100 * (c % 5) + rng.integers(100))) for c in range(150) for _ in range(1 + c % 4)]
    fact = fact_table(spark, [{"customer_id": c, "ab_group": arm, "amount": amount, "delivery_days": None} for c, arm, amount in made])
    got = {r.metric: r for r in experiments.ab_test_by_customer(fact).collect()}
    assert got["delivery_days"].customers == 0 and got["delivery_days"].p_value is None

    sums = np.zeros((150, 4))
    for c, arm, amount in made:
        sums[c, 0 if arm == "A" else 2] += amount
        sums[c, 1 if arm == "A" else 3] += 1
    drawn = np.array([sums[rng.integers(150, size=150)].sum(axis=0) for _ in range(4000)])
    spread = np.std(drawn[:, 2] / drawn[:, 3] - drawn[:, 0] / drawn[:, 1])
    row = got["amount"]
    assert row.standard_error == pytest.approx(spread, rel=0.08)
    assert row.p_value == pytest.approx(math.erfc(abs(row.difference / row.standard_error) / 2 ** 0.5))
    only_a = experiments.ab_test_by_customer(fact.where("ab_group = 'A'"), ["amount"]).first()
    assert only_a.mean_a is not None and only_a.mean_b is None and only_a.difference is None and only_a.standard_error is None


def test_daily_sketches_answer_ranges_and_count_customers_once(spark):
    fact = spark.range(60_000).select((F.col("id") % 30_000).alias("customer_id"),
                                      F.expr("date_add(date'2024-04-01', cast(id div 20000 as int))").alias("date"))
    got = {(r.date_to.day, r.days): r for r in rollups.customers_in_ranges(rollups.daily_customer_sketches(fact), (1, 3)).collect()}
    assert got[3, 3].total_orders == 60_000 and got[3, 3].approx_customers == pytest.approx(30_000, rel=0.05)
    assert got[1, 3].approx_customers == got[1, 1].approx_customers == pytest.approx(20_000, rel=0.05)
    again = rollups.customers_in_ranges(rollups.daily_customer_sketches(fact.orderBy(F.desc("id")).repartition(7)), (3,))
    assert again.where("date_to = '2024-04-03'").first().approx_customers == got[3, 3].approx_customers


def test_seasonal_forecast_beats_a_line_on_weekly_series():
    rng = np.random.default_rng(1)
    days = np.arange(200)
    series = (1000 + 3 * days) * np.where(days % 7 < 5, 1.0, 1.6) + rng.normal(0, 40, 200)
    forecast, lower, upper = seasonal.forecast_days(series[:-28])
    line = np.polyval(np.polyfit(days[:-28], series[:-28], 1), days[-28:])
    assert np.abs(forecast - series[-28:]).sum() < 0.4 * np.abs(line - series[-28:]).sum()
    assert ((lower <= series[-28:]) & (series[-28:] <= upper)).mean() > 0.8
    assert (seasonal.forecast_days(np.zeros(60)) == 0).all()
