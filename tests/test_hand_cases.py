"""Hand-computed cases for pricing, calendars, growth, scores, cohorts, forecasts and tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplens.functions.calendar import add_calendar
from shoplens.functions.formatting import format_inr
from shoplens.functions.stats import normal_two_sided_p, student_t_two_sided_p
from shoplens.operators import cohorts, customers, experiments, feed_quality, forecast, reports, sales
from shoplens.operators.orders import price_amount
from shoplens.operators.products import extract_rating, inr_price, map_category
from tests.builders import fact_table


def one(spark, expr, schema="v double", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_price_conversion_is_half_even(spark):
    assert one(spark, inr_price(F.col("v")), value=9.99) == 834.16


@pytest.mark.parametrize("raw,expected", [('{"rate": 3.9, "count": 10}', 3.9), ("4.94", 4.0),
                                          (None, 4.0), ('{"count": 12}', 4.0)])
def test_rating_needs_an_object_with_rate(spark, raw, expected):
    assert one(spark, extract_rating(F.col("v")), "v string", raw) == expected


@pytest.mark.parametrize("slug,dept", [("laptops", "Electronics"), ("Laptops", "Other"),
                                       ("tops", "Apparel - Women"), (None, "Other"),
                                       ("motorcycle", "Automotive")])
def test_category_map_is_exact(spark, slug, dept):
    assert one(spark, map_category(F.col("v")), "v string", slug) == dept


@pytest.mark.parametrize("price,qty,disc,amount", [(50.0, 1, 0.0, 99), (201.0, 1, 0.5, 100),
                                                   (60000.0, 1, 0.0, 49999)])
def test_amount_is_rounded_and_clamped(spark, price, qty, disc, amount):
    df = spark.createDataFrame([(price, qty, disc)], "p double, q int, d double")
    assert df.select(price_amount(F.col("p"), F.col("q"), F.col("d"))).first()[0] == amount


def test_calendar_pairs_iso_week_with_calendar_year(spark):
    df = add_calendar(spark.createDataFrame([(dt.date(2024, 12, 30),)], "date date"))
    row = df.first()
    assert (row.month, row.month_name, row.dow, row.week, row.year) == \
        ("2024-12", "Dec 2024", "Monday", 1, 2024)


def test_growth_against_period_before_recent_rows(spark):
    days = [dt.date(2024, 4, d) for d in (1, 2, 3, 4)]
    fact = fact_table(spark, [{"date": d, "amount": 100} for d in days])
    row = sales.kpi_growth(fact, recent_rows=2).first()
    assert (row.prev_revenue, row.prev_orders) == (200, 2)
    assert (row.revenue_growth, row.orders_growth) == (100.0, 100.0)


def test_kpis_of_no_rows(spark):
    fact = fact_table(spark, [{"date": dt.date(2024, 4, 1)}]).limit(0)
    row = sales.kpis(fact).first()
    assert row.total_orders == 0 and row.unique_customers == 0
    assert row.total_revenue is None and row.avg_order_value is None


def test_average_rounds_half_away_from_zero_exactly(spark):
    # 1.005 as a double is just below 1.005; the exact mean of 201 / 200 rounds up.
    fact = fact_table(spark, [{"amount": 1}] * 199 + [{"amount": 2}] * 1)
    row = sales.kpis(fact).first()
    assert row.avg_order_value == 1.01


def test_monetary_quintiles_follow_interpolated_edges(spark):
    values = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]
    rfm = spark.createDataFrame([(i, v, 1) for i, v in enumerate(values)],
                                "customer_id long, monetary long, recency_days int")
    scores = customers.recency_monetary_scores(rfm).orderBy("customer_id")
    assert [r.m_score for r in scores.collect()] == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


def test_frequency_ties_break_by_customer_id(spark):
    rfm = spark.createDataFrame([(i, 3) for i in range(10, 17)], "customer_id long, frequency long")
    got = customers.frequency_rank_score(rfm).orderBy("customer_id").collect()
    assert [r.f_score for r in got] == [1, 1, 2, 3, 4, 5, 5]
    assert [r.freq_rank for r in got] == list(range(1, 8))


def test_single_customer_scores_one(spark):
    rfm = spark.createDataFrame([(1, 4)], "customer_id long, frequency long")
    assert customers.frequency_rank_score(rfm).first().f_score == 1


@pytest.mark.parametrize("r,f,m,segment", [(5, 4, 4, "Champions"), (1, 5, 5, "Loyal"),
                                           (4, 3, 2, "Potential Loyalist"), (2, 4, 3, "At Risk"),
                                           (2, 2, 2, "Lost"), (3, 3, 4, "Need Attention")])
def test_segment_rules(spark, r, f, m, segment):
    df = spark.createDataFrame([(r, f, m)], "r int, f int, m int")
    got = df.select(customers.segment_of(F.col("r"), F.col("r") + F.col("f") + F.col("m"))).first()
    assert got[0] == segment


def test_cohort_retention_matrix(spark):
    jan, feb, mar = dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5)
    fact = fact_table(spark, [
        {"customer_id": 1, "date": jan}, {"customer_id": 1, "date": mar},
        {"customer_id": 2, "date": jan},
        {"customer_id": 3, "date": jan}, {"customer_id": 3, "date": feb},
        {"customer_id": 4, "date": feb}])
    got = {(r.cohort_month, r.period_number): r.retention_pct
           for r in cohorts.cohort_retention(cohorts.cohort_counts(fact)).collect()}
    assert got[("2024-01", 0)] == 100.0
    assert got[("2024-01", 1)] == pytest.approx(33.3)
    assert got[("2024-01", 2)] == pytest.approx(33.3)
    assert (got[("2024-02", 0)], got[("2024-02", 1)], got[("2024-02", 2)]) == (100.0, 0.0, 0.0)

    wide = cohorts.retention_matrix(cohorts.cohort_retention(cohorts.cohort_counts(fact)))
    assert wide.columns == ["cohort_month", "0", "1", "2"]
    rows = {r.cohort_month: tuple(r)[1:] for r in wide.collect()}
    assert rows == {m: tuple(got[(m, p)] for p in range(3)) for m in ("2024-01", "2024-02")}
    fixed = cohorts.retention_matrix(cohorts.cohort_retention(cohorts.cohort_counts(fact)),
                                     [0, 1, 2, 3])
    assert [r["3"] for r in fixed.collect()] == [0.0, 0.0]


def _monthly(spark, revenues):
    days = [dt.date(2024, 1 + i, 15) for i in range(len(revenues))]
    return fact_table(spark, [{"date": d, "amount": r} for d, r in zip(days, revenues)])


def test_trend_and_forecast_example(spark):
    fact = _monthly(spark, [100, 120, 130, 160])
    fit = forecast.revenue_trend(fact).first()
    assert fit.slope == pytest.approx(19.0) and fit.intercept == pytest.approx(99.0)
    assert fit.r_squared == pytest.approx(0.963, abs=5e-4)
    assert fit.se == pytest.approx(math.sqrt(7))
    nxt = forecast.revenue_forecast(fact, periods=3).first()
    assert (nxt.month, nxt.t, nxt.forecast, nxt.ci_lower, nxt.ci_upper) == \
        ("2024-05", 4, 175, 167, 183)


def test_forecast_without_enough_months(spark):
    two = forecast.revenue_trend(_monthly(spark, [100, 120])).first()
    assert two.se is None and two.p_value is None and two.slope == pytest.approx(20.0)
    rows = forecast.revenue_forecast(_monthly(spark, [100, 120]), periods=2).collect()
    assert [r.ci_lower for r in rows] == [None, None] and rows[0].forecast == 140
    assert forecast.revenue_forecast(_monthly(spark, [100]), periods=1).count() == 0


def test_constant_revenue_has_zero_r_squared(spark):
    assert forecast.revenue_trend(_monthly(spark, [50, 50, 50])).first().r_squared == 0.0


def test_periods_must_be_positive(spark):
    with pytest.raises(ValueError):
        forecast.revenue_forecast(_monthly(spark, [1, 2, 3]), periods=0)


def _ab_fact(spark, a, b):
    rows = [{"amount": x, "ab_group": "A"} for x in a] + [{"amount": x, "ab_group": "B"} for x in b]
    rows += [{"amount": 7, "ab_group": None}, {"amount": 9, "ab_group": "holdout"}]
    return fact_table(spark, rows)


def test_ab_example(spark):
    fact = _ab_fact(spark, [1, 2, 2, 3, 4], [2, 4, 5, 5, 6])
    row = experiments.ab_results(fact, ["amount"]).first()
    assert (row.n_a, row.n_b, row.mean_a, row.mean_b) == (5, 5, 2.4, 4.4)
    assert (row.std_a, row.std_b, row.median_a, row.median_b) == (1.02, 1.36, 2.0, 5.0)
    assert row.t_statistic == -2.357 and row.df == pytest.approx(7.4269, abs=5e-5)
    assert (row.cohens_d, row.lift_pct, row.effect_size_label) == (-1.6667, 83.33, "Large")
    assert row.u_statistic == 3.5 and row.z == pytest.approx(1.8088, abs=5e-5)
    assert row.p_value_mwu == 0.0705
    assert row.significant == (row.p_value_ttest < 0.05)
    full = experiments.ab_test(fact).first()
    assert full.interpretation.startswith("Group B shows 83.3% higher amount. Result is ")


def test_swapping_arms_negates_t(spark):
    a, b = [1, 2, 2, 3, 4], [2, 4, 5, 5, 6]
    t1 = experiments.welch_test(_ab_fact(spark, a, b)).first().t_statistic
    t2 = experiments.welch_test(_ab_fact(spark, b, a)).first().t_statistic
    assert t1 == -t2


def test_missing_arm_and_zero_variance(spark):
    row = experiments.ab_results(_ab_fact(spark, [3, 3, 3], []), ["amount"]).first()
    assert row.n_b == 0 and row.mean_b is None and row.t_statistic is None
    assert row.p_value_mwu is None and row.winner == "No winner (inconclusive)"
    lone = experiments.ab_results(_ab_fact(spark, [5], []), ["amount"]).first()
    assert lone.n_a == 1 and lone.std_a == 0.0 and lone.p_value_mwu is None
    flat = experiments.ab_results(_ab_fact(spark, [3, 3], [3, 3]), ["amount"]).first()
    assert flat.t_statistic is None and flat.cohens_d == 0.0


def test_unknown_metric_is_an_error(spark):
    with pytest.raises(ValueError):
        experiments.ab_test(_ab_fact(spark, [1], [2]), "price")


def test_density_curve(spark):
    describe = experiments.ab_describe(_ab_fact(spark, [1, 2, 2, 3, 4], [2, 4, 5, 5, 6]))
    rows = experiments.ab_density(describe).where("ab_group = 'A'").orderBy("k").collect()
    assert len(rows) == 200
    assert rows[0].x == pytest.approx(2.4 - 3 * 1.02) and rows[-1].x == pytest.approx(2.4 + 3 * 1.02)
    peak = max(r.density for r in rows)
    assert peak == pytest.approx(1 / (1.02 * math.sqrt(2 * math.pi)), rel=1e-3)


def test_distribution_tails(spark):
    df = spark.createDataFrame([(2.228139, 10.0, 1.959964)], "t double, df double, z double")
    row = df.select(student_t_two_sided_p(F.col("t"), F.col("df")).alias("p"),
                    normal_two_sided_p(F.col("z")).alias("q")).first()
    assert row.p == pytest.approx(0.05, abs=1e-6) and row.q == pytest.approx(0.05, abs=1e-6)


@pytest.mark.parametrize("value,label", [(500561417, "₹50.06 Cr"), (250000, "₹2.5L"),
                                         (1500, "₹1.5K"), (999.9, "₹999"), (None, "₹0"),
                                         (-42.7, "₹-42")])
def test_rupee_labels(spark, value, label):
    value = None if value is None else float(value)
    assert one(spark, format_inr(F.col("v")), value=value) == label


def test_crore_text(spark):
    fact = fact_table(spark, [{"amount": 31_000_000}])
    checks = {r.check_name: r.value for r in reports.warehouse_checks(fact).collect()}
    assert checks["Total revenue"] == "3.1 Cr" and checks["Total orders"] == "1"
    assert checks["Views created"] == "7"


def test_segment_share_lists_all_six(spark):
    seg = spark.createDataFrame([(1, "Loyal"), (2, "Loyal"), (3, "Lost")],
                                "customer_id long, segment string")
    got = {r.segment: (r.customers, r.pct) for r in customers.segment_share(seg).collect()}
    assert len(got) == 6 and got["Champions"] == (0, 0.0)
    assert got["Loyal"][1] == pytest.approx(200 / 3)


def test_buckets_are_repeatable_and_balanced(spark):
    fact = fact_table(spark, [{"customer_id": i} for i in range(20000)])
    first = experiments.assign_buckets(fact)
    shares = {r.bucket: r["count"] for r in first.groupBy("bucket").count().collect()}
    assert abs(shares["A"] / 20000 - 0.5) < 0.01
    again = experiments.assign_buckets(fact.repartition(7))
    assert first.exceptAll(again).count() == 0
    other = experiments.assign_buckets(fact, salt="another")
    agree = first.join(other, "customer_id").where(first.bucket == other.bucket).count()
    assert abs(agree / 20000 - 0.5) < 0.02


def test_iso_year_option(spark):
    df = add_calendar(spark.createDataFrame([(dt.date(2024, 12, 30),)], "date date"), iso_year=True)
    assert (df.first().year, df.first().week) == (2025, 1)


def test_residual_band_is_wider(spark):
    fact = _monthly(spark, [100, 120, 130, 160])
    narrow = forecast.revenue_forecast(fact, periods=1).first()
    wide = forecast.revenue_forecast(fact, periods=1, residual_band=True).first()
    assert wide.ci_upper - wide.ci_lower > narrow.ci_upper - narrow.ci_lower


def test_lower_is_better_flips_the_winner(spark):
    fact = _ab_fact(spark, [1, 1, 2, 1, 2, 1, 1, 2] * 20, [5, 6, 5, 6, 5, 6, 5, 6] * 20)
    assert experiments.ab_results(fact, ["amount"]).first().winner == "B"
    assert experiments.ab_results(fact, ["amount"], lower_is_better=True).first().winner == "A"


def test_recent_against_previous_growth(spark):
    days = [dt.date(2024, 4, d) for d in (1, 2, 3, 4)]
    fact = fact_table(spark, [{"date": d, "amount": a} for d, a in zip(days, [100, 100, 150, 150])])
    row = sales.kpi_growth(fact, recent_rows=2, recent_vs_previous=True).first()
    assert row.revenue_growth == 50.0 and row.orders_growth == 0.0


def test_utc_dates_do_not_follow_the_session_zone(spark):
    from shoplens.functions.calendar import utc_date, utc_hour
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1_704_070_800_000_000,)], "us long").select(
            F.timestamp_micros("us").alias("ts"))  # 2024-01-01 01:00 UTC, still 2023 in New York
        row = df.select(utc_date(F.col("ts")).alias("d"),
                        F.unix_micros(utc_hour(F.col("ts"))).alias("h")).first()
        assert row.d == dt.date(2024, 1, 1) and row.h == 1_704_070_800_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_broken_keys_and_missing_values_are_counted(spark):
    orders = spark.createDataFrame([("ORD-1",), ("ORD-1",), ("ORD-1",), ("ORD-2",), ("ORD-3",)], "order_id string")
    day = dt.date(2024, 5, 1)
    classified = spark.createDataFrame([(day, 10.0, "West"), (None, 10.0, None), (day, None, None)],
                                       "order_date date, price_inr double, zone string")
    feed = spark.createDataFrame([(1, "Desk"), (1, None), (2, None), (2, None), (2, None), (3, "Lamp")], "id long, title string")
    products = spark.createDataFrame([(1,), (3,)], "product_id long")
    lines = spark.createDataFrame([(1,), (2,), (9,), (None,), (3,)], "product_id long")
    got = dict(map(tuple, feed_quality.constraint_violations(orders, classified, feed, products, lines).collect()))
    assert got == {"order_duplicate_rows": 2, "order_null_date": 1, "order_unpriced_product": 1, "order_unknown_city": 2,
                   "product_duplicate_rows": 3, "product_without_title": 1, "cart_unknown_product": 3}
    none = feed_quality.constraint_violations(*(x.limit(0) for x in (orders, classified, feed, products, lines))).collect()
    assert [r.violations for r in none] == [0] * 7


def test_rupee_report_labels(spark):
    summary = spark.createDataFrame([("Electronics", 50_060_000, 1_234_567, 12.34), ("Beauty", 250_000, 1_000, 0.0), ("Other", 999, 7, 100.0)],
                                    "category string, total_revenue long, total_orders long, return_rate_pct double")
    assert [tuple(r) for r in reports.inr_report(summary).collect()] == [
        ("Electronics", 50_060_000, "₹5.01 Cr", "1,234,567", "12.3%"), ("Beauty", 250_000, "₹2.5L", "1,000", "0.0%"),
        ("Other", 999, "₹999", "7", "100.0%")]
