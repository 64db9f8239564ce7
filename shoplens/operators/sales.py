"""Sales summaries of the order fact table: KPIs, growth and breakdowns.

Each summary is one hash aggregate: partial aggregation on every task, one
shuffle on the group key, a final merge. Distinct customer counts add a
shuffle on (group, customer), which spreads the hot guest account.
Shares of a total are taken over the few summary rows, not the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_even, ratio_half_up
from shoplens.operators import measures as m
from shoplens.operators.measures import (AVG_DELIVERY_SQL, AVG_DISCOUNT_SQL, CORE_SQL,
                                         RETURN_RATE_SQL, TOTAL_ORDERS_SQL, TOTAL_RETURNS_SQL,
                                         TOTAL_REVENUE_SQL, UNIQUE_CUSTOMERS_SQL,
                                         AVG_ORDER_VALUE_SQL, ratio_half_up_sql)
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.operators.ranking import attach_scalars, pin


def _all() -> Window:
    """A window over all rows of a small summary result."""
    return Window.partitionBy()


def _in_range(fact: DataFrame, date_from: str | None, date_to: str | None) -> DataFrame:
    """Rows with date in [date_from, date_to]; the range applies only when both are given."""
    if date_from and date_to:
        # The months prune the partitions of a stored fact table.
        return fact.where(F.col("month").between(date_from[:7], date_to[:7])
                          & F.col("date").between(F.to_date(F.lit(date_from)), F.to_date(F.lit(date_to))))
    return fact


def kpis(fact: DataFrame, date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Headline figures: orders, revenue, order value, customers, return rate, delivery, discount."""
    return _in_range(fact, date_from, date_to).agg(
        *m.core(), m.unique_customers(), m.return_rate_pct("return_rate"),
        m.avg_delivery_days(), m.avg_discount_pct("avg_discount"))


def kpi_growth(fact: DataFrame, recent_rows: int = 25000, recent_vs_previous: bool = False
               ) -> DataFrame:
    """All-time revenue and orders against the period before the latest ``recent_rows`` orders.

    cutoff = earliest date among the ``recent_rows`` rows with the latest
    dates; the previous period is every row dated strictly before it. Works
    on daily totals (one row per day), so the ranking never touches fact rows.
    With ``recent_vs_previous`` the growth compares the recent period (dated
    on or after the cutoff) with the previous one instead of the all-time total.
    """
    daily = pin(fact.groupBy("date").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("amount").cast("long").alias("rev")))
    newest_first = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = daily.withColumn("rows_from_newest", F.sum("n").over(newest_first))
    cutoff = ranked.agg(F.coalesce(
        F.max(F.when(F.col("rows_from_newest") >= recent_rows, F.col("date"))),
        F.min("date")).alias("cutoff"))
    totals = attach_scalars(daily, cutoff).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast("long").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("date") < F.col("cutoff"), F.col("n"))), F.lit(0))
        .cast("long").alias("prev_orders"),
        F.coalesce(F.sum(F.when(F.col("date") < F.col("cutoff"), F.col("rev"))), F.lit(0))
        .cast("long").alias("prev_revenue"))

    def growth(total: str, prev: str):
        current = F.col(total) - F.col(prev) if recent_vs_previous else F.col(total)
        rate = half_even((current - F.col(prev)) / F.col(prev) * F.lit(100.0), 1)
        return F.when(F.col(prev) == 0, F.lit(0.0)).otherwise(rate)

    return totals.select("total_orders", "total_revenue", "prev_orders", "prev_revenue",
                         growth("total_revenue", "prev_revenue").alias("revenue_growth"),
                         growth("total_orders", "prev_orders").alias("orders_growth"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per calendar month: name, orders, revenue, order value, returns, return rate, customers."""
    return (fact.groupBy("month")
            .agg(F.min("month_name").alias("month_name"), *m.core(), m.total_returns(),
                 m.return_rate_pct(), m.unique_customers())
            .orderBy("month"))


def weekly_trend(fact: DataFrame) -> DataFrame:
    """Per (calendar year, ISO week): orders, revenue, order value."""
    return fact.groupBy("year", "week").agg(*m.core()).orderBy("year", "week")


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, order value, customers."""
    return (fact.groupBy("date").agg(*m.core(), m.unique_customers()).orderBy("date"))


def category_summary(fact: DataFrame) -> DataFrame:
    """Per department: core measures, discount, return rate, customers and products."""
    return (fact.groupBy("category")
            .agg(*m.core(), m.avg_discount_pct(), m.return_rate_pct(), m.unique_customers(),
                 F.countDistinct("product_id").alias("unique_products"))
            .orderBy(F.desc("total_revenue"), "category"))


def category_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Per (department, month): orders, revenue, customers."""
    return (fact.groupBy("category", "month")
            .agg(m.total_orders(), m.total_revenue(), m.unique_customers())
            .orderBy("category", "month"))


def city_performance(fact: DataFrame) -> DataFrame:
    """Per delivery city exactly as stored: geography, core, delivery, returns, customers."""
    return (fact.groupBy("city")
            .agg(F.min("state").alias("state"), F.min("zone").alias("zone"),
                 F.min("tier").alias("tier"), *m.core(), m.avg_delivery_days(),
                 m.return_rate_pct(), m.unique_customers())
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("city")))


def zone_tier_summary(fact: DataFrame) -> DataFrame:
    """Per (zone, tier), unknown geography as its own group."""
    return (fact.groupBy("zone", "tier")
            .agg(*m.core(), m.avg_delivery_days(), m.return_rate_pct(), m.unique_customers())
            .orderBy(F.desc("total_revenue")))


def payment_summary(fact: DataFrame) -> DataFrame:
    """Per payment method: core measures and share of all orders (2 places)."""
    grouped = fact.groupBy("payment_method").agg(*m.core())
    return (grouped.withColumn("pct_of_orders", ratio_half_up(
                F.col("total_orders") * F.lit(100), F.sum("total_orders").over(_all())))
            .orderBy(F.desc("total_orders"), F.asc_nulls_last("payment_method")))


def ab_summary(fact: DataFrame) -> DataFrame:
    """Per experiment arm as stored: core, returns, customers, discount, delivery."""
    return (fact.groupBy("ab_group")
            .agg(*m.core(), m.return_rate_pct(), m.unique_customers(), m.avg_discount_pct(),
                 m.avg_delivery_days())
            .orderBy(F.asc_nulls_last("ab_group")))


def category_share(fact: DataFrame) -> DataFrame:
    """Each department's percent of total revenue, unrounded."""
    grouped = fact.groupBy("category").agg(m.total_revenue())
    share = F.col("total_revenue") * F.lit(100) / F.sum("total_revenue").over(_all())
    return grouped.withColumn("share_pct", share).orderBy(F.desc("total_revenue"), "category")


def status_mix(fact: DataFrame) -> DataFrame:
    """Orders and percent of orders per status, counted from the data."""
    grouped = fact.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    share = F.col("orders") * F.lit(100) / F.sum("orders").over(_all())
    return grouped.withColumn("share_pct", share).orderBy(F.desc("orders"))


def category_leaders(summary: DataFrame) -> DataFrame:
    """Top department by revenue, by return rate and by order value; ties to the smallest name.

    ``summary`` is the result of ``category_summary`` (a few rows).
    """
    def leader(value: str):
        return F.min_by("category", F.struct(-F.col(value), F.col("category")))

    return summary.agg(
        leader("total_revenue").alias("top_category"),
        F.max("total_revenue").alias("top_revenue"),
        leader("return_rate_pct").alias("most_returned_category"),
        F.max("return_rate_pct").alias("max_return_rate_pct"),
        leader("avg_order_value").alias("best_aov_category"),
        F.max("avg_order_value").alias("max_avg_order_value"),
        F.sum("unique_products").cast("long").alias("unique_products_total"))


def top_cities(performance: DataFrame, top_n: int = 15) -> DataFrame:
    """The ``top_n`` cities of ``city_performance`` by revenue, ties by city (null last)."""
    return performance.orderBy(F.desc("total_revenue"), F.asc_nulls_last("city")).limit(top_n)


def city_leaders(top: DataFrame) -> DataFrame:
    """Leader, count, fastest delivery and mean delivery over the rows of ``top_cities``."""
    city_order = [F.col("city").isNull(), F.col("city")]
    has_days = F.col("avg_delivery_days").isNotNull()
    return top.agg(
        F.min_by("city", F.struct(-F.col("total_revenue"), *city_order)).alias("top_city"),
        F.count(F.lit(1)).alias("active_cities"),
        F.min_by("city", F.when(has_days, F.struct(F.col("avg_delivery_days"), *city_order)))
        .alias("fastest_city"),
        F.min("avg_delivery_days").alias("fastest_days"),
        F.avg("avg_delivery_days").alias("mean_delivery_days"))


KPIS_SQL_BODY = (f"SELECT {CORE_SQL}, {UNIQUE_CUSTOMERS_SQL}, {RETURN_RATE_SQL} AS return_rate, "
                 f"{AVG_DELIVERY_SQL} AS avg_delivery_days, {AVG_DISCOUNT_SQL} AS avg_discount "
                 "FROM fact")
KPIS_SQL = FACT_CTE_SQL + KPIS_SQL_BODY
KPIS_IN_RANGE_SQL = FACT_CTE_SQL + KPIS_SQL_BODY + \
    " WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'"

KPI_GROWTH_SQL = FACT_CTE_SQL + """,
ranked AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS rn FROM fact),
cut AS (SELECT coalesce(min(date) FILTER (WHERE rn <= 25000), NULL) AS cutoff FROM ranked),
t AS (SELECT count(*) AS total_orders, coalesce(sum(amount), 0) AS total_revenue,
             count(*) FILTER (WHERE date < cutoff) AS prev_orders,
             coalesce(sum(amount) FILTER (WHERE date < cutoff), 0) AS prev_revenue
      FROM fact, cut)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(total_revenue AS BIGINT) AS total_revenue,
       CAST(prev_orders AS BIGINT) AS prev_orders, CAST(prev_revenue AS BIGINT) AS prev_revenue,
       CASE WHEN prev_revenue = 0 THEN 0.0
            ELSE round_even((total_revenue - prev_revenue) / prev_revenue * 100 * 10, 0) / 10 END
         AS revenue_growth,
       CASE WHEN prev_orders = 0 THEN 0.0
            ELSE round_even((total_orders - prev_orders) / prev_orders * 100 * 10, 0) / 10 END
         AS orders_growth
FROM t"""

MONTHLY_REVENUE_SQL = FACT_CTE_SQL + (
    f"SELECT month, min(month_name) AS month_name, {CORE_SQL}, {TOTAL_RETURNS_SQL}, "
    f"{RETURN_RATE_SQL} AS return_rate_pct, {UNIQUE_CUSTOMERS_SQL} FROM fact GROUP BY month")

WEEKLY_TREND_SQL = FACT_CTE_SQL + f"SELECT year, week, {CORE_SQL} FROM fact GROUP BY year, week"

DAILY_REVENUE_SQL = FACT_CTE_SQL + \
    f"SELECT date, {CORE_SQL}, {UNIQUE_CUSTOMERS_SQL} FROM fact GROUP BY date"

CATEGORY_SUMMARY_SQL = FACT_CTE_SQL + (
    f"SELECT category, {CORE_SQL}, {AVG_DISCOUNT_SQL} AS avg_discount_pct, "
    f"{RETURN_RATE_SQL} AS return_rate_pct, {UNIQUE_CUSTOMERS_SQL}, "
    "count(DISTINCT product_id) AS unique_products FROM fact GROUP BY category")

CATEGORY_MONTHLY_REVENUE_SQL = FACT_CTE_SQL + (
    f"SELECT category, month, {TOTAL_ORDERS_SQL}, {TOTAL_REVENUE_SQL}, {UNIQUE_CUSTOMERS_SQL} "
    "FROM fact GROUP BY category, month")

CITY_PERFORMANCE_SQL = FACT_CTE_SQL + (
    f"SELECT city, min(state) AS state, min(zone) AS zone, min(tier) AS tier, {CORE_SQL}, "
    f"{AVG_DELIVERY_SQL} AS avg_delivery_days, {RETURN_RATE_SQL} AS return_rate_pct, "
    f"{UNIQUE_CUSTOMERS_SQL} FROM fact GROUP BY city")

ZONE_TIER_SUMMARY_SQL = FACT_CTE_SQL + (
    f"SELECT zone, tier, {CORE_SQL}, {AVG_DELIVERY_SQL} AS avg_delivery_days, "
    f"{RETURN_RATE_SQL} AS return_rate_pct, {UNIQUE_CUSTOMERS_SQL} FROM fact GROUP BY zone, tier")

PAYMENT_SUMMARY_SQL = FACT_CTE_SQL + (
    f"SELECT payment_method, {CORE_SQL}, "
    + ratio_half_up_sql("count(*) * 100", "sum(count(*)) OVER ()") +
    " AS pct_of_orders FROM fact GROUP BY payment_method")

AB_SUMMARY_SQL = FACT_CTE_SQL + (
    f"SELECT ab_group, {CORE_SQL}, {RETURN_RATE_SQL} AS return_rate_pct, {UNIQUE_CUSTOMERS_SQL}, "
    f"{AVG_DISCOUNT_SQL} AS avg_discount_pct, {AVG_DELIVERY_SQL} AS avg_delivery_days "
    "FROM fact GROUP BY ab_group")

CATEGORY_SHARE_SQL = FACT_CTE_SQL + (
    "SELECT category, CAST(sum(amount) AS BIGINT) AS total_revenue, "
    "sum(amount) * 100 / sum(sum(amount)) OVER () AS share_pct FROM fact GROUP BY category")

STATUS_MIX_SQL = FACT_CTE_SQL + (
    "SELECT status, count(*) AS orders, count(*) * 100 / sum(count(*)) OVER () AS share_pct "
    "FROM fact GROUP BY status")

CATEGORY_LEADERS_SQL = CATEGORY_SUMMARY_SQL.replace(
    FACT_CTE_SQL, FACT_CTE_SQL.rstrip("\n") + ", cs AS (", 1) + """)
SELECT arg_min(category, (-total_revenue, category)) AS top_category,
       max(total_revenue) AS top_revenue,
       arg_min(category, (-return_rate_pct, category)) AS most_returned_category,
       max(return_rate_pct) AS max_return_rate_pct,
       arg_min(category, (-avg_order_value, category)) AS best_aov_category,
       max(avg_order_value) AS max_avg_order_value,
       CAST(sum(unique_products) AS BIGINT) AS unique_products_total
FROM cs"""

TOP_CITIES_SQL = CITY_PERFORMANCE_SQL + " ORDER BY total_revenue DESC, city ASC NULLS LAST LIMIT 15"

CITY_LEADERS_SQL = TOP_CITIES_SQL.replace(
    FACT_CTE_SQL, FACT_CTE_SQL.rstrip("\n") + ", tc AS (", 1) + """)
SELECT arg_min(city, (-total_revenue, city IS NULL, city)) AS top_city,
       count(*) AS active_cities,
       arg_min(city, (avg_delivery_days, city IS NULL, city))
         FILTER (WHERE avg_delivery_days IS NOT NULL) AS fastest_city,
       min(avg_delivery_days) AS fastest_days,
       avg(avg_delivery_days) AS mean_delivery_days
FROM tc"""
