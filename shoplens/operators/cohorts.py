"""First-purchase cohorts: active customers and revenue by months since the first order.

Fact rows are first reduced to one row per (customer, month), so the
customer-level window that finds each cohort holds at most one row per month
for any customer, however many orders the customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_index
from shoplens.functions.rounding import half_even
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.operators.ranking import attach_scalars, pin


def customer_months(fact: DataFrame) -> DataFrame:
    """(customer_id, month, revenue, cohort_month, period_number) per active month."""
    per_month = fact.groupBy("customer_id", "month").agg(
        F.sum("amount").cast("long").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return (per_month.withColumn("cohort_month", first)
            .withColumn("period_number",
                        (month_index(F.col("month")) - month_index(F.col("cohort_month")))
                        .cast("int")))


def cohort_counts(fact: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, period_number); period 0 is the cohort size."""
    return (customer_months(fact).groupBy("cohort_month", "period_number")
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("cohort_month", "period_number"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Retention matrix in long form, gaps and unreached periods filled with 0.

    One row per cohort and per period that occurs in any cohort.
    retention_pct = customers / period-0 customers, half-even to 3 places, x 100.
    """
    counts = pin(counts)
    periods = counts.agg(F.array_sort(F.collect_set("period_number")).alias("_periods"))
    cohorts = counts.groupBy("cohort_month").agg(
        F.max(F.when(F.col("period_number") == 0, F.col("customers"))).alias("_size"))
    grid = attach_scalars(cohorts, periods).select(
        "cohort_month", "_size", F.explode("_periods").alias("period_number"))
    filled = (grid.join(counts, ["cohort_month", "period_number"], "left")
              .withColumn("customers", F.coalesce(F.col("customers"), F.lit(0)).cast("long")))
    share = F.when(F.col("_size") > 0, half_even(F.col("customers") / F.col("_size"), 3)
                   * F.lit(100.0)).otherwise(F.lit(0.0))
    return (filled.select("cohort_month", "period_number", "customers",
                          share.alias("retention_pct"))
            .orderBy("cohort_month", "period_number"))


def retention_matrix(retention: DataFrame, periods: list[int] | None = None) -> DataFrame:
    """Wide form for a heat map: one row per cohort, one retention column per period number.

    Pass ``periods`` for a fixed schema (missing periods read 0); without it
    the columns are the period numbers present, found by a small distinct
    job over the (cohort, period) rows. Each cell comes from exactly one long
    row, so the pivot is a map-side partial aggregate keyed by cohort.
    """
    grouped = retention.groupBy("cohort_month")
    pivoted = (grouped.pivot("period_number", periods) if periods is not None
               else grouped.pivot("period_number"))
    return pivoted.agg(F.first("retention_pct")).na.fill(0.0).orderBy("cohort_month")


def cohort_revenue_retention(fact: DataFrame) -> DataFrame:
    """Revenue and customers per cohort and period, revenue as a percent of period 0's."""
    grouped = customer_months(fact).groupBy("cohort_month", "period_number").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("long").alias("revenue"))
    base = F.max(F.when(F.col("period_number") == 0, F.col("revenue"))) \
        .over(Window.partitionBy("cohort_month"))
    return (grouped.withColumn("revenue_pct", F.try_divide(F.col("revenue") * F.lit(100), base))
            .select("cohort_month", "period_number", "customers", "revenue", "revenue_pct")
            .orderBy("cohort_month", "period_number"))


_MONTH_NO_SQL = "(CAST(substr({0}, 1, 4) AS INTEGER) * 12 + CAST(substr({0}, 6, 2) AS INTEGER))"

# DuckDB SQL of the cohort tables, used to check the operators.
COHORT_CTE_SQL = FACT_CTE_SQL.rstrip("\n") + f""",
cm AS (SELECT customer_id, month, sum(amount) AS revenue FROM fact GROUP BY customer_id, month),
cp AS (SELECT *, CAST({_MONTH_NO_SQL.format("month")} - {_MONTH_NO_SQL.format("cohort_month")}
                      AS INTEGER) AS period_number
       FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm)),
counts AS (SELECT cohort_month, period_number, count(*) AS customers
           FROM cp GROUP BY cohort_month, period_number)
"""

COHORT_COUNTS_SQL = COHORT_CTE_SQL + "SELECT * FROM counts"

COHORT_RETENTION_SQL = COHORT_CTE_SQL + """, sizes AS (
  SELECT cohort_month, customers AS size FROM counts WHERE period_number = 0),
grid AS (SELECT cohort_month, size, period_number
         FROM sizes, (SELECT DISTINCT period_number FROM counts))
SELECT g.cohort_month, g.period_number, CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
       round_even(coalesce(c.customers, 0) / g.size * 1000, 0) / 1000 * 100 AS retention_pct
FROM grid g LEFT JOIN counts c USING (cohort_month, period_number)"""

COHORT_REVENUE_RETENTION_SQL = COHORT_CTE_SQL + """SELECT cohort_month, period_number,
       count(*) AS customers, CAST(sum(revenue) AS BIGINT) AS revenue,
       sum(revenue) * 100 / max(sum(revenue) FILTER (WHERE period_number = 0))
         OVER (PARTITION BY cohort_month) AS revenue_pct
FROM cp GROUP BY cohort_month, period_number"""
