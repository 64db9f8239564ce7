"""Formatted report rows and post-load sanity figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.formatting import fixed, format_inr, thousands, two_place_text
from shoplens.functions.rounding import ratio_half_up
from shoplens.operators.orders import FACT_CTE_SQL

# The summaries published as named views over the fact table.
PUBLISHED_VIEWS = ["monthly_revenue", "category_summary", "customer_rfm", "city_performance",
                   "ab_summary", "payment_summary", "weekly_trend"]


def inr_report(summary: DataFrame) -> DataFrame:
    """Category revenue with rupee short labels, grouped order counts and a return percent.

    ``summary`` is the result of ``category_summary``; labels are made on
    its few rows.
    """
    return summary.select(
        "category", "total_revenue",
        format_inr(F.col("total_revenue")).alias("revenue_label"),
        thousands(F.col("total_orders")).alias("orders_label"),
        F.concat(fixed(F.col("return_rate_pct"), 1), F.lit("%")).alias("return_label"))


def crore(total: Column) -> Column:
    """A rupee total in crore (1e7), half away from zero to 2 places, as text with ' Cr'."""
    return F.concat(two_place_text(ratio_half_up(total, F.lit(10 ** 7))), F.lit(" Cr"))


def warehouse_checks(fact: DataFrame, views_created: int = len(PUBLISHED_VIEWS)) -> DataFrame:
    """Sanity figures after a load, one row per check with its value as text."""
    figures = fact.agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("category").alias("categories"),
        F.min("date").alias("first"), F.max("date").alias("last"))
    checks = [
        ("Total orders", F.col("orders").cast("string")),
        ("Total revenue", crore(F.coalesce(F.col("revenue"), F.lit(0)))),
        ("Unique customers", F.col("customers").cast("string")),
        ("Categories", F.col("categories").cast("string")),
        ("Date range", F.concat_ws(" → ", F.date_format("first", "yyyy-MM-dd"),
                                   F.date_format("last", "yyyy-MM-dd"))),
        ("Views created", F.lit(str(views_created))),
    ]
    return figures.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.alias("value")) for name, value in checks
    ])).alias("c")).select("c.*")


# DuckDB SQL of the sanity figures, used to check the operator.
WAREHOUSE_CHECKS_SQL = FACT_CTE_SQL + """, f AS (
  SELECT count(*) AS orders, coalesce(sum(amount), 0) AS revenue,
         count(DISTINCT customer_id) AS customers, count(DISTINCT category) AS categories,
         min(date) AS first, max(date) AS last FROM fact),
r AS (SELECT *, CAST((CAST(revenue AS HUGEINT) * 200 + 10000000) // 20000000 AS DECIMAL(38, 2)) / 100
                  AS crore FROM f)
SELECT 'Total orders' AS check_name, CAST(orders AS VARCHAR) AS value FROM r
UNION ALL SELECT 'Total revenue',
  regexp_replace(regexp_replace(CAST(CAST(crore AS DECIMAL(38, 2)) AS VARCHAR), '0+$', ''), '\\.$', '.0')
  || ' Cr' FROM r
UNION ALL SELECT 'Unique customers', CAST(customers AS VARCHAR) FROM r
UNION ALL SELECT 'Categories', CAST(categories AS VARCHAR) FROM r
UNION ALL SELECT 'Date range', strftime(first, '%Y-%m-%d') || ' → ' || strftime(last, '%Y-%m-%d') FROM r
UNION ALL SELECT 'Views created', '7'"""
