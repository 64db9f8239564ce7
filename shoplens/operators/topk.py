"""Top-k lists and the order filter.

Top-k uses ``orderBy(...).limit(n)``, which Spark plans as a per-task top-k
followed by one merge of n rows per task (TakeOrderedAndProject), never a
full sort. Every ordering ends with a unique key so the boundary is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_key
from shoplens.operators import measures as m
from shoplens.operators.measures import CORE_SQL, RETURN_RATE_SQL
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.schemas import FACT_COLUMNS

RECENT_ORDER_COLUMNS = ["order_id", "customer_id", "product_name", "category", "city", "amount",
                        "status", "payment_method", "date"]

REPORT_COLUMNS = [c for c in FACT_COLUMNS if c != "loaded_at"]


def recent_orders(fact: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest orders (ties by order_id) with their key attributes."""
    return fact.orderBy(F.desc("date"), F.asc("order_id")).limit(n).select(*RECENT_ORDER_COLUMNS)


def top_products(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Best-selling product names by revenue, with category and core measures."""
    grouped = fact.groupBy("product_name").agg(
        F.min("category").alias("category"), *m.core(), m.return_rate_pct())
    return grouped.orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_name")).limit(top_n)


def filter_orders(fact: DataFrame, date_from: str | None = None, date_to: str | None = None,
                  categories: list[str] | None = None, cities: list[str] | None = None,
                  status: str | None = None) -> DataFrame:
    """Fact rows matching every given filter, newest date first, then order_id.

    Bounds are inclusive and independent; an empty list or None means no
    filter; values match exactly and a null never matches a given filter.
    A month predicate is added next to each date bound so a fact table
    stored partitioned by month is pruned to the months in range.
    """
    cond = F.lit(True)
    if date_from:
        start = F.to_date(F.lit(date_from))
        cond = cond & (F.col("date") >= start) & (F.col("month") >= month_key(start))
    if date_to:
        end = F.to_date(F.lit(date_to))
        cond = cond & (F.col("date") <= end) & (F.col("month") <= month_key(end))
    if categories:
        cond = cond & F.col("category").isin(list(categories))
    if cities:
        cond = cond & F.col("city").isin(list(cities))
    if status:
        cond = cond & (F.col("status") == F.lit(status))
    return fact.where(cond).select(*REPORT_COLUMNS).orderBy(F.desc("date"), F.asc("order_id"))


RECENT_ORDERS_SQL = FACT_CTE_SQL + (
    f"SELECT {', '.join(RECENT_ORDER_COLUMNS)} FROM fact ORDER BY date DESC, order_id LIMIT 20")

TOP_PRODUCTS_SQL = FACT_CTE_SQL + (
    f"SELECT product_name, min(category) AS category, {CORE_SQL}, "
    f"{RETURN_RATE_SQL} AS return_rate_pct FROM fact GROUP BY product_name "
    "ORDER BY total_revenue DESC, product_name ASC NULLS LAST LIMIT 10")

FILTER_ORDERS_SQL = FACT_CTE_SQL + (
    f"SELECT {', '.join(REPORT_COLUMNS)} FROM fact "
    "WHERE date >= DATE '2024-10-01' AND date <= DATE '2024-12-31' "
    "AND category IN ('Electronics', 'Beauty') AND status = 'Delivered' "
    "ORDER BY date DESC, order_id")
