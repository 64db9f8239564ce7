"""Sales measures shared by every summary, defined once.

total_orders = rows; total_revenue = sum of amount (every status counts);
avg_order_value = mean amount; return_rate_pct = mean is_returned x 100;
unique_customers = exact distinct customers. Means are rounded half away from
zero to 2 places from exact integer sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.rounding import ratio_half_up, tenths


def total_orders() -> Column:
    return F.count(F.lit(1)).alias("total_orders")


def total_revenue() -> Column:
    return F.sum("amount").cast("long").alias("total_revenue")


def avg_order_value() -> Column:
    return ratio_half_up(F.sum("amount"), F.count("amount")).alias("avg_order_value")


def return_rate_pct(name: str = "return_rate_pct") -> Column:
    return ratio_half_up(F.sum("is_returned") * F.lit(100), F.count("is_returned")).alias(name)


def total_returns() -> Column:
    return F.sum("is_returned").cast("long").alias("total_returns")


def unique_customers() -> Column:
    return F.countDistinct("customer_id").alias("unique_customers")


def avg_delivery_days() -> Column:
    """Mean of the non-null delivery days."""
    return ratio_half_up(F.sum("delivery_days"), F.count("delivery_days")).alias("avg_delivery_days")


def avg_discount_pct(name: str = "avg_discount_pct") -> Column:
    """Mean discount percent; discount_pct has one decimal, summed exactly as tenths."""
    return ratio_half_up(F.sum(tenths("discount_pct")),
                         F.count("discount_pct") * F.lit(10)).alias(name)


def core() -> list[Column]:
    """Orders, revenue and order value."""
    return [total_orders(), total_revenue(), avg_order_value()]


# The same measures in DuckDB SQL, for the checking queries.
def ratio_half_up_sql(num: str, den: str, places: int = 2) -> str:
    scale = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN CAST((CAST({num} AS HUGEINT) * {2 * scale} + ({den})) "
            f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {scale} END")


TOTAL_ORDERS_SQL = "count(*) AS total_orders"
TOTAL_REVENUE_SQL = "CAST(sum(amount) AS BIGINT) AS total_revenue"
AVG_ORDER_VALUE_SQL = ratio_half_up_sql("sum(amount)", "count(amount)") + " AS avg_order_value"
RETURN_RATE_SQL = ratio_half_up_sql("sum(is_returned) * 100", "count(is_returned)")
TOTAL_RETURNS_SQL = "CAST(sum(is_returned) AS BIGINT) AS total_returns"
UNIQUE_CUSTOMERS_SQL = "count(DISTINCT customer_id) AS unique_customers"
AVG_DELIVERY_SQL = ratio_half_up_sql("sum(delivery_days)", "count(delivery_days)")
AVG_DISCOUNT_SQL = ratio_half_up_sql("sum(CAST(round_even(discount_pct * 10, 0) AS BIGINT))",
                                     "count(discount_pct) * 10")
CORE_SQL = f"{TOTAL_ORDERS_SQL}, {TOTAL_REVENUE_SQL}, {AVG_ORDER_VALUE_SQL}"
