"""Shopping carts: one row per cart item, priced from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_date
from shoplens.functions.rounding import half_even
from shoplens.operators.products import PRODUCTS_SQL

CART_LINE_COLUMNS = ["cart_id", "fetched_at", "line_no", "user_id", "cart_date", "product_id",
                     "quantity"]


def flatten_carts(cart_feed: DataFrame) -> DataFrame:
    """One row per cart item in list order, with defaults.

    Exact re-deliveries of a fetch count once (rows equal in cart_id and
    fetched_at are copies); each fetch of a cart gives its own lines. The
    product id is ``id``, else ``productId``; user 0 and quantity 1 stand in
    for missing values; empty or null lists give no rows.
    """
    fetches = cart_feed.dropDuplicates(["cart_id", "fetched_at"])
    items = fetches.select("cart_id", "fetched_at", "user_id",
                           F.posexplode("products").alias("_pos", "_item"))
    return items.select(
        "cart_id", "fetched_at",
        (F.col("_pos") + F.lit(1)).cast("int").alias("line_no"),
        F.coalesce(F.col("user_id"), F.lit(0)).cast("long").alias("user_id"),
        utc_date(F.col("fetched_at")).alias("cart_date"),
        F.coalesce(F.col("_item.id"), F.col("_item.productId")).alias("product_id"),
        F.coalesce(F.col("_item.quantity"), F.lit(1)).cast("int").alias("quantity"))


def cart_lines_valued(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with catalogue name, department and price; unknown products flagged.

    line_value = price_inr x quantity, half-even to 2 places.
    """
    dim = products.select("product_id", "product_name", "category_mapped", "price_inr",
                          F.lit(True).alias("known"))
    joined = lines.join(dim, "product_id", "left")
    return joined.select(
        "cart_id", "fetched_at", "line_no", "user_id", "product_id", "quantity", "product_name",
        "category_mapped", "price_inr",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        half_even(F.col("price_inr") * F.col("quantity"), 2).alias("line_value"))


def cart_product_coverage(valued: DataFrame) -> DataFrame:
    """Per fetched cart: lines, lines naming catalogue products and cart value in rupees.

    Line values are summed as exact decimals, so the total does not depend
    on the order the lines are added in.
    """
    return valued.groupBy("cart_id", "fetched_at").agg(
        F.max("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("known"), True)).alias("known_lines"),
        F.coalesce(F.sum(F.col("line_value").cast("decimal(20,2)")), F.lit(0))
        .cast("double").alias("cart_value"))


# DuckDB SQL of the cart tables, used to check the operators.
FLATTEN_CARTS_SQL = """WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cart_id, fetched_at) AS rn FROM cart_feed) WHERE rn = 1)
SELECT cart_id, fetched_at, CAST(i AS INTEGER) AS line_no, coalesce(user_id, 0) AS user_id,
       CAST(fetched_at AS DATE) AS cart_date,
       coalesce(products[i].id, products[i].productId) AS product_id,
       CAST(coalesce(products[i].quantity, 1) AS INTEGER) AS quantity
FROM f, range(1, coalesce(len(products), 0) + 1) AS r(i)"""

_LINES_SQL = FLATTEN_CARTS_SQL.split(")\nSELECT", 1)[1]

CART_LINES_VALUED_SQL = (
    f"WITH products AS ({PRODUCTS_SQL}), f AS ("
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cart_id, fetched_at) "
    "AS rn FROM cart_feed) WHERE rn = 1), lines AS (SELECT" + _LINES_SQL + ")\n"
    """SELECT l.cart_id, l.fetched_at, l.line_no, l.user_id, l.product_id, l.quantity,
       p.product_name, p.category_mapped, p.price_inr, p.product_id IS NOT NULL AS known,
       round_even(p.price_inr * l.quantity * 100, 0) / 100 AS line_value
FROM lines l LEFT JOIN products p ON l.product_id = p.product_id""")

CART_PRODUCT_COVERAGE_SQL = CART_LINES_VALUED_SQL.replace(
    "\nSELECT l.cart_id", ", v AS (SELECT l.cart_id", 1) + """)
SELECT cart_id, fetched_at, max(user_id) AS user_id, count(*) AS lines,
       count(*) FILTER (WHERE known) AS known_lines,
       CAST(coalesce(sum(CAST(line_value AS DECIMAL(20, 2))), 0) AS DOUBLE) AS cart_value
FROM v GROUP BY cart_id, fetched_at"""
