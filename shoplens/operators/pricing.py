"""Orders at the catalogue price of their day, and the payments received for them.

The fact table prices every order from the latest catalogue record. Here each product has one price
period per day on which it was fetched, and an order takes the period that holds its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_date
from shoplens.operators.orders import (FACT_CTE_SQL, classify_orders, latest_order_versions,
                                       price_amount)
from shoplens.operators.products import inr_price, load_products

ORDER_COLUMNS = ["order_id", "product_id", "order_date", "quantity", "discount", "status", "ingested_at"]


def price_periods(product_feed: DataFrame) -> DataFrame:
    """The price in force per product and span of days [valid_from, valid_to), null for no bound.

    A period starts on a day with a titled, priced catalogue record and has that day's last one. One
    more period per product, with ``price_known`` false, holds the first record for all days before it.
    """
    priced = (product_feed.where("title is not null and price is not null")
              .select(F.col("id").alias("product_id"), utc_date(F.col("fetched_at")).alias("day"),
                      F.struct("fetched_at", "price").alias("record")))
    daily = priced.groupBy("product_id", "day").agg(F.max("record").alias("record"), F.min("record").alias("first"))
    known = daily.select("product_id", F.col("day").alias("valid_from"),
                         F.lead("day").over(Window.partitionBy("product_id").orderBy("day")).alias("valid_to"),
                         "record", F.lit(True).alias("price_known"))
    before = daily.groupBy("product_id").agg(F.min("day").alias("valid_to"), F.min("first").alias("record")).select(
        "product_id", F.lit(None).cast("date").alias("valid_from"), "valid_to", "record", F.lit(False).alias("price_known"))
    return known.union(before).select("product_id", "valid_from", "valid_to", "price_known",
                                      F.col("record.fetched_at").alias("price_fetched_at"),
                                      inr_price(F.col("record.price")).alias("day_price_inr"))


def _day_priced(order_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Valid orders with their amount, their day's price and amount, and their status.

    Spark broadcasts the price periods where its estimate of their size allows, and then the orders
    stay where they are; otherwise adaptive execution splits the orders of a hot product.
    """
    latest = latest_order_versions(order_feed.select(ORDER_COLUMNS))
    orders = classify_orders(latest, load_products(product_feed), None).where("reason is null").alias("o")
    periods = price_periods(product_feed).alias("p")
    fits = ((F.col("o.product_id") == F.col("p.product_id"))
            & (F.col("valid_from").isNull() | (F.col("order_date") >= F.col("valid_from")))
            & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    quantity, discount = F.coalesce("quantity", F.lit(1)), F.coalesce("discount", F.lit(0.0))
    return orders.join(periods, fits, "left").select(
        "order_id", "o.product_id", F.col("order_date").alias("date"),
        price_amount(F.col("price_inr"), quantity, discount).alias("amount"),
        "price_fetched_at", "day_price_inr",
        price_amount(F.col("day_price_inr"), quantity, discount).alias("day_amount"), "price_known", "status")


def orders_at_day_price(order_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Every valid order with its amount at the catalogue price in force on its day.

    Orders from before their product's first price take that one and have ``price_known`` false.
    """
    return _day_priced(order_feed, product_feed).drop("status")


def payment_reconciliation(order_feed: DataFrame, product_feed: DataFrame, payment_feed: DataFrame) -> DataFrame:
    """Money received per order against what was due at its day's price.

    Nothing is due for returned and cancelled orders. Failed payments and repeated records don't count.
    Payments that name no valid order have the outcome 'unknown order'; those without an order id
    share one row.
    """
    moved = (payment_feed.where("state = 'succeeded' and kind in ('charge', 'refund')")
             .dropDuplicates(["payment_id"]))
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0))
    payments = moved.groupBy("order_id").agg(total("charge").alias("charged"), total("refund").alias("refunded"))
    due = _day_priced(order_feed, product_feed).select(
        "order_id", F.expr("if(status in ('Returned', 'Cancelled'), 0L, day_amount)").alias("amount_due"),
        F.lit(True).alias("known"))
    # A null status leaves the amount due as it is, since ``if`` takes null for false.
    matched = due.join(payments, "order_id", "full").select(
        "order_id", "amount_due", F.coalesce("charged", F.lit(0)).alias("charged"),
        F.coalesce("refunded", F.lit(0)).alias("refunded"), "known")
    outcome = (F.when(F.col("known").isNull(), "unknown order").when(F.col("difference") == 0, "settled")
               .when((F.col("charged") == 0) & (F.col("refunded") == 0), "unpaid")
               .when(F.col("difference") < 0, "underpaid").otherwise("overpaid"))
    return (matched.withColumn("difference", F.expr("charged - refunded - amount_due")).withColumn("outcome", outcome)
            .select("order_id", "amount_due", "charged", "refunded", "difference", "outcome"))


# DuckDB SQL of the same tables, used to check the operators.
_DAY_PRICED_SQL = FACT_CTE_SQL.rstrip() + """,
prices AS (SELECT DISTINCT id AS product_id, fetched_at, price FROM product_feed
           WHERE title IS NOT NULL AND price IS NOT NULL),
matched AS (
  SELECT f.*, p.fetched_at AS price_fetched_at, CAST(p.fetched_at AS DATE) <= f.date AS price_known,
         round_even(p.price * 83.5 * 100, 0) / 100 AS day_price_inr, coalesce(o.discount, 0.0) AS discount
  FROM fact f JOIN latest_orders o USING (order_id) JOIN prices p ON f.product_id = p.product_id
  QUALIFY row_number() OVER (
    PARTITION BY f.order_id
    ORDER BY price_known DESC, CASE WHEN price_known THEN -epoch_us(p.fetched_at) ELSE epoch_us(p.fetched_at) END) = 1),
priced AS (
  SELECT order_id, product_id, date, amount, price_fetched_at, day_price_inr,
         CAST(least(greatest(round_even(day_price_inr * quantity * (1 - discount), 0), 99), 49999) AS BIGINT) AS day_amount,
         price_known, status
  FROM matched)
"""

ORDERS_AT_DAY_PRICE_SQL = _DAY_PRICED_SQL + "SELECT * EXCLUDE (status) FROM priced"

PAYMENT_RECONCILIATION_SQL = _DAY_PRICED_SQL.rstrip() + """,
paid AS (
  SELECT order_id, coalesce(sum(amount) FILTER (WHERE kind = 'charge'), 0) AS charged,
         coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0) AS refunded
  FROM (SELECT DISTINCT * FROM payment_feed)
  WHERE state = 'succeeded' AND kind IN ('charge', 'refund') GROUP BY order_id),
r AS (
  SELECT coalesce(o.order_id, p.order_id) AS order_id,
         CASE WHEN o.status IN ('Returned', 'Cancelled') THEN 0 ELSE o.day_amount END AS amount_due,
         CAST(coalesce(p.charged, 0) AS BIGINT) AS charged, CAST(coalesce(p.refunded, 0) AS BIGINT) AS refunded
  FROM priced o FULL JOIN paid p ON o.order_id = p.order_id)
SELECT *, charged - refunded - amount_due AS difference,
       CASE WHEN amount_due IS NULL THEN 'unknown order' WHEN difference = 0 THEN 'settled'
            WHEN charged = 0 AND refunded = 0 THEN 'unpaid' WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM r"""
