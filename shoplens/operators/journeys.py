"""Customers between site visits and orders: abandoned carts and the channels that bring revenue.

Both match rows of one customer by time. The rows are first reduced or divided by day, so that the
shared guest account, which visits and orders all the time, neither meets itself in a join nor lands
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import utc_date
from shoplens.operators.funnel import with_stage_times
from shoplens.operators.orders import FACT_CTE_SQL
from shoplens.operators.products import PRODUCTS_SQL
from shoplens.operators.ranking import attach_scalars


def first_arrivals(events: DataFrame, columns: list[str]) -> DataFrame:
    """Each event once, with ``columns`` as they were in its first arrival.

    Few events arrive twice, so they are dealt out by id before they are sorted by it, not sorted on both sides.
    """
    return (events.select("event_id", "received_at", *columns).repartition("event_id").groupBy("event_id").agg(F.min(F.struct("received_at", *columns)).alias("event"))
            .select("event_id", "event.*").drop("received_at"))


def next_times(starts: DataFrame, times: DataFrame, key: str, start: str, time: str, name: str) -> DataFrame:
    """Add ``name`` to ``starts``: the first ``time`` of the same ``key`` at or after ``start``, else null.

    A time on the same UTC day is found among that day's rows of the key, a later one among the first
    times of its days.
    """
    marks = (starts.withColumn(time, F.lit(None).cast("timestamp"))
             .unionByName(times.select(key, F.col(time).alias(start), time).distinct(), allowMissingColumns=True)
             .withColumn("_day", utc_date(F.col(start))))
    same_day = (Window.partitionBy(key, "_day").orderBy(F.desc(start))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    later_days = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = marks.groupBy(key, "_day").agg(F.min(time).alias("_first"))
    later = days.select(key, "_day", F.min("_first").over(later_days).alias("_later"))
    return (marks.withColumn("_same", F.min(time).over(same_day)).where(F.col(time).isNull())
            .join(later, [key, "_day"], "left")
            .withColumn(name, F.coalesce("_same", "_later")).select(*starts.columns, name))


def abandoned_carts(events: DataFrame, products: DataFrame, mail_after_hours: int = 2) -> DataFrame:
    """Visits that put something in the cart but didn't reach the checkout, and when to send a reminder.

    A visit's customer is its largest customer id. The reminder is due ``mail_after_hours`` after the
    visit's last event. There is none for anonymous visits, nor where the customer bought something, in
    whichever visit, between the first thing put in the cart and the due time, both included.
    """
    once = first_arrivals(events, ["session_id", "event_type", "event_ts", "customer_id", "product_id"])
    carted = F.col("event_type") == "add_to_cart"
    priced = once.withColumn("product_id", F.when(carted, F.col("product_id"))).join(
        products.select("product_id", F.col("price_inr").cast("decimal(20,2)").alias("price")), "product_id", "left")
    timed = with_stage_times(priced).withColumn(
        "visitor", F.max("customer_id").over(Window.partitionBy("session_id")))
    visits = timed.groupBy("session_id").agg(
        F.max("visitor").alias("customer_id"), F.max("t3").alias("t3"), F.max("t4").alias("t4"),
        F.array_sort(F.collect_set(F.when(F.col("product_id").isNotNull(), F.struct("product_id", "price")))).alias("items"),
        F.max("event_ts").alias("abandoned_at"), F.min(F.when(carted, F.col("event_ts"))).alias("carted_at"))
    left = visits.where("t3 is not null and t4 is null").select(
        "session_id", "customer_id", F.col("items.product_id").alias("product_ids"),
        F.aggregate("items", F.lit(0).cast("decimal(20,2)"),
                    lambda total, item: (total + F.coalesce(item["price"], F.lit(0))).cast("decimal(20,2)"))
        .cast("double").alias("cart_value"),
        "abandoned_at", "carted_at",
        (F.col("abandoned_at") + F.make_dt_interval(hours=F.lit(mail_after_hours))).alias("due_at"))
    bought = timed.where("event_type = 'purchase' and visitor is not null").select(
        F.col("visitor").alias("customer_id"), F.col("event_ts").alias("bought_at"))
    known = next_times(left.where("customer_id is not null"), bought, "customer_id", "carted_at", "bought_at", "next_bought_at")
    mail = F.when(F.col("next_bought_at").isNull() | (F.col("next_bought_at") > F.col("due_at")), F.col("due_at"))
    return (known.withColumn("mail_due_at", mail)
            .unionByName(left.where("customer_id is null"), allowMissingColumns=True)
            .select("session_id", "customer_id", "product_ids", "cart_value", "abandoned_at", "mail_due_at"))


def channel_attribution(fact: DataFrame, events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Orders and revenue credited to the traffic source of the customer's last visit before the order.

    The visit must have started on the order's day or up to ``lookback_days`` before. Orders without
    such a visit are credited to null. A visit's source is that of its first event that has one; visits
    without source or customer don't count.

    One visit per customer and day can matter, the last, and all orders of a customer's day share it.
    So both sides have at most one row per customer and day before they meet.
    """
    once = first_arrivals(events, ["session_id", "event_ts", "customer_id", "traffic_source"])
    visits = (once.groupBy("session_id").agg(
        F.max("customer_id").alias("customer_id"), F.min("event_ts").alias("start"),
        F.min(F.when(F.col("traffic_source").isNotNull(), F.struct("event_ts", "event_id", "traffic_source"))).alias("first"))
        .where("customer_id is not null and first is not null"))
    daily = (visits.groupBy("customer_id", utc_date(F.col("start")).alias("date"))
             .agg(F.min(F.struct(-F.unix_micros("start"), "session_id", "first.traffic_source")).alias("last"))
             .select("customer_id", "date", F.struct("date", "last.traffic_source").alias("visit")))
    orders = fact.groupBy("customer_id", "date").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    so_far = (Window.partitionBy("customer_id").orderBy("date")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (orders.unionByName(daily, allowMissingColumns=True)
                .withColumn("visit", F.max("visit").over(so_far)).where("orders is not null")
                .withColumn("traffic_source", F.when(F.date_diff("date", "visit.date") <= lookback_days, F.col("visit.traffic_source"))))
    totals = credited.groupBy("traffic_source").agg(F.sum("orders").alias("total_orders"), F.sum("revenue").alias("total_revenue"))
    return attach_scalars(totals, totals.agg(F.sum("total_revenue").alias("all_revenue"))).select(
        "traffic_source", "total_orders", "total_revenue",
        (F.col("total_revenue") * F.lit(100) / F.col("all_revenue")).alias("pct_of_revenue"))


# DuckDB SQL of the same tables, used to check the operators.
_EVENTS_SQL = """e AS (SELECT * FROM site_events
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)"""

ABANDONED_CARTS_SQL = f"""WITH products AS ({PRODUCTS_SQL}), {_EVENTS_SQL},
r1 AS (SELECT session_id, min(event_ts) AS t FROM e WHERE event_type = 'page_view' GROUP BY 1),
r2 AS (SELECT session_id, min(event_ts) AS t FROM e JOIN r1 USING (session_id) WHERE event_type = 'product_view' AND event_ts >= t GROUP BY 1),
r3 AS (SELECT session_id, min(event_ts) AS t FROM e JOIN r2 USING (session_id) WHERE event_type = 'add_to_cart' AND event_ts >= t GROUP BY 1),
r4 AS (SELECT session_id, min(event_ts) AS t FROM e JOIN r3 USING (session_id) WHERE event_type = 'checkout' AND event_ts >= t GROUP BY 1),
v AS (SELECT session_id, max(customer_id) AS customer_id, max(event_ts) AS abandoned_at,
             min(event_ts) FILTER (WHERE event_type = 'add_to_cart') AS carted_at,
             coalesce(list_sort(list(DISTINCT product_id) FILTER (WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL)), []) AS product_ids
      FROM e GROUP BY 1),
bought AS (SELECT v.customer_id, e.event_ts FROM e JOIN v USING (session_id) WHERE e.event_type = 'purchase')
SELECT session_id, customer_id, product_ids,
       CAST(coalesce((SELECT sum(CAST(price_inr AS DECIMAL(20, 2))) FROM products p WHERE list_contains(v.product_ids, p.product_id)), 0) AS DOUBLE) AS cart_value,
       abandoned_at,
       CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM bought b WHERE b.customer_id = v.customer_id
           AND b.event_ts BETWEEN v.carted_at AND v.abandoned_at + INTERVAL 2 HOUR)
         THEN abandoned_at + INTERVAL 2 HOUR END AS mail_due_at
FROM v WHERE session_id IN (SELECT session_id FROM r3) AND session_id NOT IN (SELECT session_id FROM r4)"""

CHANNEL_ATTRIBUTION_SQL = FACT_CTE_SQL.rstrip() + f""",
{_EVENTS_SQL},
v AS (SELECT session_id, max(customer_id) AS customer_id, min(event_ts) AS start FROM e GROUP BY 1),
s AS (SELECT session_id, traffic_source AS source FROM e WHERE traffic_source IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) = 1),
credited AS (
  SELECT f.order_id, f.amount, v.source
  FROM fact f LEFT JOIN (SELECT * FROM v JOIN s USING (session_id)) v
    ON f.customer_id = v.customer_id AND CAST(v.start AS DATE) BETWEEN f.date - 30 AND f.date
  QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY v.start DESC NULLS LAST, v.session_id) = 1)
SELECT source AS traffic_source, count(*) AS total_orders, CAST(sum(amount) AS BIGINT) AS total_revenue,
       sum(amount) * 100 / (SELECT sum(amount) FROM fact) AS pct_of_revenue
FROM credited GROUP BY 1"""
