"""Feed quality: late arrivals, status histories and constraint checks on landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_key, utc_date
from shoplens.operators.ranking import attach_scalars, join_null_safe, pin, positions_within

# An order record landing this many days or more after its order date is late.
LATE_DAYS = 2


def late_arrival_report(order_feed: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per order month: records, late records, worst lag in days and when the month was complete."""
    rows = (order_feed.dropDuplicates(["order_id", "ingested_at"])
            .where(F.col("order_date").isNotNull())
            .withColumn("lag_days", F.datediff(utc_date(F.col("ingested_at")), F.col("order_date"))))
    return (rows.groupBy(month_key(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("lag_days") >= late_days, True)).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.max("ingested_at").alias("last_ingested_at"))
        .orderBy("month"))


def grouped_median(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Works on distinct values with their counts and range-partitioned
    positions, so a large group is never gathered in one task.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    pos = join_null_safe(positions_within(counts, groups, value, "_c"), sizes, groups)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)

    def at(k):
        return (F.col("start") <= k) & (k < F.col("end"))

    return pos.where(at(lo) | at(hi)).groupBy(*groups).agg(
        ((F.max(F.when(at(lo), F.col(value))) + F.max(F.when(at(hi), F.col(value))))
         / F.lit(2.0)).alias(name))


def order_status_transitions(order_feed: DataFrame) -> DataFrame:
    """Status changes between consecutive landed versions of each order.

    Per (from_status, to_status): orders with that change and the median
    hours between the two versions. Null status is a value of its own.
    """
    versions = order_feed.select("order_id", "ingested_at", "status") \
        .dropDuplicates(["order_id", "ingested_at"])
    by_time = Window.partitionBy("order_id").orderBy("ingested_at")
    steps = versions.select(
        "order_id",
        F.lag("status").over(by_time).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("ingested_at").over(by_time).alias("_prev_at"),
        "ingested_at",
        F.row_number().over(by_time).alias("_version"))
    changes = pin(steps.where((F.col("_version") > 1)
                           & ~F.col("from_status").eqNullSafe(F.col("to_status")))
               .withColumn("hours", (F.unix_micros("ingested_at") - F.unix_micros("_prev_at"))
                           / F.lit(3.6e9)).select("order_id", "from_status", "to_status", "hours"))
    keys = ["from_status", "to_status"]
    counts = changes.groupBy(*keys).agg(F.countDistinct("order_id").alias("orders"))
    medians = grouped_median(changes, keys, "hours", "median_hours")
    return (join_null_safe(counts, medians, keys, "left")
            .select("from_status", "to_status", "orders", "median_hours")
            .orderBy(F.desc("orders"), "from_status", "to_status"))


def constraint_violations(order_feed: DataFrame, classified: DataFrame, product_feed: DataFrame,
                          products: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Counts of broken keys, missing required values and orphan references, zeros included.

    ``classified`` holds the latest version of each order with its product and city, as
    ``classify_orders`` gives them.
    """
    order_checks = classified.agg(
        F.count(F.when(F.col("order_date").isNull(), True)).alias("order_null_date"),
        F.count(F.when(F.col("price_inr").isNull(), True)).alias("order_unpriced_product"),
        F.count(F.when(F.col("zone").isNull(), True)).alias("order_unknown_city"))
    order_dupes = order_feed.agg(
        (F.count(F.lit(1)) - F.countDistinct("order_id")).alias("order_duplicate_rows"))
    product_checks = product_feed.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("title").alias("_titled")).agg(
        (F.sum("_rows") - F.count(F.lit(1))).alias("product_duplicate_rows"),
        F.count(F.when(F.col("_titled") == 0, True)).alias("product_without_title"))
    known = products.select("product_id", F.lit(True).alias("_known"))
    cart_checks = cart_lines.join(known, "product_id", "left").agg(
        F.count(F.when(F.col("_known").isNull(), True)).alias("cart_unknown_product"))
    names = ["order_duplicate_rows", "order_null_date", "order_unpriced_product",
             "order_unknown_city", "product_duplicate_rows", "product_without_title",
             "cart_unknown_product"]
    wide = attach_scalars(attach_scalars(attach_scalars(order_dupes, order_checks),
                                         product_checks), cart_checks)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"),
                 F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations"))
        for n in names])).alias("c")).select("c.*")


# DuckDB SQL of the feed-quality reports, used to check the operators.
LATE_ARRIVAL_REPORT_SQL = """WITH r AS (
  SELECT DISTINCT ON (order_id, ingested_at) * FROM order_feed WHERE order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS row_count,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) - order_date >= 2) AS late_rows,
       CAST(max(CAST(ingested_at AS DATE) - order_date) AS INTEGER) AS max_lag_days,
       max(ingested_at) AS last_ingested_at
FROM r GROUP BY 1"""

ORDER_STATUS_TRANSITIONS_SQL = """WITH v AS (
  SELECT DISTINCT ON (order_id, ingested_at) order_id, ingested_at, status FROM order_feed),
s AS (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
             lag(ingested_at) OVER w AS prev_at, ingested_at, row_number() OVER w AS version
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at))
SELECT from_status, to_status, count(DISTINCT order_id) AS orders,
       median((epoch_us(ingested_at) - epoch_us(prev_at)) / 3.6e9) AS median_hours
FROM s WHERE version > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status"""
