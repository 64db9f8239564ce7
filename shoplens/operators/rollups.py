"""Sales at every level of detail, as they were known at any time, and customers in any span of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_key, month_start, utc_date
from shoplens.functions.rounding import ratio_half_up
from shoplens.operators.dedup import latest_per_key
from shoplens.operators.measures import CORE_SQL, RETURN_RATE_SQL, UNIQUE_CUSTOMERS_SQL
from shoplens.operators.orders import FACT_CTE_SQL, classify_orders, flag_returns, price_amount
from shoplens.operators.products import PRODUCTS_SQL
from shoplens.operators.ranking import attach_scalars, join_null_safe

CUBE_COLUMNS = ["month", "category", "city"]


def sales_cube(fact: DataFrame) -> DataFrame:
    """Sales by month, department and city, with every combination of them and all subtotals.

    ``level`` names the columns that a row keeps, such as 'month+city'; the others are totals and null.
    Orders without a city are a city of their own.

    Sums of the eight levels come from those of the finest groups. Customers are counted anew at each
    level: all groups that one bought in are brought together, so that the customer is counted once for
    each total without a row per customer and level being kept.
    """
    finest = fact.groupBy(*CUBE_COLUMNS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"), F.sum("is_returned").alias("returns"))
    sums = finest.cube(*CUBE_COLUMNS).agg(
        F.grouping_id().alias("totalled"), *[F.sum(c).alias(c) for c in ("orders", "revenue", "returns")])

    def groups_at(totalled: int) -> Column:
        def kept(group: Column) -> Column:
            return F.struct(F.lit(totalled).cast("long").alias("totalled"), *[
                (F.lit(None).cast("string") if totalled & 4 >> i else group[c]).alias(c) for i, c in enumerate(CUBE_COLUMNS)])
        return F.array_distinct(F.transform("groups", kept))

    customers = (fact.select("customer_id", *CUBE_COLUMNS).distinct().repartition("customer_id")
                 .groupBy("customer_id").agg(F.collect_list(F.struct(*CUBE_COLUMNS)).alias("groups")))
    people = (customers.select(F.explode(F.array(*map(groups_at, range(2 ** len(CUBE_COLUMNS))))).alias("level"))
              .select(F.inline("level")).groupBy("totalled", *CUBE_COLUMNS).agg(F.count(F.lit(1)).alias("unique_customers")))
    rows = join_null_safe(sums, people, ["totalled", *CUBE_COLUMNS])
    level = F.concat_ws("+", *[F.when(F.col("totalled").bitwiseAND(4 >> i) == 0, F.lit(c)) for i, c in enumerate(CUBE_COLUMNS)])
    return rows.select(
        F.when(level == "", "all").otherwise(level).alias("level"), *CUBE_COLUMNS,
        F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
        ratio_half_up(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        ratio_half_up(F.col("returns") * 100, F.col("orders")).alias("return_rate_pct"), "unique_customers")


def revenue_as_known(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's sales as the fact table had them at the end of every month in which orders landed.

    An order counts with the latest version that had landed by then. So its versions are turned into
    changes: each adds its own figures in the month it landed, and takes back those of the one before.
    The running sum of all changes gives every state without building a fact table for it.
    """
    columns = ["order_id", "product_id", "order_date", "quantity", "discount", "status", "ingested_at"]
    landed = latest_per_key(order_feed.select(*columns, month_start(month_key(utc_date(F.col("ingested_at")))).alias("landed")),
                            ["order_id", "landed"], ["ingested_at", "status"])
    amount = price_amount(F.col("price_inr"), F.coalesce("quantity", F.lit(1)), F.coalesce("discount", F.lit(0.0)))
    figures = F.when(F.col("reason").isNull(), F.struct(
        month_key(F.col("order_date")).alias("month"), amount.alias("amount"), flag_returns(F.col("status")).alias("is_returned")))
    before = F.lag("figures").over(Window.partitionBy("order_id").orderBy("landed"))
    versions = (classify_orders(landed, products, None).select("order_id", "landed", figures.alias("figures"))
                .withColumn("before", before))
    change = lambda sign, figures: F.struct(F.lit(sign).alias("sign"), F.col(figures).alias("order"))
    changes = versions.select("landed", F.inline(F.array(change(1, "figures"), change(-1, "before")))).where("order is not null")
    changes = changes.groupBy("landed", "order.month").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("order.amount")).alias("revenue"),
        F.sum(F.col("sign") * F.col("order.is_returned")).alias("returns"))
    # From here on there is at most one row per pair of months.
    span = order_feed.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    days = [month_start(month_key(utc_date(F.col(c)))) for c in ("first", "last")]
    states = attach_scalars(changes.select("month").distinct(), span).select(
        "month", F.explode(F.sequence(*days, F.expr("interval 1 month"))).alias("landed"))
    so_far = Window.partitionBy("month").orderBy("landed")
    known = states.join(changes, ["month", "landed"], "left").select(
        "month", "landed", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("orders", "revenue", "returns")])
    return (known.withColumn("change", F.col("revenue") - F.lag("revenue", 1, 0).over(so_far)).where("orders > 0")
            .select(month_key(F.col("landed")).alias("as_of_month"), "month", F.col("orders").alias("total_orders"),
                    F.col("revenue").alias("total_revenue"), F.col("returns").alias("total_returns"), F.col("change").alias("revenue_change")))


def daily_customer_sketches(fact: DataFrame, log_entries: int = 13) -> DataFrame:
    """One row per order date: the number of orders and a mergeable sketch of its customers.

    A theta sketch keeps the smallest hashes, at most 2 to the power ``log_entries`` of them when merged,
    and is exact below that. Above, the standard error is 1.1 percent at 13.
    """
    return fact.groupBy("date").agg(F.count(F.lit(1)).alias("orders"), F.theta_sketch_agg("customer_id", log_entries).alias("customers"))


def customers_in_ranges(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 30), log_entries: int = 13) -> DataFrame:
    """Orders and distinct customers of the last ``spans`` days up to each date, from daily sketches alone.

    Customers who order on several days of a range count once. Merged sketches don't depend on the
    order in which orders or days came.
    """
    dates = sketches.select(F.col("date").alias("date_to"))
    ranges = dates.select("date_to", F.explode(F.array(*map(F.lit, spans))).alias("days"))
    days = ranges.select("date_to", "days", F.explode(F.sequence(F.date_sub("date_to", F.col("days") - 1), "date_to")).alias("date"))
    return (days.join(sketches, "date").groupBy("date_to", "days").agg(
        F.sum("orders").alias("total_orders"),
        F.theta_sketch_estimate(F.theta_union_agg("customers", log_entries)).alias("approx_customers"))
        .select("date_to", "days", F.date_sub("date_to", F.col("days") - 1).alias("date_from"), "total_orders", "approx_customers"))


def store_daily_sketches(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the daily sketches of ``fact`` to ``path`` and return them as stored."""
    daily_customer_sketches(fact).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def time_to_second_order(fact: DataFrame) -> DataFrame:
    """Share of new customers who have ordered again, per first traffic source and days since.

    Customers with one order so far are counted for as long as they have been seen, up to the latest
    order date (a Kaplan-Meier estimate). Spark keeps the first two orders of each customer before it
    shuffles, so accounts with very many orders cost no more than others.
    """
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("date", "order_id"))
    firsts = fact.select("customer_id", "date", "order_id", "traffic_source").withColumn("place", place).where("place <= 2")
    customers = firsts.groupBy("customer_id").agg(
        F.min("date").alias("first"), F.max(F.when(F.col("place") == 2, F.col("date"))).alias("second"),
        F.max(F.when(F.col("place") == 1, F.col("traffic_source"))).alias("traffic_source"))
    timed = attach_scalars(customers, fact.agg(F.max("date").alias("today"))).select(
        "traffic_source", F.date_diff(F.coalesce("second", "today"), "first").alias("days"), F.col("second").isNotNull().alias("again"))
    counts = timed.groupBy("traffic_source", "days").agg(F.count(F.lit(1)).alias("leaving"), F.count_if("again").alias("second_orders"))
    every = (counts.groupBy("traffic_source").agg(F.max("days").alias("longest"))
             .select("traffic_source", F.explode(F.sequence(F.lit(0), "longest")).alias("days")))
    filled = join_null_safe(every, counts, ["traffic_source", "days"], "left").fillna(0, ["leaving", "second_orders"])
    source = Window.partitionBy("traffic_source")
    at_risk = F.sum("leaving").over(source.orderBy(F.desc("days")))
    stay = F.product(1 - F.col("second_orders") / F.col("at_risk")).over(source.orderBy("days"))
    return (filled.withColumn("at_risk", at_risk).withColumn("returned_pct", (1 - stay) * 100)
            .select("traffic_source", "days", "at_risk", "second_orders", "returned_pct"))


# DuckDB SQL of the same tables, used to check the operators.
SALES_CUBE_SQL = FACT_CTE_SQL + f"""SELECT
       coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                                 CASE WHEN grouping(city) = 0 THEN 'city' END), ''), 'all') AS level,
       month, category, city, {CORE_SQL}, {RETURN_RATE_SQL} AS return_rate_pct, {UNIQUE_CUSTOMERS_SQL}
FROM fact GROUP BY CUBE (month, category, city)"""

REVENUE_AS_KNOWN_SQL = f"""WITH products AS ({PRODUCTS_SQL}),
states AS (SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS as_of FROM order_feed),
seen AS (SELECT s.as_of, o.* FROM states s JOIN order_feed o ON o.ingested_at < s.as_of + INTERVAL 1 MONTH
         QUALIFY row_number() OVER (PARTITION BY s.as_of, o.order_id ORDER BY ingested_at DESC, status DESC NULLS LAST) = 1),
known AS (
  SELECT as_of, strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
         CAST(sum(least(greatest(round_even(price_inr * coalesce(quantity, 1) * (1 - coalesce(discount, 0.0)), 0), 99), 49999)) AS BIGINT) AS total_revenue,
         count(*) FILTER (WHERE status = 'Returned') AS total_returns
  FROM seen JOIN products p USING (product_id) WHERE order_date IS NOT NULL AND price_inr IS NOT NULL GROUP BY 1, 2)
SELECT strftime(k.as_of, '%Y-%m') AS as_of_month, k.month, k.total_orders, k.total_revenue, k.total_returns,
       k.total_revenue - coalesce(b.total_revenue, 0) AS revenue_change
FROM known k LEFT JOIN known b ON b.month = k.month AND b.as_of = k.as_of - INTERVAL 1 MONTH"""

TIME_TO_SECOND_ORDER_SQL = FACT_CTE_SQL.rstrip() + """,
o AS (SELECT customer_id, date, traffic_source, row_number() OVER (PARTITION BY customer_id ORDER BY date, order_id) AS place FROM fact),
c AS (SELECT a.traffic_source, b.date IS NOT NULL AS again, coalesce(b.date, (SELECT max(date) FROM fact)) - a.date AS time
      FROM (SELECT * FROM o WHERE place = 1) a LEFT JOIN (SELECT * FROM o WHERE place = 2) b USING (customer_id)),
d AS (SELECT traffic_source, unnest(range(max(time) + 1)) AS days FROM c GROUP BY 1),
r AS (SELECT d.traffic_source, d.days, count(*) AS at_risk, count(*) FILTER (WHERE c.again AND c.time = d.days) AS second_orders
      FROM d JOIN c ON d.traffic_source IS NOT DISTINCT FROM c.traffic_source AND c.time >= d.days GROUP BY 1, 2)
SELECT traffic_source, CAST(days AS INTEGER) AS days, at_risk, second_orders,
       (1 - product(1 - second_orders / at_risk) OVER (PARTITION BY traffic_source ORDER BY days)) * 100 AS returned_pct
FROM r"""
