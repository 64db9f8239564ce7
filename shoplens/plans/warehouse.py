"""The warehouse load: feeds to product, customer, cart-line and order fact tables.

Every table is replaced as a whole, so running the load again on the same
feeds, also after a stop midway, leaves the same contents. Order versions
are deduplicated and classified once; the shared folder keeps the result for
the kept facts, the quarantine and the checks. The fact table is written partitioned by month, by
the tasks that hold its rows, so a large month is split across many tasks and files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shoplens.operators import carts, customers, feed_quality, orders, products, reports, sales
from shoplens.operators.ranking import attach_scalars
from shoplens.schemas import FACT_ORDERS, RUN_MANIFEST
from shoplens.session import run_dir
from shoplens.sources.feeds import Feeds


# Order feed bytes (Parquet) per partition of the fact build: some 300,000 to 500,000 orders, which a task sorts in memory.
FEED_BYTES_PER_PARTITION = 8 << 20

# Price lists up to this many products (some 50 MB in memory) are sent to every executor.
BROADCAST_PRODUCTS = 500_000


@dataclass(frozen=True)
class WarehouseLayout:
    """Folders of the warehouse tables under one root."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def products(self) -> str:
        return self.path("dim_products")

    @property
    def customers(self) -> str:
        return self.path("dim_customers")

    @property
    def cart_lines(self) -> str:
        return self.path("cart_lines")

    @property
    def fact_orders(self) -> str:
        return self.path("fact_orders")

    @property
    def quarantine(self) -> str:
        return self.path("quarantined_orders")

    @property
    def quarantined_products(self) -> str:
        return self.path("quarantined_products")

    @property
    def checks(self) -> str:
        return self.path("warehouse_checks")

    @property
    def violations(self) -> str:
        return self.path("constraint_violations")

    @property
    def manifest(self) -> str:
        return self.path("run_manifest")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _ts(value: dt.datetime):
    return F.lit(value).cast(TimestampType())


def write_fact_orders(fact: DataFrame, path: str) -> None:
    """Write the fact table partitioned by month, files sorted by date for pruning.

    Each task writes a file for every month it holds. The wide fact rows are not shuffled again for that.
    """
    (fact.sortWithinPartitions("month", "date")
     .write.mode("overwrite").partitionBy("month").parquet(path))


def read_fact_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table with its columns in table order."""
    return spark.read.schema(FACT_ORDERS).parquet(path).select(*FACT_ORDERS.fieldNames())


def fact_is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    try:
        return read_fact_orders(spark, path).isEmpty()
    except Exception as err:  # a missing folder surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return True
        raise


def load_finished(spark: SparkSession, layout: WarehouseLayout) -> bool:
    """Whether the last load wrote its manifest, which comes last, and left order facts."""
    return (write_completed(spark, layout.manifest)
            and not spark.read.schema(RUN_MANIFEST).json(layout.manifest).isEmpty()
            and not fact_is_missing_or_empty(spark, layout.fact_orders))


def feed_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Path, length and modification time of the feeds' files, listed without reading any file content."""
    paths = [f"{folder.rstrip('/')}/{n}.parquet" for n in names]
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select("path", "length", "modificationTime"))


def feed_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A digest of the feed files' paths, sizes and modification times.

    They are summed up as hashes, so that no task holds all names.
    """
    listing = (feed_files(spark, folder, names)
               .agg(F.count("*"), *[
                   F.sum(F.xxhash64(F.lit(seed), "path", "length", "modificationTime").cast("decimal(38,0)"))
                   for seed in (1, 2)]))
    return hashlib.sha256(repr(tuple(listing.first())).encode()).hexdigest()


def stored_price_list(spark: SparkSession, product_feed: DataFrame) -> DataFrame:
    """The product columns that fact rows need, written to the shared folder and read back.

    A list of up to ``BROADCAST_PRODUCTS`` is broadcast, so the wide order rows aren't shuffled
    again to be priced. A longer one is dealt out by product and looked up in hash tables, without
    sorting the orders; adaptive execution splits hot products.
    """
    path = run_dir(spark, "price-list")
    (products.load_products(product_feed)
     .select("product_id", "product_name", "category_mapped", "price_inr").write.parquet(path))
    prices = spark.read.parquet(path)
    return prices.hint("broadcast" if prices.count() <= BROADCAST_PRODUCTS else "shuffle_hash")


def stored_fact_orders(spark: SparkSession, feeds: Feeds, folder: str, root: str) -> DataFrame:
    """The fact table of a feed snapshot: built and written once, then read.

    The table lives under ``root`` in a folder named by the fingerprint of
    the order, product and city feeds, so a changed feed builds a new one.
    Reads prune by month like any stored fact table. The build has as many
    partitions as the order feed's size asks for, so its sorts stay in memory.
    """
    key = feed_fingerprint(spark, folder, ["order_feed", "product_feed", "city_geo"])
    path = f"{root.rstrip('/')}/fact-{key[:24]}"
    if not write_completed(spark, path):
        size = feed_files(spark, folder, ["order_feed"]).agg(F.sum("length")).first()[0] or 0
        write_fact_orders(orders.build_fact_orders(
            feeds.orders, stored_price_list(spark, feeds.products), feeds.geo,
            partitions=size // FEED_BYTES_PER_PARTITION + 1), path)
    return read_fact_orders(spark, path)


def write_completed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS")
        return True
    except Exception as err:  # a missing marker surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def publish_views(spark: SparkSession, fact: DataFrame, product_table: DataFrame,
                  customer_table: DataFrame) -> list[str]:
    """Register the three tables and the seven summaries as session views; safe to repeat."""
    views = {
        "fact_orders": fact,
        "dim_products": product_table,
        "dim_customers": customer_table,
        "monthly_revenue": sales.monthly_revenue(fact),
        "category_summary": sales.category_summary(fact),
        "customer_rfm": customers.customer_rfm(fact),
        "city_performance": sales.city_performance(fact),
        "ab_summary": sales.ab_summary(fact),
        "payment_summary": sales.payment_summary(fact),
        "weekly_trend": sales.weekly_trend(fact),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_manifest(spark: SparkSession, product_table: DataFrame, fact: DataFrame,
                 checks: DataFrame, api_source: str, last_run: dt.datetime,
                 loaded_at: dt.datetime) -> DataFrame:
    """One record per run: times, product and order counts, revenue, source and check results."""
    counts = fact.agg(F.count(F.lit(1)).alias("orders"),
                      F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total_revenue"))
    n_products = product_table.agg(F.count(F.lit(1)).alias("products"))
    verification = checks.agg(F.map_from_entries(F.collect_list(
        F.struct("check_name", "value"))).alias("verification"))
    row = attach_scalars(attach_scalars(counts, n_products), verification)
    return row.select(_ts(last_run).alias("last_run"), "products", "orders", "total_revenue",
                      F.lit(api_source).alias("api_source"), _ts(loaded_at).alias("db_loaded_at"),
                      "verification")


def build_warehouse(spark: SparkSession, feeds: Feeds, root: str, api_source: str,
                    guarded: bool = False, last_run: dt.datetime | None = None) -> DataFrame:
    """Run the full load and return the stored fact rows.

    Writes dim_products, quarantined_products, cart_lines, fact_orders (by month),
    quarantined_orders,
    dim_customers, warehouse_checks, constraint_violations and the run
    manifest (JSON) under ``root``, and publishes the views. With
    ``guarded`` the load runs only when no load has finished there or its fact
    table is empty.
    """
    layout = WarehouseLayout(root)
    if guarded and load_finished(spark, layout):
        return read_fact_orders(spark, layout.fact_orders)
    # Without a manifest the load counts as unfinished, until the last step writes one.
    spark.createDataFrame([], RUN_MANIFEST).write.mode("overwrite").json(layout.manifest)
    last_run = last_run or _now()
    loaded_at = _now()
    stamp = _ts(loaded_at)

    products.load_products(feeds.products, stamp).write.mode("overwrite").parquet(layout.products)
    (products.untitled_products(feeds.products).write.mode("overwrite")
     .parquet(layout.quarantined_products))
    product_table = spark.read.parquet(layout.products)

    carts.flatten_carts(feeds.carts).write.mode("overwrite").parquet(layout.cart_lines)
    cart_lines = spark.read.parquet(layout.cart_lines)

    latest = run_dir(spark, "latest-orders")
    orders.classify_orders(orders.latest_order_versions(feeds.orders), product_table,
                           feeds.geo).write.parquet(latest)
    classified = spark.read.parquet(latest)
    write_fact_orders(orders.enrich_orders(classified, stamp).hint("rebalance", "month"), layout.fact_orders)
    orders.quarantine_rows(classified).write.mode("overwrite").parquet(layout.quarantine)
    fact = read_fact_orders(spark, layout.fact_orders)

    customers.customer_dimension(fact, stamp).write.mode("overwrite").parquet(layout.customers)
    customer_table = spark.read.parquet(layout.customers)

    reports.warehouse_checks(fact).write.mode("overwrite").parquet(layout.checks)
    checks = spark.read.parquet(layout.checks)
    feed_quality.constraint_violations(feeds.orders, classified, feeds.products, product_table,
                                       cart_lines).write.mode("overwrite").parquet(layout.violations)

    publish_views(spark, fact, product_table, customer_table)
    manifest = run_manifest(spark, product_table, fact, checks, api_source, last_run, loaded_at)
    manifest.coalesce(1).write.mode("overwrite").json(layout.manifest)
    return fact

