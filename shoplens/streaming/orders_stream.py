"""Keep order facts and daily sales current from the order feed read as a stream.

Each micro-batch is deduplicated to the latest version per order, priced and enriched exactly as the
batch load does, and written to a folder of its own. Replaying a batch after a stop overwrites that
folder and nothing else, so a stop at any point loses and doubles nothing. Readers take the version of
each order with the latest ingested_at; an order whose latest version was rejected has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.orders import (classify_orders, enrich_orders, latest_order_versions,
                                       quarantine_rows)
from shoplens.operators.sales import daily_revenue
from shoplens.schemas import FACT_COLUMNS


def write_order_batch(batch: DataFrame, epoch_id: int, products: DataFrame, city_geo: DataFrame,
                      table: str, quarantine: str) -> None:
    """Write one micro-batch: rejected versions with their reason, then the latest version of each order."""
    classified = classify_orders(latest_order_versions(batch), products, city_geo)
    rejected = quarantine_rows(classified)
    rejected.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={epoch_id}")
    accepted = enrich_orders(classified, keep=["ingested_at"]).withColumn("accepted", F.lit(True))
    versions = accepted.unionByName(rejected.select("order_id", "ingested_at", F.lit(False).alias("accepted")),
                                    allowMissingColumns=True)
    versions.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={epoch_id}")


def start_order_upsert(orders_stream: DataFrame, products: DataFrame, city_geo: DataFrame,
                       table: str, quarantine: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; with ``available_now`` it stops after what has landed."""
    writer = (orders_stream.writeStream
              .foreachBatch(lambda df, epoch: write_order_batch(df, epoch, products, city_geo, table, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_upserted_orders(spark: SparkSession, table: str) -> DataFrame:
    """The fact rows: each order's latest version over all batches, unless that was rejected."""
    versions = spark.read.parquet(table)
    latest = versions.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in FACT_COLUMNS if c != "order_id"], "accepted"), "ingested_at").alias("row"))
    return latest.where("row.accepted").select(*[
        F.col(c) if c == "order_id" else F.col(f"row.{c}") for c in FACT_COLUMNS])


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """Daily sales of the stream's order table; a late or corrected record counts on its own day."""
    return daily_revenue(read_upserted_orders(spark, table)).orderBy("date")
