"""Approximate aggregates for dashboards over very large fact tables.

HyperLogLog++ distinct counts and Greenwald-Khanna percentiles keep a
fixed-size sketch per group, merge map-side and never hold a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Percentile sketch accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_unique_customers(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact order count and an approximate distinct customer count."""
    return (fact.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
        .orderBy("month"))


def approx_amount_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per category: order count and approximate median, 90th and 99th percentile of amount."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99"))
            .orderBy("category"))


def approx_monetary_edges(rfm: DataFrame, probs: list[float] | None = None,
                          accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quintile edges of customer spend: one row per edge."""
    probs = probs or [0.2, 0.4, 0.6, 0.8]
    edges = rfm.agg(F.percentile_approx("monetary", probs, accuracy).alias("_e"))
    return edges.select(F.posexplode("_e").alias("_i", "edge")).select(
        (F.col("_i") + F.lit(1)).cast("int").alias("edge_no"),
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + F.lit(1))
        .alias("p"),
        F.col("edge").cast("double").alias("edge"))
