"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that is linked and isn't the smallest of its component.

    ``component`` is the smallest node that can be reached. Each round points nodes at smaller
    neighbours, so that a component shrinks to a star around its smallest node within a logarithmic
    number of rounds. The links are joined and aggregated by node with partial sums, so a node with
    very many links is spread over tasks. Links that name a null or link a node to itself add nothing.
    """
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where(f"{a} is not null and {b} is not null and node > low").distinct().checkpoint())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select(F.col("node").alias("low"), F.least("node", "least").alias("least"))
        large = edges.join(least, "low").select("node", F.col("least").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = (large.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .union(least).distinct())
        edges = small.checkpoint()
    return edges.select("node", F.col("low").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
