"""Products that are bought together, counted over shopping carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.carts import flatten_carts
from shoplens.operators.dedup import latest_per_key
from shoplens.operators.products import PRODUCTS_SQL
from shoplens.operators.ranking import attach_scalars


def baskets(cart_feed: DataFrame, products: DataFrame) -> DataFrame:
    """(items, carts): each set of catalogue products that carts hold, and how many hold just that.

    A cart counts as it was fetched last. ``items`` is sorted; quantities and repeated lines don't matter.
    """
    lines = flatten_carts(latest_per_key(cart_feed, ["cart_id"], ["fetched_at"]))
    return (lines.join(products.select("product_id"), "product_id")
            .groupBy("cart_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("carts")))


def bought_together(cart_feed: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """For each product the ``top_n`` products that most carts hold along with it.

    ``lift`` says how many times more often two products meet than they would by chance.

    Pairs are counted once per set of products, in one direction, and summed up where they arise. So
    the shuffle holds pairs of the catalogue, not of the carts.
    """
    sets = baskets(cart_feed, products)
    held = sets.select(F.explode("items").alias("product_id"), "carts").groupBy("product_id").agg(F.sum("carts").alias("carts"))
    firsts = sets.where(F.size("items") > 1).select("carts", "items", F.posexplode("items").alias("place", "a"))
    pairs = (firsts.select("carts", "a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("carts").alias("shared_carts")))
    both = pairs.toDF("product_id", "companion_id", "shared_carts").union(pairs.select("b", "a", "shared_carts"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_carts"), "companion_id")
    top = both.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= top_n)
    companions = held.select(F.col("product_id").alias("companion_id"), F.col("carts").alias("companion_carts"))
    rows = attach_scalars(top.join(held, "product_id").join(companions, "companion_id"),
                          sets.agg(F.sum("carts").cast("double").alias("all_carts")))
    return rows.select("product_id", "rank_no", "companion_id", "carts", "shared_carts",
                       (F.col("shared_carts") * F.lit(100) / F.col("carts")).alias("share_pct"),
                       (F.col("shared_carts") * F.col("all_carts") / F.col("carts") / F.col("companion_carts")).alias("lift"))


# DuckDB SQL of the same table, used to check the operator.
BOUGHT_TOGETHER_SQL = f"""WITH products AS ({PRODUCTS_SQL}),
c AS (SELECT * FROM cart_feed QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY fetched_at DESC) = 1),
l AS (SELECT DISTINCT cart_id, product_id
      FROM (SELECT cart_id, coalesce(item.id, item.productId) AS product_id FROM (SELECT cart_id, unnest(products) AS item FROM c))
      WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS carts FROM l GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_carts
      FROM l a JOIN l b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id GROUP BY 1, 2),
t AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_carts DESC, companion_id) AS INTEGER) AS rank_no FROM p)
SELECT t.product_id, rank_no, companion_id, n.carts, shared_carts, shared_carts * 100 / n.carts AS share_pct,
       shared_carts * (SELECT count(DISTINCT cart_id) FROM l) / (n.carts * m.carts) AS lift
FROM t JOIN n ON n.product_id = t.product_id JOIN n m ON m.product_id = companion_id WHERE rank_no <= 10"""
