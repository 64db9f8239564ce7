"""Each customer's chance of ordering again soon, learned from the order history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import attach_scalars, pin

FEATURES = ["orders", "recency", "tenure", "rate", "overdue"]


def _habits(day: Column, history: str) -> list[Column]:
    """What is known of a customer on ``day`` from ``history`` (orders, first, last), as features."""
    orders, first, last = (F.col(f"{history}.{name}") for name in ("orders", "first", "last"))
    recency, tenure = F.date_diff(day, last), F.date_diff(day, first)
    # A customer who ordered n times in t days usually waits t / n days.
    return [F.log1p(orders).alias("orders"), F.log1p(recency).alias("recency"), F.log1p(tenure).alias("tenure"),
            F.log((orders + 1) / (tenure + 30)).alias("rate"), F.log1p(recency * orders / (tenure + 1)).alias("overdue")]


def _learned(rows: DataFrame, label: Column, past: list[Column], now: list[Column], name: str) -> DataFrame:
    """Add the chance that ``label`` will hold, learned from features ``past`` and applied to features ``now``."""
    seen = rows.select(label.cast("double").alias("label"), *past).na.drop()
    outcomes = seen.groupBy("label").count().collect()
    if len(outcomes) < 2:
        # Nothing tells customers apart, so all have the rate seen, drawn towards a half where few were seen.
        returned = sum(r["count"] for r in outcomes if r.label)
        return rows.withColumn(name, F.lit((returned + 1) / (sum(r["count"] for r in outcomes) + 2)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(maxIter=50, regParam=1e-4, probabilityCol="chances").fit(vectors.transform(seen))
    scored = model.transform(vectors.transform(rows.select("*", *now)))
    return scored.select(*rows.columns, vector_to_array("chances")[1].alias(name))


def repeat_purchase_scores(fact: DataFrame, days: int = 30) -> DataFrame:
    """Each customer's chance of ordering in the ``days`` after the latest order date, and a test of the method.

    The model is a logistic regression on how often, how long and how recently a customer has ordered.
    It learns from what customers known ``days`` ago did since. ``backtest_probability`` is what the same
    method says of the latest ``days``, learned from and applied to the time before only; ``returned`` is
    what happened. Both are null for customers who are new since.

    Orders are reduced to one row per customer in one pass. A table without orders gives no rows.
    """
    def until(day: Column, name: str) -> Column:
        date = F.when(F.col("date") <= day, F.col("date"))
        return F.struct(F.count(date).alias("orders"), F.min(date).alias("first"), F.max(date).alias("last")).alias(name)

    dated = attach_scalars(fact.select("customer_id", "date"), fact.agg(F.max("date").alias("today")))
    today = F.col("today")
    cutoff, before = F.date_sub(today, days), F.date_sub(today, 2 * days)
    customers = pin(dated.groupBy("customer_id", "today").agg(
        until(today, "now"), until(cutoff, "tested"), until(before, "learned")))
    returned = lambda later, earlier: F.when(F.col(f"{earlier}.orders") > 0, F.col(f"{later}.orders") > F.col(f"{earlier}.orders"))
    scored = customers.withColumn("returned", returned("now", "tested"))
    scored = _learned(scored, F.col("returned"), _habits(cutoff, "tested"), _habits(today, "now"), "probability")
    scored = _learned(scored, returned("tested", "learned"), _habits(before, "learned"), _habits(cutoff, "tested"), "backtest_probability")
    return scored.select("customer_id", "probability",
                         F.when(F.col("returned").isNotNull(), F.col("backtest_probability")).alias("backtest_probability"), "returned")
