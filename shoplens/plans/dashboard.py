"""Refresh every dashboard result in one job.

The fact rows are materialised once (checkpointed to the shared folder, or
read from the stored fact table) and every result is computed from them and
written as its own small Parquet table, so the dashboard reads finished
results instead of recomputing them per view.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cohorts, customers, experiments, forecast, sales, topk
from shoplens.operators.ranking import pin
from shoplens.session import shared_dir


def dashboard_results(fact: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Every result the dashboard shows, by name, as lazy builders over ``fact``.

    Tables that feed several results are computed (and checkpointed) once, on first use.
    """
    def once(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        made: list[DataFrame] = []
        lock = Lock()

        def get() -> DataFrame:
            with lock:
                if not made:
                    made.append(pin(build()))
                return made[0]
        return get

    categories = once(lambda: sales.category_summary(fact))
    cities = once(lambda: sales.city_performance(fact))
    rfm = once(lambda: customers.customer_rfm(fact))
    segments = once(lambda: customers.segments_from_rfm(customers.with_recency(rfm())))

    return {
        "kpis": lambda: sales.kpis(fact),
        "kpi_growth": lambda: sales.kpi_growth(fact),
        "monthly_revenue": lambda: sales.monthly_revenue(fact),
        "weekly_trend": lambda: sales.weekly_trend(fact),
        "category_summary": categories,
        "city_performance": cities,
        "payment_summary": lambda: sales.payment_summary(fact),
        "ab_summary": lambda: sales.ab_summary(fact),
        "customer_rfm": rfm,
        "category_share": lambda: sales.category_share(fact),
        "status_mix": lambda: sales.status_mix(fact),
        "category_leaders": lambda: sales.category_leaders(categories()),
        "top_cities": lambda: sales.top_cities(cities()),
        "city_leaders": lambda: sales.city_leaders(sales.top_cities(cities())),
        "top_products": lambda: topk.top_products(fact),
        "recent_orders": lambda: topk.recent_orders(fact),
        "rfm_summary": lambda: customers.rfm_summary(segments()),
        "segment_share": lambda: customers.segment_share(segments()),
        "actuals_and_forecast": lambda: forecast.actuals_and_forecast(fact),
        "cohort_retention": lambda: cohorts.cohort_retention(cohorts.cohort_counts(fact)),
        "ab_test_all": lambda: experiments.ab_test_all(fact),
    }


def dashboard_refresh(spark: SparkSession, fact: DataFrame, out_dir: str,
                      materialize: bool = True, parallel_jobs: int = 4) -> DataFrame:
    """Compute and store every dashboard result; return (result, rows, path) per result.

    With ``materialize`` the fact rows are checkpointed first so the many
    results share one computation of them. Up to ``parallel_jobs`` results
    are submitted at once from driver threads, so small result jobs fill
    the cluster together instead of one after another.
    """
    if materialize:
        shared_dir(spark)
        fact = fact.checkpoint(eager=True)

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, str]:
        name, build = item
        path = f"{out_dir.rstrip('/')}/{name}"
        build().write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, dashboard_results(fact).items()))
    counts = None
    for name, path in written:
        one = spark.read.parquet(path).agg(
            F.lit(name).alias("result"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
