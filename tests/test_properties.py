"""Properties of the distributed ranking helpers and partition independence."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import customers, sales
from shoplens.operators.ranking import exact_quantiles, global_positions, positions_within
from shoplens.plans import jobs

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_exact_quantiles_match_linear_interpolation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    probs = [0.0, 0.2, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "v", probs, partitions=3).first()
    expected = np.quantile(np.array(values, dtype=float), probs)
    assert np.allclose([got[f"q{i}"] for i in range(len(probs))], expected)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), min_size=1, max_size=80,
                unique_by=lambda t: t[1]))
def test_global_positions_are_a_permutation_in_order(spark, rows):
    df = spark.createDataFrame(rows, "f long, k long")
    got = global_positions(df, ["f", "k"], partitions=4).toPandas()
    expected = pd.DataFrame(rows, columns=["f", "k"]).sort_values(["f", "k"]).reset_index(drop=True)
    expected["position"] = range(1, len(rows) + 1)
    merged = got.merge(expected, on=["f", "k"], suffixes=("", "_e"))
    assert len(merged) == len(rows) and (merged["position"] == merged["position_e"]).all()


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20),
                          st.integers(1, 4)), min_size=1, max_size=60))
def test_positions_within_groups(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long, w long").groupBy("g", "v") \
        .sum("w").withColumnRenamed("sum(w)", "w")
    got = positions_within(df, ["g"], "v", "w", partitions=3).toPandas()
    for _, part in got.groupby("g", dropna=False):
        part = part.sort_values("v")
        assert (part["start"].values == np.concatenate([[0], np.cumsum(part["w"])[:-1]])).all()


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    def snapshot():
        fact = jobs.fact_rows(spark, small_dir)
        return (sales.category_summary(fact).toPandas(),
                customers.rfm_segments(fact).toPandas().sort_values("customer_id")
                .reset_index(drop=True))

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before[0].sort_values("category").reset_index(drop=True).equals(
        after[0].sort_values("category").reset_index(drop=True))
    assert before[1].equals(after[1])


def test_group_revenues_sum_to_the_total(spark, small_dir):
    fact = jobs.fact_rows(spark, small_dir)
    total = sales.kpis(fact).first().total_revenue
    for df in (sales.monthly_revenue(fact), sales.category_summary(fact),
               sales.city_performance(fact), sales.daily_revenue(fact)):
        assert df.toPandas()["total_revenue"].sum() == total
