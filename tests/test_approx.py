"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from shoplens.operators import approx, customers, sales
from shoplens.plans import jobs
from tests.conftest import data_root


@pytest.fixture(scope="module")
def fact(spark):
    folder = f"{data_root()}/sf0.01"
    if not os.path.isdir(folder):
        pytest.skip("no sf0.01 data")
    return jobs.fact_rows(spark, folder)


def _within_rank_bounds(sorted_values: np.ndarray, p: float, got: float) -> bool:
    n = len(sorted_values)
    lo = min(max(math.floor((p - 0.01) * n), 1), n)
    hi = min(max(math.ceil((p + 0.01) * n), 1), n)
    return sorted_values[lo - 1] <= got <= sorted_values[hi - 1]


def test_distinct_customers_within_five_percent(fact):
    exact = {r.month: r.unique_customers for r in sales.monthly_revenue(fact).collect()}
    for r in approx.approx_unique_customers(fact).collect():
        assert abs(r.approx_customers - exact[r.month]) <= 0.05 * exact[r.month]


def test_amount_percentiles_within_rank_bounds(fact):
    amounts = fact.select("category", "amount").toPandas()
    for r in approx.approx_amount_percentiles(fact).collect():
        values = np.sort(amounts.loc[amounts.category == r.category, "amount"].to_numpy())
        assert r.n == len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank_bounds(values, p, got)


def test_monetary_edges_within_rank_bounds(fact):
    rfm = customers.customer_rfm(fact)
    values = np.sort(rfm.select("monetary").toPandas()["monetary"].to_numpy())
    rows = approx.approx_monetary_edges(rfm).orderBy("edge_no").collect()
    assert [r.edge_no for r in rows] == [1, 2, 3, 4]
    for r in rows:
        assert _within_rank_bounds(values, r.p, r.edge)
