"""Shared fixtures: one local Spark session, the test data folders and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shoplens.session import RECOMMENDED_CONF

FEEDS = ["order_feed", "product_feed", "cart_feed", "site_events", "city_geo", "payment_feed"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[4]").appName("shoplens-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the feeds with nulls, repeated rows and repeated keys."""
    path = f"{os.path.dirname(data_root())}/odd"
    if not os.path.isdir(path):
        path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = [tuple(x.tolist()) for x in out[c]] if len(out) and hasattr(out[c].iloc[0], "tolist") and out[c].dtype == object else out[c]
        if str(out[c].dtype).startswith("datetime"):
            col = pd.to_datetime(out[c])
            if col.dt.tz is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            non_null = col.dropna()
            out[c] = col.dt.date if len(non_null) and (non_null == non_null.dt.normalize()).all() \
                and c in {"date", "month_dt", "first_order_date", "last_order_date", "order_date",
                          "cart_date"} else col
    return out


def _is_null(x) -> bool:
    if x is None or x is pd.NaT or x is pd.NA:
        return True
    return isinstance(x, float) and math.isnan(x)


def _same(u, v) -> bool:
    u_null, v_null = _is_null(u), _is_null(v)
    if u_null or v_null:
        return u_null and v_null
    if isinstance(u, (float, int)) and isinstance(v, (float, int)) \
            and not isinstance(u, bool) and not isinstance(v, bool):
        return abs(float(u) - float(v)) <= 1e-9 * max(1.0, abs(float(v)))
    if hasattr(u, "to_pydatetime"):
        u = u.to_pydatetime()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    return str(u) == str(v)


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, ignore=("loaded_at",)):
    """Same columns in the same order and the same rows in any order."""
    got = got.drop(columns=[c for c in ignore if c in got.columns])
    expected = expected.drop(columns=[c for c in ignore if c in expected.columns])
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    cols = list(got.columns)
    a = _normal(got).sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    b = _normal(expected).sort_values(cols, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in cols:
        for i, (u, v) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            assert _same(u, v), f"column {c} row {i}: {u!r} != {v!r}"
