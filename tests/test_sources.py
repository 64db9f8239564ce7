"""Raw catalogue JSON and parameterised SQL."""

from __future__ import annotations

import glob
import json
import tempfile

from shoplens.operators.products import load_products
from shoplens.sources.sql import query, query_one
from shoplens.sources.staging import STAGED_SCHEMAS, read_staged_csv, write_staged_csv


def test_parameterised_sql(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").createOrReplaceTempView("kv")
    assert query(spark, "SELECT v FROM kv WHERE k = ?", 2).first().v == "b"
    assert query_one(spark, "SELECT v FROM kv WHERE k = ?", 3) is None
    assert query_one(spark, "SELECT count(*) FROM kv") == 2


def test_csv_nulls_are_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, None, "", 'oak, "solid"\nand heavy', None, 2.5, None, None, " x ")]
    products = spark.createDataFrame(rows, STAGED_SCHEMAS["products"])
    write_staged_csv(products.coalesce(1), f"{folder}/products")
    part, = glob.glob(f"{folder}/products/part-*.csv")
    with open(part, "rb") as fh:
        lines = fh.read().split(b"\n", 1)
    assert lines == [",".join(products.columns).encode(), b'1,,"","oak, ""solid""\nand heavy",,2.5,,, x \n']
    assert [tuple(r) for r in read_staged_csv(spark, f"{folder}/products", "products").collect()] == rows
