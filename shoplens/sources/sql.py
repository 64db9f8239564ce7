"""Parameterised SQL over the published views."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, *params: Any) -> DataFrame:
    """Run SQL with positional ``?`` parameters (bound by Spark, never pasted into the text)."""
    return spark.sql(sql, args=list(params)) if params else spark.sql(sql)


def query_one(spark: SparkSession, sql: str, *params: Any) -> Any:
    """The first cell of the first row, or None when there are no rows."""
    row = query(spark, sql, *params).limit(1).first()
    return None if row is None else row[0]
