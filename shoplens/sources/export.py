"""Export filtered orders as CSV named by their date range."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.staging import read_staged_csv, write_staged_csv

PREVIEW_ROWS = 50


@dataclass
class OrderExport:
    """Where an export went, the rows read back from it, their count and a preview."""

    path: str
    rows: DataFrame
    row_count: int
    preview: DataFrame


def export_name(date_from: str | None, date_to: str | None) -> str:
    """'orders_<from>_<to>.csv'; an open bound is written as 'all'."""
    return f"orders_{date_from or 'all'}_{date_to or 'all'}.csv"


def export_orders(spark: SparkSession, filtered: DataFrame, out_dir: str,
                  date_from: str | None, date_to: str | None,
                  preview_rows: int = PREVIEW_ROWS) -> OrderExport:
    """Write the rows of ``filter_orders`` as headed UTF-8 CSV and read them back.

    The export is a CSV dataset (a folder of part files, each with the
    header) written in parallel and in filter order (newest date first, then
    order_id); concatenating the parts in name order, minus repeated headers,
    gives a single file. The row count and the preview are stored beside it.
    """
    path = f"{out_dir.rstrip('/')}/{export_name(date_from, date_to)}"
    write_staged_csv(filtered, path)
    rows = read_staged_csv(spark, path, "orders")
    ordered = rows.orderBy(F.desc("date"), F.asc("order_id"))
    report = path.removesuffix(".csv")
    rows.agg(F.count(F.lit(1)).alias("row_count")).write.mode("overwrite").json(f"{report}_count")
    ordered.limit(preview_rows).write.mode("overwrite").json(f"{report}_preview")
    return OrderExport(path=path, rows=ordered, row_count=spark.read.json(f"{report}_count").first()[0],
                       preview=ordered.limit(preview_rows))
