"""Stage warehouse inputs as headed CSV and read them back with explicit schemas.

CSV options keep every value intact: RFC 4180 quoting with doubled quotes,
multi-line fields for descriptions with line breaks, UTF-8, no trimming of
spaces, microsecond
timestamps. A null is an empty field and an empty text a quoted one, so they stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.schemas import CART_LINES, DIM_PRODUCTS, FACT_ORDERS

# What the reader takes an empty field for: a code point that Unicode keeps out of texts. It is never written.
NULL_MARK = "\ufdd0"

# A file whose fields may hold line breaks is read whole by one task, so large tables are written as many files.
ROWS_PER_FILE = 250_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

STAGED_PRODUCT_COLUMNS = ["product_id", "product_name", "description", "category", "price_usd",
                          "price_inr", "rating_score", "rating_count", "category_mapped"]

STAGED_ORDER_COLUMNS = [f.name for f in FACT_ORDERS.fields if f.name != "loaded_at"]


def _subset(schema: StructType, columns: list[str]) -> StructType:
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[c] for c in columns])


STAGED_SCHEMAS = {
    "products": _subset(DIM_PRODUCTS, STAGED_PRODUCT_COLUMNS),
    "carts": CART_LINES,
    "orders": _subset(FACT_ORDERS, STAGED_ORDER_COLUMNS),
}


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Write a headed, quoted UTF-8 CSV folder, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue="", emptyValue='""',
                                         maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_staged_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a staged CSV folder with its explicit schema; a missing folder is an error."""
    return spark.read.schema(STAGED_SCHEMAS[name]).options(**CSV_OPTIONS, nullValue=NULL_MARK, emptyValue="").csv(path)


def stage_feeds_csv(spark: SparkSession, products: DataFrame, cart_lines: DataFrame,
                    fact: DataFrame, out_dir: str) -> DataFrame:
    """Write products, cart lines (when there are any) and orders as CSV; count them read back.

    Returns one row per written folder: staged_file and row_count.
    """
    written = []
    write_staged_csv(products.select(*STAGED_PRODUCT_COLUMNS), f"{out_dir}/products")
    written.append("products")
    if not cart_lines.isEmpty():
        write_staged_csv(cart_lines.select(*STAGED_SCHEMAS["carts"].fieldNames()),
                         f"{out_dir}/carts")
        written.append("carts")
    write_staged_csv(fact.select(*STAGED_ORDER_COLUMNS), f"{out_dir}/orders")
    written.append("orders")
    counts = None
    for name in written:
        one = read_staged_csv(spark, f"{out_dir}/{name}", name).agg(
            F.lit(name).alias("staged_file"), F.count(F.lit(1)).alias("row_count"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
