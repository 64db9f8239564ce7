"""Read the landed feeds, as batch tables or as streams.

Each feed is a Parquet dataset named after it inside a landing folder
(``<folder>/order_feed.parquet`` and so on). Explicit schemas are used so a
malformed file fails loudly instead of changing the column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import FEED_SCHEMAS


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed feed as a batch DataFrame with its explicit schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(folder, name))


def stream_feed(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed feed as a streaming DataFrame.

    New files that land under the feed's path (a file or a folder of part
    files) become new micro-batches; the file source remembers which files
    it has read in the query's checkpoint.
    """
    path = feed_path(folder, name)
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(FEED_SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        # A single landed file: stream its folder, filtered to this feed.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The landed feeds of one load."""

    orders: DataFrame
    products: DataFrame
    geo: DataFrame
    carts: DataFrame
    events: DataFrame


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """All five feeds of a landing folder (lazy; nothing is read yet)."""
    return Feeds(
        orders=read_feed(spark, folder, "order_feed"),
        products=read_feed(spark, folder, "product_feed"),
        geo=read_feed(spark, folder, "city_geo"),
        carts=read_feed(spark, folder, "cart_feed"),
        events=read_feed(spark, folder, "site_events"),
    )
