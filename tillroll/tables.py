"""Reading the shop's tables from a folder of Parquet files.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
Catalyst prunes columns and pushes filters into the scan, so a job that needs
two columns of the feed reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feed, the stored tables of the previous loader and its user summary.
ORDER_FEED = "order_feed"
FEED_FILES = "feed_files"
FEED_ARCHIVES = "feed_archives"
LOADED_ORDERS = "loaded_orders"
LOADED_LINE_ITEMS = "loaded_line_items"
USER_SNAPSHOT = "user_snapshot"

TABLE_NAMES = (ORDER_FEED, FEED_FILES, FEED_ARCHIVES, LOADED_ORDERS, LOADED_LINE_ITEMS, USER_SNAPSHOT)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_FEED)


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_FILES)


def feed_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_ARCHIVES)


def loaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOADED_ORDERS)


def loaded_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOADED_LINE_ITEMS)


def user_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_SNAPSHOT)
