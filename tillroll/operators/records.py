"""Per-record transforms of the order feed.

Each function maps every feed record to at most one output row (or, for the
line-item flatten, one row per line) without any shuffle: they are narrow
projections and filters that run inside one whole-stage-codegen span right
after the Parquet scan, which reads only the columns they name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs

POSITION = ("batch_id", "entry_idx", "order_pos")


def _pos() -> list:
    return [F.col(c) for c in POSITION]


def line_count(items: str = "line_items"):
    """Number of lines of an order; null for a null list."""
    return F.when(F.col(items).isNotNull(), F.size(items).cast("bigint"))


def order_projection(feed: DataFrame) -> DataFrame:
    """Header row of every record: all fields but the lines and the four contact attributes."""
    keep = [
        "file_name", "user_id", "email", "number", "order_number", "checkout_id",
        "total_price", "subtotal_price", "total_tax", "total_discounts", "total_line_items_price",
        "confirmed", "created_at", "processed_at", "updated_at", "closed_at", "cancelled_at", "note",
    ]
    return feed.select(
        *_pos(),
        "file_name",
        F.col("id").alias("order_id"),
        *[F.col(c) for c in keep if c != "file_name"],
        line_count().alias("line_item_total"),
    )


def user_attr_projection(feed: DataFrame) -> DataFrame:
    """Buyer id and the four contact attributes of every record, copied as they are."""
    return feed.select(*_pos(), "user_id", *fx.USER_ATTRS)


def line_item_flatten(feed: DataFrame) -> DataFrame:
    """One row per line of every record, tagged with the parent's id; empty or null lists give none."""
    return (
        feed.select(*_pos(), F.col("id").alias("order_id"), F.posexplode("line_items").alias("item_pos", "li"))
        .select(
            *_pos(),
            F.col("item_pos").cast("int"),
            F.col("li.id").alias("line_item_id"),
            "order_id",
            F.col("li.variant_id").alias("variant_id"),
            F.col("li.product_id").alias("product_id"),
            F.col("li.quantity").alias("quantity"),
            F.col("li.price").alias("price"),
            F.col("li.title").alias("title"),
            F.col("li.sku").alias("sku"),
        )
    )


def declared_type_cast(feed: DataFrame) -> DataFrame:
    """The declared types: money as decimal(18,2), times as UTC instants, line count."""
    return feed.select(
        *_pos(),
        F.col("id").alias("order_id"),
        "email",
        "number",
        "checkout_id",
        fx.to_money("total_price").alias("total_price"),
        fx.to_money("total_tax").alias("total_tax"),
        fx.to_money("subtotal_price").alias("subtotal_price"),
        fx.to_money("total_discounts").alias("total_discounts"),
        fx.to_money("total_line_items_price").alias("total_line_items_price"),
        "confirmed",
        *[fx.to_utc(c).alias(c) for c in fx.TIME_FIELDS],
        line_count().alias("line_item_total"),
    )


def timestamps_to_utc(feed: DataFrame) -> DataFrame:
    """The five offset time fields as UTC instants; invalid text gives null."""
    return feed.select(*_pos(), *[fx.to_utc(c).alias(c) for c in fx.TIME_FIELDS])


def price_to_number(feed: DataFrame) -> DataFrame:
    """Price text and its exact money value."""
    return feed.select(
        *_pos(), F.col("total_price").alias("total_price_text"), fx.to_money("total_price").alias("total_price")
    )


def local_wall_clock(feed: DataFrame) -> DataFrame:
    """Local wall time, offset, and local and UTC time of day of processed_at."""
    utc = fx.to_utc("processed_at")
    return feed.select(
        *_pos(),
        fx.local_wall_time("processed_at").alias("local_time"),
        fx.offset_minutes("processed_at").alias("offset_minutes"),
        F.when(utc.isNotNull(), F.substring("processed_at", 12, 8)).alias("local_time_of_day"),
        F.when(utc.isNotNull(), fx.utc_clock(utc)
        ).alias("utc_time_of_day"),
    )


def item_quantity_total(feed: DataFrame) -> DataFrame:
    """Number of lines and units of every record; null list gives nulls, empty list zeros."""
    units = F.aggregate(
        "line_items", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint"))
    )
    return feed.select(
        *_pos(),
        F.col("id").alias("order_id"),
        line_count().alias("line_item_total"),
        F.when(F.col("line_items").isNotNull(), units).alias("item_total"),
    )


def multi_item_orders(feed: DataFrame) -> DataFrame:
    """Records with two or more lines."""
    return feed.where(F.size("line_items") > 1).select(
        *_pos(), F.col("id").alias("order_id"), F.size("line_items").cast("bigint").alias("line_item_total")
    )


def nested_field_select(feed: DataFrame, fields: Sequence[str] = ("id", "variant_id", "quantity")) -> DataFrame:
    """Reduce each line to the named fields, in that order; unknown names are ignored."""
    element = feed.schema["line_items"].dataType
    assert isinstance(element, ArrayType) and isinstance(element.elementType, StructType)
    present = [f for f in fields if f in element.elementType.fieldNames()]
    reduced = F.transform("line_items", lambda x: F.struct(*[x[f].alias(f) for f in present]))
    return feed.select(*_pos(), F.col("id").alias("order_id"), reduced.alias("line_items"))


def table_head(feed: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` records in arrival order (a top-n per partition, then a merge)."""
    return (
        feed.select(*_pos(), F.col("id").alias("order_id"), "file_name", "processed_at")
        .orderBy(*POSITION)
        .limit(n)
    )


def nth_order(feed: DataFrame, position: int = 10, condition=None) -> DataFrame:
    """The record at 0-based ``position`` among those meeting ``condition``, in arrival order."""
    cond = F.size("line_items") > 1 if condition is None else condition
    return (
        feed.where(cond)
        .select(*_pos(), F.col("id").alias("order_id"), F.size("line_items").cast("bigint").alias("line_item_total"))
        .orderBy(*POSITION)
        .offset(position)
        .limit(1)
    )


def file_months(feed: DataFrame) -> DataFrame:
    """``YYYY_MM`` label of each distinct daily file name."""
    return feed.select("file_name").distinct().select("file_name", fx.month_from_filename("file_name").alias("year_month"))


# --- jobs over a folder of tables -------------------------------------------------


def order_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_projection(tables.order_feed(spark, folder))


def user_attr_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_attr_projection(tables.order_feed(spark, folder))


def line_item_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_item_flatten(tables.order_feed(spark, folder))


def declared_type_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    return declared_type_cast(tables.order_feed(spark, folder))


def timestamps_to_utc_job(spark: SparkSession, folder: str) -> DataFrame:
    return timestamps_to_utc(tables.order_feed(spark, folder))


def price_to_number_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_to_number(tables.order_feed(spark, folder))


def local_wall_clock_job(spark: SparkSession, folder: str) -> DataFrame:
    return local_wall_clock(tables.order_feed(spark, folder))


def item_quantity_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_quantity_total(tables.order_feed(spark, folder))


def multi_item_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return multi_item_orders(tables.order_feed(spark, folder))


def nested_field_select_job(spark: SparkSession, folder: str) -> DataFrame:
    return nested_field_select(tables.order_feed(spark, folder))


def table_head_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_head(tables.order_feed(spark, folder))


def nth_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return nth_order(tables.order_feed(spark, folder))


def month_from_filename_job(spark: SparkSession, folder: str) -> DataFrame:
    """``YYYY_MM`` label of each distinct daily file name of the feed."""
    return file_months(tables.order_feed(spark, folder))


# --- SQL statements of the results (DuckDB) ---------------------------------------

ORDER_PROJECTION_SQL = """SELECT batch_id, entry_idx, order_pos, file_name, id AS order_id, user_id, email, number,
  order_number, checkout_id, total_price, subtotal_price, total_tax, total_discounts, total_line_items_price,
  confirmed, created_at, processed_at, updated_at, closed_at, cancelled_at, note,
  CAST(len(line_items) AS BIGINT) AS line_item_total
FROM order_feed"""

USER_ATTR_PROJECTION_SQL = """SELECT batch_id, entry_idx, order_pos, user_id, customer_locale,
  buyer_accepts_marketing, contact_email, phone FROM order_feed"""

LINE_ITEM_FLATTEN_SQL = """SELECT batch_id, entry_idx, order_pos, CAST(i - 1 AS INTEGER) AS item_pos,
  line_items[i].id AS line_item_id, id AS order_id, line_items[i].variant_id AS variant_id,
  line_items[i].product_id AS product_id, line_items[i].quantity AS quantity, line_items[i].price AS price,
  line_items[i].title AS title, line_items[i].sku AS sku
FROM order_feed, range(1, CAST(coalesce(len(line_items), 0) + 1 AS BIGINT)) r(i)"""

DECLARED_TYPE_CAST_SQL = f"""SELECT batch_id, entry_idx, order_pos, id AS order_id, email, number, checkout_id,
  {rs.money('total_price')} AS total_price, {rs.money('total_tax')} AS total_tax,
  {rs.money('subtotal_price')} AS subtotal_price, {rs.money('total_discounts')} AS total_discounts,
  {rs.money('total_line_items_price')} AS total_line_items_price, confirmed,
  {rs.utc('created_at')} AS created_at, {rs.utc('processed_at')} AS processed_at,
  {rs.utc('updated_at')} AS updated_at, {rs.utc('closed_at')} AS closed_at,
  {rs.utc('cancelled_at')} AS cancelled_at, CAST(len(line_items) AS BIGINT) AS line_item_total
FROM order_feed"""

TIMESTAMPS_TO_UTC_SQL = f"""SELECT batch_id, entry_idx, order_pos,
  {rs.utc('created_at')} AS created_at, {rs.utc('processed_at')} AS processed_at,
  {rs.utc('updated_at')} AS updated_at, {rs.utc('closed_at')} AS closed_at,
  {rs.utc('cancelled_at')} AS cancelled_at
FROM order_feed"""

PRICE_TO_NUMBER_SQL = f"""SELECT batch_id, entry_idx, order_pos, total_price AS total_price_text,
  {rs.money('total_price')} AS total_price FROM order_feed"""

LOCAL_WALL_CLOCK_SQL = f"""SELECT batch_id, entry_idx, order_pos,
  CASE WHEN {rs.utc('processed_at')} IS NOT NULL THEN strptime(substr(processed_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS local_time,
  CASE WHEN {rs.utc('processed_at')} IS NOT NULL THEN CAST({rs.offset_min('processed_at')} AS INTEGER) END AS offset_minutes,
  CASE WHEN {rs.utc('processed_at')} IS NOT NULL THEN substr(processed_at, 12, 8) END AS local_time_of_day,
  strftime({rs.utc('processed_at')}, '%H:%M:%S') AS utc_time_of_day
FROM order_feed"""

ITEM_QUANTITY_TOTAL_SQL = """SELECT batch_id, entry_idx, order_pos, id AS order_id,
  CAST(len(line_items) AS BIGINT) AS line_item_total,
  CASE WHEN line_items IS NOT NULL THEN
    CAST(coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) END AS item_total
FROM order_feed"""

MULTI_ITEM_ORDERS_SQL = """SELECT batch_id, entry_idx, order_pos, id AS order_id,
  CAST(len(line_items) AS BIGINT) AS line_item_total FROM order_feed WHERE len(line_items) > 1"""

NESTED_FIELD_SELECT_SQL = """SELECT batch_id, entry_idx, order_pos, id AS order_id,
  list_transform(line_items, lambda x: {'id': x.id, 'variant_id': x.variant_id, 'quantity': x.quantity}) AS line_items
FROM order_feed"""

TABLE_HEAD_SQL = """SELECT batch_id, entry_idx, order_pos, id AS order_id, file_name, processed_at
FROM order_feed ORDER BY batch_id, entry_idx, order_pos LIMIT 100"""

NTH_ORDER_SQL = """SELECT batch_id, entry_idx, order_pos, id AS order_id,
  CAST(len(line_items) AS BIGINT) AS line_item_total
FROM order_feed WHERE len(line_items) > 1 ORDER BY batch_id, entry_idx, order_pos LIMIT 1 OFFSET 10"""

MONTH_FROM_FILENAME_SQL = f"""SELECT DISTINCT file_name, {rs.month_label('file_name')} AS year_month FROM order_feed"""
