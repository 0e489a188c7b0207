"""Load jobs: the feed, a folder of daily files, or ZIP archives into the stored tables.

Each job writes under a fresh folder of the shared work area (see
``tillroll.session.new_work_dir``) and returns what it wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning, stored_tables, users
from tillroll.plans import warehouse as wh
from tillroll.session import new_work_dir, work_root
from tillroll.sources import archives, documents


def seeded_warehouse(spark: SparkSession, folder: str, root: str) -> wh.Warehouse:
    """A warehouse at ``root`` whose starting state is the earlier loader's stored tables in ``folder``."""
    return wh.Warehouse(
        spark,
        root,
        seed_orders=tables.loaded_orders(spark, folder),
        seed_lines=tables.loaded_line_items(spark, folder),
        seed_summary=tables.user_snapshot(spark, folder),
    )


def batch_ids(feed: DataFrame) -> list[int]:
    """The feed's load batch numbers in ascending order (one small distinct over a partition column)."""
    return [r.batch_id for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]


def incremental_load(store: wh.Warehouse, feed: DataFrame) -> list[wh.LoadReport]:
    """Load every batch of the feed in ascending order; each batch is validated and loaded whole."""
    reports = []
    for b in batch_ids(feed):
        reports.append(store.load_batch(feed.where(F.col("batch_id") == b), b))
    return reports


def written_per_batch(store: wh.Warehouse) -> DataFrame:
    """Rows each loaded batch wrote per table, new and updated users apart."""
    schemas = {"orders": wh.ORDER_SCHEMA, "order_line_item_mapping": wh.LINE_SCHEMA, "user_stats": wh.SUMMARY_SCHEMA}
    parts = []
    for table, schema in schemas.items():
        if not store._batches(table):
            continue
        rows = store.spark.read.schema(f"{schema}, batch_id bigint").parquet(store.path(table))
        name = F.lit(table)
        if table == "user_stats":
            # A user's first stored batch inserts the row, unless the earlier loader knew them; later ones update it.
            seen = store.seed_summary.select("user_id", F.lit(-1).cast("bigint").alias("first")) if store.seed_summary else None
            firsts = rows.groupBy("user_id").agg(F.min("batch_id").alias("first"))
            firsts = (firsts.unionByName(seen) if seen else firsts).groupBy("user_id").agg(F.min("first").alias("first"))
            firsts = firsts.withColumnRenamed("user_id", "known")
            rows = rows.select("user_id", "batch_id").join(firsts, F.col("user_id").eqNullSafe(F.col("known")))
            name = F.when(F.col("first") == F.col("batch_id"), "user_stats_inserted").otherwise("user_stats_updated")
        parts.append(rows.groupBy("batch_id", name.alias("table_name")).agg(F.count("*").alias("n_rows")))
    out = store.spark.createDataFrame([], "batch_id bigint, table_name string, n_rows bigint")
    return reduce(DataFrame.unionByName, parts, out)


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feed batches, in batch order, into fresh stored tables; return the final per-user summary.

    All batches are caught up in one set of jobs (``warehouse.load_batches``),
    which leaves the same tables as loading them one by one; rows written per
    batch and table go to ``_reports``.
    """
    root = new_work_dir(spark, "incremental_order_load")
    store = seeded_warehouse(spark, folder, root)
    wh.load_batches(store, tables.order_feed(spark, folder))
    written_per_batch(store).write.mode("overwrite").parquet(store.path("_reports"))
    return store.summary()


def load_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows one load of the whole feed writes per table, and users it updates, counted during the writes."""
    root = new_work_dir(spark, "load_record_counts")
    store = seeded_warehouse(spark, folder, root)
    report = store.load_batch(tables.order_feed(spark, folder), 0, reject_invalid=False)
    rows = [(k, v) for k, v in report.counts.items()]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def monthly_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write counted orders partitioned by file month; read back per partition."""
    root = new_work_dir(spark, "monthly_partition_write")
    counted = cleaning.counted_orders(tables.order_feed(spark, folder), wh.LOAD_COLUMNS)
    rows = wh.order_rows(counted, ("file_name",)).hint("rebalance", "year_month")
    rows.write.mode("overwrite").partitionBy("year_month").parquet(f"{root}/orders")
    back = spark.read.parquet(f"{root}/orders")
    return back.groupBy("year_month").agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("file_name").alias("n_files"),
        F.sum("total_price").cast(fx.MONEY).alias("total_price_sum"),
    )


def orders_append_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append new counted orders to a copy of the stored orders table; return the table afterwards.

    The stored rows are copied once to create the table; the new orders are then
    appended as new files, without rewriting what is stored.
    """
    root = new_work_dir(spark, "orders_append_write")
    target = f"{root}/orders"
    stored = tables.loaded_orders(spark, folder)
    cols = ["order_id", "user_id", "total_price", "processed_at", "line_item_total", "year_month"]
    stored.select(*cols).write.mode("errorifexists").parquet(target)
    new = cleaning.counted_orders(tables.order_feed(spark, folder), wh.LOAD_COLUMNS, spark.read.parquet(target))
    wh.order_rows(new).select(*cols).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def existing_users_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staging table with this load's known users' aggregates; return it read back."""
    root = new_work_dir(spark, "existing_users_semi_join")
    snapshot = tables.user_snapshot(spark, folder)
    staged = users.staged_summary(tables.order_feed(spark, folder), tables.loaded_orders(spark, folder))
    users.existing_users_semi_join(staged, snapshot).write.mode("overwrite").parquet(f"{root}/user_staging")
    return spark.read.schema(wh.SUMMARY_SCHEMA).parquet(f"{root}/user_staging")


def user_stats_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the next user summary snapshot beside the previous one; return it read back."""
    root = new_work_dir(spark, "user_stats_upsert")
    store = seeded_warehouse(spark, folder, root)
    staged = users.staged_summary(tables.order_feed(spark, folder), tables.loaded_orders(spark, folder))
    snapshot = users.user_stats_upsert(store.summary(), staged)
    # A whole new snapshot beside the previous state; readers switch to it only once
    # its _SUCCESS marker exists.
    snapshot.write.mode("overwrite").parquet(store.path("user_stats_full", "batch_id=1"))
    return store.summary()


def stored_orders_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored orders without extra copies; report one row per order id."""
    root = new_work_dir(spark, "stored_orders_dedup")
    cleaned = cleaning.stored_orders_dedup(tables.loaded_orders(spark, folder))
    cleaned.hint("rebalance", "year_month").write.mode("overwrite").partitionBy("year_month").parquet(f"{root}/orders")
    back = spark.read.parquet(f"{root}/orders")
    return back.select("order_id", "n_copies", "updated_at", "user_id", "total_price", "processed_at", "year_month")


def stored_line_item_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored line items without extra copies; report one row per line id."""
    root = new_work_dir(spark, "stored_line_item_dedup")
    cleaned = cleaning.stored_line_item_dedup(tables.loaded_line_items(spark, folder))
    cleaned.write.mode("overwrite").parquet(f"{root}/order_line_item_mapping")
    back = spark.read.parquet(f"{root}/order_line_item_mapping")
    return back.select("line_item_id", "n_copies", "order_id", "variant_id", "quantity", "price")


def snapshot_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired user summary as a new snapshot beside the previous one; return it read back."""
    root = new_work_dir(spark, "snapshot_repair")
    repaired = stored_tables.snapshot_repair(tables.user_snapshot(spark, folder), tables.loaded_orders(spark, folder))
    repaired.write.parquet(f"{root}/user_stats")
    return spark.read.schema(wh.SUMMARY_SCHEMA).parquet(f"{root}/user_stats")


def stored_orders_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored orders, by month, with the newer versions that the feed sent again; list them all."""
    root = new_work_dir(spark, "stored_orders_refresh")
    refreshed = stored_tables.stored_orders_refresh(tables.loaded_orders(spark, folder), tables.order_feed(spark, folder))
    refreshed.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(f"{root}/orders")
    return spark.read.parquet(f"{root}/orders").select(
        "order_id", "user_id", "total_price", "confirmed", *fx.TIME_FIELDS, "line_item_total", "year_month", "refreshed"
    )


def order_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing records whole, with the reason, to a side table; list them."""
    root = new_work_dir(spark, "order_validation_quarantine")
    cleaning.order_validation_quarantine(tables.order_feed(spark, folder)).write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    return cleaning.quarantine_summary(spark.read.parquet(f"{root}/quarantine"))


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table with ``df``, creating it with declared column types; partitions write in parallel."""
    types = (
        "user_id BIGINT, customer_locale TEXT, buyer_accepts_marketing BOOLEAN, contact_email TEXT, "
        "phone TEXT, total_orders BIGINT, total_spend DECIMAL(18,2), min_processed_at TIMESTAMP, "
        "max_processed_at TIMESTAMP, total_days BIGINT"
    )
    opts = dict(properties or {})
    opts.setdefault("createTableColumnTypes", types)
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table).options(**opts).save())


# --- loads from documents -------------------------------------------------------------


def counted_document_orders(records: DataFrame, arrival: list[str]) -> DataFrame:
    """Each order id once: the earliest document by ``arrival``, the last position within it; typed."""
    key = F.struct(*[F.col(c) for c in arrival], (-F.col("order_pos")).alias("p"))
    payload = F.struct(*[F.col(c) for c in records.columns if c != "id"])
    counted = records.where(F.col("id").isNotNull()).groupBy("id").agg(F.min_by(payload, key).alias("r")).select("id", "r.*")
    # The month comes from the daily file's own name, wherever the file sits in its folder or archive.
    return cleaning.with_order_values(counted).withColumn(
        "year_month", fx.month_from_filename(documents.base_name("file_name"))
    )


def write_document_load(counted: DataFrame, root: str, arrival: list[str]) -> None:
    """Orders by file month, one line item row per line, and the loaded orders' per-user summary.

    Orders keep, besides the declared columns, the whole record as a VARIANT
    (``fields``), so fields the declared schema does not name are kept too.
    """
    carried = counted.withColumnRenamed("record", "fields")
    orders = wh.order_rows(carried, (*arrival, "file_name", "fields")).hint("rebalance", "year_month")
    orders.write.mode("overwrite").partitionBy("year_month").parquet(f"{root}/orders")
    lines = counted.select("order_id", F.posexplode("line_items").alias("item_pos", "li")).select(
        F.col("li.id").alias("line_item_id"),
        "order_id",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("li.variant_id").alias("variant_id"),
        F.col("li.product_id").alias("product_id"),
        F.col("li.quantity").alias("quantity"),
        fx.to_money(F.col("li.price")).alias("price"),
        F.col("li.title").alias("title"),
        F.col("li.sku").alias("sku"),
    )
    lines.write.mode("overwrite").parquet(f"{root}/order_line_item_mapping")
    users.summarise(counted, (*arrival, "order_pos")).write.mode("overwrite").parquet(f"{root}/user_stats")


def files_per_month_runs(files: DataFrame, batch: str, order: str) -> DataFrame:
    """Runs of consecutive loaded files of one month within each batch (one row per file in)."""
    w = Window.partitionBy(batch).orderBy(order)
    month = fx.month_from_filename("file_name")
    runs = (
        files.withColumn("year_month", month)
        .withColumn("starts", F.coalesce(F.lag("year_month").over(w) != F.col("year_month"), F.lit(True)).cast("int"))
        .withColumn("run_no", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    return runs.groupBy(batch, F.col("run_no").cast("int").alias("run_no")).agg(
        F.first("year_month").alias("year_month"), F.count("*").alias("n_files")
    )


def load_archives(spark: SparkSession, archive_rows: DataFrame, root: str) -> DataFrame:
    """Load ZIP archives, each one batch in name order; reject an archive whole on any fault.

    Members are unzipped once and written, which cuts lineage so the
    Python unzip never reruns; rejected archives and the reason go to
    ``rejected/``, files loaded per month to ``files_per_month/``.
    """
    work_root(spark)
    members_path = f"{root}/_members"
    archives.archive_members(archive_rows).write.mode("overwrite").parquet(members_path)
    members = spark.read.parquet(members_path)

    # Parsed once: the records, the unreadable members and the loaded-files report all read it.
    daily = documents.parse_documents(archives.daily_members(members)).drop("body").checkpoint()
    records = documents.typed_orders(
        documents.explode_orders(daily.where("readable"), "archive_name", "entry_idx", "path")
    )
    unopenable = archives.unopenable_archives(members)
    unreadable = daily.where(~F.col("readable")).select("archive_name", F.lit("unreadable daily member").alias("reason"))
    invalid = records.where(~fx.is_valid_order()).select("archive_name", F.lit("invalid order record").alias("reason"))
    rejected = unopenable.unionByName(unreadable).unionByName(invalid).groupBy("archive_name").agg(
        F.concat_ws("; ", F.array_sort(F.collect_set("reason"))).alias("reason")
    )
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    rejected = spark.read.parquet(f"{root}/rejected")

    accepted = records.join(rejected.select("archive_name"), "archive_name", "left_anti")
    accepted = accepted.withColumn("file_name", F.col("path"))
    arrival = ["archive_name", "entry_idx"]
    counted = counted_document_orders(accepted.drop("path"), arrival)
    write_document_load(counted, root, arrival)

    loaded_files = daily.where("readable").join(rejected.select("archive_name"), "archive_name", "left_anti")
    loaded_files = loaded_files.where(F.size("orders") > 0).select("archive_name", "entry_idx", F.col("path").alias("file_name"))
    files_per_month_runs(loaded_files, "archive_name", "entry_idx").write.mode("overwrite").parquet(
        f"{root}/files_per_month"
    )
    return spark.read.parquet(f"{root}/orders").select(
        "order_id", "user_id", "email", "total_price", "processed_at", "line_item_total", "year_month",
        "archive_name", "file_name",
    )


def archive_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored ZIP archives into month-partitioned tables; one row per loaded order."""
    return load_archives(spark, tables.feed_archives(spark, folder), new_work_dir(spark, "archive_order_load"))


def load_folder(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Load loose daily files in path order; quarantine a file whole when unreadable or invalid."""
    work_root(spark)
    daily = documents.parse_documents(files.where(documents.is_daily_file("path"))).drop("body").checkpoint()
    records = documents.typed_orders(documents.explode_orders(daily.where("readable"), "path"))
    unreadable = daily.where(~F.col("readable")).select("path", F.lit("unreadable document").alias("reason"))
    invalid = records.where(~fx.is_valid_order()).select("path", F.lit("invalid order record").alias("reason"))
    quarantined = unreadable.unionByName(invalid).groupBy("path").agg(
        F.concat_ws("; ", F.array_sort(F.collect_set("reason"))).alias("reason")
    )
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    quarantined = spark.read.parquet(f"{root}/quarantine")

    accepted = records.join(quarantined.select("path"), "path", "left_anti")
    accepted = accepted.withColumn("file_name", documents.base_name("path"))
    counted = counted_document_orders(accepted, ["path"])
    write_document_load(counted, root, ["path"])
    return spark.read.parquet(f"{root}/orders").select(
        "order_id", "user_id", "email", "total_price", "processed_at", "line_item_total", "year_month", "path"
    )


def folder_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder listing of loose daily files; one row per loaded order."""
    return load_folder(spark, tables.feed_files(spark, folder), new_work_dir(spark, "folder_order_load"))


# --- SQL statements of the results (DuckDB) ---------------------------------------

# Batches with any invalid record contribute nothing; the rest load in order. Because
# the merge is associative, the final summary equals one upsert of all accepted orders.
_ACCEPTED_FEED = f"""accepted_feed AS (
  SELECT * FROM order_feed WHERE batch_id NOT IN (
    SELECT batch_id FROM order_feed WHERE NOT {rs.VALID_ORDER}))"""

INCREMENTAL_ORDER_LOAD_SQL = users.USER_STATS_UPSERT_SQL.replace(
    "WITH counted AS (", f"WITH {_ACCEPTED_FEED},\ncounted AS (", 1
).replace("FROM order_feed f WHERE", "FROM accepted_feed f WHERE", 1)

LOAD_RECORD_COUNTS_SQL = f"""WITH {rs.NEW_COUNTED_ORDERS},
lines AS (SELECT DISTINCT unnest(list_transform(line_items, lambda x: x.id)) AS line_item_id FROM new_orders),
users_new AS (SELECT DISTINCT user_id FROM new_orders)
SELECT 'orders' AS table_name, count(*) AS n_rows FROM new_orders
UNION ALL SELECT 'order_line_item_mapping', count(*) FROM lines l
  WHERE line_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_line_items s WHERE s.line_item_id = l.line_item_id)
UNION ALL SELECT 'user_stats_inserted', count(*) FROM users_new n
  WHERE NOT EXISTS (SELECT 1 FROM user_snapshot u WHERE u.user_id IS NOT DISTINCT FROM n.user_id)
UNION ALL SELECT 'user_staging', count(*) FROM users_new n
  WHERE EXISTS (SELECT 1 FROM user_snapshot u WHERE u.user_id IS NOT DISTINCT FROM n.user_id)
UNION ALL SELECT 'user_stats_updated', count(*) FROM users_new n
  WHERE EXISTS (SELECT 1 FROM user_snapshot u WHERE u.user_id IS NOT DISTINCT FROM n.user_id)"""

MONTHLY_PARTITION_WRITE_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT {rs.month_label('file_name')} AS year_month, count(*) AS n_orders, count(DISTINCT file_name) AS n_files,
  CAST(sum(price) AS DECIMAL(18,2)) AS total_price_sum
FROM counted GROUP BY 1"""

ORDERS_APPEND_WRITE_SQL = f"""WITH {rs.NEW_COUNTED_ORDERS}
SELECT order_id, user_id, total_price, timezone('UTC', processed_at) AS processed_at, line_item_total, year_month
FROM loaded_orders
UNION ALL
SELECT id, user_id, price, processed_utc, CAST(len(line_items) AS BIGINT), {rs.month_label('file_name')}
FROM new_orders"""


def register_month_views(orders: DataFrame) -> list[str]:
    """One temporary view per file month, ``orders__YYYY_MM``, for queries written against monthly tables.

    Only the distinct month labels reach the driver (one partition column); each
    view is a filter that partition pruning turns into a read of that month alone.
    """
    months = [r.year_month for r in orders.select("year_month").distinct().collect() if r.year_month]
    names = []
    for m in sorted(months):
        name = f"orders__{m}"
        orders.where(F.col("year_month") == m).createOrReplaceTempView(name)
        names.append(name)
    return names


def reset_and_stamp(spark: SparkSession, table: str, location: str, at: str | None = None) -> DataFrame:
    """Drop and recreate a one-column timestamp table under ``location`` and insert one UTC instant.

    Each recreation gets a fresh sub-folder, so nothing written before is
    deleted and the new table starts empty. ``at`` (offset time text) fixes
    the instant; by default it is the current time.
    """
    import uuid

    spark.sql(f"DROP TABLE IF EXISTS {table}")
    version = f"{location.rstrip('/')}/v={uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} (processed_at TIMESTAMP) USING parquet LOCATION '{version}'")
    value = fx.to_utc(F.lit(at)) if at else F.current_timestamp()
    spark.range(1).select(value.alias("processed_at")).write.insertInto(table)
    return spark.table(table)
