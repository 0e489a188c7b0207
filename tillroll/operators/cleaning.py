"""Validation, de-duplication and duplicate audits of the order feed.

The feed repeats order ids: later in the same file with a changed price, in a
replayed daily file of a later batch, and for orders the previous loader
already stored. The rule that decides which record counts is: the record of
the earliest file (``batch_id``, ``entry_idx``), and the last position in that
file. It is applied with a ``min_by`` aggregate keyed on the order id rather
than a window: the aggregate combines map-side, so even an id repeated across a
third of the feed is reduced before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs

POSITION = ("batch_id", "entry_idx", "order_pos")

# Columns a counted order carries by default: ids, arrival, times, money, lines.
COUNTED_COLUMNS = (
    "batch_id", "entry_idx", "order_pos", "file_name", "user_id", "email",
    "total_price", "processed_at", "cancelled_at", "line_items", *fx.USER_ATTRS,
)


def valid_orders(feed: DataFrame) -> DataFrame:
    """Feed records that meet the stored format."""
    return feed.where(fx.is_valid_order())


def keep_first_file_last_position(records: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """One record per ``key``: earliest file, last position in it. Null keys are dropped."""
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(payload, fx.first_file_last_position()).alias("r"))
        .select(F.col(key), "r.*")
    )


def with_order_values(orders: DataFrame) -> DataFrame:
    """Add the typed values used downstream: order id, UTC time, money and file month."""
    cols = orders.columns
    out = orders.withColumn("processed_utc", fx.to_utc("processed_at")).withColumn("price", fx.to_money("total_price"))
    if "id" in cols:
        out = out.withColumnRenamed("id", "order_id")
    if "file_name" in cols:
        out = out.withColumn("year_month", fx.month_from_filename("file_name"))
    return out


def drop_known(rows: DataFrame, key: str, stored_keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not among ``stored_keys`` (a one-column table of the same name).

    Stored keys grow with history while one load's rows stay small, so the
    stored keys are first reduced to those that occur in ``rows``: a semi join
    whose small side (this load's distinct keys) adaptive execution broadcasts
    when its measured size allows, so history is scanned but not shuffled. The
    anti join then runs against that short list.
    """
    seen = stored_keys.join(rows.select(key).distinct(), key, "left_semi")
    return rows.join(seen, key, "left_anti")


def counted_orders(feed: DataFrame, columns: Sequence[str] = COUNTED_COLUMNS, stored_orders: DataFrame | None = None) -> DataFrame:
    """Valid records, each order id once (earliest file, last position), typed.

    With ``stored_orders`` (a table with ``order_id``), ids already stored are
    left out first, so the anti join shrinks the input of the de-duplication.
    """
    valid = valid_orders(feed)
    if stored_orders is not None:
        valid = drop_known(valid, "id", stored_orders.select(F.col("order_id").alias("id")))
    return with_order_values(keep_first_file_last_position(valid, columns))


def dedup_keep_last(feed: DataFrame) -> DataFrame:
    """Within each daily file, the last record of every order id."""
    return (
        feed.where(F.col("id").isNotNull())
        .groupBy("batch_id", "entry_idx", "id")
        .agg(F.max_by(F.struct("order_pos", "total_price"), F.col("order_pos")).alias("r"))
        .select("batch_id", "entry_idx", F.col("id").alias("order_id"), "r.order_pos", "r.total_price")
    )


def dedup_keep_first(feed: DataFrame) -> DataFrame:
    """Across the feed, the first arriving record of every order id; later ones drop with their lines."""
    payload = F.struct(*[F.col(c) for c in POSITION], "total_price", "line_items")
    return (
        feed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(payload, fx.arrival_key()).alias("r"))
        .select(
            F.col("id").alias("order_id"),
            "r.batch_id",
            "r.entry_idx",
            "r.order_pos",
            "r.total_price",
            F.when(F.col("r.line_items").isNotNull(), F.size("r.line_items").cast("bigint")).alias("line_item_total"),
        )
    )


def order_validation_quarantine(feed: DataFrame) -> DataFrame:
    """Whole records that fail the format, with the first failed check as ``reason``."""
    return feed.withColumn("reason", fx.invalid_reason()).where(F.col("reason").isNotNull())


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    return quarantined.select(*POSITION, F.col("id").alias("order_id"), "reason")


def batch_validation_report(feed: DataFrame) -> DataFrame:
    """Per load batch: records, files, invalid records, and whether it may be loaded."""
    return (
        feed.groupBy("batch_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("entry_idx").alias("n_files"),
            F.count_if(~fx.is_valid_order()).alias("n_invalid"),
        )
        .withColumn("accepted", F.col("n_invalid") == 0)
    )


def duplicate_order_audit(feed: DataFrame) -> DataFrame:
    """Order ids carried by two or more records, with where they recur and whether copies agree.

    A cheap count per id (hash aggregate on one long) finds the repeated ids
    first; only their records are then shuffled with full content.
    """
    with_id = feed.where(F.col("id").isNotNull())
    repeated = with_id.groupBy("id").count().where(F.col("count") > 1).select("id")
    content_cols = [c for c in feed.columns if c not in POSITION]
    content = F.struct(*[F.col(c) for c in content_cols])
    per_file = (
        with_id.join(repeated, "id", "left_semi")
        .groupBy("id", "batch_id", "entry_idx")
        .agg(F.count("*").alias("n"), F.min(content).alias("lo"), F.max(content).alias("hi"))
    )
    return per_file.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count("*").cast("bigint").alias("n_files"),
        F.count_distinct("batch_id").cast("bigint").alias("n_batches"),
        F.min("lo").eqNullSafe(F.max("hi")).alias("same_content"),
    ).withColumnRenamed("id", "order_id")


def feed_lines(feed: DataFrame) -> DataFrame:
    """Every line of every record with its arrival position and parent id."""
    return feed.select(
        *POSITION, F.col("id").alias("order_id"), F.posexplode("line_items").alias("item_pos", "li")
    ).select(
        *POSITION,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("li.id").alias("line_item_id"),
        "order_id",
        F.col("li.variant_id").alias("variant_id"),
        F.col("li.product_id").alias("product_id"),
        F.col("li.quantity").alias("quantity"),
        F.col("li.price").alias("price"),
        F.col("li.title").alias("title"),
        F.col("li.sku").alias("sku"),
    )


def duplicate_line_item_audit(feed: DataFrame) -> DataFrame:
    """Every occurrence of a line id after its first, ranked in arrival order.

    Repeated line ids are found with a hash count first; only their lines are
    ranked, with the skew-safe numbering of ``sequence.with_row_number`` so a
    line id repeated across much of the feed is still spread over many tasks.
    """
    from tillroll.operators.sequence import with_row_number

    lines = feed_lines(feed).where(F.col("line_item_id").isNotNull())
    repeated = lines.groupBy("line_item_id").count().where(F.col("count") > 1).select("line_item_id")
    ranked = with_row_number(
        lines.join(repeated, "line_item_id", "left_semi").select(*POSITION, "item_pos", "line_item_id", "order_id"),
        "line_item_id",
        [*POSITION, "item_pos"],
        "occurrence",
    )
    return ranked.where(F.col("occurrence") > 1)


def replayed_order_report(feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Records replaying an order already stored, or one delivered in an earlier file."""
    with_id = feed.where(F.col("id").isNotNull()).select(*POSITION, "id")
    firsts = with_id.groupBy("id").agg(
        F.min(F.struct("batch_id", "entry_idx")).alias("first_file"),
        F.min("batch_id").alias("first_batch_id"),
    )
    stored = stored_orders.select(F.col("order_id").alias("id")).distinct().withColumn("stored", F.lit(True))
    joined = with_id.join(firsts, "id").join(stored, "id", "left")
    later_file = F.struct("batch_id", "entry_idx") > F.col("first_file")
    replay = F.when(F.col("stored"), F.lit("stored")).when(later_file, F.lit("earlier_file"))
    return joined.withColumn("replay_of", replay).where(F.col("replay_of").isNotNull()).select(
        *POSITION, F.col("id").alias("order_id"), "replay_of", "first_batch_id"
    )


def new_orders_anti_join(feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Valid feed orders not yet stored, one per id (earliest file, last position)."""
    c = counted_orders(feed, ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at"), stored_orders)
    return c.select("order_id", "user_id", F.col("price").alias("total_price"), F.col("processed_utc").alias("processed_at"), *POSITION)


def new_line_items_anti_join(feed: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Feed lines whose id was never stored, one per line id: earliest file, last position in it."""
    lines = feed_lines(feed).where(F.col("line_item_id").isNotNull())
    fresh = drop_known(lines, "line_item_id", stored_lines.select("line_item_id"))
    key = F.struct(F.col("batch_id"), F.col("entry_idx"), -F.col("order_pos"), -F.col("item_pos"))
    payload = F.struct("order_id", "variant_id", "quantity", *POSITION)
    return (
        fresh.groupBy("line_item_id")
        .agg(F.min_by(payload, key).alias("r"))
        .select("line_item_id", "r.order_id", "r.variant_id", "r.quantity", "r.batch_id", "r.entry_idx", "r.order_pos")
    )


def _nulls_largest(cols: Sequence[str]) -> list:
    """Sort-key fields under which nulls order after every value."""
    return [x for c in cols for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))]


def _nulls_smallest(cols: Sequence[str]) -> list:
    """Sort-key fields under which nulls order before every value."""
    return [x for c in cols for x in (F.col(c).isNotNull().alias(f"{c}_set"), F.col(c))]


def stored_orders_dedup(stored: DataFrame) -> DataFrame:
    """One row per stored order id: the copy with the greatest ``updated_at`` (ties broken by content)."""
    others = [c for c in stored.columns if c not in ("order_id", "updated_at")]
    key = F.struct(*_nulls_smallest(["updated_at", *others]))
    payload = F.struct(*[F.col(c) for c in stored.columns])
    return (
        stored.groupBy("order_id")
        .agg(F.count("*").alias("n_copies"), F.max_by(payload, key).alias("r"))
        .select("order_id", "n_copies", *[F.col(f"r.{c}").alias(c) for c in stored.columns if c != "order_id"])
    )


def stored_line_item_dedup(stored: DataFrame) -> DataFrame:
    """One row per stored line id: the copy with the smallest order_id, then smallest variant_id."""
    others = [c for c in stored.columns if c not in ("line_item_id", "order_id", "variant_id")]
    key = F.struct(*_nulls_largest(["order_id", "variant_id", *others]))
    payload = F.struct(*[F.col(c) for c in stored.columns])
    return (
        stored.groupBy("line_item_id")
        .agg(F.count("*").alias("n_copies"), F.min_by(payload, key).alias("r"))
        .select("line_item_id", "n_copies", *[F.col(f"r.{c}").alias(c) for c in stored.columns if c != "line_item_id"])
    )


def existing_key_scan(spark: SparkSession, path: str, column: str = "order_id") -> DataFrame:
    """Distinct non-null values of one column of a stored table; empty if the table does not exist."""
    from pyspark.errors import AnalysisException

    try:
        stored = spark.read.parquet(path).select(column)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in (e.getCondition() or "") and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], f"{column} bigint")
    return stored.where(F.col(column).isNotNull()).distinct()


# --- jobs over a folder of tables -------------------------------------------------


def dedup_keep_last_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_keep_last(tables.order_feed(spark, folder))


def dedup_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_keep_first(tables.order_feed(spark, folder))


def batch_validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return batch_validation_report(tables.order_feed(spark, folder))


def duplicate_order_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_order_audit(tables.order_feed(spark, folder))


def duplicate_line_item_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_line_item_audit(tables.order_feed(spark, folder))


def replayed_order_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_order_report(tables.order_feed(spark, folder), tables.loaded_orders(spark, folder))


def new_orders_anti_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_orders_anti_join(tables.order_feed(spark, folder), tables.loaded_orders(spark, folder))


def new_line_items_anti_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_line_items_anti_join(tables.order_feed(spark, folder), tables.loaded_line_items(spark, folder))


def existing_key_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return existing_key_scan(spark, tables.table_path(folder, tables.LOADED_LINE_ITEMS))


# --- SQL statements of the results (DuckDB) ---------------------------------------

DEDUP_KEEP_LAST_SQL = """SELECT batch_id, entry_idx, id AS order_id, max(order_pos) AS order_pos,
  arg_max_null(total_price, order_pos) AS total_price
FROM order_feed WHERE id IS NOT NULL GROUP BY batch_id, entry_idx, id"""

DEDUP_KEEP_FIRST_SQL = """SELECT id AS order_id, batch_id, entry_idx, order_pos, total_price,
  CAST(len(line_items) AS BIGINT) AS line_item_total
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, entry_idx, order_pos) AS rn
      FROM order_feed WHERE id IS NOT NULL) WHERE rn = 1"""

ORDER_VALIDATION_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT batch_id, entry_idx, order_pos, id AS order_id,
    CASE WHEN id IS NULL THEN 'id_null'
         WHEN NOT {rs.valid_time('processed_at')} THEN 'processed_at_invalid'
         WHEN NOT {rs.valid_money('total_price')} THEN 'total_price_invalid'
         WHEN line_items IS NULL THEN 'line_items_null' END AS reason
  FROM order_feed) WHERE reason IS NOT NULL"""

BATCH_VALIDATION_REPORT_SQL = f"""SELECT batch_id, count(*) AS n_records, count(DISTINCT entry_idx) AS n_files,
  count(*) FILTER (WHERE NOT {rs.VALID_ORDER}) AS n_invalid,
  count(*) FILTER (WHERE NOT {rs.VALID_ORDER}) = 0 AS accepted
FROM order_feed GROUP BY batch_id"""

DUPLICATE_ORDER_AUDIT_SQL = """SELECT id AS order_id, count(*) AS n_records,
  count(DISTINCT (batch_id, entry_idx)) AS n_files, count(DISTINCT batch_id) AS n_batches,
  count(DISTINCT (file_name, id, user_id, email, number, order_number, checkout_id, total_price, subtotal_price,
    total_tax, total_discounts, total_line_items_price, confirmed, created_at, processed_at, updated_at, closed_at,
    cancelled_at, customer_locale, buyer_accepts_marketing, contact_email, phone, note, line_items)) = 1 AS same_content
FROM order_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

DUPLICATE_LINE_ITEM_AUDIT_SQL = """WITH lines AS (
  SELECT batch_id, entry_idx, order_pos, CAST(i - 1 AS INTEGER) AS item_pos, line_items[i].id AS line_item_id,
    id AS order_id
  FROM order_feed, range(1, CAST(coalesce(len(line_items), 0) + 1 AS BIGINT)) r(i))
SELECT * FROM (
  SELECT batch_id, entry_idx, order_pos, item_pos, line_item_id, order_id,
    CAST(row_number() OVER (PARTITION BY line_item_id ORDER BY batch_id, entry_idx, order_pos, item_pos) AS INTEGER) AS occurrence
  FROM lines WHERE line_item_id IS NOT NULL) WHERE occurrence > 1"""

REPLAYED_ORDER_REPORT_SQL = """WITH f AS (SELECT batch_id, entry_idx, order_pos, id FROM order_feed WHERE id IS NOT NULL),
firsts AS (SELECT id, min((batch_id, entry_idx)) AS first_file, min(batch_id) AS first_batch_id FROM f GROUP BY id),
stored AS (SELECT DISTINCT order_id FROM loaded_orders)
SELECT * FROM (
  SELECT f.batch_id, f.entry_idx, f.order_pos, f.id AS order_id,
    CASE WHEN s.order_id IS NOT NULL THEN 'stored'
         WHEN (f.batch_id, f.entry_idx) > firsts.first_file THEN 'earlier_file' END AS replay_of,
    firsts.first_batch_id
  FROM f JOIN firsts USING (id) LEFT JOIN stored s ON s.order_id = f.id)
WHERE replay_of IS NOT NULL"""

NEW_ORDERS_ANTI_JOIN_SQL = f"""WITH {rs.NEW_COUNTED_ORDERS}
SELECT id AS order_id, user_id, price AS total_price, processed_utc AS processed_at, batch_id, entry_idx, order_pos
FROM new_orders"""

NEW_LINE_ITEMS_ANTI_JOIN_SQL = """WITH lines AS (
  SELECT batch_id, entry_idx, order_pos, i - 1 AS item_pos, line_items[i].id AS line_item_id, id AS order_id,
    line_items[i].variant_id AS variant_id, line_items[i].quantity AS quantity
  FROM order_feed, range(1, CAST(coalesce(len(line_items), 0) + 1 AS BIGINT)) r(i))
SELECT line_item_id, order_id, variant_id, quantity, batch_id, entry_idx, order_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY batch_id, entry_idx, order_pos DESC, item_pos DESC) AS rn
  FROM lines l WHERE line_item_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM loaded_line_items s WHERE s.line_item_id = l.line_item_id))
WHERE rn = 1"""

STORED_ORDERS_DEDUP_SQL = """SELECT order_id, n_copies, timezone('UTC', updated_at) AS updated_at, user_id, total_price,
  timezone('UTC', processed_at) AS processed_at, year_month FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n_copies,
    row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
      email DESC NULLS LAST, number DESC NULLS LAST, order_number DESC NULLS LAST, checkout_id DESC NULLS LAST,
      total_price DESC NULLS LAST, subtotal_price DESC NULLS LAST, total_tax DESC NULLS LAST,
      total_discounts DESC NULLS LAST, total_line_items_price DESC NULLS LAST, confirmed DESC NULLS LAST,
      created_at DESC NULLS LAST, processed_at DESC NULLS LAST, closed_at DESC NULLS LAST,
      cancelled_at DESC NULLS LAST, note DESC NULLS LAST, line_item_total DESC NULLS LAST,
      year_month DESC NULLS LAST) AS rn
  FROM loaded_orders) WHERE rn = 1"""

EXISTING_KEY_SCAN_SQL = """SELECT DISTINCT order_id FROM loaded_line_items WHERE order_id IS NOT NULL"""

STORED_LINE_ITEM_DEDUP_SQL = """SELECT line_item_id, n_copies, order_id, variant_id, quantity, price FROM (
  SELECT *, count(*) OVER (PARTITION BY line_item_id) AS n_copies,
    row_number() OVER (PARTITION BY line_item_id ORDER BY order_id NULLS LAST, variant_id NULLS LAST,
      product_id NULLS LAST, quantity NULLS LAST, price NULLS LAST, title NULLS LAST, sku NULLS LAST) AS rn
  FROM loaded_line_items) WHERE rn = 1"""
