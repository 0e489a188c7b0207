"""Streaming jobs over order files landing in a folder.

Every job runs with ``trigger(availableNow=True)``: it processes what has
landed, in micro-batches, and stops; the next run (say, the next day)
resumes from the checkpoint. Results are written under ``root`` and returned
read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning, users
from tillroll.plans import warehouse as wh
from tillroll.session import new_work_dir
from tillroll.streaming.feed import ARRIVAL, before_epoch, feed_stream, first_records, latest_per_key, merge_epochs, run_to_end, store_epoch

_STATE_INPUT = (*ARRIVAL, "user_id", "total_price", "processed_at", *fx.USER_ATTRS)
_POSITION = "batch_id bigint, entry_idx int, order_pos int"


def _run(stream: DataFrame, step: Callable[[DataFrame, int], None], root: str, mode: str = "append") -> None:
    """Hand every micro-batch that has arrived to ``step``, continuing where the last run stopped."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(step).option("checkpointLocation", f"{root}/_checkpoint")
    run_to_end(writer.trigger(availableNow=True).start())


def dropped_records(spark: SparkSession, root: str) -> int:
    """Invalid records dropped so far by the stream under ``root``; zero before any micro-batch."""
    from pyspark.errors import AnalysisException

    try:
        counts = spark.read.schema("id bigint, n bigint").parquet(f"{root}/counted").where("id is null")
        return counts.agg(F.max("n")).first()[0] or 0
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in (e.getCondition() or ""):
            raise
        return 0


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def _fold_orders(stream: DataFrame, root: str, key: str, new_totals: Callable[[DataFrame], DataFrame], merged: list[Column]) -> DataFrame:
    """Totals per ``key`` over valid orders, each id counted once with its first arrival.

    Every micro-batch stores the orders it counted, with the number of invalid
    records so far (``counted``), and the new totals of the keys it touched
    (``updates``). ``merged`` combines earlier totals (``turn`` 0) with those of
    the new orders (``turn`` 1). Returns the latest totals of every key.
    """

    def step(batch: DataFrame, epoch: int) -> None:
        spark, updates = batch.sparkSession, f"{root}/updates"
        counted = store_epoch(batch.where("new or id is null"), f"{root}/counted", epoch).where("id is not null")
        new = new_totals(counted.withColumns({"processed_utc": fx.to_utc("processed_at"), "price": fx.to_money("total_price")}))
        touched = new.select(F.col(key).alias("touched"))
        earlier = before_epoch(spark, updates, epoch, _ddl(new))
        earlier = latest_per_key(earlier.join(touched, F.col(key).eqNullSafe(F.col("touched")), "left_semi"), [key])
        both = earlier.withColumn("turn", F.lit(0)).unionByName(new.withColumn("turn", F.lit(1)))
        store_epoch(both.groupBy(key).agg(*merged), updates, epoch)
        merge_epochs(spark, updates, epoch, _ddl(new), [key])

    _run(first_records(stream, fx.is_valid_order(), _STATE_INPUT), step, root, "update")
    return latest_per_key(stream.sparkSession.read.parquet(f"{root}/updates"), [key])


def running_user_state(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Per-user running totals, first/last order and latest contact details; no lateness limit."""
    attrs = F.struct(*[F.col(c) for c in fx.USER_ATTRS])
    latest = _fold_orders(
        feed_stream(spark, landing, pattern, max_files),
        root,
        "user_id",
        lambda orders: orders.groupBy("user_id").agg(
            F.min_by(attrs, users.latest_first()).alias("a"),
            F.count("*").alias("total_orders"),
            F.sum("price").cast(fx.MONEY).alias("total_spend"),
            F.min("processed_utc").alias("min_processed_at"),
            F.max("processed_utc").alias("max_processed_at"),
        ),
        [
            F.min_by("a", F.struct(-F.unix_micros("max_processed_at"), "turn")).alias("a"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_spend").cast(fx.MONEY).alias("total_spend"),
            F.min("min_processed_at").alias("min_processed_at"),
            F.max("max_processed_at").alias("max_processed_at"),
        ],
    )
    return latest.select(
        "user_id",
        *[F.col(f"a.{c}").alias(c) for c in fx.USER_ATTRS],
        "total_orders",
        "total_spend",
        "min_processed_at",
        "max_processed_at",
        fx.day_span("min_processed_at", "max_processed_at").alias("total_days"),
    )


def stream_daily_revenue(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Orders and revenue per UTC day, each order once with its first counting arrival; late orders re-emit their day."""
    return _fold_orders(
        feed_stream(spark, landing, pattern, max_files),
        root,
        "order_date",
        lambda orders: orders.groupBy(fx.utc_date("processed_utc").alias("order_date")).agg(
            F.count("*").alias("n_orders"), F.sum("price").cast(fx.MONEY).alias("revenue")
        ),
        [F.sum("n_orders").alias("n_orders"), F.sum("revenue").cast(fx.MONEY).alias("revenue")],
    )


def buying_spells(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet", max_files: int | None = None, days: int = 7) -> DataFrame:
    """Each buyer's bursts of orders: runs in which every order comes less than ``days`` x 24 hours after the one before.

    The totals kept per buyer are the list of their spells, which time alone
    bounds. New orders join as spells of one UTC day, and a late one may connect
    two old spells; the buyer's changed list is then emitted anew.
    """
    day = F.floor(F.unix_micros("processed_utc") / fx.MICROS_PER_DAY)
    last = "element_at(done, -1)"
    joined = f"""named_struct('start', {last}.start, 'end', greatest({last}.end, s.end), 'n', {last}.n + s.n,
        'spend', cast({last}.spend + s.spend as decimal(18,2)))"""
    apart = f"size(done) = 0 or unix_micros(s.start) - unix_micros({last}.end) >= {days * fx.MICROS_PER_DAY}"
    both = "array_sort(flatten(collect_list(spells)))"
    none = "cast(array() as array<struct<start: timestamp, end: timestamp, n: bigint, spend: decimal(18,2)>>)"
    merged = f"aggregate({both}, {none}, (done, s) -> if({apart}, array_append(done, s), array_append(slice(done, 1, size(done) - 1), {joined})))"
    latest = _fold_orders(
        feed_stream(spark, landing, pattern, max_files),
        root,
        "user_id",
        lambda orders: orders.where("user_id is not null and processed_utc is not null").groupBy("user_id", day.alias("day")).agg(
            F.struct(
                F.min("processed_utc").alias("start"), F.max("processed_utc").alias("end"), F.count("*").alias("n"), F.sum("price").cast(fx.MONEY).alias("spend")
            ).alias("spell")
        ).groupBy("user_id").agg(F.collect_list("spell").alias("spells")),
        [F.expr(merged).alias("spells")],
    )
    spells = latest.select("user_id", F.explode("spells").alias("s"))
    return spells.select("user_id", F.col("s.start").alias("spell_start"), F.col("s.end").alias("spell_end"), F.col("s.n").alias("n_orders"), "s.spend")


def stream_monthly_distinct_users(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Distinct buyers per file month, kept up to date; repeats change nothing."""
    s = feed_stream(spark, landing, pattern, max_files)
    pairs = (
        s.where(F.col("id").isNotNull() & fx.is_offset_time("processed_at"))
        .select(fx.month_from_filename("file_name").alias("year_month"), "user_id")
        .dropDuplicates(["year_month", "user_id"])
    )
    months = pairs.groupBy("year_month").agg(F.count("user_id").alias("n_users"))
    _run_updates(months, root)
    return latest_per_key(spark.read.parquet(f"{root}/updates"), ["year_month"])


def _run_updates(rows: DataFrame, root: str) -> None:
    """Store the rows that each micro-batch changed under ``root/updates``."""
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.foreachBatch(lambda batch, epoch: store_epoch(batch, f"{root}/updates", epoch) and None)
    run_to_end(writer.trigger(availableNow=True).start())


def stream_duplicate_order_alerts(spark: SparkSession, landing: str, root: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """An alert for every record whose order id arrived before, stored exactly once under ``root/alerts``."""

    def step(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        position = F.struct("batch_id", "entry_idx", "order_pos")
        records = batch.where(F.col("id").isNotNull()).select("id", *[F.col(c) for c in ("batch_id", "entry_idx", "order_pos")])
        new = records.groupBy("id").agg(F.min(position).alias("p")).select("id", "p.*")
        known = before_epoch(spark, f"{root}/seen", epoch, f"id bigint, {_POSITION}").drop("epoch")
        known = known.join(new.select("id"), "id", "left_semi")
        firsts = known.unionByName(cleaning.drop_known(new, "id", known))
        firsts = firsts.select("id", *[F.col(c).alias(f"first_{c}") for c in ("batch_id", "entry_idx", "order_pos")])
        repeated = records.join(firsts, "id").where(position != F.struct("first_batch_id", "first_entry_idx", "first_order_pos"))
        store_epoch(repeated.withColumnRenamed("id", "order_id"), f"{root}/alerts", epoch)
        store_epoch(cleaning.drop_known(new, "id", known), f"{root}/seen", epoch)
        merge_epochs(spark, f"{root}/seen", epoch, f"id bigint, {_POSITION}", ["id"])

    _run(feed_stream(spark, landing, pattern, max_files), step, root)
    return spark.read.parquet(f"{root}/alerts").select(
        "batch_id", "entry_idx", "order_pos", "order_id", "first_batch_id", "first_entry_idx", "first_order_pos"
    )


def daily_stream_load(spark: SparkSession, landing: str, root: str, store: wh.Warehouse, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The daily load as a restartable stream: each arriving batch updates the stored tables.

    Records are first kept under ``root/arrived``, by load batch. Then every
    batch from the earliest one in the micro-batch on is loaded from there, so a
    batch whose files arrive in two micro-batches ends up as if it had arrived
    whole. Folders of earlier batches are not read again. A load rewrites only
    its batches' own folders, so a replay counts nothing twice.
    """
    arrived = f"{root}/arrived"

    def step(batch: DataFrame, epoch: int) -> None:
        seen = Observation(f"arrived_{epoch}")
        rows = batch.observe(seen, F.min("batch_id").alias("first")).withColumn("epoch", F.lit(epoch))
        own = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        own.partitionBy("batch_id", "epoch").parquet(arrived)
        first = seen.get["first"]
        if first is not None:
            folders = [f"{arrived}/batch_id={b}" for b in wh.batch_folders(spark, arrived) if b >= first]
            wh.load_batches(store, spark.read.schema(batch.schema).option("basePath", arrived).parquet(*folders))

    _run(feed_stream(spark, landing, pattern, max_files), step, root)
    return store.summary()


# --- jobs over a folder of tables: the feed table is the landing folder ---------------------------


def _feed(folder: str) -> str:
    return tables.table_path(folder, tables.ORDER_FEED)


def running_user_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_user_state(spark, _feed(folder), new_work_dir(spark, "running_user_state"))


def stream_daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_daily_revenue(spark, _feed(folder), new_work_dir(spark, "stream_daily_revenue"))


def buying_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    return buying_spells(spark, _feed(folder), new_work_dir(spark, "buying_spells"))


def stream_monthly_distinct_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_monthly_distinct_users(spark, _feed(folder), new_work_dir(spark, "stream_monthly_distinct_users"))


def stream_duplicate_order_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stream_duplicate_order_alerts(spark, _feed(folder), new_work_dir(spark, "stream_duplicate_order_alerts"))


def daily_stream_load_job(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.plans.loads import seeded_warehouse

    root = new_work_dir(spark, "daily_stream_load")
    store = seeded_warehouse(spark, folder, f"{root}/warehouse")
    return daily_stream_load(spark, _feed(folder), root, store)


# --- SQL statements of the results (DuckDB) ---------------------------------------

# Valid records, each order id once with its first arrival.
_FIRST_ARRIVALS = f"""firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, {rs.utc('processed_at')} AS processed_utc, {rs.money('total_price')} AS price,
      row_number() OVER (PARTITION BY id ORDER BY batch_id, entry_idx, order_pos) AS rn
    FROM order_feed f WHERE {rs.VALID_ORDER}) WHERE rn = 1)"""

RUNNING_USER_STATE_SQL = f"""WITH {_FIRST_ARRIVALS}
{rs.user_aggregate('firsts')}"""

STREAM_DAILY_REVENUE_SQL = f"""WITH {_FIRST_ARRIVALS}
SELECT CAST(processed_utc AS DATE) AS order_date, count(*) AS n_orders, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM firsts GROUP BY 1"""

BUYING_SPELLS_SQL = f"""WITH {_FIRST_ARRIVALS},
s AS (SELECT *, CASE WHEN epoch_us(processed_utc) - epoch_us(lag(processed_utc) OVER w) < {7 * fx.MICROS_PER_DAY} THEN 0 ELSE 1 END AS starts
  FROM firsts WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY processed_utc)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY processed_utc ROWS UNBOUNDED PRECEDING) AS spell FROM s)
SELECT user_id, min(processed_utc) AS spell_start, max(processed_utc) AS spell_end, count(*) AS n_orders, CAST(sum(price) AS DECIMAL(18,2)) AS spend
FROM n GROUP BY user_id, spell"""

STREAM_MONTHLY_DISTINCT_USERS_SQL = f"""SELECT {rs.month_label('file_name')} AS year_month, count(DISTINCT user_id) AS n_users
FROM order_feed WHERE id IS NOT NULL AND {rs.valid_time('processed_at')} GROUP BY 1"""

STREAM_DUPLICATE_ORDER_ALERTS_SQL = """SELECT batch_id, entry_idx, order_pos, order_id, first_batch_id, first_entry_idx, first_order_pos FROM (
  SELECT batch_id, entry_idx, order_pos, id AS order_id,
    row_number() OVER w AS rn,
    first_value(batch_id) OVER w AS first_batch_id, first_value(entry_idx) OVER w AS first_entry_idx,
    first_value(order_pos) OVER w AS first_order_pos
  FROM order_feed WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY batch_id, entry_idx, order_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn > 1"""
