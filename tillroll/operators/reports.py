"""Analyst reports over the feed and the stored tables.

All are aggregates with partial (map-side) aggregation, so hot keys (the
wholesale account, the guest group, a busy month) are combined before the
shuffle. Calendar values (UTC day, UTC month) come from epoch arithmetic,
never from the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning
from tillroll.operators.sequence import with_previous

_BASIC = ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at")


SPEND_LIMITS = (50, 100, 250, 500, 1000)
ORDER_LIMITS = (2, 3, 5, 10)


def _band(total: str, limits: tuple[int, ...]) -> Column:
    """How many of the limits a total reaches; null for a null total."""
    return sum((F.col(total) >= limit).cast("int") for limit in limits[1:]) + (F.col(total) >= limits[0]).cast("int")


def user_value_bands(snapshot: DataFrame) -> DataFrame:
    """Buyers by spend band and order-count band of their stored lifetime summary, for offers and reports."""
    bands = [_band("total_spend", SPEND_LIMITS).alias("spend_band"), _band("total_orders", ORDER_LIMITS).alias("order_band")]
    return snapshot.select("user_id", "total_spend", "total_orders", *bands)


def monthly_distinct_users(stored_orders: DataFrame) -> DataFrame:
    """Distinct non-null buyers per stored month (the month comes from the file name)."""
    return stored_orders.groupBy("year_month").agg(F.count_distinct("user_id").alias("n_users"))


def cancelled_at_counts(stored_orders: DataFrame) -> DataFrame:
    """Distinct stored orders per cancellation time; never-cancelled orders form one group."""
    return stored_orders.groupBy("cancelled_at").agg(F.count_distinct("order_id").alias("n_orders"))


def total_days_histogram(snapshot: DataFrame) -> DataFrame:
    """Stored users per lifetime length in days, null included."""
    return snapshot.groupBy("total_days").agg(F.count("*").alias("n_users"))


def monthly_revenue_summary(feed: DataFrame) -> DataFrame:
    """Orders, buyers, cancellations and revenue per month of daily files."""
    c = cleaning.counted_orders(feed, (*_BASIC, "file_name", "cancelled_at"))
    return (
        c.groupBy("year_month")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("user_id").alias("n_users"),
            F.count("cancelled_at").alias("n_cancelled"),
            F.sum("price").cast(fx.MONEY).alias("revenue"),
        )
        .withColumn("avg_order_value", (F.col("revenue") / F.col("n_orders")).cast("double"))
    )


def daily_order_volume_utc(feed: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per UTC calendar day."""
    c = cleaning.counted_orders(feed, _BASIC)
    return c.groupBy(fx.utc_date("processed_utc").alias("order_date")).agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("price").cast(fx.MONEY).alias("revenue"),
    )


def local_hour_profile(feed: DataFrame) -> DataFrame:
    """Orders and revenue by the hour written in processed_at (buyer-local)."""
    c = cleaning.counted_orders(feed, _BASIC)
    return c.groupBy(F.substring("processed_at", 12, 2).cast("int").alias("local_hour")).agg(
        F.count("*").alias("n_orders"), F.sum("price").cast(fx.MONEY).alias("revenue")
    )


def customer_cohort_retention(feed: DataFrame) -> DataFrame:
    """Buyers grouped by the UTC month of their first order, active per later month.

    Orders are first reduced to distinct (user, month) pairs, so even the
    wholesale account has only a few dozen rows; each user's cohort is the
    smallest of their months (a window over those few rows). Every buyer is
    active in their cohort month, so the cohort size is the offset-0 count.
    """
    c = cleaning.counted_orders(feed, _BASIC).where(F.col("user_id").isNotNull())
    month_index = F.year(fx.utc_date("processed_utc")) * 12 + F.month(fx.utc_date("processed_utc")) - 1
    user_months = c.select("user_id", month_index.alias("m")).distinct()
    with_cohort = user_months.withColumn("cohort", F.min("m").over(Window.partitionBy("user_id")))
    active = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count("*").alias("n_active")
    )
    size = F.sum(F.when(F.col("month_offset") == 0, F.col("n_active"))).over(Window.partitionBy("cohort"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return active.withColumn("cohort_size", size).select(
        label.alias("cohort_month"),
        F.col("month_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def order_gap_days(feed: DataFrame) -> DataFrame:
    """Whole days between each buyer's consecutive orders (by UTC time, ties by arrival)."""
    c = cleaning.counted_orders(feed, _BASIC).where(F.col("user_id").isNotNull())
    c = c.select("order_id", "user_id", F.unix_micros("processed_utc").alias("t"), "batch_id", "entry_idx", "order_pos")
    prev = with_previous(c, "user_id", ["t", "batch_id", "entry_idx", "order_pos"], ["order_id", "t"])
    return prev.where(F.col("prev_order_id").isNotNull()).select(
        "order_id",
        "user_id",
        "prev_order_id",
        F.floor((F.col("t") - F.col("prev_t")) / F.lit(fx.MICROS_PER_DAY)).cast("bigint").alias("gap_days"),
    )


def price_total_mismatch(feed: DataFrame) -> DataFrame:
    """Records whose stated totals disagree with their own parts."""
    lines_ok = F.forall("line_items", lambda x: fx.is_plain_decimal(x["price"]))
    money_ok = F.lit(True)
    for c in fx.MONEY_FIELDS:
        money_ok = money_ok & fx.is_plain_decimal(c)
    wide = "decimal(38,2)"
    lines_sum = F.aggregate(
        "line_items",
        F.lit(0).cast(wide),
        lambda acc, x: (acc + F.coalesce(x["quantity"], F.lit(0)).cast(wide) * fx.to_money(x["price"])).cast(wide),
    ).cast(fx.MONEY)
    eligible = feed.where(F.col("id").isNotNull() & F.col("line_items").isNotNull() & money_ok & lines_ok)
    typed = eligible.select(
        *cleaning.POSITION,
        F.col("id").alias("order_id"),
        lines_sum.alias("lines_sum"),
        *[fx.to_money(c).alias(c) for c in ("total_line_items_price", "total_price", "subtotal_price", "total_tax")],
    )
    return typed.where(
        (F.col("total_line_items_price") != F.col("lines_sum"))
        | (F.col("total_price") != F.col("subtotal_price") + F.col("total_tax"))
    )


def file_month_mismatch_orders(feed: DataFrame) -> DataFrame:
    """Records whose UTC month differs from their daily file's month."""
    utc = fx.to_utc("processed_at")
    return (
        feed.where(F.col("id").isNotNull() & fx.is_offset_time("processed_at"))
        .select(
            *cleaning.POSITION,
            F.col("id").alias("order_id"),
            fx.month_from_filename("file_name").alias("file_month"),
            fx.utc_month(utc).alias("utc_month"),
            utc.alias("processed_at"),
        )
        .where(F.col("file_month") != F.col("utc_month"))
    )


def snapshot_integrity_check(snapshot: DataFrame) -> DataFrame:
    """Stored summary rows that break the summary's own rules, with the first failed rule."""
    span = fx.day_span("min_processed_at", "max_processed_at")
    problem = (
        F.when(F.col("min_processed_at").isNull(), F.lit("min_null"))
        .when(F.col("max_processed_at").isNull(), F.lit("max_null"))
        .when(F.col("min_processed_at") > F.col("max_processed_at"), F.lit("min_after_max"))
        .when(F.col("total_days").isNull() | (F.col("total_days") != span), F.lit("days_mismatch"))
        .when(F.col("total_orders") < 1, F.lit("orders_not_positive"))
        .when(F.col("total_spend").isNull(), F.lit("spend_null"))
    )
    return snapshot.select("user_id", problem.alias("problem")).where(F.col("problem").isNotNull())


def files_per_month_report(feed: DataFrame) -> DataFrame:
    """Per batch, runs of consecutive daily files of one month, as the loader logs them.

    Reduced to one row per file first; the window then runs over files, not orders.
    """
    files = feed.groupBy("batch_id", "entry_idx").agg(F.min("file_name").alias("file_name"))
    files = files.withColumn("year_month", fx.month_from_filename("file_name"))
    w = Window.partitionBy("batch_id").orderBy("entry_idx")
    starts = files.withColumn(
        "starts_run", F.coalesce(F.lag("year_month").over(w) != F.col("year_month"), F.lit(True)).cast("int")
    ).withColumn("run_no", F.sum("starts_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("batch_id", F.col("run_no").cast("int").alias("run_no")).agg(
        F.first("year_month").alias("year_month"), F.count("*").alias("n_files")
    )


def timestamp_format(stored_orders: DataFrame) -> DataFrame:
    """Stored UTC times as ``yyyy-MM-dd HH:mm:ss+0000`` text, in any session time zone."""
    return stored_orders.select(
        "order_id",
        fx.utc_text("processed_at").alias("processed_at_text"),
        fx.utc_text("cancelled_at").alias("cancelled_at_text"),
    )


def late_arrival_orders(feed: DataFrame, min_days: int = 7) -> DataFrame:
    """Counted orders filed at least ``min_days`` whole days after their UTC processing date.

    Late files are why the loader accepts old orders without a time limit; this
    lists them with the delay, by file date minus the UTC calendar date.
    """
    c = cleaning.counted_orders(feed, (*_BASIC, "file_name"))
    file_date = F.try_to_date(F.substring("file_name", 1, 10), "yyyy-MM-dd")
    late = c.select(
        "order_id",
        "user_id",
        "file_name",
        F.col("processed_utc").alias("processed_at"),
        F.datediff(file_date, fx.utc_date("processed_utc")).alias("days_late"),
    )
    return late.where(F.col("days_late") >= min_days)


def file_delivery_calendar(feed: DataFrame) -> DataFrame:
    """Every calendar day the feed spans, with how often its daily file arrived and what it held.

    No delivery means a missing file, two or more a file sent again. Names that
    are not a daily file of a real date are left out.
    """
    file_date = F.try_to_date(F.substring("file_name", 1, 10), "yyyy-MM-dd")
    daily = feed.where(F.col("file_name").rlike(fx.DAILY_FILE_PATTERN)).withColumn("found", file_date)
    found = daily.where(F.col("found").isNotNull()).groupBy("found").agg(
        F.count_distinct("batch_id", "entry_idx").alias("n_deliveries"),
        F.count("*").alias("n_records"),
        F.count_distinct("id").alias("n_orders"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    # One row per day by now: each is followed by the days up to the next one found.
    until = F.coalesce(F.date_sub(F.lead("found").over(Window.orderBy("found")), 1), F.col("found"))
    days = found.withColumn("until", until).withColumn("file_date", F.explode(F.sequence("found", "until")))
    arrived = F.col("file_date") == F.col("found")
    return days.select(
        "file_date",
        *(F.when(arrived, F.col(c)).otherwise(0).alias(c) for c in ("n_deliveries", "n_records", "n_orders")),
        *(F.when(arrived, F.col(c)).alias(c) for c in ("first_batch_id", "last_batch_id")),
    )


# --- jobs over a folder of tables -------------------------------------------------


def file_delivery_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_delivery_calendar(tables.order_feed(spark, folder))


def user_value_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_value_bands(tables.user_snapshot(spark, folder))


def monthly_distinct_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_distinct_users(tables.loaded_orders(spark, folder))


def cancelled_at_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_at_counts(tables.loaded_orders(spark, folder))


def total_days_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_days_histogram(tables.user_snapshot(spark, folder))


def monthly_revenue_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_summary(tables.order_feed(spark, folder))


def daily_order_volume_utc_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_volume_utc(tables.order_feed(spark, folder))


def local_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return local_hour_profile(tables.order_feed(spark, folder))


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention(tables.order_feed(spark, folder))


def order_gap_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_gap_days(tables.order_feed(spark, folder))


def price_total_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_total_mismatch(tables.order_feed(spark, folder))


def file_month_mismatch_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_month_mismatch_orders(tables.order_feed(spark, folder))


def snapshot_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_integrity_check(tables.user_snapshot(spark, folder))


def files_per_month_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return files_per_month_report(tables.order_feed(spark, folder))


def late_arrival_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_orders(tables.order_feed(spark, folder))


def timestamp_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return timestamp_format(tables.loaded_orders(spark, folder))


# --- SQL statements of the results (DuckDB) ---------------------------------------

MONTHLY_DISTINCT_USERS_SQL = """SELECT year_month, count(DISTINCT user_id) AS n_users FROM loaded_orders GROUP BY year_month"""

CANCELLED_AT_COUNTS_SQL = """SELECT timezone('UTC', cancelled_at) AS cancelled_at, count(DISTINCT order_id) AS n_orders
FROM loaded_orders GROUP BY cancelled_at"""

TOTAL_DAYS_HISTOGRAM_SQL = """SELECT total_days, count(*) AS n_users FROM user_snapshot GROUP BY total_days"""

MONTHLY_REVENUE_SUMMARY_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT {rs.month_label('file_name')} AS year_month, count(*) AS n_orders, count(DISTINCT user_id) AS n_users,
  count(cancelled_at) AS n_cancelled, CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(price) AS DOUBLE) / count(*) AS avg_order_value
FROM counted GROUP BY 1"""

DAILY_ORDER_VOLUME_UTC_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT CAST(processed_utc AS DATE) AS order_date, count(*) AS n_orders, count(DISTINCT user_id) AS n_users,
  CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM counted GROUP BY 1"""

LOCAL_HOUR_PROFILE_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT CAST(substr(processed_at, 12, 2) AS INTEGER) AS local_hour, count(*) AS n_orders,
  CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM counted GROUP BY 1"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {rs.COUNTED_ORDERS},
um AS (SELECT DISTINCT user_id, year(processed_utc) * 12 + month(processed_utc) - 1 AS m
       FROM counted WHERE user_id IS NOT NULL),
co AS (SELECT user_id, min(m) AS cohort FROM um GROUP BY user_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort)
SELECT printf('%04d-%02d', CAST(floor(co.cohort / 12) AS INTEGER), CAST(co.cohort % 12 + 1 AS INTEGER)) AS cohort_month,
  CAST(um.m - co.cohort AS INTEGER) AS month_offset, sz.cohort_size, count(*) AS n_active,
  count(*) / sz.cohort_size AS retention
FROM um JOIN co USING (user_id) JOIN sz USING (cohort)
GROUP BY co.cohort, um.m - co.cohort, sz.cohort_size"""

ORDER_GAP_DAYS_SQL = f"""WITH {rs.COUNTED_ORDERS},
o AS (SELECT id AS order_id, user_id, epoch_us(processed_utc) AS t,
        lag(id) OVER w AS prev_order_id, lag(epoch_us(processed_utc)) OVER w AS prev_t
      FROM counted WHERE user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY processed_utc, batch_id, entry_idx, order_pos))
SELECT order_id, user_id, prev_order_id, CAST(floor((t - prev_t) / 86400000000) AS BIGINT) AS gap_days
FROM o WHERE prev_order_id IS NOT NULL"""

PRICE_TOTAL_MISMATCH_SQL = f"""WITH e AS (
  SELECT batch_id, entry_idx, order_pos, id AS order_id,
    CAST(coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.quantity, 0) * {rs.money('x.price')})), 0) AS DECIMAL(18,2)) AS lines_sum,
    {rs.money('total_line_items_price')} AS total_line_items_price, {rs.money('total_price')} AS total_price,
    {rs.money('subtotal_price')} AS subtotal_price, {rs.money('total_tax')} AS total_tax
  FROM order_feed
  WHERE id IS NOT NULL AND line_items IS NOT NULL
    AND {rs.valid_money('total_price')} AND {rs.valid_money('subtotal_price')} AND {rs.valid_money('total_tax')}
    AND {rs.valid_money('total_discounts')} AND {rs.valid_money('total_line_items_price')}
    AND list_bool_and(list_transform(line_items, lambda x: {rs.valid_money('x.price')})) IS NOT FALSE)
SELECT * FROM e WHERE total_line_items_price <> lines_sum OR total_price <> subtotal_price + total_tax"""

FILE_MONTH_MISMATCH_ORDERS_SQL = f"""SELECT * FROM (
  SELECT batch_id, entry_idx, order_pos, id AS order_id, {rs.month_label('file_name')} AS file_month,
    strftime({rs.utc('processed_at')}, '%Y_%m') AS utc_month, {rs.utc('processed_at')} AS processed_at
  FROM order_feed WHERE id IS NOT NULL AND {rs.valid_time('processed_at')})
WHERE file_month <> utc_month"""

SNAPSHOT_INTEGRITY_CHECK_SQL = f"""SELECT * FROM (
  SELECT user_id,
    CASE WHEN min_processed_at IS NULL THEN 'min_null'
         WHEN max_processed_at IS NULL THEN 'max_null'
         WHEN min_processed_at > max_processed_at THEN 'min_after_max'
         WHEN total_days IS NULL OR total_days <> {rs.day_span('min_processed_at', 'max_processed_at')} THEN 'days_mismatch'
         WHEN total_orders < 1 THEN 'orders_not_positive'
         WHEN total_spend IS NULL THEN 'spend_null' END AS problem
  FROM user_snapshot) WHERE problem IS NOT NULL"""

FILES_PER_MONTH_REPORT_SQL = f"""WITH files AS (
  SELECT batch_id, entry_idx, {rs.month_label('min(file_name)')} AS year_month FROM order_feed GROUP BY batch_id, entry_idx),
s AS (SELECT *, CASE WHEN lag(year_month) OVER (PARTITION BY batch_id ORDER BY entry_idx) = year_month THEN 0 ELSE 1 END AS st
      FROM files),
r AS (SELECT *, sum(st) OVER (PARTITION BY batch_id ORDER BY entry_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM s)
SELECT batch_id, CAST(run_no AS INTEGER) AS run_no, min(year_month) AS year_month, count(*) AS n_files
FROM r GROUP BY batch_id, run_no"""

TIMESTAMP_FORMAT_SQL = """SELECT order_id, strftime(timezone('UTC', processed_at), '%Y-%m-%d %H:%M:%S') || '+0000' AS processed_at_text,
  strftime(timezone('UTC', cancelled_at), '%Y-%m-%d %H:%M:%S') || '+0000' AS cancelled_at_text FROM loaded_orders"""

LATE_ARRIVAL_ORDERS_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT * FROM (
  SELECT id AS order_id, user_id, file_name, processed_utc AS processed_at,
    datediff('day', CAST(processed_utc AS DATE), CAST(substr(file_name, 1, 10) AS DATE)) AS days_late
  FROM counted) WHERE days_late >= 7"""

USER_VALUE_BANDS_SQL = f"""SELECT user_id, total_spend, total_orders,
  {" + ".join(f"CAST(total_spend >= {n} AS INTEGER)" for n in SPEND_LIMITS)} AS spend_band,
  {" + ".join(f"CAST(total_orders >= {n} AS INTEGER)" for n in ORDER_LIMITS)} AS order_band
FROM user_snapshot"""

FILE_DELIVERY_CALENDAR_SQL = """WITH f AS (
  SELECT *, CAST(try_strptime(file_name, '%Y-%m-%d.json') AS DATE) AS d FROM order_feed
  WHERE regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}[.]json')),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS file_date FROM f)
SELECT file_date, count(DISTINCT (batch_id, entry_idx)) FILTER (WHERE d IS NOT NULL) AS n_deliveries, count(d) AS n_records,
  count(DISTINCT id) AS n_orders, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM days LEFT JOIN f ON f.d = days.file_date GROUP BY file_date"""
