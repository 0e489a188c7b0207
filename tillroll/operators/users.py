"""Per-buyer lifetime summaries and how they merge across loads.

A summary row holds, per ``user_id`` (all guest orders share the null id):
order count, exact spend, first and last UTC order time, the day span, and
the four contact attributes of the latest order.

Everything is one ``groupBy("user_id")`` with partial aggregation, so a hot
account (a wholesale buyer with a tenth of all orders, or the guest group) is
combined map-side before the shuffle. The latest attributes are taken as one
struct with ``min_by`` keyed on (newest time first, then earliest arrival), so
all four come from the same record and an explicit null is kept.

The merge rules are associative: summarising two batches and merging gives
the same result as summarising them together, which is what lets a daily
load touch only the day's orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning

SUMMARY_COLUMNS = (
    "user_id", *fx.USER_ATTRS, "total_orders", "total_spend", "min_processed_at", "max_processed_at", "total_days",
)

# Columns of a feed record a summary needs.
SUMMARY_INPUT = ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at", *fx.USER_ATTRS)


ARRIVAL = ("batch_id", "entry_idx", "order_pos")


def latest_first(arrival=ARRIVAL) -> Column:
    """Ordering whose minimum is the newest order, ties to the earliest arrival."""
    return F.struct((-F.unix_micros("processed_utc")).alias("t"), *[F.col(c) for c in arrival])


def summarise(orders: DataFrame, arrival=ARRIVAL) -> DataFrame:
    """Per-user summary of typed orders (``processed_utc``, ``price`` and the ``arrival`` columns)."""
    attrs = F.struct(*[F.col(c) for c in fx.USER_ATTRS])
    return (
        orders.groupBy("user_id")
        .agg(
            F.min_by(attrs, latest_first(arrival)).alias("a"),
            F.count("*").alias("total_orders"),
            F.sum("price").cast(fx.MONEY).alias("total_spend"),
            F.min("processed_utc").alias("min_processed_at"),
            F.max("processed_utc").alias("max_processed_at"),
        )
        .select(
            "user_id",
            *[F.col(f"a.{c}").alias(c) for c in fx.USER_ATTRS],
            "total_orders",
            "total_spend",
            "min_processed_at",
            "max_processed_at",
            fx.day_span("min_processed_at", "max_processed_at").alias("total_days"),
        )
    )


def user_stats_build(feed: DataFrame) -> DataFrame:
    """Lifetime summary of the feed's counted orders, in one pass."""
    return summarise(cleaning.counted_orders(feed, SUMMARY_INPUT))


def user_total_orders(feed: DataFrame) -> DataFrame:
    """Counted orders per buyer, cancelled and unconfirmed ones included."""
    c = cleaning.counted_orders(feed, ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at"))
    return c.groupBy("user_id").agg(F.count("*").alias("total_orders"))


def user_total_spend(feed: DataFrame) -> DataFrame:
    """Exact sum of each buyer's order totals, each rounded half up to cents."""
    c = cleaning.counted_orders(feed, ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at"))
    return c.groupBy("user_id").agg(F.sum("price").cast(fx.MONEY).alias("total_spend"))


def user_first_last_order(feed: DataFrame) -> DataFrame:
    """Earliest and latest UTC order time over all valid records (repeats cannot move them)."""
    v = cleaning.valid_orders(feed).select("user_id", fx.to_utc("processed_at").alias("t"))
    return v.groupBy("user_id").agg(F.min("t").alias("min_processed_at"), F.max("t").alias("max_processed_at"))


def user_total_days(feed: DataFrame) -> DataFrame:
    """Each buyer's active span: whole 24-hour periods from first to last order, plus one."""
    return user_first_last_order(feed).withColumn(
        "total_days", fx.day_span("min_processed_at", "max_processed_at")
    )


def user_latest_attrs(feed: DataFrame) -> DataFrame:
    """Each buyer's four contact attributes, all from the latest order (ties to the earliest arrival)."""
    return user_stats_build(feed).select("user_id", *fx.USER_ATTRS)


def user_first_seen_attrs(feed: DataFrame) -> DataFrame:
    """Contact attributes of each buyer's first valid record to arrive."""
    attrs = F.struct(*[F.col(c) for c in fx.USER_ATTRS])
    return (
        cleaning.valid_orders(feed)
        .groupBy("user_id")
        .agg(F.min_by(attrs, fx.arrival_key()).alias("a"))
        .select("user_id", *[F.col(f"a.{c}").alias(c) for c in fx.USER_ATTRS])
    )


def _units(items: str = "line_items") -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")))


def user_item_totals(feed: DataFrame) -> DataFrame:
    """Order lines and units per buyer over counted orders."""
    c = cleaning.counted_orders(
        feed, ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at", "line_items")
    )
    return c.groupBy("user_id").agg(
        F.sum(F.size("line_items")).cast("bigint").alias("total_line_items"),
        F.sum(_units()).cast("bigint").alias("total_items"),
    )


def total_items_histogram(feed: DataFrame) -> DataFrame:
    """Buyers per number of units bought."""
    return user_item_totals(feed).groupBy("total_items").agg(F.count("*").alias("n_users"))


def user_stats_as_of(feed: DataFrame, cutoff: str = "2018-01-01T00:00:00Z") -> DataFrame:
    """Each buyer's totals from counted orders strictly before ``cutoff`` (offset time text)."""
    c = cleaning.counted_orders(feed, ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at"))
    c = c.where(F.col("processed_utc") < fx.to_utc(F.lit(cutoff)))
    return c.groupBy("user_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("price").cast(fx.MONEY).alias("total_spend"),
        F.min("processed_utc").alias("min_processed_at"),
        F.max("processed_utc").alias("max_processed_at"),
    ).withColumn("total_days", fx.day_span("min_processed_at", "max_processed_at"))


# --- staging and merging against the stored summary ---------------------------------


def staged_summary(feed: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Summary of this load's new orders: counted orders whose id is not stored yet."""
    return summarise(cleaning.counted_orders(feed, SUMMARY_INPUT, stored_orders))


def _null_safe_ids(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(F.col("user_id").alias("known_user_id"))


def new_users_anti_join(feed: DataFrame, stored_orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Buyers of the new orders without a stored summary row (null matches null)."""
    c = cleaning.counted_orders(feed, ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at"), stored_orders)
    per_user = c.groupBy("user_id").agg(F.count("*").alias("n_orders"))
    known = _null_safe_ids(snapshot)
    return per_user.join(known, per_user.user_id.eqNullSafe(known.known_user_id), "left_anti")


def existing_users_semi_join(staged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The staging table: staged summaries of buyers already stored (null matches null)."""
    known = _null_safe_ids(snapshot)
    return staged.join(known, staged.user_id.eqNullSafe(known.known_user_id), "left_semi")


SUMMARY_COLUMNS = (
    "user_id", *fx.USER_ATTRS, "total_orders", "total_spend", "min_processed_at", "max_processed_at", "total_days",
)


def _merged_columns(t: str, s: str, take_staged: Column) -> list:
    lo = F.least(F.col(f"{t}.min_processed_at"), F.col(f"{s}.min_processed_at"))
    hi = F.greatest(F.col(f"{t}.max_processed_at"), F.col(f"{s}.max_processed_at"))
    zero_money = F.lit(0).cast(fx.MONEY)
    return [
        F.coalesce(F.col(f"{t}.user_id"), F.col(f"{s}.user_id")).alias("user_id"),
        *[F.when(take_staged, F.col(f"{s}.{c}")).otherwise(F.col(f"{t}.{c}")).alias(c) for c in fx.USER_ATTRS],
        (F.coalesce(F.col(f"{t}.total_orders"), F.lit(0)) + F.coalesce(F.col(f"{s}.total_orders"), F.lit(0)))
        .cast("bigint")
        .alias("total_orders"),
        (F.coalesce(F.col(f"{t}.total_spend"), zero_money) + F.coalesce(F.col(f"{s}.total_spend"), zero_money))
        .cast(fx.MONEY)
        .alias("total_spend"),
        lo.alias("min_processed_at"),
        hi.alias("max_processed_at"),
        fx.day_span(lo, hi).alias("total_days"),
    ]


def user_stats_merge(snapshot: DataFrame, staging: DataFrame) -> DataFrame:
    """Documented merge of staged rows into the stored summary; one row per stored row.

    Totals add, the time range widens, and contact details come from the
    staged row only when its last order is later than the stored one (or the
    stored one is unknown). Stored rows without a staged one stay as they are.
    """
    t, s = snapshot.alias("t"), staging.alias("s")
    joined = t.join(s, F.col("t.user_id").eqNullSafe(F.col("s.user_id")), "left")
    matched = F.col("s.total_orders").isNotNull()
    newer = matched & (
        F.col("t.max_processed_at").isNull() | (F.col("s.max_processed_at") > F.col("t.max_processed_at"))
    )
    merged = F.struct(*_merged_columns("t", "s", F.coalesce(newer, F.lit(False))))
    stored = F.struct(*[F.col(f"t.{f}") for f in SUMMARY_COLUMNS])
    return joined.select(F.when(matched, merged).otherwise(stored).alias("r")).select("r.*")


def user_stats_merge_literal(snapshot: DataFrame, staging: DataFrame) -> DataFrame:
    """The stored update statement as written: CASE without ELSE erases values; plain equality.

    Kept for parity checks against the old loader's tables; loads use the
    documented merge.
    """
    t, s = snapshot.alias("t"), staging.alias("s")
    joined = t.join(s, F.col("t.user_id") == F.col("s.user_id"), "left")
    matched = F.col("s.user_id").isNotNull()
    newer = F.col("s.max_processed_at") > F.col("t.max_processed_at")
    earlier = F.col("s.min_processed_at") < F.col("t.min_processed_at")

    def pick(cond: Column, staged: Column, stored: Column) -> Column:
        return F.when(~matched, stored).when(cond, staged)

    lo = pick(earlier, F.col("s.min_processed_at"), F.col("t.min_processed_at"))
    hi = pick(newer, F.col("s.max_processed_at"), F.col("t.max_processed_at"))
    return joined.select(
        F.col("t.user_id").alias("user_id"),
        *[pick(newer, F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c) for c in fx.USER_ATTRS],
        F.when(matched, F.col("t.total_orders") + F.col("s.total_orders")).otherwise(F.col("t.total_orders")).alias("total_orders"),
        F.when(matched, (F.col("t.total_spend") + F.col("s.total_spend")).cast(fx.MONEY))
        .otherwise(F.col("t.total_spend"))
        .alias("total_spend"),
        lo.alias("min_processed_at"),
        hi.alias("max_processed_at"),
        fx.day_span(lo, hi).alias("total_days"),
    )


def refresh_summary(snapshot: DataFrame) -> DataFrame:
    """A stored summary as a load leaves it: missing totals as zero, day spans recomputed.

    The same values ``user_stats_upsert`` gives a stored row with no new
    orders, as a projection (no join).
    """
    zero_money = F.lit(0).cast(fx.MONEY)
    return snapshot.select(
        "user_id",
        *fx.USER_ATTRS,
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_spend"), zero_money).cast(fx.MONEY).alias("total_spend"),
        "min_processed_at",
        "max_processed_at",
        fx.day_span("min_processed_at", "max_processed_at").alias("total_days"),
    )


def user_stats_upsert(
    snapshot: DataFrame, staged: DataFrame, keep_origin: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Next summary snapshot: new buyers inserted, known ones merged, day spans refreshed.

    One full outer join on the null-safe user id; equal to the anti-join
    insert plus the documented merge. With ``keep_origin`` the result also
    says whether each row had a stored row (``stored_row``) and a staged one
    (``staged_row``), which is how a load counts inserts and updates; ``carry``
    names staged columns passed through (such as the batch of each staged row).
    """
    t, s = snapshot.alias("t"), staged.alias("s")
    joined = t.join(s, F.col("t.user_id").eqNullSafe(F.col("s.user_id")), "full_outer")
    has_stored = F.col("t.total_orders").isNotNull()
    has_staged = F.col("s.total_orders").isNotNull()
    take_staged = has_staged & (
        ~has_stored | F.col("t.max_processed_at").isNull() | (F.col("s.max_processed_at") > F.col("t.max_processed_at"))
    )
    cols = _merged_columns("t", "s", F.coalesce(take_staged, F.lit(False))) + [F.col(f"s.{c}").alias(c) for c in carry]
    if keep_origin:
        cols += [has_stored.alias("stored_row"), has_staged.alias("staged_row")]
    return joined.select(*cols)


# --- jobs over a folder of tables -------------------------------------------------


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_feed(spark, folder)


def user_stats_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_stats_build(_feed(spark, folder))


def user_total_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_total_orders(_feed(spark, folder))


def user_total_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_total_spend(_feed(spark, folder))


def user_first_last_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_first_last_order(_feed(spark, folder))


def user_total_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_total_days(_feed(spark, folder))


def user_latest_attrs_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_latest_attrs(_feed(spark, folder))


def user_first_seen_attrs_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_first_seen_attrs(_feed(spark, folder))


def user_item_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_item_totals(_feed(spark, folder))


def total_items_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_items_histogram(_feed(spark, folder))


def user_stats_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_stats_as_of(_feed(spark, folder))


def new_users_anti_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_users_anti_join(_feed(spark, folder), tables.loaded_orders(spark, folder), tables.user_snapshot(spark, folder))


def _staging(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    snapshot = tables.user_snapshot(spark, folder)
    staged = staged_summary(_feed(spark, folder), tables.loaded_orders(spark, folder))
    return snapshot, existing_users_semi_join(staged, snapshot)


def user_stats_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    snapshot, staging = _staging(spark, folder)
    return user_stats_merge(snapshot, staging)


def user_stats_merge_literal_job(spark: SparkSession, folder: str) -> DataFrame:
    snapshot, staging = _staging(spark, folder)
    return user_stats_merge_literal(snapshot, staging)


# --- SQL statements of the results (DuckDB) ---------------------------------------

_SIMPLE_AGG = """SELECT user_id, count(*) AS total_orders, CAST(sum(price) AS DECIMAL(18,2)) AS total_spend,
  min(processed_utc) AS min_processed_at, max(processed_utc) AS max_processed_at"""

USER_STATS_BUILD_SQL = f"""WITH {rs.COUNTED_ORDERS}
{rs.user_aggregate('counted')}"""

USER_TOTAL_ORDERS_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT user_id, count(*) AS total_orders FROM counted GROUP BY user_id"""

USER_TOTAL_SPEND_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT user_id, CAST(sum(price) AS DECIMAL(18,2)) AS total_spend FROM counted GROUP BY user_id"""

USER_FIRST_LAST_ORDER_SQL = f"""SELECT user_id, min({rs.utc('processed_at')}) AS min_processed_at,
  max({rs.utc('processed_at')}) AS max_processed_at
FROM order_feed WHERE {rs.VALID_ORDER} GROUP BY user_id"""

USER_TOTAL_DAYS_SQL = f"""SELECT *, {rs.day_span('min_processed_at', 'max_processed_at')} AS total_days
FROM ({USER_FIRST_LAST_ORDER_SQL})"""

USER_LATEST_ATTRS_SQL = f"""SELECT user_id, customer_locale, buyer_accepts_marketing, contact_email, phone
FROM ({USER_STATS_BUILD_SQL})"""

USER_FIRST_SEEN_ATTRS_SQL = f"""SELECT user_id,
  arg_min_null(customer_locale, (batch_id, entry_idx, order_pos)) AS customer_locale,
  arg_min_null(buyer_accepts_marketing, (batch_id, entry_idx, order_pos)) AS buyer_accepts_marketing,
  arg_min_null(contact_email, (batch_id, entry_idx, order_pos)) AS contact_email,
  arg_min_null(phone, (batch_id, entry_idx, order_pos)) AS phone
FROM order_feed WHERE {rs.VALID_ORDER} GROUP BY user_id"""

USER_ITEM_TOTALS_SQL = f"""WITH {rs.COUNTED_ORDERS}
SELECT user_id, CAST(sum(len(line_items)) AS BIGINT) AS total_line_items,
  CAST(sum(coalesce(list_sum(list_transform(line_items, lambda x: coalesce(x.quantity, 0))), 0)) AS BIGINT) AS total_items
FROM counted GROUP BY user_id"""

TOTAL_ITEMS_HISTOGRAM_SQL = f"""SELECT total_items, count(*) AS n_users FROM ({USER_ITEM_TOTALS_SQL}) GROUP BY total_items"""

USER_STATS_AS_OF_SQL = f"""WITH {rs.COUNTED_ORDERS}
{_SIMPLE_AGG}, {rs.day_span('min(processed_utc)', 'max(processed_utc)')} AS total_days
FROM counted WHERE processed_utc < TIMESTAMP '2018-01-01 00:00:00' GROUP BY user_id"""

_STAGED = f"""WITH {rs.NEW_COUNTED_ORDERS},
staged AS ({rs.user_aggregate('new_orders')})"""

NEW_USERS_ANTI_JOIN_SQL = f"""WITH {rs.NEW_COUNTED_ORDERS}
SELECT user_id, count(*) AS n_orders FROM new_orders n
WHERE NOT EXISTS (SELECT 1 FROM user_snapshot u WHERE u.user_id IS NOT DISTINCT FROM n.user_id)
GROUP BY user_id"""

EXISTING_USERS_SEMI_JOIN_SQL = f"""{_STAGED}
SELECT * FROM staged s WHERE EXISTS (SELECT 1 FROM user_snapshot u WHERE u.user_id IS NOT DISTINCT FROM s.user_id)"""

USER_STATS_MERGE_SQL = f"""{_STAGED}
SELECT t.user_id,
  CASE WHEN s.total_orders IS NOT NULL AND (t.max_processed_at IS NULL OR s.max_processed_at > t.max_processed_at)
       THEN s.customer_locale ELSE t.customer_locale END AS customer_locale,
  CASE WHEN s.total_orders IS NOT NULL AND (t.max_processed_at IS NULL OR s.max_processed_at > t.max_processed_at)
       THEN s.buyer_accepts_marketing ELSE t.buyer_accepts_marketing END AS buyer_accepts_marketing,
  CASE WHEN s.total_orders IS NOT NULL AND (t.max_processed_at IS NULL OR s.max_processed_at > t.max_processed_at)
       THEN s.contact_email ELSE t.contact_email END AS contact_email,
  CASE WHEN s.total_orders IS NOT NULL AND (t.max_processed_at IS NULL OR s.max_processed_at > t.max_processed_at)
       THEN s.phone ELSE t.phone END AS phone,
  CASE WHEN s.total_orders IS NULL THEN t.total_orders ELSE coalesce(t.total_orders, 0) + s.total_orders END AS total_orders,
  CASE WHEN s.total_orders IS NULL THEN t.total_spend ELSE CAST(coalesce(t.total_spend, 0) + coalesce(s.total_spend, 0) AS DECIMAL(18,2)) END AS total_spend,
  least(timezone('UTC', t.min_processed_at), s.min_processed_at) AS min_processed_at,
  greatest(timezone('UTC', t.max_processed_at), s.max_processed_at) AS max_processed_at,
  CASE WHEN s.total_orders IS NULL THEN t.total_days ELSE {rs.day_span("least(timezone('UTC', t.min_processed_at), s.min_processed_at)", "greatest(timezone('UTC', t.max_processed_at), s.max_processed_at)")} END AS total_days
FROM user_snapshot t LEFT JOIN staged s ON t.user_id IS NOT DISTINCT FROM s.user_id"""

USER_STATS_MERGE_LITERAL_SQL = f"""{_STAGED},
m AS (
  SELECT t.user_id, s.user_id IS NOT NULL AS matched,
    s.max_processed_at > timezone('UTC', t.max_processed_at) AS newer,
    s.min_processed_at < timezone('UTC', t.min_processed_at) AS earlier,
    t.customer_locale AS t_locale, s.customer_locale AS s_locale,
    t.buyer_accepts_marketing AS t_bam, s.buyer_accepts_marketing AS s_bam,
    t.contact_email AS t_email, s.contact_email AS s_email, t.phone AS t_phone, s.phone AS s_phone,
    t.total_orders AS t_orders, s.total_orders AS s_orders, t.total_spend AS t_spend, s.total_spend AS s_spend,
    timezone('UTC', t.min_processed_at) AS t_min, s.min_processed_at AS s_min,
    timezone('UTC', t.max_processed_at) AS t_max, s.max_processed_at AS s_max
  FROM user_snapshot t LEFT JOIN staged s ON t.user_id = s.user_id),
r AS (
  SELECT user_id,
    CASE WHEN NOT matched THEN t_locale WHEN newer THEN s_locale END AS customer_locale,
    CASE WHEN NOT matched THEN t_bam WHEN newer THEN s_bam END AS buyer_accepts_marketing,
    CASE WHEN NOT matched THEN t_email WHEN newer THEN s_email END AS contact_email,
    CASE WHEN NOT matched THEN t_phone WHEN newer THEN s_phone END AS phone,
    CASE WHEN matched THEN t_orders + s_orders ELSE t_orders END AS total_orders,
    CAST(CASE WHEN matched THEN t_spend + s_spend ELSE t_spend END AS DECIMAL(18,2)) AS total_spend,
    CASE WHEN NOT matched THEN t_min WHEN earlier THEN s_min END AS min_processed_at,
    CASE WHEN NOT matched THEN t_max WHEN newer THEN s_max END AS max_processed_at
  FROM m)
SELECT *, {rs.day_span('min_processed_at', 'max_processed_at')} AS total_days FROM r"""

USER_STATS_UPSERT_SQL = f"""{_STAGED},
j AS (
  SELECT coalesce(t.user_id, s.user_id) AS user_id,
    s.total_orders IS NOT NULL AND (t.total_orders IS NULL OR t.max_processed_at IS NULL
      OR s.max_processed_at > timezone('UTC', t.max_processed_at)) AS take_staged,
    t.customer_locale AS t_locale, s.customer_locale AS s_locale,
    t.buyer_accepts_marketing AS t_bam, s.buyer_accepts_marketing AS s_bam,
    t.contact_email AS t_email, s.contact_email AS s_email, t.phone AS t_phone, s.phone AS s_phone,
    coalesce(t.total_orders, 0) + coalesce(s.total_orders, 0) AS total_orders,
    CAST(coalesce(t.total_spend, 0) + coalesce(s.total_spend, 0) AS DECIMAL(18,2)) AS total_spend,
    least(timezone('UTC', t.min_processed_at), s.min_processed_at) AS min_processed_at,
    greatest(timezone('UTC', t.max_processed_at), s.max_processed_at) AS max_processed_at
  FROM user_snapshot t FULL OUTER JOIN staged s ON t.user_id IS NOT DISTINCT FROM s.user_id)
SELECT user_id,
  CASE WHEN take_staged THEN s_locale ELSE t_locale END AS customer_locale,
  CASE WHEN take_staged THEN s_bam ELSE t_bam END AS buyer_accepts_marketing,
  CASE WHEN take_staged THEN s_email ELSE t_email END AS contact_email,
  CASE WHEN take_staged THEN s_phone ELSE t_phone END AS phone,
  total_orders, total_spend, min_processed_at, max_processed_at,
  {rs.day_span('min_processed_at', 'max_processed_at')} AS total_days
FROM j"""
