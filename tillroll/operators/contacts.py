"""Buyers' contact details and marketing consent over time.

A buyer's orders are compared with the one before and numbered by the
skew-safe helpers of ``sequence``, so an account with a tenth of all orders is
spread over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning
from tillroll.operators.sequence import with_previous, with_row_number

_INPUT = ("batch_id", "entry_idx", "order_pos", "user_id", "total_price", "processed_at", *fx.USER_ATTRS)


def user_contact_history(feed: DataFrame) -> DataFrame:
    """One row per period in which a buyer's orders carried the same four contact attributes.

    A period lasts from its first order to the start of the buyer's next one;
    the current one has no end. Of orders at the same instant, the first to
    arrive counts.
    """
    counted = cleaning.counted_orders(feed, _INPUT).where("user_id is not null and processed_utc is not null")
    details = F.min_by(F.struct(*fx.USER_ATTRS), fx.arrival_key())
    used = counted.groupBy("user_id", F.col("processed_utc").alias("at")).agg(details.alias("details"))
    used = used.select("user_id", "at", (-F.unix_micros("at")).alias("back"), "details.*")
    # How many orders are left from each one on; periods are told apart by it below.
    numbered = with_row_number(used, "user_id", ["back"], "left")
    linked = with_previous(numbered, "user_id", ["at"], ["at", *fx.USER_ATTRS])
    changed = reduce(or_, (~F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in fx.USER_ATTRS))
    starts = linked.where(F.col("prev_at").isNull() | changed).select(*numbered.columns)
    # Read backwards, the previous period is the one that follows.
    periods = with_previous(starts, "user_id", ["back"], ["at", "left"])
    return periods.select(
        "user_id",
        F.col("at").alias("valid_from"),
        F.col("prev_at").alias("valid_to"),
        *fx.USER_ATTRS,
        (F.col("left") - F.coalesce("prev_left", F.lit(0))).cast("bigint").alias("n_orders"),
    )


def user_contact_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_contact_history(tables.order_feed(spark, folder))


_DETAILS = ", ".join(fx.USER_ATTRS)

USER_CONTACT_HISTORY_SQL = f"""WITH {rs.COUNTED_ORDERS},
u AS (
  SELECT user_id, processed_utc, {_DETAILS}, ({_DETAILS}) AS details FROM counted
  WHERE user_id IS NOT NULL AND processed_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, processed_utc ORDER BY batch_id, entry_idx, order_pos) = 1),
c AS (SELECT *, CASE WHEN details IS NOT DISTINCT FROM lag(details) OVER w THEN 0 ELSE 1 END AS starts
      FROM u WINDOW w AS (PARTITION BY user_id ORDER BY processed_utc)),
p AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY processed_utc) AS period FROM c)
SELECT user_id, min(processed_utc) AS valid_from,
  lead(min(processed_utc)) OVER (PARTITION BY user_id ORDER BY period) AS valid_to, {_DETAILS}, count(*) AS n_orders
FROM p GROUP BY user_id, period, {_DETAILS}"""
