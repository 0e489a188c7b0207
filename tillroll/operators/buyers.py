"""Questions about buyers: how soon they return, who may be the same person, whom the newsletter may reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning
from tillroll.operators.graph import normalised_email
from tillroll.session import work_root


def reorder_survival(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of buyers who ordered again within n days of their first order, by the Kaplan-Meier estimate.

    Buyers with one order so far count as waiting up to the latest order of
    all, then leave the count. One row per wait at which someone reordered.
    """
    new = cleaning.drop_known(cleaning.valid_orders(feed), "id", orders.select(F.col("order_id").alias("id")))
    new = new.select("user_id", F.col("id").alias("order_id"), fx.to_utc("processed_at").alias("at"))
    both = orders.select("user_id", "order_id", F.col("processed_at").alias("at")).unionByName(new)
    work_root(feed.sparkSession)
    once = both.where("user_id is not null and at is not null").groupBy("user_id", "order_id").agg(F.min("at").alias("at")).checkpoint()
    latest = once.agg(F.max(F.unix_micros("at"))).first()[0]
    # Spark keeps two rows per buyer before it shuffles, so an account with very many orders stays small.
    turn = F.row_number().over(Window.partitionBy("user_id").orderBy("at", "order_id"))
    firsts = once.withColumn("turn", turn).where("turn <= 2").groupBy("user_id").agg(
        F.min(F.unix_micros("at")).alias("first"), F.max(F.unix_micros("at")).alias("second"), (F.count("*") == 2).alias("back")
    )
    until = F.when(F.col("back"), F.col("second")).otherwise(F.lit(latest))
    waits = firsts.groupBy(F.floor((until - F.col("first")) / fx.MICROS_PER_DAY).alias("days")).agg(
        F.count("*").alias("n"), F.count_if("back").alias("n_reordered")
    )
    # One row per day of waiting from here on.
    waits = waits.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("n_reordered > 0")
    left = F.product(1 - F.col("n_reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return waits.select("days", "at_risk", "n_reordered", (1 - left).alias("reordered_share"))


def _one_slip(a: str, b: str) -> Column:
    """True if one character added, removed or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = f"concat(substr({a}, 1, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2))"
    return F.expr(
        f"{a} != {b} and (levenshtein({a}, {b}, 1) = 1 or char_length({a}) = char_length({b}) and char_length({a}) > 1"
        f" and exists(sequence(1, char_length({a}) - 1), i -> {swapped} = {b}))"
    )


def likely_same_buyer(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Pairs of accounts whose contact emails are one typing slip apart, with both addresses.

    Two such addresses have a text in common that leaves out at most one
    character of each. Addresses meet on these texts only, and are then compared.
    """
    used = feed.select("user_id", "contact_email").unionByName(snapshot.select("user_id", "contact_email"))
    used = used.select("user_id", normalised_email().alias("email")).where("user_id is not null and email != ''").distinct()
    work_root(feed.sparkSession)
    used = used.checkpoint()
    without_one = "transform(sequence(1, char_length(email)), i -> xxhash64(concat(substr(email, 1, i - 1), substr(email, i + 1))))"
    shorter = used.select("email").distinct().select("email", F.explode(F.expr(f"array_distinct(array_append({without_one}, xxhash64(email)))")).alias("text"))
    other = shorter.select(F.col("email").alias("email_b"), "text")
    pairs = shorter.withColumnRenamed("email", "email_a").join(other, "text").where(F.col("email_a") < F.col("email_b"))
    pairs = pairs.where(_one_slip("email_a", "email_b")).select("email_a", "email_b").distinct()
    first = used.select(F.col("user_id").alias("a"), F.col("email").alias("email_a"))
    second = used.select(F.col("user_id").alias("b"), F.col("email").alias("email_b"))
    found = pairs.join(first, "email_a").join(second, "email_b").where("a != b")
    ahead = F.col("a") < F.col("b")
    pick = lambda x, y, name: F.when(ahead, F.col(x)).otherwise(F.col(y)).alias(name)
    return found.select(pick("a", "b", "user_a"), pick("b", "a", "user_b"), pick("email_a", "email_b", "email_a"), pick("email_b", "email_a", "email_b"))


def marketing_mailing_list(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every contact address whose answers at its latest time all accept marketing, across accounts and guests."""
    said = ("user_id", "contact_email", "customer_locale", "buyer_accepts_marketing")
    answers = feed.select(*said, fx.to_utc("processed_at").alias("at")).unionByName(snapshot.select(*said, F.col("max_processed_at").alias("at")))
    answers = answers.select("user_id", normalised_email().alias("email"), "at", "customer_locale", "buyer_accepts_marketing")
    answers = answers.where("email != '' and at is not null")
    locale = F.nullif(F.lower(F.trim("customer_locale")), F.lit(""))
    moments = answers.groupBy("email", "at").agg(
        F.bool_and(F.coalesce("buyer_accepts_marketing", F.lit(False))).alias("accepts"), F.min(locale).alias("customer_locale")
    )
    latest = moments.groupBy("email").agg(F.max("at").alias("consented_at"), F.max_by(F.struct("accepts", "customer_locale"), "at").alias("r"))
    users = answers.select("email", "user_id").distinct().groupBy("email").agg(F.count("user_id").alias("n_users"))
    return latest.where("r.accepts").join(users, "email").select(F.col("email").alias("contact_email"), "consented_at", "r.customer_locale", "n_users")


# --- jobs over a folder of tables -------------------------------------------------


def reorder_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_survival(tables.order_feed(spark, folder), tables.loaded_orders(spark, folder))


def likely_same_buyer_job(spark: SparkSession, folder: str) -> DataFrame:
    return likely_same_buyer(tables.order_feed(spark, folder), tables.user_snapshot(spark, folder))


def marketing_mailing_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return marketing_mailing_list(tables.order_feed(spark, folder), tables.user_snapshot(spark, folder))


# --- SQL statements of the results (DuckDB) ---------------------------------------

REORDER_SURVIVAL_SQL = f"""WITH o AS (
  SELECT user_id, order_id, timezone('UTC', processed_at) AS t FROM loaded_orders
  UNION ALL SELECT user_id, id, {rs.utc('processed_at')} FROM order_feed
  WHERE {rs.VALID_ORDER} AND id NOT IN (SELECT order_id FROM loaded_orders)),
d AS (SELECT user_id, order_id, min(t) AS t FROM o WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
b AS (SELECT list_sort(list(t)) AS ts, (SELECT max(t) FROM d) AS latest FROM d GROUP BY user_id),
w AS (SELECT (epoch_us(coalesce(ts[2], latest)) - epoch_us(ts[1])) // 86400000000 AS days, len(ts) > 1 AS back FROM b),
r AS (SELECT e.days, (SELECT count(*) FROM w WHERE w.days >= e.days) AS at_risk, count(*) AS n_reordered FROM w e WHERE back GROUP BY e.days)
SELECT *, 1 - product(1 - n_reordered / at_risk) OVER (ORDER BY days) AS reordered_share FROM r"""

_EMAIL = "lower(regexp_replace(contact_email, '^\\s+|\\s+$', '', 'g'))"

LIKELY_SAME_BUYER_SQL = f"""WITH u AS (
  SELECT DISTINCT user_id, {_EMAIL} AS email FROM
    (SELECT user_id, contact_email FROM order_feed UNION ALL SELECT user_id, contact_email FROM user_snapshot)
  WHERE user_id IS NOT NULL AND {_EMAIL} != '')
SELECT a.user_id AS user_a, b.user_id AS user_b, a.email AS email_a, b.email AS email_b
FROM u a JOIN u b ON a.user_id < b.user_id AND abs(len(a.email) - len(b.email)) < 2 AND damerau_levenshtein(a.email, b.email) = 1"""

MARKETING_MAILING_LIST_SQL = f"""WITH a AS (
  SELECT user_id, {_EMAIL} AS contact_email, {rs.utc('processed_at')} AS t, buyer_accepts_marketing AS yes, customer_locale FROM order_feed
  UNION ALL SELECT user_id, {_EMAIL}, timezone('UTC', max_processed_at), buyer_accepts_marketing, customer_locale FROM user_snapshot),
l AS (SELECT *, max(t) OVER (PARTITION BY contact_email) AS latest FROM a WHERE contact_email != '' AND t IS NOT NULL)
SELECT contact_email, latest AS consented_at, min(nullif(lower(trim(customer_locale)), '')) FILTER (t = latest) AS customer_locale,
  count(DISTINCT user_id) AS n_users
FROM l GROUP BY contact_email, latest HAVING bool_and(coalesce(yes, false)) FILTER (t = latest)"""
