"""What sells, and what sells together.

A basket is the set of distinct non-null variant ids of one counted order.
Pair counting prunes first (a pair can only reach ``min_orders`` if both of its
variants do), so pairs are formed only from frequent variants; the pairs of an
order are generated one at a time in the JVM and counted with a partial
aggregate. Sets of any size use Spark ML's parallel FP-growth, which is exact
for every set at or above the support threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning
from tillroll.operators.narrow import BROADCAST_ROWS, settled
from tillroll.operators.sequence import with_row_number
from tillroll.session import work_root

_ORDER_COLS = ("batch_id", "entry_idx", "order_pos", "total_price", "processed_at", "line_items")


def basket(items: str = "line_items") -> Column:
    """Sorted distinct non-null variant ids of an order's lines."""
    ids = F.transform(items, lambda x: x["variant_id"])
    return F.array_sort(F.array_distinct(F.filter(ids, lambda v: v.isNotNull())))


def baskets(feed: DataFrame) -> DataFrame:
    """One row per counted order: ``order_id`` and its ``items`` basket."""
    return cleaning.counted_orders(feed, _ORDER_COLS).select("order_id", basket().alias("items"))


def order_lines(feed: DataFrame) -> DataFrame:
    c = cleaning.counted_orders(feed, _ORDER_COLS)
    return c.select("order_id", F.explode("line_items").alias("li")).select(
        "order_id", F.col("li.variant_id").alias("variant_id"), F.col("li.quantity").alias("quantity")
    )


def top_variants_by_units(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` variants with the most units sold (ties to the smaller id), with their order counts.

    Units are first summed per (variant, order), so the distinct order count
    needs no distinct aggregate; the top ``k`` is a per-partition top-k merge.
    """
    per_order = (
        order_lines(feed)
        .where(F.col("variant_id").isNotNull())
        .groupBy("variant_id", "order_id")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("u"))
    )
    totals = per_order.groupBy("variant_id").agg(F.sum("u").cast("bigint").alias("units"), F.count("*").alias("n_orders"))
    top = totals.orderBy(F.desc("units"), F.asc("variant_id")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("units"), F.asc("variant_id"))).cast("int").alias("rank"),
        "variant_id",
        "units",
        "n_orders",
    )


def variant_pair_counts(feed: DataFrame, min_orders: int = 5) -> DataFrame:
    """Unordered pairs of different variants bought together in at least ``min_orders`` orders."""
    work_root(feed.sparkSession)
    # Distinct (order, variant) pairs, materialised once: both the frequency count and
    # the pruning join below read them, and the de-duplication behind them runs once.
    single = baskets(feed).select("order_id", F.explode("items").alias("variant_id")).checkpoint()
    frequent = single.groupBy("variant_id").count().where(F.col("count") >= min_orders).select("variant_id")
    kept = (
        single.join(frequent, "variant_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("variant_id")).alias("items"))
        .where(F.size("items") >= 2)
    )
    # One explode per side, so that the pairs of a very large order stream out one by one.
    firsts = kept.select("items", F.posexplode("items").alias("i", "variant_a"))
    later = F.slice("items", F.col("i") + 2, F.size("items"))
    return (
        firsts.select("variant_a", F.explode(later).alias("variant_b"))
        .groupBy("variant_a", "variant_b")
        .agg(F.count("*").alias("n_orders"))
        .where(F.col("n_orders") >= min_orders)
    )


def frequent_variant_sets(feed: DataFrame, min_orders: int = 10) -> DataFrame:
    """Every non-empty set of variants contained in at least ``min_orders`` orders (parallel FP-growth)."""
    from pyspark.ml.fpm import FPGrowth

    b = baskets(feed)
    n = b.count()
    if n == 0:
        return b.sparkSession.createDataFrame([], "items array<bigint>, n_orders bigint")
    # FP-growth keeps sets with count >= ceil(minSupport * n); half an order below the
    # threshold makes that exactly min_orders despite floating point, and the filter restates it.
    model = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / n, minConfidence=1.0).fit(b)
    return model.freqItemsets.where(F.col("freq") >= min_orders).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("n_orders")
    )


def approx_variant_heavy_hitters(feed: DataFrame, share: float = 0.0075) -> DataFrame:
    """Variants whose units are at least ``share`` of all units.

    Units per variant come from one partial aggregate (memory per task bounded
    by the catalogue, not the feed), and the total from that small table, so
    the estimates are exact; ``share`` sits between the must-report (1%) and
    must-not-report (0.5%) bounds.
    """
    work_root(feed.sparkSession)
    totals = (
        order_lines(feed)
        .groupBy("variant_id")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units_est"))
    ).checkpoint()
    grand = totals.agg(F.sum("units_est")).first()[0] or 0
    return totals.where(F.col("variant_id").isNotNull() & (F.col("units_est") >= F.lit(share * grand)))


def line_item_price_drift(feed: DataFrame) -> DataFrame:
    """Per variant and file month: lines sold and the lowest, highest and median unit price.

    The median is exact; its aggregate keeps one counter per distinct price of
    the group, which stays small because a variant has few prices in a month.
    """
    c = cleaning.counted_orders(feed, (*_ORDER_COLS, "file_name"))
    lines = c.select("year_month", F.explode("line_items").alias("li")).select(
        "year_month", F.col("li.variant_id").alias("variant_id"), fx.to_money(F.col("li.price")).alias("price")
    )
    return (
        lines.where(F.col("variant_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("variant_id", "year_month")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.median("price").cast("double").alias("median_price"),
        )
    )


def numbered_baskets(feed: DataFrame) -> DataFrame:
    """Each buyer's baskets, ``turn`` counting them in order of time; orders without a buyer, a variant or a real time are left out."""
    counted = cleaning.counted_orders(feed, ("user_id", *_ORDER_COLS)).select("user_id", "processed_utc", *cleaning.POSITION, basket().alias("items"))
    counted = counted.where("user_id is not null and processed_utc is not null and size(items) > 0")
    return with_row_number(counted, "user_id", ["processed_utc", *cleaning.POSITION], "turn")


def purchase_sequences(feed: DataFrame, min_buyers: int = 10) -> DataFrame:
    """Sequences of two or more variants that at least ``min_buyers`` buyers bought in consecutive orders.

    Sequences grow by one variant a round: two that were bought one order apart
    and overlap in all but their ends are joined, if both are frequent. A buyer
    with very many orders is spread over tasks by order number. Orders without a
    buyer, a variant or a real order time are left out.
    """
    work_root(feed.sparkSession)
    found = numbered_baskets(feed).select("user_id", "turn", F.explode("items").alias("v")).select("user_id", "turn", F.array("v").alias("variants"))
    frequent = []
    while True:
        buyers = found.select("user_id", "variants").distinct().groupBy("variants").agg(F.count("*").alias("n_buyers"))
        often = buyers.where(F.col("n_buyers") >= min_buyers).checkpoint()
        frequent.append(often)
        if often.isEmpty():
            break
        kept = found.join(often.select("variants"), "variants", "left_semi").checkpoint()
        left = kept.select("user_id", (F.col("turn") + 1).alias("next"), F.col("variants").alias("left"), F.expr("slice(variants, 2, size(variants))").alias("shared"))
        right = kept.select("user_id", F.col("turn").alias("next"), F.element_at("variants", -1).alias("last"), F.expr("slice(variants, 1, size(variants) - 1)").alias("shared"))
        joined = left.join(right, ["user_id", "next", "shared"])
        found = joined.select("user_id", (F.col("next") - 1).alias("turn"), F.array_append("left", F.col("last")).alias("variants")).checkpoint()
    return reduce(DataFrame.unionByName, frequent[1:], frequent[0].limit(0))


def followed_variants(bought: DataFrame) -> DataFrame:
    """``(variant_a, variant_b, n_buyers)``: buyers who bought ``variant_b`` in the order right after one with ``variant_a``.

    ``bought`` has ``user_id``, ``turn`` and ``items``. Orders meet by buyer and
    number, so a buyer with very many orders is spread over the tasks.
    """
    after = bought.select("user_id", (F.col("turn") - 1).alias("turn"), F.col("items").alias("next_items"))
    pairs = bought.join(after, ["user_id", "turn"]).select("user_id", F.explode("items").alias("variant_a"), "next_items")
    pairs = pairs.select("user_id", "variant_a", F.explode("next_items").alias("variant_b")).distinct()
    return pairs.groupBy("variant_a", "variant_b").agg(F.count("*").alias("n_buyers"))


def variant_importance(feed: DataFrame, passed_on: float = 0.85, error: float = 5e-7) -> DataFrame:
    """``(variant_id, score)``: how much each variant leads to further purchases, directly or through others.

    A variant passes the share ``passed_on`` of its score back to the variants
    bought one order earlier, by their numbers of buyers, or to all alike if
    there are none; the rest of all scores is dealt out evenly. Scores add up
    to 1. They are stepped until each is within ``error`` of its limit: a step
    shrinks the distance by ``passed_on`` at least, so the last change bounds
    what is left.
    """
    bought = settled(numbered_baskets(feed).select("user_id", "turn", "items"))
    links = settled(followed_variants(bought))
    led = links.groupBy(F.col("variant_b").alias("variant_id")).agg(F.sum("n_buyers").alias("led"))
    variants = settled(bought.select(F.explode("items").alias("variant_id")).distinct().join(led, "variant_id", "left"))
    n = variants.count()
    scores = variants.withColumn("score", F.lit(1 / max(n, 1)))
    change = float("inf")
    while n:
        given = scores.where("led > 0").select(F.col("variant_id").alias("variant_b"), (F.col("score") / F.col("led")).alias("part"))
        given = F.broadcast(given) if n <= BROADCAST_ROWS else given
        back = links.join(given, "variant_b").groupBy(F.col("variant_a").alias("variant_id")).agg(F.sum(F.col("n_buyers") * F.col("part")).alias("back"))
        stepped = settled(scores.withColumnRenamed("score", "before").join(back, "variant_id", "left").fillna(0.0, ["back"]))
        even = (1 - passed_on * stepped.agg(F.sum("back")).first()[0]) / n
        stepped = stepped.withColumn("score", passed_on * F.col("back") + even)
        last, change = change, stepped.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = stepped.select("variant_id", "led", "score")
        # A change that no longer shrinks is rounding.
        if change * passed_on / (1 - passed_on) <= error * (1 - passed_on) / n or change > (1 + passed_on) / 2 * last:
            break
    return scores.select("variant_id", "score")


# --- jobs over a folder of tables -------------------------------------------------


def variant_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    return variant_importance(tables.order_feed(spark, folder))


def purchase_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_sequences(tables.order_feed(spark, folder))


def top_variants_by_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_variants_by_units(tables.order_feed(spark, folder))


def variant_pair_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return variant_pair_counts(tables.order_feed(spark, folder))


def frequent_variant_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_variant_sets(tables.order_feed(spark, folder))


def line_item_price_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_item_price_drift(tables.order_feed(spark, folder))


def approx_variant_heavy_hitters_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_variant_heavy_hitters(tables.order_feed(spark, folder))


# --- SQL statements of the results (DuckDB) ---------------------------------------

_BASKETS = f"""{rs.COUNTED_ORDERS},
b AS (SELECT id AS order_id, list_distinct(list_filter(list_transform(line_items, lambda x: x.variant_id), lambda v: v IS NOT NULL)) AS items
      FROM counted),
s AS (SELECT order_id, unnest(items) AS v FROM b)"""

TOP_VARIANTS_BY_UNITS_SQL = f"""WITH {rs.COUNTED_ORDERS},
l AS (SELECT id AS order_id, unnest(line_items) AS li FROM counted),
t AS (SELECT li.variant_id AS variant_id, CAST(sum(coalesce(li.quantity, 0)) AS BIGINT) AS units,
        count(DISTINCT order_id) AS n_orders
      FROM l WHERE li.variant_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC, variant_id) AS INTEGER) AS rank, variant_id, units, n_orders
FROM t ORDER BY units DESC, variant_id LIMIT 20"""

VARIANT_PAIR_COUNTS_SQL = f"""WITH {_BASKETS}
SELECT x.v AS variant_a, y.v AS variant_b, count(*) AS n_orders
FROM s x JOIN s y ON x.order_id = y.order_id AND x.v < y.v
GROUP BY 1, 2 HAVING count(*) >= 5"""

LINE_ITEM_PRICE_DRIFT_SQL = f"""WITH {rs.COUNTED_ORDERS},
l AS (SELECT {rs.month_label('file_name')} AS year_month, unnest(line_items) AS li FROM counted),
p AS (SELECT li.variant_id AS variant_id, year_month, {rs.money('li.price')} AS price FROM l)
SELECT variant_id, year_month, count(*) AS n_lines, min(price) AS min_price, max(price) AS max_price,
  CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price
FROM p WHERE variant_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2"""
