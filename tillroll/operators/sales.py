"""Revenue by line and by any mix of dimensions, for analysts' reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning
from tillroll.session import new_work_dir

_BASIC = ("batch_id", "entry_idx", "order_pos", "file_name", "user_id", "total_price", "processed_at")
_DIMENSIONS = ("year_month", "customer_locale", "confirmed")


def revenue_cube(feed: DataFrame) -> DataFrame:
    """Orders, buyers and revenue by month, locale and confirmation, with all subtotals and the grand total.

    A dimension that a row totals over is null and has its flag set. Orders are
    first added up per buyer, so only those sums are repeated for the subtotals.
    """
    locale = F.nullif(F.lower(F.trim("customer_locale")), F.lit(""))
    counted = cleaning.counted_orders(feed, (*_BASIC, "customer_locale", "confirmed")).withColumn("customer_locale", locale)
    by_buyer = counted.groupBy(*_DIMENSIONS, "user_id").agg(F.count("*").alias("n"), F.sum("price").cast("decimal(38,2)").alias("spend"))
    flags = ("all_months", "all_locales", "all_confirmed")
    cube = by_buyer.cube(*_DIMENSIONS).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in zip(_DIMENSIONS, flags)],
        F.sum("n").alias("n_orders"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("spend").cast(fx.MONEY).alias("revenue"),
    )
    return cube.select(*_DIMENSIONS, *flags, "n_orders", "n_users", "revenue")


def _shared_out(rows: DataFrame, total: str, name: str) -> DataFrame:
    """Add the array ``name``: ``total`` split by the array ``weights`` into cents that add up to it.

    Each share is cut to whole cents. The cents left go one each to the shares
    that lost most, ties to the earlier one.
    """
    cents = f"cast(abs(100 * {total}) as decimal(19))"
    cut = f"""array_sort(transform(weights, (w, i) -> struct(
        -(({cents} * w) % whole) as lost, i as at, ({cents} * w) div whole as cents)))"""
    left = f"{cents} - aggregate(_cut, 0L, (s, x) -> s + x.cents)"
    shares = f"transform(_cut, (x, k) -> struct(x.at as at, x.cents + if(k < _left, 1, 0) as cents))"
    signed = f"transform(array_sort({shares}), x -> cast(sign({total}) * x.cents / 100 as decimal(18,2)))"
    return rows.withColumn("_cut", F.expr(cut)).withColumn("_left", F.expr(left)).withColumn(name, F.expr(signed)).drop("_cut", "_left")


def net_sales_lines(feed: DataFrame) -> DataFrame:
    """One row per sold line of the counted orders, with its share of the order's discount and tax.

    Both are split in proportion to the lines' values. Lines of negative value
    get none, and where no line has a value all get the same.
    """
    wanted = ("variant_id", "product_id", "quantity", "price")
    items = F.arrays_zip(*[F.col(f"line_items.{c}").alias(c) for c in wanted])
    counted = cleaning.counted_orders(feed.withColumn("items", items), (*_BASIC, "total_discounts", "total_tax", "items"))
    zero = F.lit(0).cast(fx.MONEY)
    valued = lambda x: F.struct(
        x["variant_id"].alias("variant_id"),
        x["product_id"].alias("product_id"),
        F.coalesce(x["quantity"], F.lit(0)).alias("quantity"),
        (F.coalesce(x["quantity"], F.lit(0)) * F.coalesce(fx.to_money(x["price"]), zero)).cast(fx.MONEY).alias("gross"),
    )
    rows = counted.where(F.size("items") > 0).select(
        "order_id", "year_month", "user_id", F.transform("items", valued).alias("items"),
        F.coalesce(fx.to_money("total_discounts"), zero).alias("discount"), F.coalesce(fx.to_money("total_tax"), zero).alias("tax"),
    )
    rows = rows.withColumn("weights", F.expr("transform(items, x -> cast(greatest(100 * x.gross, 0) as decimal(19)))"))
    rows = rows.withColumn("weights", F.expr("if(exists(weights, w -> w > 0), weights, transform(weights, w -> cast(1 as decimal(19))))"))
    rows = rows.withColumn("whole", F.expr("aggregate(weights, cast(0 as decimal(38)), (s, w) -> cast(s + w as decimal(38)))"))
    rows = _shared_out(_shared_out(rows, "discount", "discounts"), "tax", "taxes")
    lines = rows.select("order_id", "year_month", "user_id", F.posexplode(F.arrays_zip("items", "discounts", "taxes")).alias("line_pos", "l"))
    net = F.col("l.items.gross") - F.col("l.discounts") + F.col("l.taxes")
    return lines.select(
        "order_id", "line_pos", "year_month", "user_id", "l.items.variant_id", "l.items.product_id", "l.items.quantity", "l.items.gross",
        F.col("l.discounts").alias("discount"), F.col("l.taxes").alias("tax"), net.cast(fx.MONEY).alias("net"),
    )


# --- jobs over a folder of tables -------------------------------------------------


def revenue_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_cube(tables.order_feed(spark, folder))


def net_sales_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales table, split by month, and return it read back."""
    sold = net_sales_lines(tables.order_feed(spark, folder))
    path = new_work_dir(spark, "net_sales_lines")
    sold.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(path)
    return spark.read.schema(sold.schema).parquet(path).select(*sold.columns)


# --- SQL statements of the results (DuckDB) ---------------------------------------

REVENUE_CUBE_SQL = f"""WITH {rs.COUNTED_ORDERS},
c AS (SELECT {rs.month_label('file_name')} AS year_month, nullif(lower(trim(customer_locale)), '') AS customer_locale, confirmed, user_id, price FROM counted)
SELECT year_month, customer_locale, confirmed, grouping(year_month) = 1 AS all_months, grouping(customer_locale) = 1 AS all_locales,
  grouping(confirmed) = 1 AS all_confirmed, count(*) AS n_orders, count(DISTINCT user_id) AS n_users, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM c GROUP BY CUBE (year_month, customer_locale, confirmed) HAVING count(*) > 0"""


def _share_sql(total: str) -> str:
    cut = f"abs({total}) * w // whole"
    order = f"PARTITION BY order_id ORDER BY abs({total}) * w % whole DESC, line_pos"
    extra = f"CASE WHEN row_number() OVER ({order}) <= abs({total}) - sum({cut}) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END"
    return f"CAST(sign({total}) * ({cut} + {extra}) AS DECIMAL(18,0)) * 0.01"


_CENTS = "CAST(100 * coalesce({}, 0) AS HUGEINT)".format
NET_SALES_LINES_SQL = f"""WITH {rs.COUNTED_ORDERS},
l AS (SELECT id AS order_id, {rs.month_label('file_name')} AS year_month, user_id, {_CENTS(rs.money('total_discounts'))} AS d, {_CENTS(rs.money('total_tax'))} AS t,
  unnest(line_items) AS li, unnest(range(len(line_items))) AS line_pos FROM counted),
g AS (SELECT *, coalesce(li.quantity, 0) * coalesce({rs.money('li.price')}, 0) AS gross, greatest({_CENTS('gross')}, 0) AS own,
  CASE WHEN max(own) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE own END AS w FROM l),
h AS (SELECT *, CAST(sum(w) OVER (PARTITION BY order_id) AS HUGEINT) AS whole FROM g),
s AS (SELECT *, {_share_sql('d')} AS discount, {_share_sql('t')} AS tax FROM h)
SELECT order_id, line_pos, year_month, user_id, li.variant_id AS variant_id, li.product_id AS product_id, coalesce(li.quantity, 0) AS quantity,
  gross, discount, tax, gross - discount + tax AS net FROM s"""
