"""What changed over time: prices since the last sale, and orders since they were last sent.

Both compare a row with an earlier one of the same variant or order through
the helpers of ``sequence``, so a variant or order id with a large share of all
rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.functions import sql_statements as rs
from tillroll.operators import cleaning
from tillroll.operators.sequence import with_latest, with_previous

# Where a record stands in the feed; all its other columns are its content.
_PLACE = ("id", "batch_id", "file_name", "entry_idx", "order_pos")


def price_at_order_time(feed: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each line of the counted feed orders with the last price at which its variant was sold before.

    ``orders`` and ``lines`` are the stored tables. A stored sale takes place at
    the earliest time stored for its order; of several at one instant the
    highest price counts. Lines without a variant or a real order time have no
    earlier price.
    """
    items = F.arrays_zip(F.col("line_items.variant_id").alias("variant_id"), F.col("line_items.price").alias("price"))
    counted = cleaning.counted_orders(feed.withColumn("items", items), ("batch_id", "entry_idx", "order_pos", "total_price", "processed_at", "items"))
    asked = counted.select("order_id", F.col("processed_utc").alias("at"), F.posexplode("items").alias("line_pos", "item")).select(
        F.col("item.variant_id").alias("variant_id"), "at", F.lit(0).alias("sold"), "order_id", "line_pos",
        fx.to_money("item.price").alias("order_price"), F.lit(None).cast(fx.MONEY).alias("stored_price"),
    )
    times = orders.groupBy("order_id").agg(F.min("processed_at").alias("at")).where("at is not null")
    sales = lines.where("variant_id is not null and price is not null").join(times, "order_id")
    sales = sales.groupBy("variant_id", "at").agg(F.max("price").alias("stored_price")).select(
        "variant_id", "at", F.lit(1).alias("sold"), F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("int").alias("line_pos"),
        F.lit(None).cast(fx.MONEY).alias("order_price"), "stored_price",
    )
    findable = F.col("variant_id").isNotNull() & F.col("at").isNotNull()
    # At the same instant, lines come before sales, so that only earlier sales are found.
    both = asked.where(findable).unionByName(sales).withColumn("stored_at", F.col("at"))
    found = with_latest(both, "variant_id", ["at", "sold", "order_id", "line_pos"], F.col("sold") == 1, ["stored_price", "stored_at"])
    found = found.where("sold = 0").select(
        "order_id", "line_pos", "variant_id", "order_price", F.col("latest_stored_price").alias("stored_price"), F.col("latest_stored_at").alias("stored_at")
    )
    other = asked.where(~findable).select("order_id", "line_pos", "variant_id", "order_price", "stored_price", F.lit(None).cast("timestamp").alias("stored_at"))
    return found.unionByName(other)


def order_field_changes(feed: DataFrame) -> DataFrame:
    """One row per field that differs between a record of an order and the one of the same order before it.

    All records with an id count, valid or not, in arrival order. Values are
    compared and shown as delivered; changed line items are named only.
    """
    again = feed.where("id is not null").groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    content = [c for c in feed.columns if c not in _PLACE]
    versions = feed.join(again, "id", "left_semi").select("id", *cleaning.POSITION, *content, F.lit(True).alias("sent"))
    linked = with_previous(versions, "id", cleaning.POSITION, ["sent", *content]).where("prev_sent")
    shown = lambda c, name: F.lit(None).cast("string") if c == "line_items" else F.col(name).cast("string")
    fields = [
        F.struct(
            (~F.col(c).eqNullSafe(F.col(f"prev_{c}"))).alias("changed"),
            F.lit(c).alias("field_name"),
            shown(c, f"prev_{c}").alias("old_value"),
            shown(c, c).alias("new_value"),
        )
        for c in content
    ]
    changes = linked.select(F.col("id").alias("order_id"), *cleaning.POSITION, F.explode(F.array(*fields)).alias("f")).where("f.changed")
    return changes.select("order_id", *cleaning.POSITION, "f.field_name", "f.old_value", "f.new_value")


# --- jobs over a folder of tables -------------------------------------------------


def price_at_order_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_at_order_time(tables.order_feed(spark, folder), tables.loaded_orders(spark, folder), tables.loaded_line_items(spark, folder))


def order_field_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_field_changes(tables.order_feed(spark, folder))


# --- SQL statements of the results (DuckDB) ---------------------------------------

PRICE_AT_ORDER_TIME_SQL = f"""WITH {rs.COUNTED_ORDERS},
asked AS (SELECT id AS order_id, processed_utc, unnest(line_items) AS li, unnest(range(len(line_items))) AS line_pos FROM counted),
times AS (SELECT order_id, timezone('UTC', min(processed_at)) AS stored_at FROM loaded_orders GROUP BY order_id HAVING min(processed_at) IS NOT NULL),
sales AS (SELECT variant_id, stored_at, max(price) AS stored_price FROM loaded_line_items JOIN times USING (order_id)
  WHERE variant_id IS NOT NULL AND price IS NOT NULL GROUP BY variant_id, stored_at)
SELECT a.order_id, a.line_pos, a.li.variant_id AS variant_id, {rs.money('a.li.price')} AS order_price, s.stored_price, s.stored_at
FROM asked a ASOF LEFT JOIN sales s ON a.li.variant_id = s.variant_id AND a.processed_utc > s.stored_at"""

_CONTENT = (
    "user_id", "email", "contact_email", "phone", "number", "order_number", "checkout_id", *fx.MONEY_FIELDS,
    "confirmed", "buyer_accepts_marketing", *fx.TIME_FIELDS, "customer_locale", "note", "line_items",
)
ORDER_FIELD_CHANGES_SQL = "WITH v AS (SELECT *, lag(batch_id) OVER w AS sent, {lags} FROM order_feed WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY batch_id, entry_idx, order_pos)) {changes}".format(
    lags=", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _CONTENT),
    changes=" UNION ALL ".join(
        f"SELECT id AS order_id, batch_id, entry_idx, order_pos, '{c}' AS field_name, "
        + ("NULL AS old_value, NULL AS new_value" if c == "line_items" else f"CAST(prev_{c} AS VARCHAR) AS old_value, CAST({c} AS VARCHAR) AS new_value")
        + f" FROM v WHERE sent IS NOT NULL AND {c} IS DISTINCT FROM prev_{c}"
        for c in _CONTENT
    ),
)
