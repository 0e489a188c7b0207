"""DuckDB SQL pieces that state the feed's rules independently of Spark.

Queries whose result can be written as plain SQL keep that SQL beside their
code, built from these pieces; the tests run it in DuckDB over the same
Parquet tables (registered as views under their table names) and compare.
"""

from __future__ import annotations

TIME_REGEX = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|[+-][0-9]{4}|Z)"
DECIMAL_REGEX = r"[+-]?[0-9]+(\.[0-9]+)?"


def valid_time(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{TIME_REGEX}'), false)"


def offset_min(c: str) -> str:
    return (
        f"(CASE WHEN substr({c}, 20, 1) = 'Z' THEN 0 ELSE "
        f"(CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({c}, 21, 2) AS INTEGER) * 60 + CAST(right({c}, 2) AS INTEGER)) END)"
    )


def utc(c: str) -> str:
    """UTC wall time (naive timestamp) of offset time text, or NULL."""
    return (
        f"(CASE WHEN {valid_time(c)} THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
        f"- to_minutes({offset_min(c)}) END)"
    )


def valid_money(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{DECIMAL_REGEX}'), false)"


def money(c: str) -> str:
    return f"(CASE WHEN {valid_money(c)} THEN TRY_CAST({c} AS DECIMAL(18,2)) END)"


def month_label(c: str) -> str:
    return f"(substr({c}, 1, 4) || '_' || substr({c}, 6, 2))"


def day_span(lo: str, hi: str) -> str:
    return f"(CAST(floor((epoch_us({hi}) - epoch_us({lo})) / 86400000000) AS BIGINT) + 1)"


VALID_ORDER = (
    f"(id IS NOT NULL AND {valid_time('processed_at')} AND {valid_money('total_price')} "
    f"AND line_items IS NOT NULL)"
)

# Valid feed records, each order id once: earliest file, last position in it.
COUNTED_ORDERS = f"""counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, {utc('processed_at')} AS processed_utc, {money('total_price')} AS price,
           row_number() OVER (PARTITION BY id ORDER BY batch_id, entry_idx, order_pos DESC) AS rn
    FROM order_feed f WHERE {VALID_ORDER}
  ) WHERE rn = 1
)"""

# Counted orders whose id is not yet in the stored orders table.
NEW_COUNTED_ORDERS = f"""{COUNTED_ORDERS},
new_orders AS (
  SELECT * FROM counted c WHERE NOT EXISTS (SELECT 1 FROM loaded_orders l WHERE l.order_id = c.id)
)"""


def user_aggregate(source: str) -> str:
    """Per-user summary of a relation with processed_utc, price and arrival columns."""
    return f"""SELECT user_id,
  arg_min_null(customer_locale, (-epoch_us(processed_utc), batch_id, entry_idx, order_pos)) AS customer_locale,
  arg_min_null(buyer_accepts_marketing, (-epoch_us(processed_utc), batch_id, entry_idx, order_pos)) AS buyer_accepts_marketing,
  arg_min_null(contact_email, (-epoch_us(processed_utc), batch_id, entry_idx, order_pos)) AS contact_email,
  arg_min_null(phone, (-epoch_us(processed_utc), batch_id, entry_idx, order_pos)) AS phone,
  count(*) AS total_orders,
  CAST(sum(price) AS DECIMAL(18,2)) AS total_spend,
  min(processed_utc) AS min_processed_at,
  max(processed_utc) AS max_processed_at,
  {day_span('min(processed_utc)', 'max(processed_utc)')} AS total_days
FROM {source} GROUP BY user_id"""
