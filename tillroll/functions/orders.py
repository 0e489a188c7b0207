"""Column expressions for the order feed.

Every helper returns a Spark ``Column`` built only from built-in functions, so
the expressions stay inside whole-stage code generation and Catalyst can push
the filters that use them down to the scan.

Times in the feed are local wall-clock text with an explicit offset. The UTC
instant is parsed with the offset written into the text, so the result never
depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Patterns end in \z, since $ would also match before a final line break.
# Accepted time text: date, "T", time to the second, then +HH:MM, +HHMM, -HH:MM, -HHMM or Z.
OFFSET_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|[+-][0-9]{4}|Z)\z"

# Accepted money text: optional sign, digits, optional point followed by digits; no white space.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A daily file name: four-digit year, month and day, then ".json".
DAILY_FILE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.json\z"

MONEY = DecimalType(18, 2)
MICROS_PER_DAY = 86_400_000_000

# The four buyer contact attributes that move from orders to the user tables.
USER_ATTRS = ("customer_locale", "buyer_accepts_marketing", "contact_email", "phone")

# The five offset-bearing time fields of an order.
TIME_FIELDS = ("created_at", "processed_at", "updated_at", "closed_at", "cancelled_at")

# The five money fields of an order.
MONEY_FIELDS = (
    "total_price",
    "subtotal_price",
    "total_tax",
    "total_discounts",
    "total_line_items_price",
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_offset_time(text: Column | str) -> Column:
    """True when the text is a second-precision local time with an offset or Z."""
    return F.coalesce(_c(text).rlike(OFFSET_TIME_PATTERN), F.lit(False))


def offset_text(text: Column | str) -> Column:
    """The offset part of valid time text, normalised to +HH:MM (Z becomes +00:00)."""
    off = F.substring(_c(text), 20, 6)
    return (
        F.when(off == "Z", F.lit("+00:00"))
        .when(F.length(off) == 5, F.concat(F.substring(off, 1, 3), F.lit(":"), F.substring(off, 4, 2)))
        .otherwise(off)
    )


def offset_minutes(text: Column | str) -> Column:
    """Signed offset in minutes for valid time text, else null."""
    off = offset_text(text)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    mins = F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 5, 2).cast("int")
    return F.when(is_offset_time(text), (sign * mins).cast("int"))


def to_utc(text: Column | str) -> Column:
    """UTC instant of offset time text: the local time minus its offset; null when invalid."""
    t = _c(text)
    normalised = F.concat(F.substring(t, 1, 19), offset_text(t))
    return F.when(
        is_offset_time(t),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def local_wall_time(text: Column | str) -> Column:
    """The written date and time without zone, as ``timestamp_ntz``; null when invalid."""
    t = _c(text)

    def part(start: int, n: int) -> Column:
        return F.substring(t, start, n).cast("int")

    return F.when(
        is_offset_time(t),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def is_plain_decimal(text: Column | str) -> Column:
    """True when the text is a plain decimal number (optional sign, digits, optional fraction)."""
    return F.coalesce(_c(text).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def to_money(text: Column | str) -> Column:
    """Exact money value of price text, rounded half up to cents; null for anything else."""
    t = _c(text)
    return F.when(is_plain_decimal(t), t.try_cast(MONEY))


def month_from_filename(name: Column | str) -> Column:
    """``YYYY_MM`` label of a daily file: characters 1-4, an underscore, characters 6-7."""
    n = _c(name)
    return F.concat(F.substring(n, 1, 4), F.lit("_"), F.substring(n, 6, 2))


def day_span(first: Column | str, last: Column | str) -> Column:
    """Whole 24-hour periods from ``first`` to ``last``, plus one; null if either is null.

    Uses microseconds since the epoch, so calendar dates, session zones and
    daylight saving play no part.
    """
    diff = F.unix_micros(_c(last)) - F.unix_micros(_c(first))
    return (F.floor(diff / F.lit(MICROS_PER_DAY)) + 1).cast("bigint")


def has_line_list(line_items: Column | str = "line_items") -> Column:
    """True when the order carries a line list (possibly empty).

    Tested on the lines' ``id`` field, which is null exactly when the list is:
    the scan then reads one leaf of the nested lines instead of all of them.
    """
    return _c(line_items).getField("id").isNotNull()


def is_valid_order(
    id_col: Column | str = "id",
    processed_at: Column | str = "processed_at",
    total_price: Column | str = "total_price",
    line_items: Column | str = "line_items",
) -> Column:
    """The format every stored order must meet: id, offset time, plain decimal price, a line list."""
    return (
        _c(id_col).isNotNull()
        & is_offset_time(processed_at)
        & is_plain_decimal(total_price)
        & has_line_list(line_items)
    )


def invalid_reason(
    id_col: Column | str = "id",
    processed_at: Column | str = "processed_at",
    total_price: Column | str = "total_price",
    line_items: Column | str = "line_items",
) -> Column:
    """The first failed check of a record, or null when it is valid."""
    return (
        F.when(_c(id_col).isNull(), F.lit("id_null"))
        .when(~is_offset_time(processed_at), F.lit("processed_at_invalid"))
        .when(~is_plain_decimal(total_price), F.lit("total_price_invalid"))
        .when(~has_line_list(line_items), F.lit("line_items_null"))
    )


def arrival_key() -> Column:
    """Arrival order of a feed record."""
    return F.struct("batch_id", "entry_idx", "order_pos")


def first_file_last_position() -> Column:
    """Ordering key whose minimum is the record of the earliest file, last position in it."""
    return F.struct(
        F.col("batch_id").alias("b"),
        F.col("entry_idx").alias("e"),
        (-F.col("order_pos")).alias("p"),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_clock(ts: Column | str) -> Column:
    """``HH:mm:ss`` of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_c(ts))
    return F.format_string(
        "%02d:%02d:%02d",
        F.pmod(F.floor(secs / 3600), F.lit(24)),
        F.pmod(F.floor(secs / 60), F.lit(60)),
        F.pmod(secs, F.lit(60)),
    )


def utc_text(ts: Column | str) -> Column:
    """An instant rendered as ``yyyy-MM-dd HH:mm:ss+0000`` in UTC; null stays null."""
    t = _c(ts)
    return F.when(
        t.isNotNull(),
        F.concat(F.date_format(utc_date(t), "yyyy-MM-dd"), F.lit(" "), utc_clock(t), F.lit("+0000")),
    )


def utc_month(ts: Column | str, sep: str = "_") -> Column:
    """``YYYY_MM`` (or another separator) of an instant's UTC month."""
    return F.date_format(utc_date(ts), f"yyyy{sep}MM")
