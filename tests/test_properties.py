"""Properties: parsing against Python, time zone and partitioning independence, the merge law, edge cases."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.operators import cleaning, users


def _py_utc(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|[+-]\d{4}|Z)", text):
        return None
    norm = text[:19] + ("+00:00" if text[19:] == "Z" else text[19:22] + ":" + text[-2:])
    try:
        return dt.datetime.fromisoformat(norm).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _py_money(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    v = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if abs(v) < decimal.Decimal("1e16") else None


times = st.one_of(
    st.builds(
        lambda d, h, m, s, off: f"{d.isoformat()}T{h:02d}:{m:02d}:{s:02d}{off}",
        st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)),
        st.integers(0, 23),
        st.integers(0, 59),
        st.integers(0, 59),
        st.sampled_from(["Z", "+00:00", "-04:00", "-0400", "+05:30", "+0530", "+14:00", "-12:00", "", ".250+01:00", " Z"]),
    ),
    st.sampled_from(["", "2017-02-30T10:00:00Z", "2017-10-31 23:30:00-04:00", "garbage", "2017-10-31T24:00:00Z"]),
    st.none(),
)
prices = st.one_of(
    st.decimals(min_value=-10_000, max_value=10_000, places=4, allow_nan=False).map(str),
    st.sampled_from(["7", "12.3", "12.305", "5.255", "-0.005", "+3", "1e3", " 4", "4 ", "", ".5", "5.", "NaN", "1,000"]),
    st.none(),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(times, prices), min_size=1, max_size=30))
def test_parsing_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "t string, p string")
    got = df.select("t", "p", fx.to_utc("t").alias("u"), fx.to_money("p").alias("m")).collect()
    for r in got:
        assert r.u == _py_utc(r.t), r.t
        assert r.m == _py_money(r.p), r.p


def test_results_do_not_depend_on_session_time_zone(spark, small_folder):
    feed = tables.order_feed(spark, small_folder)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = users.user_stats_build(feed).select("user_id", F.unix_micros("min_processed_at").alias("lo"), "total_days").collect()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = users.user_stats_build(feed).select("user_id", F.unix_micros("min_processed_at").alias("lo"), "total_days").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_results_do_not_depend_on_partition_count(spark, folder):
    feed = tables.order_feed(spark, folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = users.user_stats_build(feed.repartition(5)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = users.user_stats_build(feed.repartition(2)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=repr) == sorted(b, key=repr)


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=10**6))
def test_merging_split_summaries_equals_one_summary(spark, small_folder, seed):
    """For orders split any way into an earlier and a later part, merging the parts' summaries gives the whole."""
    counted = cleaning.counted_orders(tables.order_feed(spark, small_folder), users.SUMMARY_INPUT)
    key = F.xxhash64("order_id", F.lit(seed)) % 3 == 0
    first = counted.where(key)
    second = counted.where(~key)
    # The later part must arrive later: give it arrival keys after every order of the first.
    second = second.withColumn("batch_id", F.col("batch_id") + F.lit(10**9))
    whole = users.summarise(first.unionByName(second))
    merged = users.user_stats_upsert(users.summarise(first), users.summarise(second))
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0


def _feed_of(spark, rows):
    """Feed records made up for the test: (batch, file, pos, id, user, processed_at, price, locale)."""
    base = spark.createDataFrame(
        rows,
        "batch_id bigint, file_name string, order_pos int, id bigint, user_id bigint, processed_at string, "
        "total_price string, customer_locale string",
    )
    return base.select(
        "batch_id", F.lit(0).alias("entry_idx"), "order_pos", "file_name", "id", "user_id", "processed_at", "total_price",
        "customer_locale", F.lit(None).cast("boolean").alias("buyer_accepts_marketing"),
        F.lit(None).cast("string").alias("contact_email"), F.lit(None).cast("string").alias("phone"),
        F.array().cast("array<struct<id:bigint,variant_id:bigint,product_id:bigint,quantity:bigint,price:string,title:string,sku:string>>").alias("line_items"),
    )


def test_day_span_edges(spark):
    rows = [
        (1, "2017-11-01.json", 0, 1, 1, "2017-11-01T00:00:00Z", "1", "en"),
        (1, "2017-11-01.json", 1, 2, 1, "2017-11-01T23:59:59Z", "1", "en"),
        (1, "2017-11-01.json", 2, 3, 2, "2017-11-01T00:00:00Z", "1", "en"),
        (1, "2017-11-02.json", 0, 4, 2, "2017-11-02T00:00:00Z", "1", "en"),
        # daylight saving ends in between: 24.5 hours apart, so two periods
        (1, "2017-11-04.json", 0, 5, 3, "2017-11-04T12:00:00-04:00", "1", "en"),
        (1, "2017-11-05.json", 0, 6, 3, "2017-11-05T11:30:00-05:00", "1", "en"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r.user_id: r.total_days for r in users.user_stats_build(_feed_of(spark, rows)).collect()}
            assert got == {1: 1, 2: 2, 3: 2}, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repeated_ids_and_ties(spark):
    rows = [
        # the same id twice in one file: the later position wins
        (1, "2017-11-01.json", 0, 10, 1, "2017-11-01T08:00:00Z", "1.00", "fr"),
        (1, "2017-11-01.json", 1, 10, 1, "2017-11-01T08:00:00Z", "2.00", "fr"),
        # a replay in a later batch is not counted again
        (2, "2017-11-01.json", 0, 10, 1, "2017-11-01T08:00:00Z", "9.00", "de"),
        # equal times: the first to arrive gives the contact details
        (1, "2017-11-02.json", 0, 11, 2, "2017-11-02T08:00:00Z", "1.00", "en"),
        (1, "2017-11-02.json", 1, 12, 2, "2017-11-02T03:00:00-05:00", "1.00", "it"),
        # guests form one group
        (1, "2017-11-02.json", 2, 13, None, "2017-11-02T08:00:00Z", "3.00", "es"),
        (2, "2017-11-03.json", 0, 14, None, "2017-11-03T08:00:00Z", "4.00", "es"),
    ]
    got = {r.user_id: (r.total_orders, str(r.total_spend), r.customer_locale) for r in users.user_stats_build(_feed_of(spark, rows)).collect()}
    assert got == {1: (1, "2.00", "fr"), 2: (2, "2.00", "en"), None: (2, "7.00", "es")}
