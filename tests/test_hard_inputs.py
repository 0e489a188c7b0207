"""Inputs that once lost or failed something: large or joined documents, replays, split batches, damaged archives."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions import orders as fx
from tillroll.operators import users
from tillroll.plans import loads, warehouse
from tillroll.session import new_work_dir
from tillroll.sources import archives
from tillroll.streaming import jobs


def test_a_final_line_break_is_not_a_number_or_a_time(spark):
    row = spark.range(1).select(
        fx.to_money(F.lit("5.00\n")).alias("m"), fx.to_utc(F.lit("2018-01-01T00:00:00+00:00\n")).alias("t")
    ).first()
    assert row.m is None and row.t is None


def test_a_damaged_member_stays_in_its_archive(spark):
    def packed(method: int) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", method) as z:
            z.writestr("2018-01-01.json", '{"orders": []}' * 50)
        return out.getvalue()

    good = packed(zipfile.ZIP_DEFLATED)
    at = good.index(b"json") + 4
    damaged = good[:at] + b"\xff" * 8 + good[at + 8 :]
    # Bit 0 of the flags, in both headers, marks a member as encrypted.
    encrypted = bytearray(packed(zipfile.ZIP_STORED))
    encrypted[6] |= 1
    encrypted[encrypted.index(b"PK\x01\x02") + 8] |= 1
    rows = [("good", good), ("damaged", damaged), ("encrypted", bytes(encrypted)), ("closed", b"no archive")]
    members = archives.archive_members(spark.createDataFrame(rows, "archive_name string, content binary")).collect()
    errors = {m.archive_name: m.error for m in members}
    assert errors["good"] is None and all(errors[k] for k in ("damaged", "encrypted", "closed"))


def test_stored_rows_without_new_orders_stay_unchanged(spark):
    schema = warehouse.SUMMARY_SCHEMA
    stored = spark.createDataFrame([(1, "en", True, None, None, 2, None, None, None, None)], schema)
    assert users.user_stats_merge(stored, spark.createDataFrame([], schema)).collect() == stored.collect()


def _state(store):
    return sorted(map(str, store.summary().collect())), store.order_ids(below=None).count()


def test_a_batch_of_known_orders_loads_as_empty(spark, small_folder):
    first = tables.order_feed(spark, small_folder).where("batch_id = 1").where(fx.is_valid_order())
    store = loads.seeded_warehouse(spark, small_folder, new_work_dir(spark, "replay"))
    warehouse.load_batches(store, first)
    before = _state(store)
    assert warehouse.load_batches(store, first.withColumn("batch_id", F.lit(2).cast("bigint"))) == [2]
    assert _state(store) == before


def test_a_batch_in_two_parts_equals_a_whole_one(spark, small_folder):
    batch = tables.order_feed(spark, small_folder).where("batch_id = 1").where(fx.is_valid_order())
    states = []
    for parts in (1, 2):
        root, landing = new_work_dir(spark, "parts"), new_work_dir(spark, "landing")
        store = loads.seeded_warehouse(spark, small_folder, f"{root}/warehouse")
        for k in range(parts):
            batch.where(F.col("entry_idx") % parts == k).coalesce(1).write.parquet(f"{landing}/part-{k}")
        jobs.daily_stream_load(spark, landing, root, store, max_files=1)
        states.append(_state(store))
    assert states[0] == states[1]


def test_streams_read_a_table_stored_as_a_folder(spark, small_folder):
    """Large user ids stay exact beside guest orders, and every dropped record is counted."""
    feed = tables.order_feed(spark, small_folder).where("batch_id <= 2")
    large = feed.withColumn("user_id", F.col("user_id") + F.lit(9_007_199_254_740_993))
    folder = new_work_dir(spark, "shop")
    large.repartition(3).write.parquet(tables.table_path(folder, tables.ORDER_FEED))
    root = new_work_dir(spark, "state")
    got = jobs.running_user_state(spark, tables.table_path(folder, tables.ORDER_FEED), root)
    valid = large.where(fx.is_valid_order())
    assert {r.user_id for r in got.collect()} == {r.user_id for r in valid.select("user_id").distinct().collect()}
    assert jobs.dropped_records(spark, root) == large.where(~fx.is_valid_order()).count()
    assert jobs.stream_monthly_distinct_users_job(spark, folder).count()
