"""Load jobs: what they write, read back, against SQL over the input tables; retries; document loads."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll import tables
from tillroll.operators import cleaning as cl
from tillroll.operators import users as us
from tillroll.plans import loads
from tillroll.plans import warehouse as wh
from tillroll.session import new_work_dir


def test_retried_batch_leaves_same_tables(spark, small_folder):
    """Loading a batch twice (a retry after a crash) gives the same tables as loading it once."""
    feed = tables.order_feed(spark, small_folder)
    first = loads.seeded_warehouse(spark, small_folder, new_work_dir(spark, "retry-once"))
    twice = loads.seeded_warehouse(spark, small_folder, new_work_dir(spark, "retry-twice"))
    batches = loads.batch_ids(feed)
    for b in batches:
        first.load_batch(feed.where(F.col("batch_id") == b), b)
        twice.load_batch(feed.where(F.col("batch_id") == b), b)
        twice.load_batch(feed.where(F.col("batch_id") == b), b)
    for read in (lambda s: s.summary(), lambda s: s.orders(), lambda s: s.lines()):
        a, b = read(first), read(twice)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batchwise_load_equals_one_pass_summary(spark, folder):
    """Merging per-batch summaries in order equals summarising all accepted batches at once."""
    feed = tables.order_feed(spark, folder)
    store = wh.Warehouse(spark, new_work_dir(spark, "law"))
    reports = loads.incremental_load(store, feed)
    accepted = [r.batch_id for r in reports if r.accepted]
    one_pass = us.summarise(cl.counted_orders(feed.where(F.col("batch_id").isin(accepted)), us.SUMMARY_INPUT))
    got = store.summary()
    assert got.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(got).count() == 0


def test_rejected_batch_writes_nothing(spark):
    """A batch with an invalid record leaves no orders, lines or snapshot behind."""
    rows = [
        (1, "2017-11-01.json", 0, 0, 101, 1, "5.25", "2017-11-01T08:00:00-04:00", [(1001, 3)]),
        # made up for the test: a record whose processed_at carries fractional seconds
        (2, "2017-11-02.json", 0, 0, 102, 1, "7.00", "2017-11-02T08:00:00.250-04:00", [(1002, 1)]),
    ]
    schema = (
        "batch_id bigint, file_name string, entry_idx int, order_pos int, id bigint, user_id bigint, "
        "total_price string, processed_at string, items array<struct<id:bigint,quantity:bigint>>"
    )
    df = spark.createDataFrame(rows, schema)
    feed = df.select("*", F.transform("items", lambda x: F.struct(
        x["id"].alias("id"), F.lit(None).cast("bigint").alias("variant_id"), F.lit(None).cast("bigint").alias("product_id"),
        x["quantity"].alias("quantity"), F.lit("1.00").alias("price"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("sku"))).alias("line_items")).drop("items")
    for c, t in [("email", "string"), ("number", "bigint"), ("order_number", "bigint"), ("checkout_id", "bigint"),
                 ("subtotal_price", "string"), ("total_tax", "string"), ("total_discounts", "string"),
                 ("total_line_items_price", "string"), ("confirmed", "boolean"), ("created_at", "string"),
                 ("updated_at", "string"), ("closed_at", "string"), ("cancelled_at", "string"),
                 ("customer_locale", "string"), ("buyer_accepts_marketing", "boolean"), ("contact_email", "string"),
                 ("phone", "string"), ("note", "string")]:
        feed = feed.withColumn(c, F.lit(None).cast(t))
    store = wh.Warehouse(spark, new_work_dir(spark, "reject"))
    reports = loads.incremental_load(store, feed)
    assert [r.accepted for r in reports] == [True, False]
    assert [r.order_id for r in store.orders().collect()] == [101]
    assert store.summary().collect()[0].total_orders == 1


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def _doc(*orders):
    return json.dumps({"orders": list(orders)}).encode()


def _order(i, user, t, price, items, locale="en"):
    return {"id": i, "user_id": user, "processed_at": t, "total_price": price, "customer_locale": locale,
            "phone": None, "line_items": [{"id": a, "quantity": q} for a, q in items]}


def test_archive_load_golden_case(spark):
    """Two made-up archives: ties, offsets, a replayed order, an empty day, a faulty archive."""
    a = _zip([
        ("2017-11-01.json", _doc(_order(103, 1, "2017-11-01T08:00:00-04:00", "5.25", [(1004, 3)], "fr"),
                                 _order(104, 2, "2017-11-01T09:00:00-04:00", 7.0, [], "de"))),
        ("2017-10-31.json", _doc(_order(101, 1, "2017-10-31T23:30:00-04:00", "10.10", [(1001, 1), (1002, 2)]),
                                 _order(102, 2, "2017-10-31T10:00:00-04:00", "20.00", [(1003, 1)]))),
        ("2017-11-02.json", _doc()),
        ("__MACOSX/._2017-11-02.json", b"\x00\x05"),
    ])
    b = _zip([
        ("data/", b""),
        ("2017-12-01.json", _doc(_order(105, 1, "2017-12-01T07:00:00-05:00", "4.65", [(1005, 1)], "es"),
                                 _order(106, 3, "2017-12-01T12:00:00+05:30", "1.00", [(1006, 1)]),
                                 _order(107, 3, "2017-12-01T01:30:00-05:00", "2.00", [(1007, 2)], "it"),
                                 _order(102, 2, "2017-10-31T10:00:00-04:00", "20.00", [(1003, 1)]))),
    ])
    bad = _zip([("2017-12-02.json", _doc(_order(108, 4, "2017-12-02T07:00:00Z", "x", [])))])
    archives_df = spark.createDataFrame(
        [("A.zip", a), ("B.zip", b), ("C.zip", bad), ("D.zip", a[:40])], "archive_name string, content binary"
    )
    root = new_work_dir(spark, "golden")
    out = loads.load_archives(spark, archives_df, root)
    got = {r.order_id: (r.year_month, r.archive_name) for r in out.collect()}
    assert got == {101: ("2017_10", "A.zip"), 102: ("2017_10", "A.zip"), 103: ("2017_11", "A.zip"),
                   104: ("2017_11", "A.zip"), 105: ("2017_12", "B.zip"), 106: ("2017_12", "B.zip"),
                   107: ("2017_12", "B.zip")}
    stats = {r.user_id: r for r in spark.read.parquet(f"{root}/user_stats").collect()}
    assert (stats[1].total_orders, str(stats[1].total_spend), stats[1].total_days, stats[1].customer_locale) == (3, "20.00", 31, "es")
    assert (stats[2].total_orders, str(stats[2].total_spend), stats[2].total_days, stats[2].customer_locale) == (2, "27.00", 1, "de")
    assert (stats[3].total_orders, stats[3].customer_locale) == (2, "en")
    rejected = {r.archive_name for r in spark.read.parquet(f"{root}/rejected").collect()}
    assert rejected == {"C.zip", "D.zip"}
    lines = spark.read.parquet(f"{root}/order_line_item_mapping").count()
    assert lines == 7
    months = sorted((r.archive_name, r.run_no, r.year_month, r.n_files)
                    for r in spark.read.parquet(f"{root}/files_per_month").collect())
    assert months == [("A.zip", 1, "2017_11", 1), ("A.zip", 2, "2017_10", 1), ("B.zip", 1, "2017_12", 1)]


def test_folder_load_quarantines_whole_files(spark):
    rows = [
        ("f/2017-11-01.json", _doc(_order(1, 1, "2017-11-01T08:00:00Z", "1.00", [(11, 1)])).decode()),
        ("f/2017-11-02.json", _doc(_order(2, 1, "2017-11-02T08:00:00Z", None, []),
                                   _order(3, 2, "2017-11-02T08:00:00Z", "2.00", [])).decode()),
        ("f/2017-11-03.json", '{"orders": [{"id": 4'),
        ("f/2017-11-04.json", _doc(_order(1, 1, "2017-11-04T08:00:00Z", "9.00", [(11, 1)])).decode()),
        ("f/notes.json", _doc(_order(5, 1, "2017-11-04T08:00:00Z", "9.00", [])).decode()),
    ]
    files = spark.createDataFrame(rows, "path string, body string")
    root = new_work_dir(spark, "folder")
    out = {r.order_id: (str(r.total_price), r.path) for r in loads.load_folder(spark, files, root).collect()}
    assert out == {1: ("1.00", "f/2017-11-01.json")}
    q = {r.path for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert q == {"f/2017-11-02.json", "f/2017-11-03.json"}


def test_month_views_prune_to_their_partition(spark, small_folder):
    root = new_work_dir(spark, "views")
    counted = cl.counted_orders(tables.order_feed(spark, small_folder), wh.LOAD_COLUMNS)
    wh.order_rows(counted).write.partitionBy("year_month").parquet(f"{root}/orders")
    stored = spark.read.parquet(f"{root}/orders")
    names = loads.register_month_views(stored)
    first = names[0]
    plan = spark.table(first)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and first.removeprefix("orders__") in plan
    assert spark.table(first).count() == stored.where(F.col("year_month") == first.removeprefix("orders__")).count()


def test_reset_and_stamp_replaces_the_table(spark):
    location = new_work_dir(spark, "stamp")
    loads.reset_and_stamp(spark, "stamp_check", location, "2017-11-01T03:30:00Z")
    out = loads.reset_and_stamp(spark, "stamp_check", location, "2017-10-31T23:30:00-04:00").collect()
    assert len(out) == 1 and str(out[0].processed_at) == "2017-11-01 03:30:00"


def test_compaction_keeps_the_summary(spark, small_folder):
    """Folding the per-batch changes into a full snapshot changes no summary row."""
    feed = tables.order_feed(spark, small_folder)
    store = loads.seeded_warehouse(spark, small_folder, new_work_dir(spark, "compact"))
    batches = loads.batch_ids(feed)
    for i, b in enumerate(batches):
        store.load_batch(feed.where(F.col("batch_id") == b), b)
        if i == len(batches) // 2:
            before = store.summary()
            store.compact(b)
            after = store.summary()
            assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert_same(store.summary(), loads.INCREMENTAL_ORDER_LOAD_SQL, small_folder)


def test_existing_key_scan_missing_table_is_empty(spark):
    missing = new_work_dir(spark, "no-such-table")
    out = cl.existing_key_scan(spark, missing)
    assert out.columns == ["order_id"] and out.count() == 0


def test_existing_key_scan_other_errors_fail(spark):
    folder = new_work_dir(spark, "not-parquet")
    # made up for the test: a file that is not Parquet where a table is expected
    spark.createDataFrame([("x",)], "v string").write.text(folder)
    with pytest.raises(Exception):
        cl.existing_key_scan(spark, folder).count()


def test_folder_load_keeps_undeclared_fields(spark):
    rows = [
        ("in/2018-01-01.json", json.dumps({"orders": [dict(_order(1, 1, "2018-01-01T08:00:00Z", "1.00", []), source_name="web")]})),
        ("in/sub/2018-01-02.json", json.dumps({"orders": [_order(2, 1, "2018-01-02T08:00:00Z", "2.00", [])]})),
    ]
    root = new_work_dir(spark, "fields")
    loads.load_folder(spark, spark.createDataFrame(rows, "path string, body string"), root)
    stored = spark.read.parquet(f"{root}/orders")
    got = {r.order_id: (r.year_month, r.src) for r in stored.select(
        "order_id", "year_month", F.try_variant_get("fields", "$.source_name", "string").alias("src")).collect()}
    assert got == {1: ("2018_01", "web"), 2: ("2018_01", None)}


def test_set_based_load_equals_batch_by_batch(spark, folder):
    """Catching up on all batches at once leaves the same tables as loading them one by one."""
    feed = tables.order_feed(spark, folder)
    one_by_one = loads.seeded_warehouse(spark, folder, new_work_dir(spark, "one-by-one"))
    at_once = loads.seeded_warehouse(spark, folder, new_work_dir(spark, "at-once"))
    reports = loads.incremental_load(one_by_one, feed)
    accepted = wh.load_batches(at_once, feed)
    assert accepted == [r.batch_id for r in reports if r.accepted]
    for read in (lambda s: s.summary(), lambda s: s.orders(), lambda s: s.lines()):
        a, b = read(one_by_one), read(at_once)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    for b in accepted:
        x, y = one_by_one.summary(below=b + 1), at_once.summary(below=b + 1)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    if accepted:
        a, b = one_by_one.staging(), at_once.staging()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
