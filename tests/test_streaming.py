"""Streaming jobs: final results against SQL, and a stop-and-restart equal to one run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillroll import tables
from tillroll.plans import loads
from tillroll.session import new_work_dir
from tillroll.streaming import feed, jobs

CASES = {
    "running_user_state": (jobs.running_user_state_job, jobs.RUNNING_USER_STATE_SQL),
    "stream_daily_revenue": (jobs.stream_daily_revenue_job, jobs.STREAM_DAILY_REVENUE_SQL),
    "buying_spells": (jobs.buying_spells_job, jobs.BUYING_SPELLS_SQL),
    "stream_monthly_distinct_users": (jobs.stream_monthly_distinct_users_job, jobs.STREAM_MONTHLY_DISTINCT_USERS_SQL),
    "stream_duplicate_order_alerts": (jobs.stream_duplicate_order_alerts_job, jobs.STREAM_DUPLICATE_ORDER_ALERTS_SQL),
    "daily_stream_load": (jobs.daily_stream_load_job, loads.INCREMENTAL_ORDER_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, folder)


def _landing_by_batch(spark, folder):
    """The feed split into one file per load batch, as files would land day by day."""
    feed = tables.order_feed(spark, folder)
    staging = new_work_dir(spark, "landing-src")
    feed.repartition(1, "batch_id").write.partitionBy("batch_id").parquet(staging)
    batches = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    return feed, staging, batches


def _land(spark, staging, landing, batch):
    part = spark.read.parquet(f"{staging}/batch_id={batch}").withColumn("batch_id", F.lit(batch).cast("bigint"))
    part.coalesce(1).write.parquet(f"{landing}/part-batch-{batch:05d}")


@pytest.mark.parametrize("name", ["running_user_state", "stream_duplicate_order_alerts", "stream_daily_revenue", "buying_spells"])
def test_restart_equals_single_run(spark, small_folder, name):
    """Batches landing across two runs, one file per micro-batch, give the one-run result."""
    fn = getattr(jobs, name)
    _, staging, batches = _landing_by_batch(spark, small_folder)
    landing, root = new_work_dir(spark, "landing"), new_work_dir(spark, name)
    half = len(batches) // 2 or 1
    for b in batches[:half]:
        _land(spark, staging, landing, b)
    fn(spark, landing, root, "*.parquet", 1)
    for b in batches[half:]:
        _land(spark, staging, landing, b)
    got = fn(spark, landing, root, "*.parquet", 1)
    once = CASES[name][0](spark, small_folder)
    assert got.exceptAll(once).count() == 0 and once.exceptAll(got).count() == 0


def test_stream_load_restart_equals_batch_load(spark, small_folder):
    _, staging, batches = _landing_by_batch(spark, small_folder)
    landing, root = new_work_dir(spark, "landing"), new_work_dir(spark, "stream-load")
    store = loads.seeded_warehouse(spark, small_folder, f"{root}/warehouse")
    for i, b in enumerate(batches):
        _land(spark, staging, landing, b)
        if i % 2 == 0:
            jobs.daily_stream_load(spark, landing, root, store, "*.parquet", 1)
    got = jobs.daily_stream_load(spark, landing, root, store, "*.parquet", 1)
    assert_same(got, loads.INCREMENTAL_ORDER_LOAD_SQL, small_folder)


def test_late_part_of_a_batch_counts_after_compaction(spark, small_folder):
    """Half a batch, a compaction, then the other half: as if the batch had landed whole; later batches stay right too."""
    orders_feed, staging, batches = _landing_by_batch(spark, small_folder)
    landing, root = new_work_dir(spark, "landing"), new_work_dir(spark, "late-part")
    store = loads.seeded_warehouse(spark, small_folder, f"{root}/warehouse")
    split = batches[1]
    whole = orders_feed.where(F.col("batch_id") == split)
    early = F.pmod(F.xxhash64("entry_idx", "order_pos"), F.lit(2)) == 0
    for b in batches:
        if b != split:
            _land(spark, staging, landing, b)
    whole.where(early).coalesce(1).write.parquet(f"{landing}/early")
    before = jobs.daily_stream_load(spark, landing, root, store)
    orders = before.agg(F.sum("total_orders")).first()[0]
    store.compact(batches[0])
    store.compact(batches[-1])
    whole.where(~early).coalesce(1).write.parquet(f"{landing}/late")
    got = jobs.daily_stream_load(spark, landing, root, store)
    assert got.agg(F.sum("total_orders")).first()[0] > orders
    assert_same(got, loads.INCREMENTAL_ORDER_LOAD_SQL, small_folder)
    store.compact(batches[-1])
    assert_same(store.summary(), loads.INCREMENTAL_ORDER_LOAD_SQL, small_folder)


def test_earlier_micro_batches_are_read_in_few_runs(spark):
    """After 21 micro-batches three folders hold everything before, with each key's newest row."""
    path, schema = new_work_dir(spark, "runs"), "k bigint, v bigint"
    for epoch in range(21):
        rows = [(k, 100 * epoch + k) for k in {epoch % 4, 10 + epoch}]
        feed.store_epoch(spark.createDataFrame(rows, schema), path, epoch)
        feed.merge_epochs(spark, path, epoch, schema, ["k"])
    before = feed.before_epoch(spark, path, 21, schema)
    assert len({f.rsplit("/", 1)[0] for f in before.inputFiles()}) == 3
    got = {r.k: r.v for r in feed.latest_per_key(before, ["k"]).collect()}
    assert got == {10 + e: 100 * e + 10 + e for e in range(21)} | {0: 2000, 1: 1701, 2: 1802, 3: 1903}
    assert feed.before_epoch(spark, path, 0, schema).columns == before.columns


def test_dropped_records_are_counted(spark, folder):
    root = new_work_dir(spark, "dropped")
    jobs.running_user_state(spark, tables.table_path(folder, tables.ORDER_FEED), root)
    feed = tables.order_feed(spark, folder)
    from tillroll.functions import orders as fx

    assert jobs.dropped_records(spark, root) == feed.where(~fx.is_valid_order()).count()
