"""Physical plans: built-in expressions only (no Python) outside the ZIP reader; pruning reaches the scan."""

from __future__ import annotations

import pytest

from tillroll import tables
from tillroll.operators import  users
from tillroll.sources import archives
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def test_zip_reader_is_the_python_step(spark, small_folder):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(archives.zip_archive_scan(tables.feed_archives(spark, small_folder))).count("MapInArrow") == 1
    # The job has unpacked the archives into a table and only reads that.
    assert "MapInArrow" not in plan(archives.zip_archive_scan_job(spark, small_folder))


def test_scan_reads_only_needed_columns(spark, small_folder):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = users.user_stats_build_job(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "line_items:array<struct<id:bigint>>" in plan
    for unused in ("note:", "title:", "sku:", "checkout_id:"):
        assert unused not in plan
