"""Each query with a SQL statement of its result is compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest


def test_skew_safe_numbering_with_one_hot_key(spark):
    """A key holding most rows is numbered and linked exactly as a plain window would."""
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from tillroll.operators.sequence import with_previous, with_row_number

    rows = [(1 if i % 3 else (i % 7) + 2, i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, t bigint")
    w = Window.partitionBy("k").orderBy("t", "id")
    want_rn = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    got_rn = {r.id: r.rn for r in with_row_number(df, "k", ["t", "id"], "rn", num_partitions=16).collect()}
    assert got_rn == want_rn
    want_prev = {r.id: r.p for r in df.withColumn("p", F.lag("id").over(w)).collect()}
    got_prev = {r.id: r.prev_id for r in with_previous(df, "k", ["t", "id"], ["id"], num_partitions=16).collect()}
    assert got_prev == want_prev
