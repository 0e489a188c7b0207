"""Ordered neighbours within a group, without putting a whole group in one task.

``Window.partitionBy(key).orderBy(...)`` with ``lag`` sends every row of a key
to one task; a buyer with a tenth of all orders would make that task a tenth
of the job. ``with_previous`` gets the same result from a global sort: the
range shuffle splits a hot key across several partitions (the range bounds are
sampled on the whole sort key, not only the group key), ``lag`` runs within
each (key, partition) chunk, and the first row of each chunk takes the last
row of the chunk just before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import work_root


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of the same ``key``.

    Rows are ordered by ``order`` within ``key`` (which should make the order
    total). The first row of each key gets nulls. ``key`` must not be null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    work_root(spark)
    # Both the rows and the per-chunk summary below read this; materialising it once
    # (a reliable checkpoint of the narrow projection) keeps the chunk numbers of the
    # two readers identical and stops the input from being computed twice.
    chunked = (
        df.select(*{c: None for c in [*sort_cols, *carry, *df.columns]})
        .repartitionByRange(n, *[F.col(c) for c in sort_cols])
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )

    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    inner = chunked
    for c in carry:
        inner = inner.withColumn(f"prev_{c}", F.lag(c).over(w))
    inner = inner.withColumn("_first_in_chunk", F.row_number().over(w) == 1)

    # One row per (key, chunk): its last row. At most one row per partition and
    # key, so the window below is over a small table even for a hot key.
    chunk_last = chunked.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    before_chunk = chunk_last.select(
        F.col(key).alias("_k"),
        F.col("_chunk").alias("_c"),
        F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_last"),
    )
    patched = inner.join(
        before_chunk,
        (F.col(key) == F.col("_k")) & (F.col("_chunk") == F.col("_c")) & F.col("_first_in_chunk"),
        "left",
    )
    out_cols = [c for c in df.columns]
    return patched.select(
        *out_cols,
        *[
            F.when(F.col("_first_in_chunk"), F.col(f"_last.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )


def with_row_number(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``key`` by ``order``.

    Same chunking as ``with_previous``: rows are numbered within each (key,
    range partition) chunk, then shifted by the row count of the key's earlier
    chunks, taken from a table with one row per chunk. ``key`` must not be null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    work_root(spark)
    chunked = (
        df.repartitionByRange(n, *[F.col(c) for c in sort_cols])
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )
    inner = chunked.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order)))
    sizes = chunked.groupBy(key, "_chunk").agg(F.count("*").alias("_n"))
    before = sizes.select(
        F.col(key).alias("_k"),
        F.col("_chunk").alias("_c"),
        (F.sum("_n").over(Window.partitionBy(key).orderBy("_chunk")) - F.col("_n")).alias("_before"),
    )
    joined = inner.join(before, (F.col(key) == F.col("_k")) & (F.col("_chunk") == F.col("_c")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_rn")).cast("int").alias(name))


def with_latest(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    known: Column,
    carry: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``latest_<c>`` for each ``c`` in ``carry``: the value on the last earlier row of the same ``key`` where ``known`` holds.

    An as-of join, when ``df`` holds the rows of both sides. Same chunking as
    ``with_previous``: each (key, range partition) chunk looks back within
    itself, and further back in a table with one row per chunk. Rows without
    such an earlier row get nulls. ``key`` must not be null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    chunked = (
        df.repartitionByRange(n, *[F.col(c) for c in (key, *order)])
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )
    carried = F.struct(*[F.col(c) for c in carry])
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn(
        "_near", F.last(F.when(known, carried), ignorenulls=True).over(earlier.partitionBy(key, "_chunk").orderBy(*order))
    )
    ends = chunked.groupBy(key, "_chunk").agg(F.max_by(carried, F.when(known, F.struct(*[F.col(c) for c in order]))).alias("_end"))
    before = ends.select(
        F.col(key).alias("_k"),
        F.col("_chunk").alias("_c"),
        F.last("_end", ignorenulls=True).over(earlier.partitionBy(key).orderBy("_chunk")).alias("_far"),
    )
    joined = inner.join(before, (F.col(key) == F.col("_k")) & (F.col("_chunk") == F.col("_c")))
    latest = F.coalesce("_near", "_far")
    return joined.select(*df.columns, *[latest.getField(c).alias(f"latest_{c}") for c in carry])
