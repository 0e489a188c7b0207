"""The order feed as a stream, and the steps the streaming jobs share.

Files landing in a folder are read with Structured Streaming's file source;
each micro-batch sees whole files. Progress lives in a checkpoint folder, so a
stopped job resumes where it stopped.

Which record of an order id counts depends on arrival order. ``first_records``
keeps every id with its first record in the stream's own state, so a
micro-batch looks up the ids it holds and reads no earlier records. What a
micro-batch finds is stored under its number, and replaying it rewrites its own
folder only. Results that build on earlier ones are merged as they grow, in
runs of 2, 4, 8, ... micro-batches: ``before_epoch`` opens one folder for each
run, however many micro-batches there were. Everything runs on built-in
functions, and a hot id is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ARRIVAL = ("batch_id", "entry_idx", "order_pos")


def feed_stream(spark: SparkSession, path: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed records from the Parquet files under ``path`` (or the single file ``path``) whose names match ``pattern``."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    reader = spark.readStream.schema(spark.read.options(**options).parquet(path).schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_epoch(rows: DataFrame, path: str, epoch: int) -> DataFrame:
    """Write one micro-batch's rows to ``path/epoch=N``, replacing an earlier attempt; returns them as stored."""
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/epoch={epoch}")


def _runs(first: int, end: int) -> list[int]:
    """Ends of the stored runs that hold the micro-batches from ``first`` up to ``end``, without it."""
    ends = []
    while end > first:
        ends.append(end)
        end -= end & -end
    return ends


def _run(spark: SparkSession, path: str, end: int, schema: str) -> DataFrame:
    if end % 2:
        return spark.read.schema(schema).parquet(f"{path}/epoch={end - 1}").withColumn("epoch", F.lit(end - 1))
    return spark.read.schema(f"{schema}, epoch int").parquet(f"{path}_merged/before={end}")


def before_epoch(spark: SparkSession, path: str, epoch: int, schema: str) -> DataFrame:
    """Rows stored under ``path`` by earlier micro-batches, with their ``epoch``; empty before the first.

    Of a key's rows, merged runs hold the newest only (see ``merge_epochs``).
    """
    runs = [_run(spark, path, end, schema) for end in _runs(0, epoch)]
    return reduce(DataFrame.unionByName, runs) if runs else spark.createDataFrame([], f"{schema}, epoch int")


def merge_epochs(spark: SparkSession, path: str, epoch: int, schema: str, key: Sequence[str]) -> None:
    """After micro-batch ``epoch`` is stored, merge it with the runs before it that it completes to twice their length.

    Each row is rewritten once per doubling. Call it after every micro-batch.
    """
    end = epoch + 1
    span = end & -end
    if span > 1:
        parts = [_run(spark, path, e, schema) for e in _runs(end - span, epoch)]
        newest = spark.read.schema(schema).parquet(f"{path}/epoch={epoch}").withColumn("epoch", F.lit(epoch))
        latest_per_key(reduce(DataFrame.unionByName, parts, newest), key, keep_epoch=True).write.mode("overwrite").parquet(f"{path}_merged/before={end}")


def first_records(stream: DataFrame, counts: Column, columns: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """For every ``id`` of a micro-batch, its first record in the stream that ``counts``, and whether it is ``new`` now.

    Records that do not count are kept as one row with a null id; ``n`` is
    their number so far. Run it in update mode. The state holds one narrow row
    per id and never expires, so a large feed needs the RocksDB state store.
    """
    # The time of the micro-batch, which a replay repeats.
    timed = stream.select(F.when(counts, F.col("id")).alias("id"), *columns, F.current_timestamp().alias("_now"))
    firsts = timed.groupBy("id").agg(
        F.count("*").alias("n"),
        (F.min("_now") == F.max("_now")).alias("new"),
        F.min_by(F.struct(*columns), F.struct("_now", *order)).alias("r"),
    )
    return firsts.select("id", "n", "new", "r.*")


def latest_per_key(changes: DataFrame, key: Sequence[str], epoch: str = "epoch", keep_epoch: bool = False) -> DataFrame:
    """The newest emitted row per key from the rows that successive micro-batches changed."""
    value_cols = [c for c in changes.columns if c not in key and (keep_epoch or c != epoch)]
    return (
        changes.groupBy(*key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(epoch)).alias("v"))
        .select(*key, *[F.col(f"v.{c}").alias(c) for c in value_cols])
    )
