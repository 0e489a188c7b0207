"""How texts reach Python tasks; and the joins with small tables, under the name that this subpackage uses."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.operators.narrow import BROADCAST_ROWS, join_narrow, settled

__all__ = ["BROADCAST_ROWS", "join_narrow", "settled", "small_batches"]

#: Texts, and bytes, that a Python task gets at once.
BATCH_TEXTS, BATCH_BYTES = 1000, 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python tasks a few MB at a time; its defaults are made for short rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
