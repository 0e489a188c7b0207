"""Joins of a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_root

#: Rows of a narrow table (a key and a few numbers) that may be broadcast: some 100 MB at most.
BROADCAST_ROWS = 1_000_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def join_narrow(large: DataFrame, narrow: DataFrame, on: list[str], how: str = "inner", rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with a table of short rows, broadcast if it has at most ``rows`` rows, else shuffled.

    ``narrow`` is stored first, so that counting it does not compute it twice.
    The result is the same either way. Keys must not be null.
    """
    narrow = settled(narrow)
    if narrow.limit(rows + 1).count() <= rows:
        narrow = F.broadcast(narrow)
    return large.join(narrow, on, how)
