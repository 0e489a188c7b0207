"""Connected components of a graph given as pairs of ids.

Each partition first reduces its pairs to a spanning forest with a union-find
over only the ids it has. What remains is contracted by alternating star
steps: every node's larger neighbours, then its smaller ones, move to the
smallest id it knows. The number of steps grows with the logarithm of the
longest path; ids are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.narrow import join_narrow, settled

_PAIR = "a bigint, b bigint"


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs ``(a, b)``: every id that is not the smallest of its component, with that smallest id."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        open_ = low < high
        if not open_.any():
            break
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _forests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    a = b = np.zeros(0, np.int64)
    for part in parts:
        a, b = forest(np.concatenate([a, part["a"]]), np.concatenate([b, part["b"]]))
    yield pd.DataFrame({"a": a, "b": b})


def components(pairs: DataFrame) -> DataFrame:
    """``(id, component_id)`` for the ids in ``pairs(a, b)`` that are not the smallest of their component.

    Repeated pairs and pairs of an id with itself have no effect; an empty
    input gives an empty result. Ids must not be null.
    """
    edges = settled(pairs.select("a", "b").where("a != b").mapInPandas(_forests, _PAIR))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # An id with very many neighbours stays spread over the tasks in this join.
        large = join_narrow(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", F.col("m").alias("b")).union(small.where("b != m").select("b", "m")).distinct()
        small = settled(small)
        # Done when every id has one parent, and no parent has a parent itself.
        chained = small.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        unfinished = chained.where("n > 1").select("a").union(small.select("a").join(small.select(F.col("b").alias("a")), "a", "left_semi"))
        if not unfinished.limit(1).count():
            return small.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        edges = small
