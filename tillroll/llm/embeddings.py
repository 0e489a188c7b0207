"""Near-duplicate embeddings by tiles of single-precision products with an exact error bound.

All vectors are cut into blocks, and each pair of blocks is one task: a matrix
product in single precision decides nearly all pairs, and only those that its
rounding could put on either side of the threshold are computed again in
double precision.

A task returns sums, never pairs: how many vectors each one is linked to, and
a spanning forest of the links. Equal vectors are one class from the start, so
a vector with very many copies costs no more than one without.

The work grows with the square of the number of different vectors, as a
complete comparison must; each block is sent once per other block. A block is
as large as one task can well hold, so that few copies are sent, and travels
in small parts, so that no executor has to hold large rows.

Odd rows: vectors that are null, zero or hold null or non-finite numbers are
linked with nothing, nor are those without an id. Vectors of different length
are never linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tillroll.operators.components import components, forest
from tillroll.llm.joins import settled
from tillroll.tables import read_table

THRESHOLD = 0.95
#: Numbers in a block of vectors (16 MB in double precision), and in each part that a block travels in.
BLOCK, PART = 1 << 21, 1 << 17
#: Smaller tables get up to so many blocks, of at least so many vectors, for enough tasks.
LEAST_BLOCKS, LEAST_VECTORS = 16, 8192
#: Rows and columns of a tile multiplied at once, and links joined to the forest at once.
ROWS, COLUMNS = 512, 4096
PAIRS_AT_ONCE = 1 << 17


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of ``x`` and ``y`` with a cosine of at least ``threshold``; of one block, each pair once."""
    x, y = (v / np.linalg.norm(v, axis=1)[:, None] for v in (x.astype(np.float64), y.astype(np.float64)))
    a, b = x.astype(np.float32), y.astype(np.float32)
    # Twice what rounding can add to a product of unit vectors: half an epsilon for each of its terms.
    slack = (x.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for r in range(0, len(x), ROWS):
        for c in range(r if same else 0, len(y), COLUMNS):
            near = a[r : r + ROWS] @ b[c : c + COLUMNS].T
            found = np.flatnonzero(near >= np.float32(threshold - slack))
            for k in range(0, len(found), PAIRS_AT_ONCE):
                i, j = np.divmod(found[k : k + PAIRS_AT_ONCE], near.shape[1])
                linked = near[i, j] >= threshold + slack
                i, j = i + r, j + c
                unsure = np.flatnonzero(~linked)
                linked[unsure] = np.einsum("ij,ij->i", x[i[unsure]], y[j[unsure]]) >= threshold
                if same:
                    linked &= j > i
                yield i[linked], j[linked]


def _read(parts: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies = (np.frombuffer(b"".join(parts[c]), np.int64) for c in ("ids", "copies"))
    return ids, copies, np.frombuffer(b"".join(parts["vectors"]), kind).reshape(len(ids), -1)


def _tile(threshold: float, kind: type):
    def links(parts: pd.DataFrame) -> pd.DataFrame:
        a, b = parts["tile_a"].iloc[0], parts["tile_b"].iloc[0]
        first, last = parts[parts["block"] == a], parts[parts["block"] == b]
        if first.empty or last.empty:
            return pd.DataFrame({"id": [], "links": [], "parent": []})
        ids, copies, x = _read(first, kind)
        other_ids, other_copies, y = (ids, copies, x) if a == b else _read(last, kind)
        n, m = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)
        child = parent = np.zeros(0, np.int64)
        waiting, size = [(child, parent)], 0
        for i, j in tile_links(x, y, threshold, a == b):
            np.add.at(n, i, other_copies[j])
            np.add.at(m, j, copies[i])
            waiting.append((ids[i], other_ids[j]))
            size += len(i)
            if size >= PAIRS_AT_ONCE:
                child, parent = forest(*map(np.concatenate, zip(*waiting, strict=True)))
                waiting, size = [(child, parent)], 0
        child, parent = forest(*map(np.concatenate, zip(*waiting, strict=True)))
        out = pd.DataFrame({"id": np.concatenate([ids, other_ids]), "links": np.concatenate([n, m])})
        out = out[out["links"] > 0].groupby("id", as_index=False).sum()
        up = out["id"].to_numpy().copy()
        up[np.searchsorted(out["id"], child)] = parent
        return out.assign(parent=up)

    return links


def _packed(kind: type):
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "dim": batch["dim"],
                    "block": batch["block"],
                    "ids": batch["ids"].map(lambda v: np.asarray(v, np.int64).tobytes()),
                    "copies": batch["copies"].map(lambda v: np.asarray(v, np.int64).tobytes()),
                    "vectors": batch["vectors"].map(lambda v: np.concatenate(list(v)).astype(kind).tobytes()),
                }
            )

    return packed


def block_parts(classes: DataFrame, blocks: int, parts: int) -> DataFrame:
    """``classes(key, id, copies, embedding)`` dealt over ``blocks``, each in about ``parts`` rows of packed vectors."""
    part = F.pmod(F.xxhash64("key"), F.lit(blocks * parts))
    return (
        classes.groupBy(F.size("embedding").alias("dim"), part.alias("part"))
        .agg(F.collect_list(F.struct("id", "copies", "embedding")).alias("v"))
        .select("dim", (F.col("part") % blocks).alias("block"), F.col("v.id").alias("ids"), F.col("v.copies").alias("copies"), F.col("v.embedding").alias("vectors"))
        .mapInPandas(_packed(_kind(classes)), "dim int, block long, ids binary, copies binary, vectors binary")
    )


def _kind(vectors: DataFrame) -> type:
    """The type that holds the vectors' numbers as they are."""
    return np.float32 if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else np.float64


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int | None = None) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable over such links. ``block`` is
    the number of vectors in a block, by default as many as a task can well hold.
    """
    fine = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    usable = F.expr(f"coalesce({fine} and exists(embedding, x -> x != 0), false)")
    marks = [F.xxhash64(F.lit(k), "embedding") for k in (0, 1)]
    key = F.when(usable, F.concat_ws(":", *(m.cast("string") for m in marks))).otherwise("")
    rows = settled(vectors.select("vec_id", "embedding", key.alias("key")))
    classes = rows.where("key != ''").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    classes = settled(classes)
    n, numbers = classes.agg(F.count("*"), F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()
    blocks = -(-n // block) if block else max(-(-numbers // BLOCK), min(LEAST_BLOCKS, -(-n // LEAST_VECTORS)))
    blocks = max(1, blocks)
    packed = block_parts(classes, blocks, max(1, -(-numbers // (blocks * PART))))
    tiles = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")}
    )
    tile = ["dim", "tile_a", "tile_b"]
    found = tiles.repartition(min(10_000, blocks * (blocks + 1) // 2), *tile).groupBy(*tile)
    found = settled(found.applyInPandas(_tile(threshold, _kind(vectors)), "id long, links long, parent long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    by_class = (
        classes.select("key", "id", "copies").join(links, "id", "left").join(joined, "id", "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
    return rows.select("vec_id", "key").join(by_class, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near duplicates, its group and whether it is the one kept of the group."""
    linked = linked_vectors(read_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
