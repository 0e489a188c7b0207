"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

An anchor's positives are the nearest rows of its own label. Its hard negatives
are rows of other labels that score almost as high as a positive, but not so
high that they may be unlabelled positives: a window below the positive's score.

Vectors are rounded to whole numbers, so scores are exact and ties are real.
All rows are dealt into blocks, the anchors into parts, and one task searches
one block for one part. There, each half of the vectors gets a codebook, and
the two nearest entries name a row's cell. No row of a cell can score more with
an anchor than the two half scores of its entries, each widened by how far the
entry's rows lie from it. A heap visits the cells by this bound, highest first,
and stops once no open window can gain from the next one. The codebooks are
fitted on at most ``SAMPLE`` rows of the block; they decide how soon a search
stops and never what it finds.

Every anchor meets every block, so the rows shuffled grow with anchors times
blocks; what returns is a few rows per anchor and block.

Odd rows: rows without a label or vector take no part, nor do vectors that are
empty or hold null, infinite or NaN components, or numbers so large that scores
would not fit 64 bits. Vectors of different length never meet. Of rows that
share an id, the one with the smallest label, then vector, counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.joins import settled

#: Each component ``x`` becomes ``floor(SCALE * x)``.
SCALE = 256
#: Entries of a half's codebook, rows they are fitted on, and rounds of fitting.
ENTRIES, SAMPLE, ROUNDS = 24, 4096, 6
#: Bytes of the vectors in one block or part, at 8 a number.
BLOCK_BYTES = 64 << 20
#: Rows that a search scores at once, from as many cells as they take.
SCORED = 2048

_FOUND = "anchor_id long, positive_score long, score long, vec_id long"


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Every pair ``(first[i] + second[j], i, j)``, highest sum first, from a heap of at most one pair per ``i``."""
    rows, columns = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[rows[0]] + second[columns[0]]), 0, 0)]
    while heap:
        bound, a, b = heapq.heappop(heap)
        yield -bound, int(rows[a]), int(columns[b])
        if b + 1 < len(columns):
            heapq.heappush(heap, (-(first[rows[a]] + second[columns[b + 1]]), a, b + 1))
        if b == 0 and a + 1 < len(rows):
            heapq.heappush(heap, (-(first[rows[a + 1]] + second[columns[0]]), a + 1, 0))


class Half:
    """One half of a block's vectors: a codebook, each row's entry, and how far an entry's rows lie from it."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = rows.astype(np.float64)
        sample = rows[:: -(-len(rows) // SAMPLE)]
        book = sample[:: -(-len(sample) // ENTRIES)].copy()
        for _ in range(ROUNDS):
            near = self._nearest(sample, book)
            sizes = np.bincount(near, minlength=len(book))
            sums = np.zeros_like(book)
            np.add.at(sums, near, sample)
            book[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        self.book, self.entry = book, self._nearest(rows, book)
        self.radius = np.full(len(book), -np.inf)  # an entry without rows is never worth a visit
        np.maximum.at(self.radius, self.entry, np.linalg.norm(rows - book[self.entry], axis=1))

    @staticmethod
    def _nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
        return np.argmin((book**2).sum(1) - 2 * (rows @ book.T), axis=1)

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor and entry, a number that no row of the entry scores above."""
        anchors = anchors.astype(np.float64)
        length = np.linalg.norm(anchors, axis=1)[:, None]
        with np.errstate(invalid="ignore"):
            reach = np.where(np.isinf(self.radius), -np.inf, length * self.radius)
        exact = anchors @ self.book.T + reach
        # Room for rounding, far above what doubles lose here.
        return exact + 1e-9 * (1 + length * (1 + np.linalg.norm(self.book, axis=1)))


class MultiIndex:
    """A block of rows, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        middle = vectors.shape[1] // 2
        self.first, self.second = Half(vectors[:, :middle]), Half(vectors[:, middle:])
        cell = self.first.entry * len(self.second.book) + self.second.entry
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.first.book) * len(self.second.book) + 1))

    def _runs(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows of successive cells, some ``SCORED`` at once, each time with the bound of all cells left."""
        rows, n = [], 0
        for bound, i, j in cells_by_bound(first, second):
            if bound == -np.inf:
                break
            if n >= SCORED:
                yield np.concatenate(rows), bound
                rows, n = [], 0
            a, b = self.starts[i * len(second) + j : i * len(second) + j + 2]
            rows.append(np.arange(a, b))
            n += b - a
        yield np.concatenate(rows), -np.inf

    def search(self, anchor, vector, label, same, windows, want, bounds) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window ``(low, high)`` of scores, the ``want`` best rows of the ``same`` or of other labels.

        Higher scores come first, then smaller ids. Returns ids and scores.
        """
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        open_ = [w for w, (low, high) in enumerate(windows) if low <= high]
        for rows, left in self._runs(*bounds):
            rows = rows[(self.labels[rows] == label) == same]
            rows = rows[self.ids[rows] != anchor]
            scores = (self.vectors[rows] @ vector).astype(np.int64)
            still = []
            for w in open_:
                low, high = windows[w]
                inside = (scores >= low) & (scores <= high)
                ids, found = np.concatenate([best[w][0], self.ids[rows[inside]]]), np.concatenate([best[w][1], scores[inside]])
                top = np.lexsort((ids, -found))[:want]
                best[w] = ids[top], found[top]
                certified = left < low or (len(top) == want and left < found[top[-1]])
                if not certified:
                    still.append(w)
            open_ = still
            if not open_:
                break
        return best


def _matrix(table: pa.Table) -> np.ndarray:
    codes = table["codes"].combine_chunks()
    return codes.flatten().to_numpy().reshape(len(codes), -1)


def _searched(rows: pa.Table, anchors: pa.Table, positives: int, negatives: int, low: int, high: int) -> pa.Table:
    found = [[], [], [], []]
    if rows.num_rows and anchors.num_rows:
        x, q = _matrix(rows), _matrix(anchors)
        # Sums of products up to 2^53 are exact in double precision, which is many times faster.
        longest = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max()) for m in (x, q)]
        exact = np.float64 if longest[0] * longest[1] < 1 << 52 else np.int64
        index = MultiIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), x.astype(exact))
        middle, q = x.shape[1] // 2, q.astype(exact)
        first, second = index.first.bounds(q[:, :middle]), index.second.bounds(q[:, middle:])
        limits = np.iinfo(np.int64)
        for a, (anchor, label, scores) in enumerate(zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "scores")))):
            if scores is None:
                scores, same, want, windows = [None], True, positives, [(limits.min, limits.max)]
            else:
                same, want, windows = False, negatives, [(-(-low * s // 100), high * s // 100) for s in scores]
            best = index.search(anchor, q[a], label, same, windows, want, (first[a], second[a]))
            for score, (ids, values) in zip(scores, best):
                for column, values_ in zip(found, ([anchor] * len(ids), [score] * len(ids), values.tolist(), ids.tolist())):
                    column.extend(values_)
    return pa.table([pa.array(c, pa.int64()) for c in found], ["anchor_id", "positive_score", "score", "vec_id"])


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, codes)`` for the rows that take part, one per id."""
    fine = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    # Below this squared length every sum of products stays within 64 bits, and every code within 32.
    fits = f"aggregate(embedding, 0D, (s, x) -> s + pow({SCALE} * double(x), 2)) < pow(2D, 61)"
    usable = vectors.where(f"vec_id is not null and label is not null and coalesce({fine}, false) and {fits}")
    codes = F.expr(f"transform(embedding, x -> int(floor({SCALE} * double(x))))")
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), codes.alias("codes")))
    return usable.groupBy("vec_id").agg(row.alias("row")).select("vec_id", "row.*")


def _dealt(rows: DataFrame, block: str, blocks: int, other: str, others: int) -> DataFrame:
    """``rows`` dealt into blocks, each row once for every part that its block meets."""
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(block)
    columns = [F.col(c).alias(c) for c in rows.columns]  # new names for Spark, as anchors are joined with their own table
    return rows.select(*columns, F.size("codes").alias("dim"), own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def _best(found: DataFrame, want: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its up to ``positives`` positives.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and ``embedding``;
    ``anchors`` is a condition on its ``vec_id``. A negative scores ``low`` to
    ``high`` percent of the positive's score. Columns: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = settled(whole_numbers(vectors))
    asking = rows.where(anchors)
    count = lambda df: max(1, -(-int(df.agg(F.sum(8 * F.size("codes"))).first()[0] or 0) // block_bytes))
    blocks, parts = count(rows), count(asking)
    search = partial(_searched, positives=positives, negatives=negatives, low=low, high=high)
    tile = ("dim", "block", "part")

    def searched(asked: DataFrame) -> DataFrame:
        index = _dealt(rows, "block", blocks, "part", parts).groupBy(*tile)
        return index.cogroup(_dealt(asked, "part", parts, "block", blocks).groupBy(*tile)).applyInArrow(search, _FOUND)

    nearest = _best(searched(asking.withColumn("scores", F.lit(None).cast("array<long>"))), positives)
    near = settled(nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    found = _best(searched(asking.join(scores, "vec_id")), negatives)
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
