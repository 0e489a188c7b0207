"""Removing long passages that already occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

The corpus is indexed by a family of suffix arrays. A new batch of documents
gets its own, which is merge-scanned with the levels that earlier batches
left; its new suffixes then become a level too. Two levels of about the same
size merge before the next batch, so there are only ever a few.

*Which suffixes.* Indexing every byte would take many times the space of the
text. Each window of ``LENGTH`` bytes names one anchor, the start of the
``LEAD`` bytes in it with the smallest hash. Equal windows name the same
anchor, and neighbouring windows mostly share one, so only the suffixes at
anchors are kept, about one in 35.

*Their order.* A suffix is stored as two fingerprints: of its ``LEAD`` first
bytes, and of its context, the whole text of the windows that name it. Arrays
are sorted by these and by place. Equal contexts stand together, and all
windows of every one but the first repeat. Where one lead has several contexts
(the ends of a repeated passage), these windows are compared one by one.

Arrays travel as packed columns, dealt by fingerprint over buckets; the number
of buckets follows the size of the batch, so a task's memory does not grow with
the corpus. Contexts repeated within one task's text are settled there, which
keeps frequent passages from meeting in one bucket.

Odd rows: a null text is empty. Rows without an id stay whole and are not
compared. Rows that repeat both id and text count as the same document;
different texts under one id are documents of their own, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.buffers import Powers, prefix_hash, slices, stretch_hash, utf8
from tillroll.llm.joins import join_narrow, settled, small_batches
from tillroll.session import new_work_dir
from tillroll.tables import read_table

LENGTH, LEAD = 100, 32
#: Anchors a window can name.
REACH = LENGTH - LEAD + 1
#: Bytes hashed at once; longer texts are read in overlapping pieces.
RUN_BYTES = 1 << 20
#: Bytes of text per bucket of an array.
BUCKET_BYTES = 16 << 20
#: Spans of all documents together that may be broadcast, 16 bytes each.
BROADCAST_SPANS = 4_000_000

# Packed columns: sampled suffixes, single windows, and stretches of ``more + 1`` window starts.
SUFFIX = np.dtype([("lead", "<u8"), ("context", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("more", "<i2"), ("state", "i1")])
WINDOW = np.dtype([("window", "<u8"), ("doc", "<i8"), ("start", "<i8")])
STRETCH = np.dtype([("doc", "<i8"), ("start", "<i8"), ("more", "<i2")])
NEW, REPEATED, INDEXED = 0, 1, 2

_PACKED = "kind string, bucket int, packed binary"


def _table(kind: np.dtype, **columns) -> np.ndarray:
    out = np.empty(len(columns["doc"]), kind)
    for name in kind.names:
        out[name] = columns[name]
    return out


def _pack(kind: str, rows: np.ndarray, by: np.ndarray, buckets: int) -> pa.RecordBatch:
    """``rows`` dealt over buckets by the hash ``by``, one record per bucket, column after column."""
    bucket = (by.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    parts = np.split(rows, cuts) if len(rows) else []
    numbers = bucket[np.concatenate([[0], cuts])] if len(rows) else bucket
    packed = [b"".join(part[name].tobytes() for name in rows.dtype.names) for part in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(parts), pa.string()), pa.array(numbers.astype(np.int32)), pa.array(packed, pa.binary())], ["kind", "bucket", "packed"]
    )


def _unpack(kind: np.dtype, packed: list[bytes]) -> np.ndarray:
    parts = []
    for data in packed:
        n, at = len(data) // kind.itemsize, 0
        part = np.empty(n, kind)
        for name in kind.names:
            part[name] = np.frombuffer(data, kind[name], n, at)
            at += n * kind[name].itemsize
        parts.append(part)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """The packed records of each bucket, from rows sorted by bucket."""
    last, held = None, []
    for batch in batches:
        for bucket, packed in zip(batch["bucket"].to_pylist(), batch["packed"], strict=True):
            if held and bucket != last:
                yield last, held
                held = []
            last = bucket
            held.append(packed.as_py())
    if held:
        yield last, held


def _dealt(packed: DataFrame, buckets: int) -> DataFrame:
    """Each bucket in a task of its own."""
    return packed.select("bucket", "packed").repartitionById(buckets, F.col("bucket"))


def anchors(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[tuple, np.ndarray, np.ndarray, np.ndarray]:
    """The prefix hashes of ``data``; its anchors; the first and last window start that names each."""
    prefix = prefix_hash(data, powers)
    usable = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    starts = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(usable)[:-1]]), usable) + np.arange(usable.sum())
    if not len(starts):
        return prefix, starts, starts, starts
    sums, down = prefix
    lead = (sums[LEAD:] - sums[:-LEAD]) * down[: len(data) - LEAD + 1] * np.uint64(0xD6E8FEB86659FD93)
    least, at = (lead >> np.uint64(32)).astype(np.uint32), np.arange(len(lead), dtype=np.int32)
    width = 1
    while width < REACH:
        # The leftmost smallest of ``width`` leads from each place, joined with those further on.
        step = min(width, REACH - width)
        right = least[step:] < least[:-step]
        at = np.where(right, at[step:], at[:-step])
        least = np.minimum(least[step:], least[:-step])
        width += step
    named = at[starts]
    first = np.concatenate([[True], (named[1:] != named[:-1])])
    last = np.concatenate([first[1:], [True]])
    return prefix, named[first].astype(np.int64), starts[first], starts[last]


def _suffixes(buckets: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            data, offsets = utf8(batch["text"])
            for i, j in slices(offsets, RUN_BYTES):
                for skip in range(0, max(1, offsets[j] - offsets[i] - LENGTH + 1), RUN_BYTES) if j == i + 1 else [0]:
                    low, high = offsets[i] + skip, min(offsets[j], offsets[i] + skip + RUN_BYTES + LENGTH - 1) if j == i + 1 else offsets[j]
                    own = np.clip(offsets[i : j + 1] - low, 0, high - low)
                    prefix, at, first, last = anchors(data[low:high], own, powers)
                    doc = np.searchsorted(own, first, "right") - 1
                    found = _table(
                        SUFFIX,
                        lead=stretch_hash(prefix, at, at + LEAD),
                        context=stretch_hash(prefix, first, last + LENGTH),
                        doc=ids[i:j][doc],
                        start=first - own[doc] + skip,
                        more=last - first,
                        state=NEW,
                    )
                    found = found[np.lexsort((found["start"], found["doc"], found["context"]))]
                    found["state"][_repeats(found, "context")] = REPEATED
                    by = np.where(found["state"] == NEW, found["lead"], found["doc"].view(np.uint64))
                    yield _pack("suffix", found, by, buckets)

    return read


def _repeats(rows: np.ndarray, key: str) -> np.ndarray:
    """In rows sorted by ``key`` and place: those that have the key of an earlier place."""
    if not len(rows):
        return np.zeros(0, bool)
    run = np.maximum.accumulate(np.where(np.concatenate([[True], rows[key][1:] != rows[key][:-1]]), np.arange(len(rows)), 0))
    return (rows["doc"] != rows["doc"][run]) | (rows["start"] != rows["start"][run])


def _stretches(rows: np.ndarray, kind: str, buckets: int, more: np.ndarray | int = 0) -> pa.RecordBatch:
    return _pack(kind, _table(STRETCH, doc=rows["doc"], start=rows["start"], more=more), rows["doc"], buckets)


def _merge_scan(buckets: int, doc_buckets: int):
    """Sort each bucket and split it into repeated stretches, ones to be looked at closely, and new suffixes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packed in _by_bucket(batches):
            rows = _unpack(SUFFIX, packed)
            settled_before = rows["state"] == REPEATED
            done, rows = rows[settled_before], rows[~settled_before]
            rows = rows[np.lexsort((rows["start"], rows["doc"], rows["context"], rows["lead"]))]
            again = _repeats(rows, "context")
            yield _stretches(done, "repeated", doc_buckets, done["more"])
            yield _stretches(rows[again], "repeated", doc_buckets, rows["more"][again])
            rows = rows[~again]
            edge = np.concatenate([[True], rows["lead"][1:] != rows["lead"][:-1], [True]])
            run = np.cumsum(edge[:-1]) - 1
            # Leads with several contexts, at least one of them new: these may share single windows.
            fresh = np.bincount(run, rows["state"] == NEW) > 0
            several = (~(edge[:-1] & edge[1:])) & fresh[run] if len(rows) else np.zeros(0, bool)
            yield _stretches(rows[several], "open", doc_buckets, rows["more"][several])
            new = rows[rows["state"] == NEW]
            new["state"] = INDEXED
            yield _pack("level", new, new["lead"], buckets)

    return scan


class PassageIndex:
    """The levels of suffixes seen so far, and what the scans of their batches found; kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int, doc_buckets: int) -> None:
        self.spark, self.folder = spark, folder
        self.buckets, self.doc_buckets = buckets, doc_buckets
        #: (number of batches in it, its path), the oldest and largest first.
        self.levels: list[tuple[int, str]] = []
        self.scans = self.merges = 0

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema("bucket int, packed binary").parquet(*paths)

    def add(self, docs: DataFrame) -> None:
        """Scan a batch ``docs(doc_id, text)``, whose ids are larger than all before, and index it."""
        while len(self.levels) > 1 and self.levels[-1][0] >= self.levels[-2][0]:
            (n, a), (m, b) = self.levels.pop(), self.levels.pop()
            self.merges += 1
            path = f"{self.folder}/merged-{self.merges}"
            _dealt(self._read(a, b), self.buckets).mapInArrow(_merged, "bucket int, packed binary").write.parquet(path)
            self.levels.append((n + m, path))
        new = docs.mapInArrow(_suffixes(self.buckets), _PACKED).select("bucket", "packed")
        rows = reduce(DataFrame.union, [self._read(path) for _, path in self.levels], new)
        path = f"{self.folder}/scans/batch={self.scans}"
        found = _dealt(rows, self.buckets).mapInArrow(_merge_scan(self.buckets, self.doc_buckets), _PACKED)
        found.write.partitionBy("kind").parquet(path)
        self.scans += 1
        if self.spark.read.schema(_PACKED).parquet(path).where("kind = 'level'").limit(1).count():
            self.levels.append((1, f"{path}/kind=level"))

    def found(self, kind: str) -> DataFrame:
        """``repeated`` or ``open`` stretches of all batches, packed by document."""
        return self.spark.read.schema(_PACKED).parquet(f"{self.folder}/scans").where(F.col("kind") == kind).select("bucket", "packed")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, packed in _by_bucket(batches):
        rows = _unpack(SUFFIX, packed)
        rows = rows[np.lexsort((rows["context"], rows["lead"]))]
        data = b"".join(rows[name].tobytes() for name in SUFFIX.names)
        yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([data], pa.binary())], ["bucket", "packed"])


def _spans(extra: int):
    """Per document, the merged spans ``[start, end)`` of its stretches, each ``extra`` longer than its window starts."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packed in _by_bucket(batches):
            rows = _unpack(STRETCH, packed)
            rows = rows[np.lexsort((rows["start"], rows["doc"]))]
            end = rows["start"] + rows["more"] + 1 + extra
            doc = np.concatenate([[True], rows["doc"][1:] != rows["doc"][:-1]])
            # Ends so far within the document: documents are lifted apart by more than any length.
            lift = np.cumsum(doc) * (end.max() + 1)
            reach = np.maximum.accumulate(end + lift)
            first = np.flatnonzero(np.concatenate([[True], rows["start"][1:] + lift[1:] > reach[:-1]]))
            last = np.append(first[1:], len(rows)) - 1
            edges = np.stack([rows["start"][first], reach[last] - lift[last]], 1).ravel()
            ids = rows["doc"][first]
            cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(ids)) * 2, pa.int32()), pa.array(edges))
            yield pa.RecordBatch.from_arrays([pa.array(ids[cuts]), lists], ["doc_id", "edges"])

    return merge


def _with_edges(docs: DataFrame, stretches: DataFrame, buckets: int, extra: int, how: str) -> DataFrame:
    """``docs`` joined with the merged spans of each document."""
    edges = settled(_dealt(stretches, buckets).mapInArrow(_spans(extra), "doc_id long, edges array<long>"))
    if (edges.agg(F.sum(F.size("edges") + 2)).first()[0] or 0) <= 2 * BROADCAST_SPANS:
        edges = F.broadcast(edges)
    return docs.join(edges, "doc_id", how)


def _windows(buckets: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            found, size = [], 0
            for doc, text, edges in zip(batch["doc_id"].to_pylist(), batch["text"], batch["edges"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for a, b in edges.values.to_numpy().reshape(-1, 2):
                    for low in range(a, b, RUN_BYTES):
                        high = min(b, low + RUN_BYTES)
                        at = np.arange(high - low)
                        prefix = prefix_hash(data[low : high + LENGTH - 1], powers)
                        found.append(_table(WINDOW, window=stretch_hash(prefix, at, at + LENGTH), doc=np.full(len(at), doc), start=at + low))
                        size += len(at)
                        if size > RUN_BYTES:
                            yield _first_windows(found, buckets)
                            found, size = [], 0
            if found:
                yield _first_windows(found, buckets)

    return read


def _first_windows(found: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    rows = np.concatenate(found)
    return _pack("window", rows, rows["window"], buckets)


def _repeated_windows(buckets: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packed in _by_bucket(batches):
            rows = _unpack(WINDOW, packed)
            rows = rows[np.lexsort((rows["start"], rows["doc"], rows["window"]))]
            yield _stretches(rows[_repeats(rows, "window")], "repeated", buckets)

    return scan


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with the given id as ``own_id``, and a ``doc_id`` in the same order that no two texts share."""
    docs = docs.withColumn("own_id", F.col("doc_id"))
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    digest = F.xxhash64("text").alias("digest")
    texts = known.select("own_id", digest).distinct().repartitionByRange("own_id", "digest").sortWithinPartitions("own_id", "digest")
    numbers = settled(texts.withColumn("doc_id", F.monotonically_increasing_id()))
    return join_narrow(docs.select("own_id", "text", digest), numbers, ["own_id", "digest"], "left").drop("digest")


def with_repeats(docs: DataFrame, batches: int = 4) -> DataFrame:
    """``docs(doc_id, text)`` with ``edges``: start and end, in bytes, of each run that repeats earlier text.

    The documents are indexed in ``batches`` batches by id, as if they had
    arrived one after another. ``edges`` is null where nothing repeats.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = _told_apart(docs)
    known = docs.where("doc_id is not null").select("doc_id", "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-total // BUCKET_BYTES))
    index = PassageIndex(spark, new_work_dir(spark, "passages"), buckets, buckets)
    bounds = known.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01) if total and batches > 1 else []
    edges = [None, *sorted({int(b) for b in bounds}), None]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        index.add(known.where((F.lit(low is None) | (F.col("doc_id") > low)) & (F.lit(high is None) | (F.col("doc_id") <= high))))
    closely = _with_edges(known, index.found("open"), buckets, 0, "inner")
    windows = closely.mapInArrow(_windows(buckets), _PACKED)
    single = _dealt(windows, buckets).mapInArrow(_repeated_windows(buckets), _PACKED).select("bucket", "packed")
    found = _with_edges(docs, index.found("repeated").union(single), buckets, LENGTH - 1, "left")
    return found.select(F.col("own_id").alias("doc_id"), "text", "edges")


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, edges in zip(batch["text"], batch["edges"], strict=True):
            data = text.as_py().encode()
            cuts = [0, *(edges.as_py() or ()), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
        yield batch.select(["doc_id"]).append_column("n_bytes", pa.array([len(t.as_buffer() or b"") for t in batch["text"]], pa.int64())).append_column(
            "kept", pa.array(kept, pa.binary())
        ).append_column("n_spans", pa.array([len(e.as_py() or ()) // 2 for e in batch["edges"]], pa.int64()))


def without_repeats(docs: DataFrame, batches: int = 4) -> DataFrame:
    """``(doc_id, n_bytes, kept, n_spans)``: the bytes left of each document and the number of runs removed.

    ``kept`` is binary, since a run may begin or end inside a character.
    """
    return with_repeats(docs, batches).select("doc_id", "text", "edges").mapInArrow(_cutter, "doc_id long, n_bytes long, kept binary, n_spans long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes repeat earlier passages, in how many runs, and a digest of what is left."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
