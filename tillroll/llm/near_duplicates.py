"""Near-duplicate documents by MinHash bands, with odd sketches to sort out candidates.

A document is its set of ``SHINGLE``-word shingles. Documents whose sets have a
Jaccard similarity of at least a threshold are linked, and a group is what is
reachable over links.

1. One pass computes per document a fingerprint of its set, ``BANDS`` keys of
   ``ROWS`` MinHash samples each, and an odd sketch: the samples are hashed into
   a bitmap that keeps only the parity of each bit. The XOR of two sketches has
   a population count that tells how many samples differ.
2. Documents with equal sets are one node from here on, so thousands of exact
   copies cost no more than one text.
3. Nodes that share a band key are candidates. Their sketches are compared all
   with all inside the tasks, and pairs whose similarity may reach the threshold
   join into clusters.
4. Within a cluster all full sets are compared exactly, as a product of 0/1
   matrices. Only pairs at the threshold or above are links.

A key or cluster with many nodes is cut into blocks, and each pair of blocks is
a task of bounded size. Tasks return spanning forests, never all their pairs.

With 32 bands of 6 samples, a pair at similarity 0.85 shares no key with a
chance of 3 in 10 million.

Odd rows: texts without words are linked with nothing. A text of fewer words
than a shingle is one shingle. Rows without an id get no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.buffers import Powers, lowered, mixed, prefix_hash, slices, stretch_hash, utf8
from tillroll.operators.components import components, forest
from tillroll.llm.joins import join_narrow, settled, small_batches
from tillroll.tables import read_table

BANDS, ROWS = 32, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Texts are hashed in runs of about so many bytes, long ones by themselves.
RUN_BYTES = 1 << 20
#: Nodes in a block: of sketches compared for one key, and of full sets compared for one cluster.
SKETCH_BLOCK, SET_BLOCK = 4096, 256
#: Columns of the 0/1 matrix multiplied at once.
COLUMNS = 1 << 14

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 31, size=SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, powers: Powers) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    words = stretch_hash(prefix_hash(lowered(data), powers), starts, ends)
    texts = np.searchsorted(starts, offsets)
    full = max(0, len(words) - size + 1)
    joined = np.zeros(full, np.uint64)
    for k in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + words[k : k + full]
    joined = mixed(joined)
    for a, b in zip(texts[:-1], texts[1:], strict=True):
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        else:
            short = np.zeros(min(1, b - a), np.uint64)
            for word in words[a:b]:
                short = short * np.uint64(0x9E3779B97F4A7C15) + word
            yield mixed(short)


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a set: its least element under each of ``SAMPLES`` hash functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[i : i + 1024, None] * _MULTIPLIERS).min(0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """A key for each band of each row of samples; equal samples in different bands give different keys."""
    keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(least), 1), np.uint64)
    for column in np.moveaxis(least.reshape(-1, BANDS, ROWS), 2, 0):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """The parity bitmap of each row of samples, as 64-bit words."""
    bits = mixed(least.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    cells = bits.astype(np.int64) + np.arange(len(least))[:, None] * SKETCH_BITS
    odd = np.bincount(cells.ravel(), minlength=len(least) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(least), -1)


def most_different_bits(threshold: float) -> int:
    """XOR population count that a pair at ``threshold`` exceeds less than once in a million times."""
    differing = SAMPLES * (1 - threshold) + 5 * np.sqrt(SAMPLES * threshold * (1 - threshold))
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return int(expected + 2 * np.sqrt(expected))


def fingerprint(shingles: np.ndarray) -> int:
    """One number for a set of shingles; 0 for the empty set."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles)) if len(shingles) else np.uint64(0)
    return int(total.astype(np.int64))


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel().view(np.int64)), values.shape[1]).cast(pa.list_(pa.int64()))


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for i, j in slices(offsets, RUN_BYTES):
                counts, nodes, least = [], [], np.empty((j - i, SAMPLES), np.uint32)
                for k, shingles in enumerate(shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], size, powers)):
                    counts.append(len(shingles))
                    nodes.append(fingerprint(shingles))
                    least[k] = samples(shingles)
                columns = [batch["doc_id"][i:j], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), _lists(band_keys(least)), _lists(odd_sketches(least))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "keys", "sketch"])

    return sign


def _set_reader(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for i, j in slices(offsets, RUN_BYTES):
                sets = list(shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], size, powers))
                # A repeated id may stand for another text; only the set asked for counts.
                found = [k for k, s in enumerate(sets) if fingerprint(s) == batch["node"][i + k].as_py()]
                kept = batch.select(["node", "cluster"]).slice(i, j - i).take(pa.array(found, pa.int64()))
                yield kept.append_column("shingles", pa.array([sets[k].tobytes() for k in found], pa.binary()))

    return read


def close_sketches(sketches: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sketches that differ in at most ``most`` bits."""
    for i in range(0, len(sketches), 64):
        bits = np.bitwise_count(sketches[i : i + 64, None] ^ sketches[None, i:]).sum(2, dtype=np.int32)
        a, b = np.nonzero(bits <= most)
        yield a + i, b + i


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets that share at least ``percent`` / 100 of their union, from exact counts."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    ends = np.append(np.arange(0, len(values), COLUMNS), len(values))
    for low, high in pairwise(ends):
        a, b = np.searchsorted(column, (low, high))
        cells = np.zeros((len(sets), high - low), np.float32)
        cells[row[a:b], column[a:b] - low] = 1
        cells = cells[:, counts[low:high] > 1]
        shared += cells @ cells.T
    return np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))


def _tiled(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Rows with equal ``key`` in tiles of about ``2 * block`` at most; any two of them meet in some tile."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = rows.groupBy(key).count().where(F.col("count") > 2 * block)
    sizes = sizes.select(key, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = join_narrow(rows, sizes, [key], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or own != other")
    tile = F.struct(key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    dealt = dealt.withColumn("tile", F.xxhash64(tile)).drop(key, "blocks", "own", "other")
    return dealt.repartition(n, "tile").sortWithinPartitions("tile", "node")


def _linker(column: str, link):
    """Apply ``link(nodes, values)`` to each run of rows of one tile; gives pairs ``(a, b)`` of nodes."""

    def tile_of(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows).combine_chunks()
        return link(table["node"].to_numpy(), table[column].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)]
            found = []
            for a, b in pairwise(cuts):
                if open_ and tiles[a] != last:
                    found.append(tile_of(open_))
                    open_ = []
                open_.append(batch.slice(a, b - a))
                last = tiles[a]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])
        if open_:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in tile_of(open_)], ["a", "b"])

    return run


def _by_sketch(most: int):
    def link(nodes: np.ndarray, sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = sketches.flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
        a = b = np.zeros(0, np.int64)
        for i, j in close_sketches(words, most):
            a, b = forest(np.concatenate([a, nodes[i]]), np.concatenate([b, nodes[j]]))
        return a, b

    return link


def _by_set(percent: int):
    def link(nodes: np.ndarray, sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        i, j = similar_sets([np.frombuffer(s.as_buffer(), np.uint64) for s in sets], percent)
        return forest(nodes[i], nodes[j])

    return link


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents with a similarity of at least ``percent`` / 100 are linked;
    ``component_id`` is the smallest id reachable, and that document is kept.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = docs.mapInArrow(_signer(shingle), "doc_id long, n_shingles long, node long, keys array<long>, sketch array<long>")
    signed = settled(signed)
    known = signed.where("n_shingles > 0 and doc_id is not null")
    keyed = known.select(F.explode("keys").alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("key")
    members = settled(join_narrow(keyed, shared, ["key"]).distinct())
    nodes = join_narrow(known, members.select("node").distinct(), ["node"])
    nodes = settled(nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch")))

    sketched = _tiled(join_narrow(members, nodes.select("node", "sketch"), ["node"]), "key", SKETCH_BLOCK)
    close = _by_sketch(most_different_bits(percent / 100))
    clusters = components(sketched.mapInArrow(_linker("sketch", close), "a long, b long"))
    # Each cluster also has its smallest node, which the components leave out.
    clusters = clusters.union(clusters.select("component_id", "component_id").distinct()).toDF("node", "cluster")
    wanted = nodes.select("node", "doc_id").join(clusters, "node")
    texts = join_narrow(docs, wanted, ["doc_id"]).select("node", "cluster", "text")
    sets = texts.mapInArrow(_set_reader(shingle), "node long, cluster long, shingles binary")
    links = _tiled(sets, "cluster", SET_BLOCK).mapInArrow(_linker("shingles", _by_set(percent)), "a long, b long")
    groups = components(links).toDF("node", "group")

    node = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("node"))
    rows = join_narrow(signed.select("doc_id", "n_shingles", node.alias("node")), groups, ["node"], "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("group", "node").alias("group"))
    several = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    out = join_narrow(rows, several, ["group"], "left").withColumn("component_id", F.coalesce("first", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return out.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, and the one kept of each."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, percent=85)
