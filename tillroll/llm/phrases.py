"""Phrases that recur as a unit, mined length by length from stored occurrences.

Texts are cut into pieces at punctuation and line breaks, and those into words.
An occurrence relation lists where each word stands, sorted by piece and
position, and is stored. Then, for each length:

1. the occurrences are counted by group (a group is one word, or one phrase),
2. groups below the minimum are dropped, and with them their occurrences,
3. the sorted relation is merged with itself at adjacent positions: two groups
   that overlap in all but one word are one occurrence of the next length.

A relation is kept in blocks of a few MB of text, each with its own short
numbers for its groups, so an occurrence takes a few bytes and all steps on it
are column operations. To count, every block sends each group it holds once,
with its count, to the bucket of that group; the bucket adds up, gives frequent
groups a number that holds everywhere, and tells each block which of its groups
stay. So a very frequent word costs one entry per block, nothing is broadcast,
and groups are compared by their words or numbers, never by a hash. A block
sends one row to each bucket; with very many buckets a row holds few groups,
but never are there more rows than groups in all blocks.

A phrase is described by the counts of all its beginnings and endings. The
score of a cut into two parts is ``floor(10^6 a^2 / (l r))`` for the counts of
the phrase and of both parts; the lowest cut counts.

Odd rows: a null text counts as empty. A null language is ``und``. Letters A-Z
are lower-cased, others stay.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.buffers import lowered, mixed, utf8
from tillroll.llm.joins import small_batches
from tillroll.session import new_work_dir
from tillroll.tables import read_table

#: Bytes of text in a block, and bytes of text whose groups share a bucket.
BLOCK_BYTES, BUCKET_BYTES = 1 << 20, 8 << 20
#: Word bytes are 0, white space between words 1, the ends of pieces 2.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_WEIGHTS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

# A block's relation is one row without a bucket: ``steps`` to the next place, and the ``groups`` there, numbered from
# 0 within the block. Its groups are one row per bucket, from number ``start`` on: a word with its language, or the
# two groups of the length before that overlap in it, with their counts.
_RELATION = (
    "block long, bucket int, start int, steps binary, groups binary, words array<string>, lefts binary, rights binary, counts binary, "
    "languages array<string>, sizes array<long>"
)
# What a bucket answers: for each block the numbers of its groups that stay, -1 for others; and the frequent groups.
_COUNTED = "block long, start int, numbers binary, ids array<long>, words array<string>, lefts array<long>, rights array<long>, totals array<long>"


def _table(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in schema.split(", ")]
    return pa.table({name: pa.array([row.get(name) for row in rows], kinds[kind]) for name, kind in fields})


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest ones first: the many zero bytes then stand together and compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes() if len(values) else b""


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _rows(block: int, places: np.ndarray, groups: np.ndarray, hashes: np.ndarray, buckets: int, columns, last: bool) -> list[dict]:
    """A block's relation, and its groups dealt to buckets by hash. ``columns`` gives the description of chosen groups."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    counts = np.bincount(groups, minlength=len(order))
    rows = []
    if not last:
        rows.append({"block": block, "steps": _packed(np.diff(places, prepend=0).astype(np.int32)), "groups": _packed(number[groups])})
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for a, b in itertools.pairwise(edges.tolist()):
        chosen = order[a:b]
        rows.append({"block": block, "bucket": int(bucket[chosen[0]]), "start": a, "counts": _packed(counts[chosen]), **columns(chosen)})
    return rows


def _hashes(words: pa.Array) -> np.ndarray:
    """A hash per word, only to deal them out: letters weighed by their place, which repeats after 64 bytes."""
    data, at = utf8(words)
    if not len(data):
        return np.zeros(len(words), np.uint64)
    place = np.arange(len(data)) - np.repeat(at[:-1], np.diff(at))
    weighed = _WEIGHTS[place & 63] * (data + np.uint64(1))
    return mixed(np.add.reduceat(weighed, at[:-1]))


def _word_block(texts: pa.Table, block: int, buckets: int) -> pa.Table:
    """The words of some texts as an occurrence relation."""
    data, at = utf8(texts["text"].combine_chunks())
    data = lowered(data)
    kind = _KIND[data]
    word = kind == 0
    start = word.copy()
    start[1:] &= ~word[:-1]
    opened = at[:-1][np.diff(at) > 0]
    start[opened] = word[opened]
    starts = np.flatnonzero(start)
    # A place is a word's number plus the piece ends before it, so neighbours in a piece are one apart.
    ends = kind == 2
    ends[opened] = True
    pieces = np.cumsum(ends, dtype=np.int32)[starts]
    places = np.arange(len(starts)) + pieces
    letters = data[word]
    offsets = np.append(np.cumsum(word, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    languages = pc.fill_null(texts["lang"], "und").combine_chunks().dictionary_encode()
    spoken = languages.indices.to_numpy()[np.searchsorted(at, starts, "right") - 1].astype(np.int64)
    groups, found = pd.factorize(words.indices.to_numpy().astype(np.int64) * max(1, len(languages.dictionary)) + spoken)
    which, language = np.divmod(found, max(1, len(languages.dictionary)))
    # A word holds no line break, so the last one ends the language.
    names = pc.binary_join_element_wise(
        languages.dictionary.cast(pa.large_string()).take(pa.array(language)), words.dictionary.take(pa.array(which)), pa.scalar("\n", pa.large_string())
    )
    names = names.cast(pa.string())
    rows = _rows(block, places, groups, _hashes(names), buckets, lambda chosen: {"words": names.take(pa.array(chosen)).to_pylist()}, False)
    rows[0] |= {"languages": languages.dictionary.to_pylist(), "sizes": np.bincount(spoken, minlength=len(languages.dictionary)).tolist()}
    return _table(_RELATION, rows)


def _word_occurrences(batches: Iterator[pa.RecordBatch], buckets: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    first, held, size, n = TaskContext.get().partitionId() << 32, [], 0, 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.column("text").nbytes
        if held and (batch is None or size >= block_bytes):
            yield from _word_block(pa.Table.from_batches(held), first + n, buckets).to_batches()
            held, size, n = [], 0, n + 1


def _counted(rows: pa.Table, min_count: int) -> pa.Table:
    """Add up one bucket's groups over all blocks and number the frequent ones."""
    words = rows["words"].combine_chunks().flatten().dictionary_encode()
    rows = rows.select(["block", "bucket", "start", "lefts", "rights", "counts"]).to_pylist()
    counts = [_unpacked(row["counts"], np.int64) for row in rows]
    if len(words):
        groups, found = words.indices.to_numpy(), words.dictionary
        describe = lambda stay: {"words": found.take(pa.array(stay)).to_pylist()}
    else:
        lefts, rights = (np.concatenate([_unpacked(row[side], np.int64) for row in rows]) for side in ("lefts", "rights"))
        left, left_ids = pd.factorize(lefts)
        right, right_ids = pd.factorize(rights)
        groups, found = pd.factorize(left * len(right_ids) + right)
        describe = lambda stay: {"lefts": left_ids[found[stay] // len(right_ids)], "rights": right_ids[found[stay] % len(right_ids)]}
    totals = np.zeros(len(found), np.int64)
    np.add.at(totals, groups, np.concatenate(counts))
    stay = np.flatnonzero(totals >= min_count)
    ids = np.full(len(found), -1, np.int64)
    ids[stay] = (rows[0]["bucket"] << 32) + np.arange(len(stay))
    edges = np.cumsum([0, *map(len, counts)])
    answers = [{"block": row["block"], "start": row["start"], "numbers": _packed(ids[groups[a:b]])} for row, a, b in zip(rows, edges, edges[1:])]
    frequent = {"words": [], "lefts": [], "rights": []} | {"ids": ids[stay], "totals": totals[stay]} | describe(stay)
    return _table(_COUNTED, [*answers, frequent])


def _longer(relation: pa.Table, answers: pa.Table, buckets: int, last: bool) -> pa.Table:
    """One block's occurrences that are one word longer, from those of groups that stay."""
    if not relation.num_rows:
        return _table(_RELATION, [])
    row = relation.to_pylist()[0]
    groups, places = _unpacked(row["groups"], np.int32), np.cumsum(_unpacked(row["steps"], np.int32), dtype=np.int64)
    answers = answers.select(["start", "numbers"]).sort_by("start").to_pylist()
    numbers = np.concatenate([np.zeros(0, np.int64), *(_unpacked(a["numbers"], np.int64) for a in answers)])
    stay = numbers[groups] >= 0
    groups, places = groups[stay], places[stay]
    # Both sides of the merge are this one sorted list: the place after an entry, if it is there, is the next entry.
    at = np.flatnonzero(np.diff(places) == 1)
    pairs, found = pd.factorize(groups[at].astype(np.int64) * max(1, len(numbers)) + groups[at + 1])
    left, right = (numbers[side] for side in np.divmod(found, max(1, len(numbers))))
    hashes = mixed(mixed(left.astype(np.uint64)) + right.astype(np.uint64))
    describe = lambda chosen: {"lefts": _packed(left[chosen]), "rights": _packed(right[chosen])}
    return _table(_RELATION, _rows(row["block"], places[at], pairs, hashes, buckets, describe, last))


def _lengthening(buckets: int, last: bool):
    return lambda relation, answers: _longer(relation, answers, buckets, last)


class _Stored:
    """Tables of one run under its own folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.root = spark, new_work_dir(spark, "phrases")

    def __call__(self, name: str, rows: DataFrame) -> DataFrame:
        # A row may hold MBs, so the writer must look at its size after each one.
        often = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}
        rows.write.options(**often).parquet(f"{self.root}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{name}")

    def remove(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def frequent_phrases(documents: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[list[DataFrame], DataFrame]:
    """Per length from one word on, the phrases that occur at least ``min_count`` times in their language; and all words per language.

    ``documents`` has ``text`` and ``lang``. Phrase columns: ``id, lang,
    phrase, last`` (its last word), ``a`` (occurrences), ``heads`` and
    ``tails`` (occurrences of its first and last 1, 2, ... words, itself
    included), ``lefts`` and ``rights`` (ids of the phrase without its last and
    first word). The second table has ``lang, n``.
    """
    spark = documents.sparkSession
    small_batches(spark)
    store = _Stored(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    texts = documents.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    relation = store("occurrences_1", texts.mapInArrow(partial(_word_occurrences, buckets=buckets, block_bytes=BLOCK_BYTES), _RELATION))
    words = relation.select(F.explode(F.arrays_zip("languages", "sizes")).alias("w")).groupBy(F.col("w.languages").alias("lang"))
    words = store("words", words.agg(F.sum("w.sizes").alias("n")))
    phrases = []
    for length in range(1, max_words + 1):
        groups = relation.where("bucket is not null").groupBy("bucket")
        counted = store(f"counted_{length}", groups.applyInArrow(lambda rows: _counted(rows, min_count), _COUNTED))
        found = counted.where("block is null").select(F.explode(F.arrays_zip("ids", "words", "lefts", "rights", "totals")).alias("g"))
        found = found.select(F.col("g.ids").alias("id"), "g.words", "g.lefts", "g.rights", F.col("g.totals").alias("a"))
        phrases.append(store(f"phrases_{length}", _described(found, phrases[-1] if phrases else None)))
        if length < max_words:
            occurrences = relation.where("bucket is null").groupBy("block")
            answers = counted.where("block is not null").groupBy("block")
            relation = store(f"occurrences_{length + 1}", occurrences.cogroup(answers).applyInArrow(_lengthening(buckets, length + 1 == max_words), _RELATION))
            store.remove(f"occurrences_{length}")
    return phrases, words


def _described(found: DataFrame, shorter: DataFrame | None) -> DataFrame:
    if shorter is None:
        word = F.substring_index("words", "\n", -1)
        language = F.substr("words", F.lit(1), F.char_length("words") - F.char_length(word) - 1)
        return found.select("id", language.alias("lang"), word.alias("phrase"), word.alias("last"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"), "lefts", "rights")
    left = shorter.select(F.col("id").alias("lefts"), "lang", F.col("phrase").alias("start"), "heads")
    right = shorter.select(F.col("id").alias("rights"), "last", "tails")
    joined = found.select("id", "lefts", "rights", "a").join(left, "lefts").join(right, "rights")
    return joined.select(
        "id", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "a",
        F.array_append("heads", F.col("a")).alias("heads"), F.array_append("tails", F.col("a")).alias("tails"), "lefts", "rights",
    )


def collocations(documents: DataFrame, max_words: int = 3, min_count: int = 10, covered: int = 50, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two words or more: ``lang, rank, phrase, a, l, r, n, score``.

    Left out are phrases of which a longer frequent one makes up at least
    ``covered`` percent. Ranked by score, then count, then phrase.
    """
    phrases, words = frequent_phrases(documents, max_words, min_count)
    kept = None
    for length in range(2, max_words + 1):
        found = phrases[length - 1]
        if length < max_words:
            # A longer phrase is no more frequent than the one that is longer by one word within it.
            longer = phrases[length].select(F.explode(F.array("lefts", "rights")).alias("id"), F.col("a").alias("longer"))
            found = found.join(longer.groupBy("id").agg(F.max("longer").alias("longer")), "id", "left")
            found = found.where(f"longer is null or 100 * longer < {covered} * a")
        found = found.select("lang", "phrase", "a", "heads", "tails")
        kept = found if kept is None else kept.union(found)
    # Counts up to 10^15 keep these products within 38 digits.
    cut = """transform(sequence(1, size(heads) - 1), k -> struct(
        1000000 * cast(a as decimal(15)) * cast(a as decimal(15))
          div (cast(heads[k - 1] as decimal(15)) * cast(tails[size(tails) - k - 1] as decimal(15))) as score,
        k, heads[k - 1] as l, tails[size(tails) - k - 1] as r))"""
    scored = kept.select("lang", "phrase", "a", F.array_min(F.expr(cut)).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each of many shares first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
