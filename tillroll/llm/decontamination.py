"""Benchmark decontamination: find and remove passages of test items in training text.

The words of the test items go into a generalised suffix automaton. Each
document streams through it word by word, while the automaton keeps the
longest run of words just read that some item also has. Where that run is at
least a window long, the words of the window are marked.

Words are runs of digits, ASCII letters (upper case counts as lower) and any
characters beyond ASCII. A window is ``window`` consecutive words of an item;
an item with fewer words is one window, an item without words none.

The automaton is sent to every task, so it is built for blocks of items with at
most ``block_words`` words together; documents pass through the blocks one
after another and gather the marks of all.

Odd rows: a null text has no words; a null item id marks words but is not
listed; repeated documents are treated alike; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.joins import small_batches
from tillroll.tables import read_table

WINDOW = 10
#: Words of test items in one automaton: under 100 MB in a task, built in about a second.
BLOCK_WORDS = 200_000
#: Documents of which test passages cover more than this share are dropped whole.
MAX_COVERAGE = 0.5

# Lower-case A-Z, keep digits, letters and all bytes of characters beyond ASCII, blank the rest.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)

MARKS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.LongType())),
    ]
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All runs of words of the given items, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(i, w) for i, w in items if w]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        own: dict[int, dict[int, set]] = {}
        for item_id, item in items:
            n, state = min(window, len(item)), 0
            for k, word in enumerate(item, 1):
                state = self.next[state][word]
                if k >= n:
                    # The state that holds the last n words read, among the suffixes of the current run.
                    at = state
                    while self.length[self.link[at]] >= n:
                        at = self.link[at]
                    own.setdefault(at, {}).setdefault(n, set()).add(item_id)
        #: By state: (length, items) of every window that is a suffix of its runs, or None.
        self.windows: list[list[tuple[int, frozenset]] | None] = [None] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found = [(n, frozenset(ids)) for n, ids in own.get(state, {}).items()]
            self.windows[state] = (self.windows[self.link[state]] or []) + found or None

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state reached from ``p`` by ``word``, made to end runs no longer than those of ``p`` plus one."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1, 0, {}), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def marks(self, text: list[bytes]) -> tuple[list[list[int]], set]:
        """Word spans ``[start, end)`` of ``text`` inside windows, merged and in order, and the items they are from."""
        moves, link, lengths, windows = self.next, self.link, self.length, self.windows
        root, state, run, spans, items = moves[0], 0, 0, [], set()
        for end, word in enumerate(text, 1):
            if not state:
                state = root.get(word, 0)
                run = 1 if state else 0
            else:
                to = moves[state].get(word)
                while to is None and state:
                    state = link[state]
                    run = lengths[state]
                    to = moves[state].get(word)
                if to is None:
                    continue
                state, run = to, run + 1
            if windows[state]:
                for n, ids in windows[state]:
                    if n <= run:
                        items |= ids
                        _add(spans, end - n, end)
        return spans, items


def _add(spans: list[list[int]], start: int, end: int) -> None:
    """Add a span that ends at or after all spans before it; those that it meets join it."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans, key=lambda s: s[1]):
        _add(out, start, end)
    return out


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of at most ``block_words`` words (at least one item each)."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        n = len(words(text))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        if n:
            block.append((item_id, text))
            size += n
    yield block


def _marker(block: list, window: int) -> Callable:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(((i, words(t)) for i, t in block), window)
        for batch in batches:
            out = []
            for text, old in zip(batch["doc"].field("text"), batch["marks"], strict=True):
                read = words(text.as_py())
                spans, ids = automaton.marks(read)
                ids.discard(None)
                if old.is_valid:
                    spans, ids = _merged(spans + old["spans"].as_py()), ids | set(old["items"].as_py())
                out.append({"n_words": len(read), "spans": spans, "items": sorted(ids)})
            yield batch.set_column(1, batch.schema.field(1), pa.array(out, batch.schema.field(1).type))

    return mark


def mark_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with a struct ``marks``.

    ``marks`` holds ``n_words``, the ``spans`` of words inside windows and the
    ids of the ``items`` these are from. ``items`` has ``item_id`` and ``text``.
    """
    small_batches(docs.sparkSession)
    out = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(MARKS).alias("marks"))
    for block in _blocks(items, block_words):
        out = out.mapInArrow(_marker(block, window), out.schema)
    return out


def _cut(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    data = text.encode()
    blank = data.translate(_WORD_BYTES)
    starts, ends, at = [], [], 0
    for word in blank.split():
        at = blank.index(word, at)
        starts.append(at)
        at += len(word)
        ends.append(at)
    edges = [0, *(x for s, e in spans for x in (starts[s], ends[e - 1])), len(data)]
    return b"".join(data[a:b] for a, b in list(pairwise(edges))[::2]).decode()


def _cleaner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch["doc"]
        at = doc.type.get_field_index("text")
        texts = doc.field(at).to_pylist()
        for i, marks in enumerate(batch["marks"]):
            if len(marks["spans"]):
                texts[i] = _cut(texts[i], marks["spans"].as_py())
        columns = [pa.array(texts, doc.type[i].type) if i == at else doc.field(i) for i in range(doc.type.num_fields)]
        yield batch.set_column(0, batch.schema.field(0), pa.StructArray.from_arrays(columns, fields=list(doc.type)))


def _n_hit() -> F.Column:
    return F.aggregate("marks.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def decontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with passages of test items cut out of ``text``; documents covered beyond ``max_coverage`` go.

    Documents without such a passage stay as they are, those without words included.
    """
    marked = mark_items(docs, items, window)
    kept = marked.where(_n_hit() <= max_coverage * F.col("marks.n_words"))
    return kept.mapInArrow(_cleaner, kept.schema).select("doc.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many stand in passages of test items, and which items these are from.

    ``items_sha256`` is the digest of the item ids, sorted as strings and joined by commas.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_items(docs, read_table(spark, folder, "benchmark"))
    ids = F.sort_array(F.col("marks.items").cast("array<string>"))
    return marked.select(
        "doc.doc_id",
        "marks.n_words",
        _n_hit().alias("n_hit"),
        F.size("marks.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (_n_hit() > 0).alias("contaminated"),
    )
