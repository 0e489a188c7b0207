"""Byte-pair encoding of texts, and decoding, with a published vocabulary.

Texts are cut into words by the vocabulary's own pattern. All words that a task
has not met before are encoded together: an index maps each pair of
neighbouring symbols that can be merged to all its positions, the merges are
applied once each in ascending rank, and every merge moves the positions of the
pairs around it to their new lists. Words already met are looked up.

A merge only joins symbols that earlier merges made, so a lower rank can never
become possible later, and one pass in ascending rank gives what merging word
by word gives. A vocabulary where that does not hold is refused.

Odd rows: a null text counts as empty and gives no tokens. A word may be as
long as its text; it takes some 20 bytes of memory per byte.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tillroll.llm.joins import small_batches
from tillroll.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Encoded words that a task remembers, and the bytes their tokens may take.
WORDS_KEPT, BYTES_KEPT = 300_000, 64 << 20
#: Bytes of new words that share one index.
INDEXED_BYTES = 1 << 20

#: Code points that every Unicode version since 2000 puts in the same class: Latin letters and general punctuation.
SETTLED = [chr(c) for c in [*range(0x250), *range(0x2010, 0x2028)]]


def word_pattern() -> re.Pattern:
    """The split into words, for texts of ``SETTLED`` characters: contractions, then runs of letters, digits or signs."""
    of = lambda kind: "".join(re.escape(c) for c in SETTLED if unicodedata.category(c)[0] == kind)
    letter, digit, space = of("L"), of("N"), "\\t-\\r \\x85\\xa0"
    return re.compile(
        f"'(?:[sdmt]|ll|ve|re)| ?[{letter}]++| ?[{digit}]++| ?[^{space}{letter}{digit}]++|[{space}]+(?![^{space}])|[{space}]+"
    )


def byte_letters() -> dict[str, int]:
    """The letter by which such vocabularies write each byte: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary with its merges, read from the text of a ``tokenizer.json`` file."""

    def __init__(self, text: str) -> None:
        self.text = text
        whole = json.loads(text)
        model, added = whole["model"], whole["added_tokens"]
        before = whole["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        bytewise = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
        if model["type"] != "BPE" or not plain or not bytewise or whole["normalizer"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match their text alone")
        letters, ids = byte_letters(), model["vocab"]
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        self.added = {t["content"]: t["id"] for t in added}
        self.spelled = {i: bytes(letters[c] for c in word) for word, i in ids.items()}
        self.spelled |= {i: word.encode() for word, i in self.added.items()}
        # For each rank: left symbol, right symbol, the symbol they make. Ranks are found by the pair.
        self.merges, self.ranks, made = [], {}, set(self.first)
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merge = ids[left], ids[right], ids[left + right]
            if merge[0] not in made or merge[1] not in made or merge[2] in made:
                raise ValueError(f"merge {rank} is out of order")
            made.add(merge[2])
            self.merges.append(merge)
            self.ranks[merge[:2]] = rank

    def __reduce__(self):
        return Vocabulary, (self.text,)

    @cached_property
    def pattern(self) -> re.Pattern:
        return word_pattern()

    @cached_property
    def foreign(self) -> re.Pattern:
        return re.compile(f"[^{''.join(map(re.escape, SETTLED))}]")

    @cached_property
    def cutter(self):
        """The public library's own splitter, for scripts whose characters newer Unicode versions still change."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.text).pre_tokenizer

    @cached_property
    def specials(self) -> re.Pattern | None:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None

    def words(self, text: str) -> list[str]:
        """The words of a text in order; an added token is a word of its own."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.cut(part))]
        return self.cut(text)

    def cut(self, text: str) -> list[str]:
        if not self.foreign.search(text):
            return self.pattern.findall(text)
        return [text[start:end] for _, (start, end) in self.cutter.pre_tokenize_str(text)]

    def encoded(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word, as packed 32-bit numbers, by one index over all of them."""
        # One row of symbols; -1 stands before each word, at the end, and where a merge took a symbol away.
        symbols = array("i", [-1])
        for word in words:
            symbols.extend(map(self.first.__getitem__, word))
            symbols.append(-1)
        after, before = array("i", range(1, len(symbols) + 1)), array("i", range(-1, len(symbols) - 1))
        where: dict[int, array] = {}
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            rank = self.ranks.get(pair)
            if rank is not None:
                where.setdefault(rank, array("i")).append(i)
        active = list(where)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, both = self.merges[rank]
            # From left to right, as of three equal symbols the first two are merged.
            for i in sorted(where.pop(rank)):
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                symbols[i], symbols[j] = both, -1
                after[i] = k = after[j]
                before[k] = i
                h = before[i]
                for at, pair in ((h, (symbols[h], both)), (i, (both, symbols[k]))):
                    new = self.ranks.get(pair)
                    if new is None:
                        continue
                    if new not in where:
                        where[new] = array("i")
                        heappush(active, new)
                    where[new].append(at)
        row = np.frombuffer(symbols, np.int32)
        ends = np.cumsum([len(word) + 1 for word in words])
        kept = np.cumsum(row >= 0)[ends]
        tokens, starts = row[row >= 0].tobytes(), np.concatenate([[0], kept[:-1]])
        return [tokens[4 * a : 4 * b] for a, b in zip(starts.tolist(), kept.tolist())]


def _runs(words: Iterable[str], size: int) -> Iterator[list[str]]:
    """Runs of words with some ``size`` letters together."""
    run, n = [], 0
    for word in words:
        run.append(word)
        n += len(word)
        if n >= size:
            yield run
            run, n = [], 0
    if run:
        yield run


class Encoder:
    """Encodes texts and remembers the words it met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known = {word: np.int32(i).tobytes() for word, i in self.vocabulary.added.items()}
        self.size = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self.vocabulary.words(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > WORDS_KEPT or self.size > BYTES_KEPT:
            self.forget()
            new = set().union(*cut).difference(self.known)
        for run in _runs(new, INDEXED_BYTES):
            tokens = self.vocabulary.encoded([word.encode() for word in run])
            self.known.update(zip(run, tokens))
            self.size += sum(map(len, tokens))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


def _appended(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _encode(batches: Iterator[pa.RecordBatch], column: str, into: str, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(shared.value)
    for batch in batches:
        packed = encoder([text or "" for text in batch.column(column).to_pylist()])
        offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        tokens = pa.array(np.frombuffer(b"".join(packed), np.int32))
        yield _appended(batch, into, pa.ListArray.from_arrays(pa.array(offsets), tokens))


def _decode(batches: Iterator[pa.RecordBatch], column: str, into: str, shared: Broadcast) -> Iterator[pa.RecordBatch]:
    spelled = shared.value.spelled
    table = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)] + [b""], pa.large_binary())
    for batch in batches:
        rows = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        tokens = batch.column(column).flatten()
        tokens = pc.fill_null(tokens, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        tokens[(tokens < 0) | (tokens >= len(table))] = len(table) - 1
        offsets = pa.array(np.concatenate([[0], np.cumsum(rows)]).astype(np.int64))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(offsets, table.take(pa.array(tokens))), pa.scalar(b"", pa.large_binary()))
        try:
            text = joined.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # tokens that stop within a letter
            text = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
        yield _appended(batch, into, text)


def read_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file at ``path``, read where the job starts and sent to all tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))


def _mapped(rows: DataFrame, step, column: str, into: str, kind, vocabulary: Broadcast) -> DataFrame:
    if column == into:
        raise ValueError("the result needs a column of its own")
    small_batches(rows.sparkSession)
    rows = rows.drop(into)
    schema = StructType([*rows.schema.fields, StructField(into, kind)])
    return rows.mapInArrow(partial(step, column=column, into=into, shared=vocabulary), schema)


def with_tokens(rows: DataFrame, vocabulary: Broadcast, column: str = "text", into: str = "tokens") -> DataFrame:
    """``rows`` with the tokens of each text of ``column`` in a new column ``into``, which replaces one of that name."""
    return _mapped(rows, _encode, column, into, ArrayType(IntegerType()), vocabulary)


def with_text(rows: DataFrame, vocabulary: Broadcast, column: str = "tokens", into: str = "text") -> DataFrame:
    """``rows`` with the text that the tokens of ``column`` spell, in a new column ``into``, which replaces one of that name.

    A null list counts as empty; unknown and null tokens spell nothing. Bytes
    that are no letter become U+FFFD.
    """
    return _mapped(rows, _decode, column, into, StringType(), vocabulary)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of the tokens of every document, and the digest of the text read back from them.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json``; by default the one that ``TOKENIZER_DIR`` names.
    """
    vocabulary = read_vocabulary(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    read_back = with_text(with_tokens(documents, vocabulary).drop("text"), vocabulary)
    return read_back.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
