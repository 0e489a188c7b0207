"""Language identification that allows for documents in several languages.

Each language gets probabilities of letter trigrams, counted on labelled
documents. A word's likelihood in a language is the product over its
trigrams, and a document is a mixture: each word comes from one of its
languages. Expectation-maximisation estimates the shares. A language stays in
a document's set only if it raises the log-likelihood by more than the
penalty for one more share, ``log(words)``; the largest share that is left is
the answer.

Odd rows: a text that is null or has no letter gets ``und`` and score 0. Words
beyond ``WORD_BYTES`` are read in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.buffers import slices, utf8
from tillroll.llm.joins import small_batches
from tillroll.tables import read_table

UNKNOWN = "und"
#: Trigrams are counted in so many cells.
CELLS = 1 << 16
#: About so many labelled documents of each language are counted (all, if it has fewer).
TRAINING_DOCS = 5000
WORD_BYTES = 1024
#: Numbers held at once for trigram look-ups, and bytes of text read at once.
WORK, RUN_BYTES = 1 << 21, 1 << 20
STEPS = 6

# ASCII letters and all bytes of characters beyond ASCII stay, the rest separates words.
_LETTER = np.array([c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)


@dataclass
class Model:
    languages: list[str]
    #: Log-probability of each trigram cell (row) in each language (column).
    log_p: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the trigram around each letter, the first letter of each word, and the first word of each text."""
    letters = _LETTER[data]
    # A blank before, between and after the texts keeps their words apart.
    wide = np.full(len(data) + len(offsets), 32, np.uint32)
    wide[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = letters
    is_letter = wide[1:-1] != 32
    cells = ((wide[:-2] * 961 + wide[1:-1]) * 31 * 961 + wide[2:] * 7) * np.uint32(2654435761) >> np.uint32(16)
    at = np.flatnonzero(is_letter)
    first = (wide[at] == 32) | (at % WORD_BYTES == 0)
    starts = np.flatnonzero(first)
    texts = np.searchsorted(at[starts] + 1, offsets + np.arange(len(offsets)))
    return cells[at], starts, texts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            data, offsets = utf8(pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], language))))
            for i, j in slices(offsets, RUN_BYTES):
                cells = _trigrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[0]
                counts[language] = counts.get(language, 0) + np.bincount(cells, minlength=CELLS)
    yield pa.RecordBatch.from_pydict(
        {"lang": pa.array(counts, pa.string()), "counts": pa.array([c.astype("<i8").tobytes() for c in counts.values()], pa.binary())}
    )


def _counts(sample: DataFrame) -> DataFrame:
    """Trigram counts per language, in at most eight parts, so that the driver gets eight tables of each.

    Only the sampled rows move to the eight tasks; all tasks of the scan look for them.
    """
    return sample.repartition(8).mapInArrow(_count, "lang string, counts binary")


def fit(labelled: DataFrame, docs: int = TRAINING_DOCS) -> Model:
    """Trigram probabilities from rows ``(lang, text)``, on about ``docs`` of them per language."""
    small_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = dict(sorted(labelled.groupBy("lang").count().collect()))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs / n)))) if sizes else F.lit(None)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)) if sizes else labelled
    totals = {k: np.ones(CELLS) for k in sizes}
    for lang, counts in _counts(sample).toLocalIterator():
        totals[lang] += np.frombuffer(counts, "<i8")
    table = np.array([np.log(t / t.sum()) for t in totals.values()], np.float32).reshape(-1, CELLS)
    return Model(list(sizes), np.ascontiguousarray(table.T))


def _shares(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated language shares of each text, and the log-likelihood of its words under them."""
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        weighted = likely * np.repeat(shares.astype(np.float32), sizes, 0)
        total = weighted.sum(1)
        weighted /= total[:, None]
        shares = np.add.reduceat(weighted, starts, 0) / sizes[:, None]
    return shares, np.add.reduceat(np.log(total), starts, dtype=np.float64)


def mixture(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the main language of each text and its share, from the log-likelihoods of its words (rows) by language.

    ``starts`` and ``sizes`` say which words belong to each text; none may be empty.
    """
    likely = np.exp(np.maximum(words - words.max(1, keepdims=True), -30.0))
    alone = np.add.reduceat(np.log(likely), starts, 0, dtype=np.float64)
    shares, best = _shares(likely, starts, sizes, np.ones_like(alone))
    penalty = np.log(sizes + 1.0)
    answer = alone.argmax(1)
    # A set of two or more can only win if the full set beats the best single language by the penalty for one more.
    for text in np.flatnonzero(best - penalty > alone.max(1)):
        own = likely[starts[text] : starts[text] + sizes[text]]
        one, n, allowed = np.zeros(1, np.int64), sizes[text : text + 1], np.ones((1, own.shape[1]))
        share, value = _shares(own, one, n, allowed)
        while allowed.sum() > 1:
            fewer = allowed.copy()
            fewer[0, np.where(allowed[0] > 0, share[0], 2).argmin()] = 0
            next_share, next_value = _shares(own, one, n, fewer)
            if next_value[0] + penalty[text] < value[0]:
                break
            allowed, share, value = fewer, next_share, next_value
        answer[text] = share[0].argmax()
    return answer, np.minimum(shares[np.arange(len(answer)), answer], 1.0)


def _predictor(model: Model):
    languages = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(pc.utf8_lower(batch["doc"].field("text")))
            answer, score = np.full(batch.num_rows, len(model.languages)), np.zeros(batch.num_rows)
            for i, j in slices(offsets, RUN_BYTES):
                cells, starts, texts = _trigrams(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                if not len(starts) or not model.languages:
                    continue
                words = np.empty((len(starts), len(model.languages)), np.float32)
                ends = np.append(starts, len(cells))
                a = 0
                while a < len(starts):
                    b = max(a + 1, int(np.searchsorted(ends, ends[a] + WORK // len(model.languages), "right")) - 1)
                    words[a:b] = np.add.reduceat(model.log_p[cells[ends[a] : ends[b]]], starts[a:b] - starts[a], 0)
                    a = b
                sizes = np.diff(texts)
                full = np.flatnonzero(sizes)
                answer[i + full], score[i + full] = mixture(words, texts[full], sizes[full])
            columns = [batch["doc"], pa.array(languages[answer], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "lang_pred", "score"])

    return predict


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with ``lang_pred`` and ``score``, the share of words in it.

    Only ``text`` is read for the prediction.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"))
    out = rows.mapInArrow(_predictor(model), T.StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double"))
    known = F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
    return out.select(
        "doc",
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
    )


def is_held_out() -> F.Column:
    """A quarter of the documents, by the checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether the model could have learned from it."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~is_held_out()))
    out = with_language(docs.select("doc_id", "text"), model).select("doc.doc_id", "lang_pred", "score")
    return out.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
