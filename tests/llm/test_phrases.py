"""Recurring phrases against counts taken word by word."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(texts, max_words, min_count, covered, best):
    counts, sizes = Counter(), Counter()
    for text, lang in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(_LOWER)):
            words = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    out = []
    candidates = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    cover = Counter()
    for (lang, words), a in candidates.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    cover[lang, words[i:j]] = max(cover[lang, words[i:j]], a)
    for (lang, words), a in candidates.items():
        if cover[lang, words] and 100 * cover[lang, words] >= covered * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= best:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, sizes[lang], -score))
    return rows


def mined(spark, texts, *rules):
    rows = [(1, text, lang, "own", 5) for text, lang in texts]
    result = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), *rules)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize(("block", "rules"), [(1 << 20, (3, 4, 50, 2000)), (300, (3, 4, 50, 25)), (300, (5, 3, 70, 2000)), (300, (2, 2, 50, 2000))])
def test_phrases_equal_a_plain_count(spark, block, rules, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 1000)
    pick = random.Random(8)
    words = ["Tea", "tea", "of", "the", "ÉTÉ", "été", "a\x00b", "x-y", "the", "cup"]
    gaps = [" ", " ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\xa0"]
    texts = [("".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 60))), pick.choice(["en", "en", "fr", "x\ny", None, "und", ""])) for _ in range(150)]
    texts += [(None, "en"), ("", None), (" . ", "de"), ("lone", "de"), ("the cup of tea " * 3000, "en")] + texts[:9]
    assert mined(spark, texts, *rules) == sorted(brute(texts, *rules))


def test_no_texts_give_no_phrases(spark):
    assert mined(spark, [], 3, 10) == []
    assert mined(spark, [(None, None), ("one two", "en")], 3, 10) == []


def test_products_beyond_64_bits_stay_exact(spark):
    big = 3_000_000_019
    row = spark.createDataFrame([(1, "en", "b", "b", big, [big], [big], 0, 0)], "id long, lang string, phrase string, last string, a long, heads array<long>, tails array<long>, lefts long, rights long")
    pair = spark.createDataFrame([(2, None, 1, 1, big - 9)], "id long, words string, lefts long, rights long, a long")
    both = phrases._described(pair, row)
    size = spark.createDataFrame([("en", big)], "lang string, n long")
    kept, phrases.frequent_phrases = phrases.frequent_phrases, lambda *_: ([row, both], size)
    try:
        got = phrases.collocations(row, max_words=2).collect()
    finally:
        phrases.frequent_phrases = kept
    assert [tuple(r) for r in got] == [("en", 1, "b b", big - 9, big, big, big, 10**6 * (big - 9) ** 2 // big**2)]
