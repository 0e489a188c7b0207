"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string, part string"


def brute(rows, positives=5, negatives=3, low=50, high=95):
    usable = {}
    for i, label, vector, *_ in rows:
        if label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[i] = min(usable.get(i, (math.inf,)), (label, [math.floor(256 * x) for x in vector]))
    out = set()
    for a, (label, q) in usable.items():
        if a % 5:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(q, v)), i, other == label) for i, (other, v) in usable.items() if i != a and len(v) == len(q))
        for ps, p, _ in [r for r in ranked if r[2]][:positives]:
            window = [(n, -ns) for ns, n, same in ranked if not same and low * -ps <= 100 * -ns <= high * -ps]
            out |= {(a, p, k + 1, n, -ps, s) for k, (n, s) in enumerate(window[:negatives])}
    return out


def mined(spark, rows, **more):
    result = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, **more)
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in result.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_negatives_equal_a_full_search(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(hn, "SCORED", 8)
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(7)] for _ in range(6)]
    rows = []
    for i in range(260):
        c = pick.randrange(6)
        # Few distinct steps, so that scores tie; a third of all rows has one label.
        vector = [round(x + pick.gauss(0, 0.4), 1) for x in centres[c]]
        rows.append((i, pick.choice([0, 0, 1, 2, 3, c]), vector, "own", None))
    copies = [(300 + i, i % 2, rows[0][2], None, None) for i in range(30)]
    odd = [(400, None, [1.0] * 7, "", ""), (405, 1, None, "", ""), (410, 1, [], "", ""), (415, 1, [1.0, None] + [0.0] * 5, "", ""),
           (420, 1, [math.inf] + [0.0] * 6, "", ""), (425, 1, [math.nan] * 7, "", ""), (430, 1, [0.0] * 7, "", ""), (435, 2, [1.0, 2.0], "", ""),
           (436, 2, [1.0, 1.5], "", ""), (437, 3, [1.0, 1.2], "", ""), (5, 9, [9.0] * 7, "", ""), rows[10], rows[10]]
    rows += copies + odd
    want = brute(rows)
    assert len(want) > 300
    assert mined(spark, rows, block_bytes=block_bytes) == want


def test_large_numbers_stay_exact(spark):
    rows = [(i, i % 2, [float(1 << 20) + i, float(i), -float(1 << 19)], "", "") for i in range(12)]
    assert mined(spark, rows, low=1, high=100) == brute(rows, low=1, high=100)
    assert not mined(spark, [(0, 1, [1e300], "", ""), (5, 1, [1e300], "", ""), (1, 2, [1e300], "", "")])


def test_empty_and_lonely_rows_give_nothing(spark):
    assert not hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count()
    assert not mined(spark, [(0, 1, [1.0], "", "")])


def test_cells_come_by_falling_sum():
    pick = np.random.default_rng(1)
    first, second = pick.integers(-5, 5, 7).astype(float), pick.integers(-5, 5, 4).astype(float)
    cells = list(hn.cells_by_bound(first, second))
    assert [c[0] for c in cells] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({c[1:] for c in cells}) == 28
