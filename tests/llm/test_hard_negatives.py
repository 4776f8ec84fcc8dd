"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import hard_negatives as mining

VECTORS = "vec_id long, embedding array<float>, label int, ids string"


def all_pairs(rows, every, n=5):
    """The same result by scoring everything with everything."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    def best(q, others):
        scored = [(-sum(a * b for a, b in zip(q[1], r[1])), r[0]) for r in others]
        return [(-s, i) for s, i in sorted(scored)]

    out = []
    for q in (r for r in rows if r[0] % every == 0):
        wrong = best(q, [r for r in rows if r[2] != q[2]])
        for positive, p in best(q, [r for r in rows if r[2] == q[2] and r[0] != q[0]])[:n]:
            window = [(s, i) for s, i in wrong if 80 * positive <= 100 * s <= 100 * positive]
            out += [(q[0], p, k + 1, i, positive, s) for k, (s, i) in enumerate(window[:n])]
    return sorted(out)


def single(x):
    return float(np.float32(x))


@pytest.fixture
def rows():
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    out = []
    for i in range(600):
        label = rng.randrange(4)
        v = [single(0.3 * rng.gauss(0, 1) + 0.1 * c) for c in centres[label]]
        out.append((i, v, label, "clash"))
    copy = out[1][1]
    out[100:180] = [(i, copy, i % 3, "clash") for i in range(100, 180)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [0.0] * 20, [5e4] * 20, [0.5] * 9]
    out[200:208] = [(200 + i, v, 1, "clash") for i, v in enumerate(odd)]
    out[300] = (300, copy, None, "clash")
    return out


@pytest.mark.parametrize("blocks", [(4096, 1024), (70, 13)])
def test_equal_to_all_pairs(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(mining, "ROWS", blocks[0])
    monkeypatch.setattr(mining, "ANCHORS", blocks[1])
    monkeypatch.setattr(mining, "BROADCAST_COMPONENTS", 600)
    got = mining.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                        "negative_score").collect())) == all_pairs(rows, 10)


def test_pairs_above_a_threshold_are_whole():
    rng = np.random.default_rng(4)
    anchors, rows = rng.integers(-90, 90, (40, 50)), rng.integers(-90, 90, (300, 50))
    scores = anchors @ rows.T
    for share in (0.01, 0.2, 0.9):
        least = np.quantile(scores, 1 - share, axis=1).astype(int)
        a, r, s = mining._above(anchors, rows, least)
        assert sorted(zip(a, r)) == sorted(zip(*np.nonzero(scores >= least[:, None])))
        assert (scores[a, r] == s).all()


def test_empty_table_and_no_anchor(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
