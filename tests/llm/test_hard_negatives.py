"""Hard negatives against scoring all rows, on vectors made up for these tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from carefold.llm import hard_negatives as mining


def made_up_vectors() -> list[tuple]:
    """Clusters, copies, ties, one label with half of the rows, and rows that take no part."""
    rnd = random.Random(4)
    centres = [[rnd.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = []
    for i in range(400):
        spread = rnd.choice((0, 0.01, 0.5))
        vector = [x + rnd.uniform(-spread, spread) for x in centres[i % 9]]
        rows.append((i, vector[: rnd.choice((6, 6, 6, 4))], rnd.choice((0, 0, 0, 1, 2, 3))))
    rows += [(400, None, 1), (401, [1.0] * 6, None), (402, [1.0, None], 1), (403, [float("nan")], 1), (404, [float("inf")], 1), (None, [1.0], 1)]
    return rows + [(405, [], 2), (406, [0.0] * 6, 7)] + rows[:20]


def test_negatives_equal_scoring_all_rows(spark, monkeypatch):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, rank int").repartition(5)
    known = {i: (np.r_[np.floor(np.array(v, np.float32).astype(float) * 256), np.zeros(6 - len(v))], label) for i, v, label in rows[:400] + rows[406:408]}
    expected = set()
    for a in range(0, 407, 10):
        if a not in known:
            continue
        score = {i: int(v @ known[a][0]) for i, (v, _) in known.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if known[i][1] == known[a][1]][:5]:
            allowed = [i for i in ranked if known[i][1] != known[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(allowed[:3])}
    assert len(expected) > 100
    for block in (mining.BLOCK, 16):  # all anchors at once, then several blocks
        monkeypatch.setattr(mining, "BLOCK", block)
        found = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_short_edges_spare_most_scores():
    """Anchors close to their parents leave rows outside the window unscored, and lose none inside."""
    rnd = np.random.default_rng(5)
    anchors = np.floor(rnd.normal(size=8) * 100 + rnd.normal(size=(50, 8)))
    rows = np.floor(rnd.normal(size=(2000, 8)) * 100)
    exact = anchors @ rows.T
    low = np.sort(exact, axis=1)[:, -20]
    scores = mining.wanted_scores(anchors, mining.spanning_tree(anchors), rows, low, np.full(50, np.inf))
    scored = scores > mining.NONE
    assert (scores[scored] == exact[scored]).all() and scored[exact >= low[:, None]].all() and scored.mean() < 0.2
