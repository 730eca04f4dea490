"""Mined negatives against a comparison of every anchor with every row, on random vectors."""

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain(rows):
    known = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and v and None not in v and np.isfinite(v).all()}
    known = [(i, label, np.floor(np.float32(v).astype(float) * 256)) for i, label, v in known]
    out = []
    for i, label, v in known:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, other, w in known if len(w) == len(v))
        for positive, p, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            out += [(i, p, rank + 1, n, -positive, -score) for rank, (score, n, _) in enumerate(inside)]
    return sorted(out)


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    # Small chunks and trees, so that several meet.
    for name, size in (("CHUNK", 150), ("STEP", 64), ("BLOCK", 8)):
        monkeypatch.setattr(H, name, size)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4), (centres[i % 4 if i % 3 else 0] + rng.normal(size=6) / 4).tolist()) for i in range(500)]
    rows += [(500 + i, i % 2, [0.5] * 6) for i in range(60)]  # equal vectors
    rows += [(560 + i, i % 2, [0.25, 1.0]) for i in range(12)] + [(600, 9, [1.0] * 6), (610, 1, [0.0] * 6)]
    rows += [(None, 1, [1.0] * 6), (620, None, [1.0] * 6), (630, 1, None), (640, 1, []), (650, 1, [None] * 6), (660, 1, [float("nan")] * 6), rows[10], rows[10]]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("x") for name in ("id", "v", "dim", "chunk", "block", "is_anchor")})
    got = sorted(map(tuple, H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows) and len(got) > 500
    assert H.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_leave_candidates_out():
    rng = np.random.default_rng(5)
    anchors = np.floor(rng.normal(size=(50, 8)) * 10 + 200)
    vectors = np.floor(rng.normal(size=(900, 8)) * 100)
    order, parent, edge = H.spanning_tree(anchors)
    assert sorted(order) == list(range(50)) and all(p < i for i, p in enumerate(parent))
    anchors, scored = anchors[order], 0

    def wanted(i, low, high):
        exact = vectors @ anchors[i]
        assert (low <= exact).all() and (exact <= high).all()
        return high >= 100_000

    for i, at, scores in H.bounded_scores(anchors, parent, edge, vectors, wanted):
        exact = vectors @ anchors[i]
        assert set(np.flatnonzero(exact >= 100_000)) <= set(at) and (scores == exact[at]).all()
        scored += len(at)
    assert scored < 50 * 900 / 3
