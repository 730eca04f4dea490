"""Saved price models, least squares of any rank and the constant-variance test."""

import glob

import numpy as np
import pytest
from cadence.operators.order import numbered
from tests.oracle import duck


def plain(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    w, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    return x @ w, ((y - x @ w) ** 2).sum(), int(rank)


def test_positions_follow_the_order(spark):
    rows = [(i * 7 % 50, i) for i in range(500)]
    got = numbered(spark.createDataFrame(rows, "a long, b long").repartition(6), "a", "b").collect()
    assert sorted((r.position, r.a, r.b) for r in got) == [(i + 1, *row) for i, row in enumerate(sorted(rows))]
