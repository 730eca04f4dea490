"""Normality tests over whole groups against the same tests on small samples and published values."""

import math

import numpy as np
import pytest
from cadence.operators.normality import normality_of_all
from cadence.plans import deliveries as Q

#: Weights of eleven men, the usual example of the test.
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def test_a_shift_or_another_unit_changes_nothing(spark, sf001):
    base = Q.test_orders(spark, sf001)
    changed = base.withColumn("delivery_time", base.delivery_time * 60 + 7)
    keys = ["district", "experiment_group"]
    a, b = (sorted(normality_of_all(d, "delivery_time", keys).collect()) for d in (base, changed))
    assert len(a) == 6
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and x[3:7] == pytest.approx(y[3:7], rel=1e-6)
