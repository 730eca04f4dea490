"""Fitted power families against drawn values and a plain search of the likelihood."""

import numpy as np
import pytest

from cadence.operators.power_fits import power_family_fits
from cadence.plans import measurements as Q


def fits(spark, values):
    return {r.family: r for r in power_family_fits(spark.createDataFrame([(float(v),) for v in values], "x double"), "x").collect()}


def test_known_values_and_another_unit(spark):
    values = [2, 3, 5, 7, 8, 9, 10, 12]
    found = fits(spark, [*values, 0, -4, float("inf"), float("nan")])
    assert (found["powerlaw"].shape, found["powerlaw"].scale, found["powerlaw"].n) == (pytest.approx(1.46306, abs=1e-5), 12, 8)
    assert (found["exponpow"].shape, found["exponpow"].scale) == (pytest.approx(1.84831, abs=1e-5), pytest.approx(10.0324, abs=1e-4))
    scaled = fits(spark, [v * 1000 for v in values])
    for family, row in found.items():
        assert (scaled[family].shape, scaled[family].scale) == pytest.approx((row.shape, row.scale * 1000), rel=1e-7)


def test_parameters_come_back_from_drawn_values(spark):
    u = np.random.default_rng(6).random(20_000)
    power = fits(spark, 5 * u ** (1 / 3))["powerlaw"]
    assert (power.shape, power.scale) == pytest.approx((3, 5), rel=0.03) and power.sse < 0.1
    for shape, scale in ((0.7, 3), (4, 80)):
        drawn = scale * np.log1p(-np.log1p(-u)) ** (1 / shape)
        row = fits(spark, drawn)["exponpow"]
        assert (row.shape, row.scale) == pytest.approx((shape, scale), rel=0.03)
        density = row.shape / row.scale * (drawn / row.scale) ** (row.shape - 1)
        z = (drawn / row.scale) ** row.shape
        best = (np.log(density) + 1 + z - np.exp(z)).mean()
        for b, s in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99)):
            t = (drawn / row.scale / s) ** (row.shape * b)
            assert (np.log(row.shape * b * t / drawn) + 1 + t - np.exp(t)).mean() < best


def test_nothing_to_fit(spark):
    for values in ([], [3, 3], [-1]):
        assert all(r.shape is None and r.sse is None for r in fits(spark, values).values())


def test_clean_measurements(spark, sf001):
    found = {r.family: r for r in Q.power_family_fits(spark, sf001).collect()}
    assert found["exponpow"].sse < found["powerlaw"].sse and found["powerlaw"].scale <= 120
