"""Maximum-likelihood fits of the power-law and exponential-power families.

The values stay where they are: every step of the fit is one pass that adds up
a handful of sums, from which the next shape and scale follow.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.stats import histogram
from cadence.session import materialize


def fit_power_law(values: DataFrame) -> tuple[float, float]:
    """Shape and scale of ``(b/s)(x/s)^(b-1)`` on ``0 < x <= s``: the largest value is the scale."""
    n, top = values.agg(F.count("x"), F.max("x")).first()
    return n / values.agg(F.sum(F.lit(math.log(top)) - F.log("x"))).first()[0], top


def fit_exponential_power(values: DataFrame, tolerance: float = 1e-11, steps: int = 100) -> tuple[float, float]:
    """Shape and scale of ``(b/s)(x/s)^(b-1) exp(1 + (x/s)^b - exp((x/s)^b))`` on ``x > 0``, by Newton's method.

    The unknowns are the logarithms of both. A step that lowers the likelihood is
    halved; where the likelihood is not curved like a peak, the step goes uphill.
    """
    x, top = F.log("x"), math.log(values.agg(F.max("x")).first()[0])

    def slopes(shape: float, scale: float) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean log-likelihood with its slope and curvature in log shape and log scale."""
        d = x - scale
        z = d * shape
        u = F.exp(z)
        v = u * F.exp(F.least(u, F.lit(600.0)))
        first, second = 1 + u - v, u - v * (1 + u)
        mean, g, gz, h, hz, hzz = values.agg(
            F.avg(math.log(shape) - x + z + 1 + u - F.exp(F.least(u, F.lit(600.0)))),
            F.avg(first), F.avg(first * z), F.avg(second), F.avg(second * z), F.avg(second * z * z)).first()
        return mean, np.array([1 + gz, -shape * g]), np.array([[gz + hzz, -shape * (g + hz)], [-shape * (g + hz), shape**2 * h]])

    at = np.array([math.log(2.0), top])
    best, slope, curve = slopes(math.exp(at[0]), at[1])
    for _ in range(steps):
        peaked = np.linalg.eigvalsh(curve).max() < 0
        step = -np.linalg.solve(curve, slope) if peaked else slope
        step *= min(1.0, 1.0 / np.abs(step).max())
        while np.abs(step).max() > tolerance:
            there = slopes(math.exp(at[0] + step[0]), at[1] + step[1])
            if there[0] >= best - 1e-13 * abs(best):
                break
            step = step / 2
        else:
            break
        at, (best, slope, curve) = at + step, there
    return math.exp(at[0]), math.exp(at[1])


def _power_law_density(x: Column, b: float, s: float) -> Column:
    return F.when(x <= s, b / s * F.pow(x / s, F.lit(b - 1))).otherwise(0.0)


def _exponential_power_density(x: Column, b: float, s: float) -> Column:
    u = F.pow(x / s, F.lit(b))
    return b / s * F.pow(x / s, F.lit(b - 1)) * F.exp(1 + u - F.exp(F.least(u, F.lit(600.0))))


FAMILIES = {"powerlaw": (fit_power_law, _power_law_density), "exponpow": (fit_exponential_power, _exponential_power_density)}


def power_family_fits(df: DataFrame, value: str, bins: int = 100) -> DataFrame:
    """``(family, shape, scale, n, sse)`` for the finite values above 0.

    ``sse`` compares the fitted density at the middle of ``bins`` equal-width bins
    with the share of values in them over their width. With fewer than two
    distinct values there is nothing to fit.
    """
    x = F.col(value).cast("double")
    values = materialize(df.where((x > 0) & (x < float("inf"))).select(x.alias("x")))
    n, low, high = values.agg(F.count("x"), F.min("x"), F.max("x")).first()
    rows = []
    heights = materialize(histogram(values, "x", bins)) if n and low < high else None
    for family, (fit, density) in FAMILIES.items():
        if heights is None:
            rows.append((family, None, None, n, None))
            continue
        shape, scale = fit(values)
        middle, width = (F.col("lower") + F.col("upper")) / 2, (high - low) / bins
        sse = heights.agg(F.sum((F.col("count") / n / width - density(middle, shape, scale)) ** 2)).first()[0]
        rows.append((family, float(shape), float(scale), n, sse))
    return df.sparkSession.createDataFrame(rows, "family string, shape double, scale double, n long, sse double")
