"""Normality screening and distribution fitting on bounded inputs.

Shapiro-Wilk runs on seeded samples of at most ``n`` rows per segment in
``applyInPandas``, or on all rows of a group by sums over their ranks. Distribution fitting uses
closed-form estimates from Spark aggregates and scores each family against
the equal-width histogram, whose size is the bin count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cadence.functions.normal import normal_ppf, normal_sf
from cadence.operators.cleaning import sample_per_group
from cadence.operators.distributions import ks_normal, ranks
from cadence.operators.quantiles import nsjoin, quantile_columns
from cadence.operators.stats import histogram, with_totals
from cadence.session import materialize


def shapiro_from_sums(n: int, scores: float, product: float, squares: float, outer: float, inner: float) -> tuple[float, float]:
    """Shapiro-Wilk W and p-value by Royston's (1992, 1995) approximations, from sums over the sorted values.

    ``scores`` is the sum of the squared normal scores of the ranks, ``product``
    that of score times value, ``squares`` that of squared deviations from the
    mean. ``outer`` is the largest value minus the smallest, ``inner`` the second
    largest minus the second smallest.
    """
    if n < 3:
        return float("nan"), float("nan")
    if squares == 0:
        return 1.0, 1.0
    if n == 3:
        w = min(1.0, outer**2 / 2 / squares)
        return w, max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
    last, second = normal_ppf((n - 0.375) / (n + 0.25)), normal_ppf((n - 1.375) / (n + 0.25))
    u = 1.0 / math.sqrt(n)
    an = last / math.sqrt(scores) + 0.221157 * u - 0.147981 * u**2 - 2.071190 * u**3 + 4.434685 * u**4 - 2.706056 * u**5
    if n > 5:
        an1 = second / math.sqrt(scores) + 0.042981 * u - 0.293762 * u**2 - 1.752461 * u**3 + 5.682633 * u**4 - 3.582633 * u**5
        phi = (scores - 2 * last**2 - 2 * second**2) / (1 - 2 * an**2 - 2 * an1**2)
        top = (product - last * outer - second * inner) / math.sqrt(phi) + an * outer + an1 * inner
    else:
        phi = (scores - 2 * last**2) / (1 - 2 * an**2)
        top = (product - last * outer) / math.sqrt(phi) + an * outer
    w = min(1.0, top**2 / squares)
    if n <= 11:
        gamma = 0.459 * n - 2.273
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        inside = gamma - math.log1p(-w) if w < 1 else float("inf")
        z = (-math.log(inside) - mu) / sigma if inside > 0 else float("inf")
    else:
        ln = math.log(n)
        mu = 0.0038915 * ln**3 - 0.083751 * ln**2 - 0.31082 * ln - 1.5861
        sigma = math.exp(0.0030302 * ln**2 - 0.082676 * ln - 0.4803)
        z = (math.log1p(-w) - mu) / sigma if w < 1 else float("-inf")
    return w, float(normal_sf(z)) if math.isfinite(z) else (0.0 if z > 0 else 1.0)


def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """Shapiro-Wilk W and p-value of one small sample."""
    x = np.sort(np.asarray(x, dtype=float))
    n = x.size
    if n < 3:
        return float("nan"), float("nan")
    m = normal_ppf((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    return shapiro_from_sums(n, float(m @ m), float(m @ x), float(((x - x.mean()) ** 2).sum()), float(x[-1] - x[0]), float(x[-2] - x[1]))


@pandas_udf(T.StructType([T.StructField("w", T.DoubleType()), T.StructField("p", T.DoubleType())]))
def shapiro_udf(n: pd.Series, scores: pd.Series, product: pd.Series, squares: pd.Series, outer: pd.Series, inner: pd.Series) -> pd.DataFrame:
    """``shapiro_from_sums`` for summary rows."""
    found = [shapiro_from_sums(int(row[0]), *map(float, row[1:])) for row in zip(n, scores, product, squares, outer, inner)]
    return pd.DataFrame(found, columns=["w", "p"])


def normality_of_all(df: DataFrame, value: str, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk and Kolmogorov-Smirnov tests over all values of each group, however large.

    Both need only the ranks of the values, which are made in bounded pieces;
    equal values take successive ranks. Groups of fewer than three values, or of
    one repeated value, have no test results.
    """
    keys = list(by)
    rows = materialize(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("x")))
    groups = materialize(rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("x").alias("_low"), F.max("x").alias("_high")))
    usable = groups.where("n >= 3 AND _low < _high")
    tested = nsjoin(rows, usable.select(*keys), keys)
    score = normal_ppf((F.col("i") - 0.375) / (F.col("n") + 0.25))
    inner = F.max(F.when(F.col("i") == F.col("n") - 1, F.col("value"))) - F.max(F.when(F.col("i") == 2, F.col("value")))
    sums = ranks(tested, "x", keys).withColumn("m", score).groupBy(*keys).agg(
        F.first("n").alias("_n"), F.sum(F.col("m") ** 2).alias("_scores"), F.sum(F.col("m") * F.col("value")).alias("_product"),
        (F.var_pop("value") * F.count("*")).alias("_squares"), (F.max("value") - F.min("value")).alias("_outer"), inner.alias("_inner"))
    shapiro = sums.select(*keys, shapiro_udf("_n", "_scores", "_product", "_squares", "_outer", "_inner").alias("_w")).select(
        *keys, F.col("_w.w").alias("shapiro_w"), F.col("_w.p").alias("shapiro_p"))
    ks = ks_normal(tested, "x", keys, standardize=True).select(*keys, F.col("statistic").alias("ks_d"), F.col("p_value").alias("ks_p"))
    normal = (F.col("shapiro_p") >= alpha) & (F.col("ks_p") >= alpha)
    return nsjoin(nsjoin(groups.select(*keys, "n"), shapiro, keys, "left"), ks, keys, "left").withColumn("is_normal", normal)


def shapiro_screen(
    df: DataFrame, value: str, by: Sequence[str], n: int = 1000, seed=42, alpha: float = 0.05
) -> DataFrame:
    """Shapiro-Wilk on a seeded sample of ``n`` rows per segment."""
    rows = df.where(F.col(value).isNotNull())
    sample = sample_per_group(rows, list(by), n, seed).select(*by, F.col(value).cast("double").alias("_x"))
    keys = list(by)
    schema = T.StructType(
        [sample.schema[k] for k in keys]
        + [T.StructField("n", T.LongType()), T.StructField("w", T.DoubleType()),
           T.StructField("p_value", T.DoubleType()), T.StructField("normal", T.BooleanType())]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["_x"].to_numpy())
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out.update({"n": [len(pdf)], "w": [w], "p_value": [p], "normal": [bool(p >= alpha)]})
        return pd.DataFrame(out)

    return sample.groupBy(*keys).applyInPandas(run, schema)


def _pdf_table(params: dict, mids: np.ndarray) -> dict[str, np.ndarray]:
    mean, std = params["mean"], params["std"]
    out = {}
    with np.errstate(all="ignore"):
        out["norm"] = np.exp(-0.5 * ((mids - mean) / std) ** 2) / (std * math.sqrt(2 * math.pi))
        if params["min"] > 0:
            lm, ls = params["log_mean"], params["log_std"]
            out["lognorm"] = np.where(
                mids > 0, np.exp(-0.5 * ((np.log(mids) - lm) / ls) ** 2) / (mids * ls * math.sqrt(2 * math.pi)), 0.0)
            k = mean * mean / (std * std)
            theta = std * std / mean
            out["gamma"] = np.where(
                mids > 0, np.exp((k - 1) * np.log(mids) - mids / theta - math.lgamma(k) - k * math.log(theta)), 0.0)
            out["expon"] = np.where(mids >= 0, np.exp(-mids / mean) / mean, 0.0)
            sig = math.sqrt(params["mean_sq"] / 2.0)
            out["rayleigh"] = np.where(mids >= 0, mids / sig**2 * np.exp(-(mids**2) / (2 * sig**2)), 0.0)
            df = mean
            out["chi2"] = np.where(
                mids > 0,
                np.exp((df / 2 - 1) * np.log(mids) - mids / 2 - math.lgamma(df / 2) - df / 2 * math.log(2)), 0.0)
        lo, hi = params["min"], params["max"]
        out["uniform"] = np.where((mids >= lo) & (mids <= hi), 1.0 / (hi - lo) if hi > lo else 0.0, 0.0)
        med, half_iqr = params["median"], (params["q3"] - params["q1"]) / 2.0
        if half_iqr > 0:
            out["cauchy"] = 1.0 / (math.pi * half_iqr * (1 + ((mids - med) / half_iqr) ** 2))
    return out


def fit_distributions(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Fit common families by closed-form estimates and rank by histogram SSE.

    Families: normal, log-normal and gamma (location 0), exponential,
    Rayleigh, chi-square (df = mean), uniform and Cauchy (median, half IQR).
    ``sse`` is the sum over bins of (fitted density - histogram density)^2.
    """
    x = F.col(value).cast("double")
    rows = df.where(x.isNotNull()).select(x.alias("_x"))
    pos = F.when(F.col("_x") > 0, F.log("_x"))
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean"), F.stddev_pop("_x").alias("std"),
        F.min("_x").alias("min"), F.max("_x").alias("max"), F.avg(F.col("_x") ** 2).alias("mean_sq"),
        F.avg(pos).alias("log_mean"), F.stddev_pop(pos).alias("log_std"))
    qs = quantile_columns(rows, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    hist = histogram(rows, "_x", bins)
    table = with_totals(with_totals(hist, moments), qs)
    schema = T.StructType([
        T.StructField("family", T.StringType()), T.StructField("sse", T.DoubleType()),
        T.StructField("rank", T.IntegerType()), T.StructField("params", T.StringType())])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bin")
        p = {c: float(pdf[c].iloc[0]) for c in ["n", "mean", "std", "min", "max", "mean_sq", "log_mean", "log_std",
                                                 "q1", "median", "q3"] if pdf[c].iloc[0] is not None}
        width = (pdf["upper"] - pdf["lower"]).to_numpy()
        mids = ((pdf["upper"] + pdf["lower"]) / 2.0).to_numpy()
        dens = np.where(width > 0, pdf["count"].to_numpy() / (p["n"] * np.where(width > 0, width, 1.0)), 0.0)
        fams = _pdf_table(p, mids)
        desc = {
            "norm": f"loc={p['mean']:.6g}, scale={p['std']:.6g}",
            "lognorm": f"s={p.get('log_std', float('nan')):.6g}, scale={math.exp(p.get('log_mean', 0.0)):.6g}",
            "gamma": f"a={p['mean'] ** 2 / p['std'] ** 2:.6g}, scale={p['std'] ** 2 / p['mean']:.6g}",
            "expon": f"scale={p['mean']:.6g}",
            "rayleigh": f"scale={math.sqrt(p['mean_sq'] / 2):.6g}",
            "chi2": f"df={p['mean']:.6g}",
            "uniform": f"loc={p['min']:.6g}, scale={p['max'] - p['min']:.6g}",
            "cauchy": f"loc={p['median']:.6g}, scale={(p['q3'] - p['q1']) / 2:.6g}",
        }
        res = [(f, float(np.nansum((v - dens) ** 2)), desc[f]) for f, v in fams.items()]
        res.sort(key=lambda r: (r[1], r[0]))
        return pd.DataFrame({
            "family": [r[0] for r in res], "sse": [r[1] for r in res],
            "rank": list(range(1, len(res) + 1)), "params": [r[2] for r in res]})

    return table.groupBy(F.lit(0).alias("_one")).applyInPandas(score, schema)
