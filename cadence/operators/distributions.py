"""Rank-based distribution tools and the quantile bootstrap.

Ranks come from ``ranked_values``: values are compressed to
``(value, count)`` and ranked inside bounded buckets, so plotting positions,
Q-Q data and the Kolmogorov-Smirnov statistic never need one window over a
whole group. Ties occupy consecutive ranks.

The bootstrap re-weights compressed values: resampling n rows with
replacement gives each distinct value a multinomial count; it is drawn here
as Poisson(count) per replicate (Hanley and MacGibbon, 2006), so a
replicate is one row per distinct value rather than n draws and the work
does not grow with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from cadence.functions.hashing import keyed_uniform
from cadence.functions.normal import normal_cdf, normal_ppf
from cadence.functions.tails import ks_sf_udf
from cadence.operators.quantiles import _by_cols, exact_quantiles, nsjoin, ranked_values, value_counts_of
from cadence.operators.stats import safe_corr, with_totals


#: Ranks of one value that are made at a time.
TIED_RANKS = 10_000


def ranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., i, value, n)``: every non-null value with its 1-based rank in its group.

    The ranks of a value that occurs very often are made in pieces by several tasks.
    """
    src, keys = _by_cols(df, by)
    counts = value_counts_of(src, value, keys)
    ranked, offsets = ranked_values(counts, keys)
    sizes = offsets.groupBy(*keys).agg(F.first("_n").alias("n"))
    pieces = nsjoin(ranked, sizes, keys).select(
        *keys, "n", F.col("_v").alias("value"), "_end",
        F.explode(F.sequence(F.col("_start"), F.col("_end"), F.lit(TIED_RANKS).cast("long"))).alias("_from"),
    ).repartition("value", "_from")
    out = pieces.withColumn("i", F.explode(F.sequence("_from", F.least(F.col("_end"), F.col("_from") + TIED_RANKS - 1)))).select(*keys, F.col("i").cast("long").alias("i"), "value", "n")
    return out.drop("_qgrp") if not by else out


def ecdf_positions(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    r = ranks(df, value, by)
    return r.select(*by, "i", "value", (F.col("i") / (F.col("n") + 1)).alias("position"))


def filliben(i, n) -> F.Column:
    """Filliben's order-statistic medians for ranks i of n."""
    mn = F.pow(F.lit(0.5), 1.0 / n)
    mid = (i - 0.3175) / (n + 0.365)
    return F.when(i == n, mn).when(i == 1, 1.0 - mn).otherwise(mid)


def qq_normal(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Sorted values against normal quantiles of Filliben positions, with the fitted line."""
    r = ranks(df, value, by).withColumn("theoretical", normal_ppf(filliben(F.col("i"), F.col("n"))))
    fit = r.groupBy(*by).agg(
        F.regr_slope("value", "theoretical").alias("slope"),
        F.regr_intercept("value", "theoretical").alias("intercept"),
        safe_corr("value", "theoretical").alias("r"))
    return nsjoin(r, fit, by).select(*by, "i", "value", "theoretical", "slope", "intercept", "r")


def ks_normal(df: DataFrame, value: str, by: Sequence[str], mean: float = 0.0, std: float = 1.0,
              standardize: bool = False) -> DataFrame:
    """One-sample two-sided Kolmogorov-Smirnov test against Normal(mean, std)."""
    x = F.col(value).cast("double")
    src = df.where(x.isNotNull()).select(*by, x.alias("_x"))
    if standardize:
        mom = src.groupBy(*by).agg(F.avg("_x").alias("_m"), F.stddev_pop("_x").alias("_s"))
        src = nsjoin(src, mom, by).select(*by, ((F.col("_x") - F.col("_m")) / F.col("_s")).alias("_x"))
        mean, std = 0.0, 1.0
    s, keys = _by_cols(src, by)
    counts = value_counts_of(s, "_x", keys)
    ranked, offsets = ranked_values(counts, keys)
    sizes = offsets.groupBy(*keys).agg(F.first("_n").alias("n"))
    cdf = normal_cdf((F.col("_v") - F.lit(mean)) / F.lit(std))
    gaps = nsjoin(ranked, sizes, keys).select(
        *keys, "n",
        F.greatest(F.abs(F.col("_end") / F.col("n") - cdf),
                   F.abs((F.col("_start") - 1) / F.col("n") - cdf)).alias("_gap"))
    stat = gaps.groupBy(*keys).agg(F.first("n").alias("n"), F.max("_gap").alias("statistic"))
    out = stat.withColumn("p_value", ks_sf_udf(F.col("n"), F.col("statistic")))
    out = out.select(*keys, F.col("n").cast("long").alias("n"), "statistic", "p_value")
    return out.drop("_qgrp") if not by else out


def geometric_rank_quantile(r, n) -> F.Column:
    """Smallest k >= 1 with 1 - 0.5^k >= r/(n+1), by exact integer comparison."""
    rest = n + 1 - r
    k = F.greatest(F.lit(1.0), F.ceil(-F.log2(rest / (n + 1)) - 1e-9))
    k = F.when((k > 1) & (rest * F.pow(F.lit(2.0), k - 1) >= n + 1), k - 1).otherwise(k)
    return F.when(rest * F.pow(F.lit(2.0), k) < n + 1, k + 1).otherwise(k)


def qq_geometric(df: DataFrame, value: str, points: int = 1000) -> DataFrame:
    """Sample quantiles against those of a geometric(0.5) inverse CDF at i/(n+1).

    The theoretical order statistics have a closed form in the rank, so only
    the sample side touches the data (exact quantiles at p = j/points).
    """
    probs = [j / points for j in range(points + 1)]
    sample = exact_quantiles(df, value, probs).select("_pi", F.col("quantile").alias("sample"))
    n = df.where(F.col(value).isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    grid = with_totals(sample, n)
    pos = F.col("_pi") / F.lit(float(points)) * (F.col("n") - 1)
    lo = F.floor(pos) + 1
    hi = F.least(lo + 1, F.col("n"))
    t_lo, t_hi = geometric_rank_quantile(lo, F.col("n")), geometric_rank_quantile(hi, F.col("n"))
    theo = t_lo + (pos - F.floor(pos)) * (t_hi - t_lo)
    return grid.select((F.col("_pi") / F.lit(float(points))).alias("p"), theo.alias("theoretical"), "sample")


def poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """The Poisson CDF from the first count on whose probability matters.

    Probabilities follow from each other by the ratio ``rate / k``, so their
    logarithms are running sums; scaling them to a total of one makes any rate
    exact, however small the probability of zero is.
    """
    reach = 12 * np.sqrt(rate) + 25
    first = max(0, int(rate - reach))
    k = np.arange(first + 1, int(rate + reach) + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(rate / k))])
    p = np.exp(logs - logs.max())
    return first, np.cumsum(p) / p.sum()


@pandas_udf(LongType())
def poisson_quantile(lam: pd.Series, u: pd.Series) -> pd.Series:
    """Inverse Poisson CDF at u for rate lam."""
    rates, u_a = lam.to_numpy(dtype=float), u.to_numpy(dtype=float)
    out = np.zeros(rates.size, dtype=np.int64)
    order = np.argsort(rates, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(rates[order])) + 1):
        if own.size and rates[own[0]] > 0:
            first, cdf = poisson_cdf(rates[own[0]])
            out[own] = first + np.minimum(np.searchsorted(cdf, u_a[own]), cdf.size - 1)
    return pd.Series(out)


def bootstrap_quantile_replicates(
    df: DataFrame, value: str, group: str, q: float, replicates: int, seed
) -> DataFrame:
    """``(group, b, quantile)``: the q-quantile of each bootstrap replicate per group."""
    counts = value_counts_of(df, value, [group])
    reps = counts.select(group, "_v", "_c", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    # Spread the replicates before the weights are drawn; the window below is
    # keyed the same way, so this is its only shuffle.
    reps = reps.repartition(df.sparkSession.sparkContext.defaultParallelism, group, "b")
    u = keyed_uniform(seed, F.col(group), F.col("b"), F.col("_v"))
    weighted = reps.withColumn("_w", poisson_quantile(F.col("_c").cast("double"), u)).where(F.col("_w") > 0)
    w = Window.partitionBy(group, "b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = weighted.withColumn("_end", F.sum("_w").over(w)).withColumn("_start", F.col("_end") - F.col("_w") + 1)
    tot = cum.groupBy(group, "b").agg(F.sum("_w").alias("_n"))
    pos = F.lit(q) * (F.col("_n") - 1)
    lo_r, hi_r = F.floor(pos) + 1, F.least(F.floor(pos) + 2, F.col("_n"))
    j = cum.join(tot, [group, "b"])
    picked = j.groupBy(group, "b").agg(
        F.max(F.when((F.col("_start") <= lo_r) & (lo_r <= F.col("_end")), F.col("_v"))).alias("_lo"),
        F.max(F.when((F.col("_start") <= hi_r) & (hi_r <= F.col("_end")), F.col("_v"))).alias("_hi"),
        F.first(pos - F.floor(pos)).alias("_f"))
    return picked.select(group, "b", (F.col("_lo") + F.col("_f") * (F.col("_hi") - F.col("_lo"))).alias("quantile"))
