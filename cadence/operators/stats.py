"""Distribution summaries: histograms, box statistics, describe tables.

All of them accept ``by`` so one job summarises every segment at once.
Quantiles come from ``exact_quantiles`` (bounded windows) unless the input
is an already-aggregated calendar table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.quantiles import _by_cols, nsjoin, quantile_columns, value_counts_of

_K = "_tk"


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL, not an ANSI error, when either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (broadcast join on a constant key)."""
    return df.withColumn(_K, F.lit(0)).join(F.broadcast(totals.withColumn(_K, F.lit(0))), _K).drop(_K)


def histogram(
    df: DataFrame,
    value: str | Column,
    bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Equal-width histogram per group: ``(by..., bin, lower, upper, count)``.

    Bin j (1..bins) covers ``[a + (j-1)w, a + jw)`` with ``w = (b - a)/bins``;
    the last bin also holds the maximum. A constant group gets one bin
    ``[a, a]``. Empty bins are present with count 0. Values are compressed
    to ``(value, count)`` before binning, so repeated values cost nothing.
    """
    src, keys = _by_cols(df, by)
    counts = value_counts_of(src, value, keys)
    rng = counts.groupBy(*keys).agg(F.min("_v").alias("_a"), F.max("_v").alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    w = (b - a) / F.lit(float(bins))
    nb = F.when(b > a, F.lit(bins)).otherwise(F.lit(1))
    j0 = F.floor((F.col("_v") - a) / (b - a) * F.lit(float(bins))).cast("int")
    j0 = F.least(F.greatest(j0, F.lit(0)), F.lit(bins - 1))
    # Guard the floor against rounding: compare with the edges themselves.
    j1 = F.when(F.col("_v") < a + j0 * w, j0 - 1).otherwise(j0)
    j2 = F.when((F.col("_v") >= a + (j1 + 1) * w) & (j1 < bins - 1), j1 + 1).otherwise(j1)
    binned = nsjoin(counts, rng, keys).select(
        *keys, F.when(b > a, j2 + 1).otherwise(F.lit(1)).alias("bin"), "_c")
    filled = binned.groupBy(*keys, "bin").agg(F.sum("_c").alias("count"))
    spine = rng.select(*keys, "_a", "_b", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    spine = spine.select(
        *keys, "bin",
        F.when(b > a, a + (F.col("bin") - 1) * w).otherwise(a).alias("lower"),
        F.when(b > a, F.when(F.col("bin") == bins, b).otherwise(a + F.col("bin") * w)).otherwise(a).alias("upper"),
    )
    out = nsjoin(spine, filled, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out.drop("_qgrp") if not by else out


def box_stats(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    method: str = "exact",
) -> DataFrame:
    """Quartiles, Tukey whiskers (furthest values within 1.5 IQR) and outlier count.

    Returns ``(by..., n, q1, median, q3, iqr, lower_whisker, upper_whisker,
    outliers)`` over non-null values.
    """
    v = F.col(value) if isinstance(value, str) else value
    src, keys = _by_cols(df.select(*by, v.cast("double").alias("_x")), by)
    qs = quantile_columns(src, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys, method)
    counts = value_counts_of(src, "_x", keys)
    lo_f = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    x, c = F.col("_v"), F.col("_c")
    fences = nsjoin(counts, qs, keys).groupBy(*keys).agg(
        F.sum(c).alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(x >= lo_f, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi_f, x)).alias("upper_whisker"),
        F.sum(F.when((x < lo_f) | (x > hi_f), c).otherwise(0)).alias("outliers"),
    )
    out = fences.select(
        *keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"), "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"))
    return out.drop("_qgrp") if not by else out


def describe(df: DataFrame, value: str | Column, by: Sequence[str] = (), pop_std: bool = False) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75, max of non-null values per group."""
    v = F.col(value) if isinstance(value, str) else value
    src, keys = _by_cols(df.select(*by, v.cast("double").alias("_x")), by)
    x = F.col("_x")
    aggs = [F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std")]
    if pop_std:
        aggs.append(F.stddev_pop(x).alias("std_pop"))
    aggs += [F.min(x).alias("min"), F.max(x).alias("max")]
    moments = src.groupBy(*keys).agg(*aggs).where(F.col("count") > 0)
    qs = quantile_columns(src, "_x", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, keys)
    cols = ["count", "mean", "std"] + (["std_pop"] if pop_std else []) + ["min", "q25", "q50", "q75", "max"]
    out = nsjoin(moments, qs, keys, "left").select(*keys, *cols)
    return out.drop("_qgrp") if not by else out
