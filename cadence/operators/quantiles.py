"""Exact, linearly interpolated quantiles that scale past one task.

``F.percentile`` keeps every distinct value of a group in one aggregation
buffer, so a median over a huge group runs out of memory on one executor.
``exact_quantiles`` answers groups with a bounded number of distinct values
from one weighted aggregate over ``(value, count)`` rows, and ranks larger
groups with bounded windows:

1. compress to ``(group, value, count)`` (map-side combined shuffle);
2. split each group's value range into at most ``buckets`` equal-width
   buckets (never more buckets than values) and total each bucket;
3. turn bucket totals into rank offsets with a window over the small
   bucket table;
4. rank values inside each ``(group, bucket)`` window and add the offset;
5. locate the two order statistics around ``p * (n - 1)`` through the
   bucket table and interpolate.

Only windows over one bucket hold raw values, so a hot group spreads over
many tasks. Results equal NumPy's default (linear) quantiles.
``quantile_columns(method="buffer")`` is the single-aggregate form, used for inputs whose
size is fixed by the calendar (daily or weekly totals), not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_G = "_qgrp"


def nsjoin(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _by_cols(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def value_counts_of(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., _v, _c)``: non-null values of ``value`` and their frequencies."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*by, v.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def _group_ranges(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
        F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"),
    )


def ranked_values(
    counts: DataFrame, by: Sequence[str], buckets: int = 1024, ranges: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Global ranks for compressed values.

    Returns ``ranked`` with ``(by..., _b, _v, _c, _start, _end)`` where
    ``_start.._end`` are the 1-based ranks the value occupies, and the bucket
    table ``(by..., _b, _off, _bc, _n)``.
    """
    rng = ranges if ranges is not None else _group_ranges(counts, by)
    nb = F.least(F.lit(buckets), F.col("_d")).cast("double")
    raw = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * nb)
    bucket = F.when(F.col("_hi") > F.col("_lo"), F.least(raw, nb - 1)).otherwise(F.lit(0)).cast("long")
    with_b = nsjoin(counts, rng, list(by)).select(*by, bucket.alias("_b"), "_v", "_c", "_n")
    totals = with_b.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    w_off = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bc").over(w_off), F.lit(0)))
    w_in = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        nsjoin(with_b.drop("_n"), offsets.select(*by, "_b", "_off"), [*by, "_b"])
        .withColumn("_end", F.col("_off") + F.sum("_c").over(w_in))
        .withColumn("_start", F.col("_end") - F.col("_c") + 1)
        .drop("_off")
    )
    return ranked, offsets


def _locate(ranked: DataFrame, offsets: DataFrame, targets: DataFrame, by: list[str]) -> DataFrame:
    """Attach the value at rank ``_r`` to each target row ``(by..., _r, ...)``."""
    marks = offsets.select(*by, (F.col("_off") + 1).alias("_key"), "_b", F.lit(0).alias("_t"))
    tagged = targets.select("*", F.col("_r").alias("_key"), F.lit(None).cast("long").alias("_b"), F.lit(1).alias("_t"))
    cols = sorted(set(tagged.columns) | set(marks.columns))
    w = Window.partitionBy(*by).orderBy("_key", "_t").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        marks.unionByName(tagged, allowMissingColumns=True)
        .select(*cols)
        .withColumn("_b", F.last("_b", ignorenulls=True).over(w))
        .where(F.col("_t") == 1)
        .drop("_key", "_t")
    )
    return nsjoin(located, ranked.select(*by, "_b", "_v", "_start", "_end"), [*by, "_b"]).where(
        (F.col("_start") <= F.col("_r")) & (F.col("_r") <= F.col("_end"))
    )


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int = 1024,
    buffer_limit: int = 1_000_000,
) -> DataFrame:
    """Linear-interpolation quantiles: ``(by..., p, quantile)`` for each p.

    The p-quantile sits at 0-based position ``p * (n - 1)`` of the sorted
    non-null values. Groups without values produce no rows. Groups with at
    most ``buffer_limit`` distinct values are answered by one weighted
    ``percentile`` over their compressed ``(value, count)`` rows, a buffer
    bounded by that limit; larger groups take the bucketed ranking.
    """
    src, keys = _by_cols(df, by)
    counts = value_counts_of(src, value, keys)
    ps = F.array(*[F.lit(float(p)) for p in probs])

    def weighted(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys).agg(F.percentile(F.col("_v"), ps, F.col("_c")).alias("_qs"))
            .select(*keys, F.posexplode(F.arrays_zip(ps.alias("p"), F.col("_qs").alias("q"))).alias("_pi", "_z"))
            .select(*keys, "_pi", F.col("_z.p").alias("p"), F.col("_z.q").alias("quantile"))
        )

    # One HyperLogLog pass estimates the largest group's distinct count. When
    # every group is well under the limit only the single-aggregate path is
    # planned; both paths are exact, the estimate only steers the cost.
    v = F.col(value) if isinstance(value, str) else value
    widest = src.groupBy(*keys).agg(F.approx_count_distinct(v, 0.05).alias("_a")).agg(F.max("_a")).head()[0]
    if widest is None or widest <= buffer_limit // 2:
        res = weighted(counts)
        return res.drop(_G) if not by else res
    rng = _group_ranges(counts, keys)
    tagged = nsjoin(counts, rng.select(*keys, "_d"), keys)
    small = weighted(tagged.where(F.col("_d") <= buffer_limit))
    big_rng = rng.where(F.col("_d") > buffer_limit)
    big_counts = tagged.where(F.col("_d") > buffer_limit).drop("_d")
    ranked, offsets = ranked_values(big_counts, keys, buckets, big_rng)
    sizes = offsets.groupBy(*keys).agg(F.first("_n").alias("_n"))
    pos = F.col("p") * (F.col("_n") - 1)
    base = F.floor(pos)
    targets = (
        sizes.select(*keys, "_n", F.posexplode(ps).alias("_pi", "p"))
        .withColumn("_frac", pos - base)
        .withColumn("_lo_r", (base + 1).cast("long"))
        .withColumn("_hi_r", F.least(base + 2, F.col("_n")).cast("long"))
        .select(*keys, "_pi", "p", "_frac", F.explode(F.array(
            F.struct(F.lit(0).alias("_side"), F.col("_lo_r").alias("_r")),
            F.struct(F.lit(1).alias("_side"), F.col("_hi_r").alias("_r")),
        )).alias("_s"))
        .select(*keys, "_pi", "p", "_frac", "_s._side", "_s._r")
    )
    found = _locate(ranked, offsets, targets, keys)
    lo = F.max(F.when(F.col("_side") == 0, F.col("_v")))
    hi = F.max(F.when(F.col("_side") == 1, F.col("_v")))
    out = found.groupBy(*keys, "_pi", "p").agg(lo.alias("_lo"), hi.alias("_hi"), F.first("_frac").alias("_frac"))
    q = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    big = out.select(*keys, "_pi", "p", F.when(F.col("_frac") == 0, F.col("_lo")).otherwise(q).alias("quantile"))
    res = small.unionByName(big)
    return res.drop(_G) if not by else res


def quantile_columns(
    df: DataFrame,
    value: str | Column,
    named: dict[str, float],
    by: Sequence[str] = (),
    method: str = "exact",
) -> DataFrame:
    """One row per group with one column per named quantile."""
    names = list(named)
    if method == "buffer":
        v = F.col(value) if isinstance(value, str) else value
        arr = F.percentile(v.cast("double"), F.array(*[F.lit(float(named[n])) for n in names]))
        src, keys = _by_cols(df, by)
        res = src.where(v.isNotNull()).groupBy(*keys).agg(arr.alias("_qs"))
        res = res.select(*keys, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
        return res.drop(_G) if not by else res
    long = exact_quantiles(df, value, [named[n] for n in names], by)
    src_keys = list(by) if by else []
    aggs = [F.max(F.when(F.col("_pi") == i, F.col("quantile"))).alias(n) for i, n in enumerate(names)]
    if src_keys:
        return long.groupBy(*src_keys).agg(*aggs)
    return long.agg(*aggs)
