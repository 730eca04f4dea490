"""Row-level cleaning: parsing, de-duplication, hour exclusion, sampling, noise.

Randomness is always keyed: a row's draw is a digest of the seed and the
row's own key, so samples and noise do not depend on partitioning, retries
or executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.hashing import keyed_uniform


def parse_timestamp(text: str | Column, fmt: str) -> Column:
    """Parse text to a zone-less timestamp; NULL when it does not match ``fmt``."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def exclude_hours(df: DataFrame, ts: str, lo: int = 1, hi: int = 3) -> DataFrame:
    """Drop rows whose clock hour is in ``lo..hi`` (01:00:00 to 03:59:59 by default)."""
    return df.where(~F.hour(F.col(ts)).between(lo, hi))


def dedupe(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct value of ``subset`` (all columns by default); NULLs match."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def all_columns_key(df: DataFrame) -> Column:
    """A text key over every column, NULL-safe, for keyed draws over whole rows."""
    return F.concat_ws(
        "\u0001",
        *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns],
    )


def sample_n(df: DataFrame, n: int, seed, key: Column | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniformly without replacement.

    Rows are ordered by a keyed uniform draw (ties by the key text) and the
    first n are kept: a top-k, so each task keeps only its own n best.
    """
    k = key if key is not None else all_columns_key(df)
    ranked = df.withColumn("_key", k).withColumn("_u", keyed_uniform(seed, F.col("_key")))
    return ranked.orderBy("_u", "_key").limit(n).drop("_u", "_key")


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, seed, key: Column | None = None) -> DataFrame:
    """Exactly ``min(n, group rows)`` rows per group without replacement.

    A per-group top-n by keyed draw. To keep hot groups off a single task,
    rows are first cut to each group's n best inside salted sub-groups, then
    ranked again on the survivors (at most n per sub-group).
    """
    k = key if key is not None else all_columns_key(df)
    salts = 64
    u = keyed_uniform(seed, k)
    staged = df.withColumn("_key", k).withColumn("_u", u).withColumn(
        "_salt", F.floor(F.col("_u") * 1e9).cast("long") % salts)
    w1 = Window.partitionBy(*by, "_salt").orderBy("_u", "_key")
    first = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r")
    w2 = Window.partitionBy(*by).orderBy("_u", "_key")
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= n).drop("_r", "_u", "_key", "_salt")


def jitter(df: DataFrame, value: str, key: str | Column, limit: float = 0.5, seed=0, out: str = "jittered") -> DataFrame:
    """Add uniform noise in ``[-limit, limit]`` fixed by seed and key (ties breaker)."""
    u = keyed_uniform(seed, key)
    return df.withColumn(out, F.col(value) + (2.0 * u - 1.0) * F.lit(float(limit)))


def blank_without_digits(df: DataFrame, col: str) -> DataFrame:
    """Replace strings holding no ASCII digit by ''; NULL stays NULL."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull(), c).when(c.rlike("[0-9]"), c).otherwise(F.lit("")))


def recode(col: str | Column, mapping: dict, otherwise: Column | None = None) -> Column:
    """Map values through ``mapping``; unmapped values pass through (or ``otherwise``)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    fallback = c if otherwise is None else otherwise
    return fallback if expr is None else expr.otherwise(fallback)


def shift_where(col: str, cond: Column, delta: float) -> Column:
    """Add ``delta`` where ``cond`` holds (a planted effect)."""
    return F.when(cond, F.col(col) + F.lit(delta)).otherwise(F.col(col))
