"""Time buckets over clean measurements: resampling, cyclic profiles, enrichment.

Resampled series include empty buckets through a calendar spine built with
``explode(sequence(...))`` from the observed first and last bucket; the
spine is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import hour_start
from cadence.operators.quantiles import quantile_columns
from cadence.operators.stats import with_totals
from cadence.session import checkpoint_root

BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise an aggregate once and broadcast it only when its row count is small.

    The table is checkpointed to the shared checkpoint folder (so executor
    loss does not recompute it), counted, and hinted for broadcast when it
    holds at most ``max_rows`` rows; otherwise the join shuffles normally.
    """
    checkpoint_root(small.sparkSession)
    fixed = small.checkpoint(eager=True)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


def daily_series(clean: DataFrame, ts: str = "ts", value: str = "numeric", text: str = "string") -> DataFrame:
    """Rows, distinct codes, mean and median per calendar day, empty days included."""
    d = F.to_date(F.col(ts))
    src = clean.select(d.alias("day"), F.col(value).alias("_x"), F.col(text).alias("_s"))
    stats = src.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_s").alias("distinct_strings"), F.avg("_x").alias("mean"))
    med = quantile_columns(src, "_x", {"median": 0.5}, ["day"])
    bounds = stats.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return spine.join(stats, "day", "left").join(med, "day", "left").select(
        "day",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_strings", F.lit(0)).cast("long").alias("distinct_strings"),
        "mean", "median")


def monthly_series(clean: DataFrame, ts: str = "ts", value: str = "numeric") -> DataFrame:
    """Rows and mean per calendar month labelled by its last day, empty months included."""
    m = F.trunc(F.to_date(F.col(ts)), "month")
    stats = clean.groupBy(m.alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean"))
    bounds = stats.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spine.join(stats, "month", "left").select(
        F.last_day("month").alias("month_end"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "mean")


def day_of_month_distinct(clean: DataFrame, ts: str = "ts", text: str = "string") -> DataFrame:
    return clean.groupBy(F.dayofmonth(ts).alias("day_of_month")).agg(
        F.count_distinct(text).alias("distinct_strings"))


def month_of_year_mean(clean: DataFrame, ts: str = "ts", value: str = "numeric") -> DataFrame:
    return clean.groupBy(F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean"))


def hour_of_day_means(clean: DataFrame, ts: str = "ts", value: str = "numeric", top: int = 5) -> DataFrame:
    """Mean per hour of day (2 decimals, half away from zero), the ``top`` latest hours."""
    g = clean.groupBy(F.hour(ts).alias("hour")).agg(F.round(F.avg(value), 2).alias("mean"))
    return g.orderBy(F.col("hour").desc()).limit(top)


def latest_hourly_medians(clean: DataFrame, ts: str = "ts", value: str = "numeric", top: int = 10) -> DataFrame:
    """Median per clock hour for the ``top`` latest hours with rows.

    The latest hours are found first (a top-k over distinct hours), so the
    medians only touch rows of those hours.
    """
    hours = clean.select(hour_start(ts).alias("hour")).distinct().orderBy(F.col("hour").desc()).limit(top)
    rows = clean.select(hour_start(ts).alias("hour"), F.col(value).alias("_x")).join(F.broadcast(hours), "hour")
    med = quantile_columns(rows, "_x", {"median": 0.5}, ["hour"])
    return hours.join(med, "hour", "left").select("hour", F.round("median", 2).alias("median"))


def attach_bucket_stats(
    clean: DataFrame, ts: str = "ts", value: str = "numeric", keep: Sequence[str] | None = None
) -> DataFrame:
    """Every row with the mean and median of its clock hour and calendar day.

    Stats are computed at one row per bucket and joined back on the bucket
    key, so the row count never changes (no many-to-many merge).
    """
    keep = list(keep) if keep is not None else clean.columns
    base = clean.select(*keep, hour_start(ts).alias("_hour"), F.to_date(F.col(ts)).alias("_day"))
    hsrc = base.select("_hour", F.col(value).alias("_x"))
    dsrc = base.select("_day", F.col(value).alias("_x"))
    hstats = hsrc.groupBy("_hour").agg(F.avg("_x").alias("hour_mean")).join(
        quantile_columns(hsrc, "_x", {"hour_median": 0.5}, ["_hour"]), "_hour", "left")
    dstats = dsrc.groupBy("_day").agg(F.avg("_x").alias("day_mean")).join(
        quantile_columns(dsrc, "_x", {"day_median": 0.5}, ["_day"]), "_day", "left")
    out = base.join(bounded_broadcast(hstats), "_hour", "left").join(bounded_broadcast(dstats), "_day", "left")
    return out.select(*keep, "hour_mean", "hour_median", "day_mean", "day_median")


def rolling_time_mean(
    clean: DataFrame, ts: str = "ts", value: str = "numeric", span_seconds: int = 86400,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Mean and row count over ``(ts - span, ts]`` for every row.

    Computed from running totals instead of one window over all history:

    1. per time-bucket totals on a full bucket spine, prefix-summed (a
       table sized by the calendar, broadcast after a size check);
    2. running totals inside each bucket partition plus that bucket's
       offset give the totals up to and including ``ts`` (peers included);
    3. each row probes ``ts - span`` inside the partition of its bucket:
       the last running total at or before the probe, or the bucket's offset.

    The window sum is the difference of the two running totals. Every
    window is partitioned by bucket and the data is at most doubled.
    ``bucket_seconds`` (an hour by default) bounds the rows one window task
    holds: at larger volumes per hour, pass minutes instead.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    span = span_seconds * 1_000_000
    x = F.col(value)
    base = clean.withColumn("_us", F.unix_micros(F.col(ts).cast("timestamp"))).withColumn(
        "_h", F.floor(F.col("_us") / bucket_us))
    per_hour = base.groupBy("_h").agg(
        F.sum(F.coalesce(x, F.lit(0.0))).alias("_hs"), F.count(x).alias("_hc"), F.count(F.lit(1)).alias("_hr"))
    bounds = per_hour.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_h"))
    full = spine.join(per_hour, "_h", "left").na.fill(0, ["_hs", "_hc", "_hr"])
    before = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bounded_broadcast(full.select(
        "_h",
        F.coalesce(F.sum("_hs").over(before), F.lit(0.0)).alias("_os"),
        F.coalesce(F.sum("_hc").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_hr").over(before), F.lit(0)).alias("_or")))
    upto = Window.partitionBy("_h").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    cum = base.join(offsets, "_h").select(
        *clean.columns, "_us", "_h",
        (F.col("_os") + F.sum(F.coalesce(x, F.lit(0.0))).over(upto)).alias("_s"),
        (F.col("_oc") + F.count(x).over(upto)).alias("_c"),
        (F.col("_or") + F.count(F.lit(1)).over(upto)).alias("_r"))
    marks = cum.select(F.col("_h").alias("_ph"), F.col("_us").alias("_key"), F.lit(0).alias("_t"),
                       F.col("_s").alias("_ms"), F.col("_c").alias("_mc"), F.col("_r").alias("_mr"))
    probe_us = F.col("_us") - F.lit(span)
    probes = cum.select(
        F.floor(probe_us / bucket_us).alias("_ph"), probe_us.alias("_key"), F.lit(1).alias("_t"),
        *clean.columns, "_s", "_c", "_r")
    last = Window.partitionBy("_ph").orderBy("_key", "_t").rowsBetween(Window.unboundedPreceding, 0)
    looked = marks.unionByName(probes, allowMissingColumns=True).select(
        "*", F.last("_ms", ignorenulls=True).over(last).alias("_ls"),
        F.last("_mc", ignorenulls=True).over(last).alias("_lc"),
        F.last("_mr", ignorenulls=True).over(last).alias("_lr")).where(F.col("_t") == 1)
    prior = looked.join(offsets.withColumnRenamed("_h", "_ph"), "_ph", "left").select(
        *clean.columns, "_s", "_c", "_r",
        F.coalesce("_ls", "_os", F.lit(0.0)).alias("_ps"),
        F.coalesce("_lc", "_oc", F.lit(0)).alias("_pc"),
        F.coalesce("_lr", "_or", F.lit(0)).alias("_pr"))
    n = F.col("_c") - F.col("_pc")
    return prior.select(
        *clean.columns,
        F.when(n > 0, (F.col("_s") - F.col("_ps")) / n).alias("rolling_mean"),
        (F.col("_r") - F.col("_pr")).cast("long").alias("rolling_rows"))


def player_profile(clean: DataFrame, user: str = "user_ids", ts: str = "ts", value: str = "numeric") -> DataFrame:
    """Rows, share of rows, mean value and first/last time per player."""
    per = clean.groupBy(user).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias("mean"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    total = per.agg(F.sum("rows").alias("_all"))
    return with_totals(per, total).select(
        user, "rows", (F.col("rows") / F.col("_all")).alias("share"), "mean", "first_ts", "last_ts")


def char_frequency(df: DataFrame, text: str) -> DataFrame:
    """Case-folded character counts over a text column (NULLs add nothing)."""
    chars = df.where(F.col(text).isNotNull()).select(
        F.explode(F.split(F.lower(F.col(text)), "(?!$)", -1)).alias("character"))
    return chars.where(F.length("character") > 0).groupBy("character").agg(F.count(F.lit(1)).alias("freq"))
