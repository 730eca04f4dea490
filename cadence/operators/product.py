"""Product metrics over the news feed and the messenger.

Every operator takes event DataFrames plus explicit ``as_of`` / ``now``
parameters (never the wall clock) and returns a small aggregate. Window
filters are written on the raw ``time`` column so they reach the Parquet
scan; distinct counts reduce to ``(day, user)`` pairs in a map-side
combined aggregate first, so a heavy account costs one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import (
    as_date,
    date_lit,
    day_of,
    hour_start,
    monday_of,
    since_yesterday_bounds,
    trailing_days,
    ts_lit,
)


def _kpi_aggs():
    likes = F.count_if(F.col("action") == "like").cast("long")
    views = F.count_if(F.col("action") == "view").cast("long")
    return likes.alias("likes"), views.alias("views"), F.count_distinct("user_id").alias("dau")


def _with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def _of_days(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Tables that are stored by ``day`` are read for these days only; others stay as they are."""
    return events.where(F.col("day").between(date_lit(first), date_lit(last))) if "day" in events.columns else events


def recent_days(events: DataFrame, as_of, days: int) -> DataFrame:
    """Events of the ``days`` full days before ``as_of``."""
    end = as_date(as_of)
    return _of_days(events.where(trailing_days("time", end, days)), end - dt.timedelta(days=days), end - dt.timedelta(days=1))


def kpi_day(feed: DataFrame, as_of) -> DataFrame:
    """Yesterday's likes, views, DAU and CTR as exactly one row."""
    rows = recent_days(feed, as_of, 1)
    out = rows.agg(F.max(day_of("time")).alias("day"), *_kpi_aggs())
    return _with_ctr(out).select("day", "likes", "views", "dau", "ctr")


def kpi_daily(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Likes, views, DAU and CTR per day for the ``days`` full days before ``as_of``."""
    rows = recent_days(feed, as_of, days)
    out = rows.groupBy(day_of("time").alias("day")).agg(*_kpi_aggs())
    return _with_ctr(out).select("day", "likes", "views", "dau", "ctr")


def _grouped_digits(c):
    return F.format_number(c.cast("long"), 0)


def ctr_text(ctr) -> F.Column:
    """CTR rounded half-even to 5 decimals, without trailing zeros; 'n/a' for NULL."""
    fixed = F.bround(ctr, 5).cast("decimal(24,5)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "\\.$", "")
    return F.when(ctr.isNull(), F.lit("n/a")).otherwise(trimmed)


def digest_text(day, views, likes, dau, ctr) -> F.Column:
    """The chat digest for one day of KPIs."""
    return F.concat(
        F.lit("Key metrics for "), F.date_format(day, "yyyy-MM-dd"),
        F.lit("\nViews - "), _grouped_digits(views),
        F.lit("\nLikes - "), _grouped_digits(likes),
        F.lit("\nDAU - "), _grouped_digits(dau),
        F.lit("\nCTR - "), ctr_text(ctr),
    )


def kpi_digest(kpis: DataFrame) -> DataFrame:
    """``(day, message)`` digest lines for daily KPI rows."""
    return kpis.select(
        "day",
        digest_text(F.col("day"), F.col("views"), F.col("likes"), F.col("dau"), F.col("ctr")).alias("message"),
    )


def daily_distinct_users(events: DataFrame, as_of=None, days: int | None = None, user: str = "user_id") -> DataFrame:
    """Distinct users per calendar day, optionally over the trailing window."""
    rows = events if days is None else recent_days(events, as_of, days)
    return rows.groupBy(day_of("time").alias("day")).agg(F.count_distinct(user).alias("dau"))


def weekly_distinct_users(feed: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Distinct users per Monday-based week over the trailing window."""
    rows = recent_days(feed, as_of, days)
    return rows.groupBy(monday_of(day_of("time")).alias("week_start")).agg(
        F.count_distinct("user_id").alias("wau")
    )


def weekly_lifecycle(feed: DataFrame, as_of) -> DataFrame:
    """New, retained and gone users per Monday-based week.

    ``retained``: active in w and w-7; ``new``: active in w, not in w-7
    (returning users count as new); ``gone``: active in w-7 and not in w,
    reported as a negative count. Gone rows for the week after the current
    one are dropped. The per-user window runs over distinct active weeks,
    so a heavy user is a dozen rows, not millions.
    """
    end = as_date(as_of)
    weeks = (
        feed.where(F.col("time") < ts_lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
        .select("user_id", monday_of(day_of("time")).alias("week"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("week")
    flagged = weeks.select(
        "user_id", "week",
        (F.lag("week").over(w) == F.date_sub("week", 7)).alias("had_prev"),
        (F.lead("week").over(w) == F.date_add("week", 7)).alias("has_next"),
    )
    present = flagged.select(
        "week", F.when(F.coalesce("had_prev", F.lit(False)), F.lit("retained")).otherwise(F.lit("new")).alias("status")
    )
    gone = flagged.where(~F.coalesce("has_next", F.lit(False))).select(
        F.date_add("week", 7).alias("week"), F.lit("gone").alias("status")
    )
    next_week = F.date_add(monday_of(date_lit(end)), 7)
    counts = present.unionByName(gone).groupBy("week", "status").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(~((F.col("status") == "gone") & (F.col("week") == next_week)))
    return counts.select(
        "week", "status",
        F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).cast("long").alias("num_users"),
    )


def weekly_cohort_retention(feed: DataFrame, as_of) -> DataFrame:
    """Share of each first-seen week's users active in each later week.

    Users are grouped by the Monday of their first active week (``cohort_week``);
    ``week_offset`` counts whole weeks since then. Activity is first reduced to
    distinct (user, week) pairs, so the per-user window that finds the cohort
    holds one row per active week, however many events a user has. Events
    without a user id cannot be followed across weeks and are left out.
    """
    end = as_date(as_of)
    weeks = (
        feed.where(F.col("time") < ts_lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
        .where(F.col("user_id").isNotNull())
        .select("user_id", monday_of(day_of("time")).alias("week"))
        .distinct()
    )
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    g = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(
        Window.partitionBy("cohort_week"))
    return g.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        F.col("users").cast("long").alias("users"),
        size.cast("long").alias("cohort_users"),
    ).withColumn("retention", F.col("users") / F.col("cohort_users"))


def new_users(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Users per first-seen day; first-seen uses all history, the window applies after."""
    end = as_date(as_of)
    first = feed.groupBy("user_id").agg(F.min("time").alias("first_time"))
    first = first.select(day_of("first_time").alias("first_day"))
    lo, hi = end - dt.timedelta(days=days), end - dt.timedelta(days=1)
    return (
        first.where(F.col("first_day").between(date_lit(lo), date_lit(hi)))
        .groupBy("first_day").agg(F.count(F.lit(1)).alias("new_users"))
    )


def _since_yesterday(df: DataFrame, now) -> DataFrame:
    start, end = since_yesterday_bounds(now)
    return _of_days(df.where((F.col("time") >= ts_lit(start)) & (F.col("time") <= ts_lit(end))), start.date(), end.date())


def hourly_views(feed: DataFrame, now) -> DataFrame:
    """View events per clock hour and OS since the start of yesterday."""
    rows = _since_yesterday(feed, now).where(F.col("action") == "view")
    return rows.groupBy(hour_start("time").alias("hour"), "os").agg(F.count(F.lit(1)).alias("views"))


def hourly_post_events(feed: DataFrame, now) -> DataFrame:
    """Events naming a post (non-NULL post_id) per clock hour since yesterday."""
    return _since_yesterday(feed, now).groupBy(hour_start("time").alias("hour")).agg(
        F.count("post_id").alias("post_events")
    )


def hourly_actions(feed: DataFrame, now) -> DataFrame:
    """Events per clock hour and action since the start of yesterday."""
    return _since_yesterday(feed, now).groupBy(hour_start("time").alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("events")
    )


def hourly_active_senders(messages: DataFrame, now) -> DataFrame:
    """Distinct senders per clock hour and OS since the start of yesterday."""
    return _since_yesterday(messages, now).groupBy(hour_start("time").alias("hour"), "os").agg(
        F.count_distinct("user_id").alias("senders")
    )


def messages_sent(messages: DataFrame) -> DataFrame:
    return messages.groupBy(day_of("time").alias("day")).agg(F.count("user_id").alias("messages"))


def messages_received(messages: DataFrame) -> DataFrame:
    return messages.groupBy(day_of("time").alias("day")).agg(F.count("reciever_id").alias("received"))


def exclusive_users(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per day, users active only in the feed, only in the messenger, or in both.

    Written as one aggregate over the union of both activity sets (no join),
    then stacked to three rows per day.
    """
    f = recent_days(feed, as_of, days).select(
        day_of("time").alias("day"), "user_id", F.lit(True).alias("in_feed"), F.lit(False).alias("in_msg"))
    m = recent_days(messages, as_of, days).select(
        day_of("time").alias("day"), "user_id", F.lit(False).alias("in_feed"), F.lit(True).alias("in_msg"))
    per_user = f.unionByName(m).groupBy("day", "user_id").agg(
        F.max("in_feed").alias("in_feed"), F.max("in_msg").alias("in_msg"))
    per_day = per_user.groupBy("day").agg(
        F.count_if(F.col("in_feed") & ~F.col("in_msg")).alias("feed_only"),
        F.count_if(~F.col("in_feed") & F.col("in_msg")).alias("messenger_only"),
        F.count_if(F.col("in_feed") & F.col("in_msg")).alias("both"),
    )
    return per_day.unpivot("day", ["feed_only", "messenger_only", "both"], "audience", "users").select(
        "day", "audience", F.col("users").cast("long").alias("users"))


def daily_ctr(feed: DataFrame) -> DataFrame:
    """CTR per calendar date with rows; NULL when the day has no views."""
    return _with_ctr(
        feed.groupBy(day_of("time").alias("day")).agg(*_kpi_aggs())
    ).select("day", "ctr")


def metric_alerts(daily: DataFrame, metric: str = "ctr", k: float = 3.0, lookback: int = 7) -> DataFrame:
    """Flag days whose metric leaves mean +/- k sample std of the previous ``lookback`` dates.

    The window runs over one row per calendar day (bounded by the calendar,
    not the data), ordered by the day number so that missing dates count.
    """
    dn = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))
    w = Window.orderBy("_dn").rangeBetween(-lookback, -1)
    m = F.col(metric)
    out = daily.withColumn("_dn", dn).select(
        "day", m.alias("ctr"),
        F.count(m).over(w).alias("_k"), F.avg(m).over(w).alias("_mean"), F.stddev_samp(m).over(w).alias("_std"),
    )
    full = F.col("_k") == lookback
    out = out.select(
        "day", "ctr",
        F.when(full, F.col("_mean")).alias("mean_prev"),
        F.when(full, F.col("_std")).alias("std_prev"),
    )
    out = out.withColumn("lower", F.col("mean_prev") - F.lit(k) * F.col("std_prev")).withColumn(
        "upper", F.col("mean_prev") + F.lit(k) * F.col("std_prev"))
    alert = (F.col("ctr").isNotNull() & F.col("lower").isNotNull()
             & ((F.col("ctr") < F.col("lower")) | (F.col("ctr") > F.col("upper"))))
    return out.withColumn("is_alert", F.coalesce(alert, F.lit(False)))


def approx_daily_users(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day (relative std error ``rsd``)."""
    return feed.groupBy(day_of("time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"))
