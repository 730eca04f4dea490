"""Dated, rerunnable report jobs over the feed and the messenger.

Reports are Parquet tables partitioned by ``report_date``. Writing uses
dynamic partition overwrite through Spark's commit protocol: a rerun for a
date replaces only that date's partition, and a partition becomes visible
only when its write commits, so readers never see half a report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.calendar import as_date, date_lit, day_of
from cadence.operators import product as P
from cadence.session import output_dir, path_exists
from cadence.sources.sinks import write_report, write_report_date
from cadence.sources.tables import read_table

AS_OF = "2025-12-01"
NOW = "2025-11-30 18:30:00"
REPORT_SCHEMA = "report_date date, day date, views long, likes long, dau long, ctr double, digest string"
REPORT_COLUMNS = ["report_date", "day", "views", "likes", "dau", "ctr", "digest"]


def kpi_report_rows(feed: DataFrame, report_dates: list[dt.date], days: int = 7) -> DataFrame:
    """Rows of the daily KPI report for many report dates in one pass.

    Each day's KPIs are computed once and fanned out to the report dates
    whose window holds it (``report_date - days .. report_date - 1``); the
    digest sits on the row of the day before the report date.
    """
    lo, hi = min(report_dates), max(report_dates)
    rows = P.recent_days(feed, hi, (hi - lo).days + days)
    daily = rows.groupBy(day_of("time").alias("day")).agg(
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.count_distinct("user_id").alias("dau"))
    daily = daily.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))
    wanted = F.array(*[date_lit(d) for d in sorted(report_dates)])
    fanned = daily.withColumn("report_date", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))))
    fanned = fanned.where(F.array_contains(wanted, F.col("report_date")))
    digest = P.digest_text(F.col("day"), F.col("views"), F.col("likes"), F.col("dau"), F.col("ctr"))
    return fanned.withColumn(
        "digest", F.when(F.col("day") == F.date_sub("report_date", 1), digest)).select(*REPORT_COLUMNS)


def daily_kpi_digest_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Publish the seven-day KPI report for ``as_of`` and return its partition."""
    out = out or output_dir(spark, "daily_kpi_digest", tables_dir)
    feed = read_table(spark, tables_dir, "feed_actions")
    d = as_date(as_of)
    write_report_date(kpi_report_rows(feed, [d]), out, d)
    return spark.read.parquet(out).where(F.col("report_date") == date_lit(d)).select(*REPORT_COLUMNS)


def _done_dates(spark: SparkSession, path: str) -> set[dt.date]:
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = set()
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("report_date="):
            done.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return done


def kpi_report_backfill(
    spark: SparkSession, tables_dir: str, start: str = "2025-09-08", end: str = "2025-12-01",
    out: str | None = None, chunk: int = 28,
) -> DataFrame:
    """Rebuild the KPI report for every report date from ``start`` to ``end``.

    Dates already published are skipped, so a stopped run resumes where it
    stopped. Missing dates are written in chunks, each one committed atomically.
    """
    out = out or output_dir(spark, "daily_kpi_digest", tables_dir)
    feed = read_table(spark, tables_dir, "feed_actions")
    s, e = as_date(start), as_date(end)
    all_dates = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    todo = sorted(set(all_dates) - _done_dates(spark, out))
    for i in range(0, len(todo), chunk):
        write_report(kpi_report_rows(feed, todo[i:i + chunk]), out)
    return spark.read.schema(REPORT_SCHEMA).parquet(out).where(
        (F.col("report_date") >= date_lit(s)) & (F.col("report_date") <= date_lit(e))).select(*REPORT_COLUMNS)


BUSINESS_COLUMNS = ["report_date", "metric", "period_start", "segment", "value"]


def business_metrics(feed: DataFrame, messages: DataFrame, as_of: str = AS_OF, now: str = NOW) -> dict[str, DataFrame]:
    """The eleven panels of the business report in long form ``(period_start, segment, value)``."""
    def long(df: DataFrame, period: str, value: str, segment: str | None = None) -> DataFrame:
        seg = F.col(segment).cast("string") if segment else F.lit(None).cast("string")
        return df.select(F.col(period).cast("timestamp_ntz").alias("period_start"), seg.alias("segment"),
                         F.col(value).cast("long").alias("value"))

    return {
        "messenger_dau": long(P.daily_distinct_users(messages, as_of, 7), "day", "dau"),
        "feed_dau_7d": long(P.daily_distinct_users(feed, as_of, 7), "day", "dau"),
        "new_users": long(P.new_users(feed, as_of, 7), "first_day", "new_users"),
        "feed_dau": long(P.daily_distinct_users(feed, as_of, 30), "day", "dau"),
        "wau": long(P.weekly_distinct_users(feed, as_of, 60), "week_start", "wau"),
        "lifecycle": long(P.weekly_lifecycle(feed, as_of), "week", "num_users", "status"),
        "hourly_views": long(P.hourly_views(feed, now), "hour", "views", "os"),
        "hourly_post_events": long(P.hourly_post_events(feed, now), "hour", "post_events"),
        "hourly_actions": long(P.hourly_actions(feed, now), "hour", "events", "action"),
        "hourly_senders": long(P.hourly_active_senders(messages, now), "hour", "senders", "os"),
        "messages_received": long(P.messages_received(messages), "day", "received"),
    }


def business_report_job(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, now: str = NOW, out: str | None = None
) -> DataFrame:
    """Publish each business-report metric to its own dated table; return their union."""
    out = out or output_dir(spark, "business_report", tables_dir)
    feed = read_table(spark, tables_dir, "feed_actions")
    messages = read_table(spark, tables_dir, "message_actions")
    d = date_lit(as_date(as_of))
    parts = []
    for metric, df in business_metrics(feed, messages, as_of, now).items():
        rows = df.select(d.alias("report_date"), F.lit(metric).alias("metric"), "period_start", "segment", "value")
        write_report_date(rows, f"{out}/{metric}", as_date(as_of))
        parts.append(spark.read.parquet(f"{out}/{metric}").where(F.col("report_date") == d).select(*BUSINESS_COLUMNS))
    return reduce(lambda a, b: a.unionByName(b), parts)
