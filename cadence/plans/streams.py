"""Queries whose results come from the streaming feed jobs and the batch merge."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.calendar import day_of
from cadence.session import materialize, output_dir, path_exists
from cadence.sources.sinks import write_partitioned
from cadence.sources.tables import SCHEMAS, table_path
from cadence.streaming import feed as S

FEED_COLUMNS = S.FEED_COLUMNS


def feed_actions_stream_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean feed events after the stream has consumed the input."""
    out = out or output_dir(spark, "feed_actions_stream_ingest", tables_dir)
    clean, _ = S.ingest_feed(spark, tables_dir, out)
    schema = T.StructType(SCHEMAS["feed_actions"].fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(clean)


def streaming_hourly_actions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per (hour, action) event counts maintained by the streaming aggregate."""
    out = out or output_dir(spark, "streaming_hourly_actions", tables_dir)
    return spark.read.parquet(S.stream_hourly_actions(spark, tables_dir, out))


def streaming_daily_active_users(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Exact distinct users per day maintained by the streaming aggregate."""
    out = out or output_dir(spark, "streaming_daily_active_users", tables_dir)
    return spark.read.parquet(S.stream_daily_users(spark, tables_dir, out))


def streaming_hourly_senders(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Exact distinct message senders per hour and OS maintained by the streaming aggregate."""
    out = out or output_dir(spark, "streaming_hourly_senders", tables_dir)
    return spark.read.parquet(S.stream_hourly_senders(spark, tables_dir, out))


STREAMING_HOURLY_SENDERS_SQL = """
SELECT date_trunc('hour', time) AS hour, os, count(DISTINCT user_id) AS senders
FROM message_actions WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def _feed_with_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.schema(SCHEMAS["feed_actions"]).parquet(table_path(tables_dir, "feed_actions"))
    return raw.select(*FEED_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


def _null_safe_match(a: DataFrame, b: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def merge_batch(spark: SparkSession, batch: DataFrame, store: str, activity: str) -> None:
    """Merge one batch of feed rows into the distinct-row store and the activity table.

    New distinct rows (not yet in the store) are appended to the store; then
    the activity of every day the batch touches is recomputed from the store
    and those day partitions are replaced. Both steps are idempotent, so a
    batch merged twice, or retried after a failure, leaves the same tables.
    """
    rows = materialize(batch.select(*FEED_COLUMNS).dropDuplicates(FEED_COLUMNS).withColumn("day", day_of("time")))
    days = [r.day for r in rows.select("day").distinct().collect()]
    if not days:
        return
    if path_exists(spark, store):
        # Only the day partitions this batch touches can hold its repeats.
        seen = spark.read.parquet(store).where(F.col("day").isin(days))
        fresh = rows.join(seen, _null_safe_match(rows, seen, FEED_COLUMNS + ["day"]), "left_anti")
    else:
        fresh = rows
    fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(store)
    stored = spark.read.parquet(store).where(F.col("day").isin(days))
    per = stored.groupBy("user_id", "day").agg(
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    write_partitioned(per, activity, ["day"])


def merge_runs(waiting: list) -> Iterator[list]:
    """Cut waiting files into runs of 1, 4, 16, ... files.

    A merge rewrites every day it touches, so its cost follows the rows stored
    by then; runs that grow with them keep the total in proportion to the rows.
    """
    start, size = 0, 1
    while start < len(waiting):
        yield waiting[start : start + size]
        start, size = start + size, 4 * size


ACTIVITY_SCHEMA = "user_id long, views long, likes long, first_time timestamp_ntz, last_time timestamp_ntz, day date"


def user_daily_activity_merge(
    spark: SparkSession, tables_dir: str, batch_rows: int | None = None, out: str | None = None
) -> DataFrame:
    """Merge the feed batch by batch (stored order) into a per-user, per-day table.

    A batch is a run of stored files by default: one file when one has arrived,
    more where many are waiting (see ``merge_runs``). ``batch_rows`` makes
    batches of that many rows of one file instead. Files and batches already merged
    are recorded in a small log with their size and skipped on restart; with
    another size they are merged again, which changes nothing, as stored rows
    are recognised.
    """
    out = out or output_dir(spark, "user_daily_activity_merge", tables_dir)
    store, activity, log = f"{out}/rows", f"{out}/activity", f"{out}/_merged"
    batch = F.floor(F.col("_row") / batch_rows) if batch_rows else F.lit(0).cast("long")
    feed = _feed_with_order(spark, tables_dir).withColumn("_batch", batch)
    batches = sorted((r._file, r._batch) for r in feed.select("_file", "_batch").distinct().collect())
    done = set()
    if path_exists(spark, log):
        logged = spark.read.schema("file string, batch long, batch_rows long").parquet(log)
        done = {(r.file, r.batch) for r in logged.where(F.col("batch_rows") == (batch_rows or 0)).collect()}
    waiting = [x for x in batches if x not in done]
    for run in [[x] for x in waiting] if batch_rows else merge_runs(waiting):
        merge_batch(spark, feed.where(F.col("_file").isin([f for f, _ in run]) & (F.col("_batch") == run[0][1])), store, activity)
        merged = [(f, int(b), batch_rows or 0) for f, b in run]
        spark.createDataFrame(merged, "file string, batch long, batch_rows long").coalesce(1).write.mode("append").parquet(log)
    if not path_exists(spark, activity):
        write_partitioned(spark.createDataFrame([], ACTIVITY_SCHEMA), activity, ["day"])
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(activity).select("user_id", "day", "views", "likes", "first_time", "last_time")


USER_DAILY_ACTIVITY_MERGE_SQL = """
SELECT user_id, CAST(time AS DATE) AS day, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes, min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT user_id, post_id, action, time, os FROM feed_actions)
GROUP BY 1, 2
"""

STREAMING_HOURLY_ACTIONS_SQL = """
SELECT date_trunc('hour', time) AS hour, action, count(*) AS events FROM feed_actions GROUP BY 1, 2
"""

STREAMING_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau FROM feed_actions GROUP BY 1
"""

FEED_ACTIONS_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, post_id, action, time, os, CAST(time AS DATE) AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
"""
