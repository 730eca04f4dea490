"""Structured Streaming jobs over the feed and the messenger.

Every job reads the feed with its fixed schema as a file stream, keeps its
progress in a checkpoint folder, and runs with ``availableNow`` so that one
call consumes whatever has arrived and stops; calling again after a stop
resumes from the checkpoint without losing or repeating rows.

* ``ingest_feed``: good rows, de-duplicated across all batches, appended to
  a table partitioned by ``event_date``; bad rows go to a quarantine table
  with a reason. Good rows are checked against the stored days they touch,
  so a replayed batch adds nothing; the quarantine file sink's commit log
  makes its appends exactly-once.
* ``stream_hourly_actions`` / ``stream_daily_users`` / ``stream_hourly_senders``:
  running aggregates in complete mode, each micro-batch replacing the
  published table. Late rows update their own hour or day; no watermark
  drops them. Distinct counts de-duplicate their keys first (exact distinct
  aggregates are not allowed on streams), so state holds one entry per
  (bucket, user), not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.calendar import day_of, hour_start
from cadence.operators.quantiles import nsjoin
from cadence.session import ensure_utc, is_directory, path_exists
from cadence.sources.tables import SCHEMAS, table_path

FEED_COLUMNS = ["user_id", "post_id", "action", "time", "os"]


def table_stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """One input table as a file stream with its fixed schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder, admitting only that file name.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


def feed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, tables_dir, "feed_actions", max_files)


def bad_reason() -> F.Column:
    return (F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
            .when(F.col("time").isNull(), F.lit("missing time"))
            .when(~F.col("action").isin("view", "like") | F.col("action").isNull(), F.lit("unknown action")))


def _append_new_rows(clean_path: str):
    """foreachBatch writer: append the batch's good rows not already stored.

    Repeats inside the batch are dropped first; repeats of earlier batches are
    found by an anti-join against only the ``event_date`` partitions the batch
    touches. The de-duplication memory is the table itself, not streaming
    state, so it does not grow with the history. A replayed batch finds all
    its rows stored and appends nothing.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(FEED_COLUMNS).withColumn("event_date", day_of("time")).persist()
        try:
            days = [r.event_date for r in rows.select("event_date").distinct().collect()]
            if not days:
                return
            fresh = rows
            if path_exists(spark, clean_path):
                seen = spark.read.schema(rows.schema).parquet(clean_path).where(F.col("event_date").isin(days))
                fresh = nsjoin(rows, seen.select(*FEED_COLUMNS, "event_date"), FEED_COLUMNS + ["event_date"],
                               "left_anti")
            fresh.write.mode("append").partitionBy("event_date").parquet(clean_path)
        finally:
            rows.unpersist()
    return write


def ingest_feed(spark: SparkSession, tables_dir: str, out: str, max_files: int | None = None) -> tuple[str, str]:
    """Run the ingest until the available input is consumed; return (clean, quarantine) paths.

    ``max_files`` caps the files per micro-batch.
    """
    src = feed_stream(spark, tables_dir, max_files).withColumn("_reason", bad_reason())
    good = src.where(F.col("_reason").isNull()).select(*FEED_COLUMNS)
    bad = src.where(F.col("_reason").isNotNull()).select(*FEED_COLUMNS, F.col("_reason").alias("reason"))
    q1 = (good.writeStream.foreachBatch(_append_new_rows(f"{out}/clean"))
          .option("checkpointLocation", f"{out}/_checkpoints/clean").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet")
          .option("checkpointLocation", f"{out}/_checkpoints/quarantine").option("path", f"{out}/quarantine")
          .outputMode("append").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    if not path_exists(spark, f"{out}/clean"):  # no row yet: leave an empty table, not none
        empty = spark.createDataFrame([], SCHEMAS["feed_actions"]).withColumn("event_date", day_of("time"))
        empty.write.partitionBy("event_date").parquet(f"{out}/clean")
    return f"{out}/clean", f"{out}/quarantine"


def _replace_each_batch(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_hourly_actions(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Running event counts per (hour, action); returns the published table path."""
    agg = feed_stream(spark, tables_dir).groupBy(hour_start("time").alias("hour"), "action").agg(
        F.count(F.lit(1)).alias("events"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(f"{out}/table"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out}/table"


def stream_daily_users(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Running exact distinct users per day: de-duplicate (day, user), then count."""
    pairs = feed_stream(spark, tables_dir).select(day_of("time").alias("day"), "user_id").dropDuplicates(
        ["day", "user_id"])
    agg = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(f"{out}/table"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out}/table"


def stream_hourly_senders(spark: SparkSession, tables_dir: str, out: str) -> str:
    """Running exact distinct message senders per (hour, os); returns the published table path."""
    triples = (table_stream(spark, tables_dir, "message_actions").where(F.col("user_id").isNotNull())
               .select(hour_start("time").alias("hour"), "os", "user_id")
               .dropDuplicates(["hour", "os", "user_id"]))
    agg = triples.groupBy("hour", "os").agg(F.count(F.lit(1)).alias("senders"))
    q = (agg.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(f"{out}/table"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{out}/table"
