"""Sessions: unbroken runs of a user's events.

A heavy user's history does not have to fit in one task. Runs are found per
user and clock hour first; what is left of a user then is a few runs an hour,
which are joined where they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.calendar import day_of, hour_start
from cadence.operators.quantiles import quantile_columns
from cadence.session import materialize


#: Rows that one task sorts, on average.
TASK_ROWS = 500_000


def _begun(rows: DataFrame, keys: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Number the runs within ``keys``: a run begins where the row before ended more than ``gap`` microseconds earlier."""
    order = Window.partitionBy(*keys).orderBy(start)
    apart = F.coalesce(F.col(start) - F.lag(end).over(order) > gap, F.lit(True))
    return rows.withColumn("_begins", apart.cast("long")).withColumn("run", F.sum("_begins").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow))).drop("_begins")


def sessions(events: DataFrame, gap_minutes: int = 30, user: str = "user_id", ts: str = "time", once: bool = False) -> DataFrame:
    """``(user, first, last, actions)`` per session; neighbours ``gap_minutes`` apart still belong together.

    ``first`` and ``last`` are microseconds since 1970. With ``once``, repeated
    rows count once. The number of tasks follows the rows, so that what a task
    holds does not.
    """
    gap, tasks = gap_minutes * 60_000_000, events.count() // TASK_ROWS + 1
    placed = events.withColumn("_hour", hour_start(ts)).repartition(tasks, user, "_hour")
    if once:
        placed = placed.dropDuplicates()
    at = placed.select(F.col(user).alias("user"), F.col("_hour").alias("hour"), F.unix_micros(F.col(ts).cast("timestamp")).alias("at"))
    runs = _begun(at, ["user", "hour"], "at", "at", gap).groupBy("user", "hour", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("actions"))
    return _begun(runs.drop("run").repartition(tasks, "user"), ["user"], "first", "last", gap).groupBy("user", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")).drop("run")


def sessions_daily(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions by the day they start on: number, users, actions, and mean and median length in seconds."""
    found = materialize(sessions(events, gap_minutes, once=True).select(
        day_of(F.timestamp_micros("first")).alias("day"), "user", "actions", ((F.col("last") - F.col("first")) / 1e6).alias("seconds")))
    daily = found.groupBy("day").agg(
        F.count("*").alias("sessions"), F.count_distinct("user").alias("users"), F.sum("actions").alias("actions"),
        F.avg("seconds").alias("mean_seconds"))
    return daily.join(quantile_columns(found, "seconds", {"median_seconds": 0.5}, ["day"]), "day")
