"""Event history as catalog tables stored by day.

Reports name a table and the days they need; Spark then lists and reads the
folders of these days only. Each load writes a new folder and points the table
at it when all rows are written, so readers see either the old rows or the new
ones, and a load that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadence.functions.calendar import day_of
from cadence.sources.tables import CATALOG, read_table

#: The inputs that grow by the day.
EVENT_TABLES = ("feed_actions", "message_actions")


def load_by_day(events: DataFrame, table: str, folder: str, ts: str = "time") -> DataFrame:
    """Replace catalog table ``table`` by ``events`` plus ``day``, the date of ``ts``; return the table.

    Rows of a day are sorted by time, so that a report on a few hours skips most
    of a file. Nothing is cleaned, and rows without a time have no day. Earlier
    loads stay in ``folder`` until someone removes them.
    """
    spark = events.sparkSession
    path = f"{folder}/load-{uuid.uuid4().hex}"
    rows = events.withColumn("day", day_of(ts))
    rows.hint("rebalance", "day").sortWithinPartitions("day", ts).write.partitionBy("day").parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # forgets the name; the files of an external table stay
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (day) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def load_event_tables(spark: SparkSession, tables_dir: str, database: str, folder: str) -> str:
    """Load feed and messenger history into ``database``; return what reports take as their ``tables_dir``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in EVENT_TABLES:
        load_by_day(read_table(spark, tables_dir, name), f"{database}.{name}", f"{folder}/{name}")
    return f"{CATALOG}{database}"
