"""Writers for dated report tables and day-partitioned layouts.

Reports are published as Parquet tables partitioned by ``report_date``
with dynamic partition overwrite: a rerun for the same date replaces that
date's partition and leaves every other date untouched. Spark's file
commit protocol writes into a staging folder first, so readers never see a
half-written partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def _write(df: DataFrame, path: str, partition_cols: list[str], mode: str) -> None:
    """Overwrite whole tables ("static") or the partitions at hand ("dynamic").

    The rebalance hint gathers each partition's rows and splits large ones over
    several tasks and files.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    _write(df, path, partition_cols, "dynamic")


def replace_table(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write a full load: partitions that are no longer in the input go too."""
    _write(df, path, partition_cols, "static")


def write_report(df: DataFrame, path: str) -> None:
    """Publish rows carrying a ``report_date`` column to a rerunnable report table."""
    write_partitioned(df, path, ["report_date"])


def write_report_date(df: DataFrame, path: str, date: dt.date) -> None:
    """Publish one date's rows, which may be none: an empty rerun leaves an empty partition, not the old one."""
    df.drop("report_date").coalesce(1).write.mode("overwrite").parquet(f"{path}/report_date={date.isoformat()}")
