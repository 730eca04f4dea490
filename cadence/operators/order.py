"""Positions in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import materialize


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, from 1, in the order of the named columns.

    Tasks sort ranges of the order; only their row counts are added up.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(parts), "_part").withColumn("position", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")
