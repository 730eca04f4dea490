"""Column and table profiles: shape, missing values, repeats, cardinality.

Each profile is a single aggregate pass per table (plus one grouped pass
for row repeats), unpivoted to one row per column, so it costs the same on
six rows or six billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, short type name, row and column counts."""
    spark = df.sparkSession
    fields = [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = spark.createDataFrame(fields, "table_name string, column_name string, position int, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(table_name))
    return cols.join(F.broadcast(rows), "table_name").withColumn(
        "columns", F.lit(len(df.columns)).cast("int"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, _FLOATS) else c.isNull()
        aggs.append(F.count_if(miss).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    long = wide.unpivot("_rows", [f"m_{c}" for c in df.columns], "_c", "missing")
    return long.select(
        F.lit(table_name).alias("table_name"), F.expr("substring(_c, 3)").alias("column_name"),
        F.col("_rows").alias("rows"), F.col("missing").cast("long").alias("missing"),
        F.try_divide(F.col("missing").cast("double"), F.col("_rows").cast("double")).alias("missing_share"))


def column_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows - distinct non-null values - (1 if any NULL)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_distinct(F.col(c)).alias(f"d_{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"n_{c}"))
    wide = df.agg(*aggs)
    stacked = wide.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("distinct_values"),
                     F.coalesce(F.col(f"n_{c}"), F.lit(0)).alias("has_null"))
            for c in df.columns
        ])).alias("_s"))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "_s.column_name", F.col("_rows").alias("rows"),
        F.col("_s.distinct_values").cast("long").alias("distinct_values"),
        F.col("_s.has_null").cast("int").alias("has_null"),
        (F.col("_rows") - F.col("_s.distinct_values") - F.col("_s.has_null")).cast("long").alias("duplicates"))


def row_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Stored rows, distinct rows, surplus and repeated groups (NULLs match)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("surplus"),
        "repeated_groups")


def string_cardinality(df: DataFrame, table_name: str) -> DataFrame | None:
    """Distinct non-null values and the most frequent value of every string column."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return None
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("_s")).select("_s.column_name", "_s.value")
    freq = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    top = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("_t"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(top, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.col("_t.v").alias("top_value"), (-F.col("_t.neg")).cast("long").alias("top_count"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency table of a column, most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), F.col(col))
