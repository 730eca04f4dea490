"""Profiles of all six raw inputs, stacked into one table per question."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import profiling as PR
from cadence.sources.tables import INPUT_TABLES, read_table, table_path


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _each(spark, tables_dir, fn, nan_as_null: bool = True) -> DataFrame:
    parts = []
    for name in INPUT_TABLES:
        part = fn(read_table(spark, tables_dir, name, nan_as_null=nan_as_null), name)
        if part is not None:
            parts.append(part)
    return _stack(parts)


def table_shape_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and the type of every column of each input, as it is stored."""
    stored = [PR.shape(spark.read.parquet(table_path(tables_dir, name)), name) for name in INPUT_TABLES]
    return _stack(stored).select(
        "table_name", "column_name", "position", "data_type", "rows", "columns")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per column of each input."""
    return _each(spark, tables_dir, PR.null_profile, nan_as_null=False)


def column_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows minus distinct values minus one if any NULL."""
    return _each(spark, tables_dir, PR.column_duplicates)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored, distinct and surplus rows and repeated groups per input."""
    return _each(spark, tables_dir, PR.row_duplicates)


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and the most frequent value of every text column."""
    return _each(spark, tables_dir, PR.string_cardinality)


def _union_sql(template: str, tables: dict[str, list[str]]) -> str:
    parts = []
    for t, cols in tables.items():
        for c in cols:
            parts.append(template.format(t=t, c=c))
    return "\nUNION ALL\n".join(parts)


COLUMNS = {
    "feed_actions": ["user_id", "post_id", "action", "time", "os"],
    "message_actions": ["user_id", "reciever_id", "time", "os"],
    "retail_lines": ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                     "CustomerID", "Country"],
    "measurements": ["numeric", "date", "string", "user_ids"],
    "deliveries": ["order_id", "delivery_time", "district", "experiment_group"],
    "cars": ["car_ID", "symboling", "CarName", "fueltype", "aspiration", "doornumber", "carbody", "drivewheel",
             "enginelocation", "wheelbase", "carlength", "carwidth", "carheight", "curbweight", "enginetype",
             "cylindernumber", "enginesize", "fuelsystem", "boreratio", "stroke", "compressionratio",
             "horsepower", "peakrpm", "citympg", "highwaympg", "price"],
}

STRING_COLUMNS = {
    "feed_actions": ["action", "os"],
    "message_actions": ["os"],
    "retail_lines": ["InvoiceNo", "StockCode", "Description", "InvoiceDate", "Country"],
    "measurements": ["date", "string"],
    "deliveries": ["district", "experiment_group"],
    "cars": ["CarName", "fueltype", "aspiration", "doornumber", "carbody", "drivewheel", "enginelocation",
             "enginetype", "cylindernumber", "fuelsystem"],
}

COLUMN_DUPLICATE_PROFILE_SQL = _union_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(DISTINCT \"{c}\") AS distinct_values,"
    " CAST(max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS has_null,"
    " count(*) - count(DISTINCT \"{c}\") - max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS duplicates FROM {t}",
    COLUMNS)

COLUMN_NULL_PROFILE_SQL = _union_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,"
    " count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing,"
    " count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS missing_share FROM {t}",
    COLUMNS)

COLUMN_CARDINALITY_SQL = _union_sql(
    "SELECT '{t}' AS table_name, '{c}' AS column_name,"
    " (SELECT count(DISTINCT \"{c}\") FROM {t}) AS distinct_values,"
    " (SELECT \"{c}\" FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_value,"
    " (SELECT count(*) FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\" ORDER BY count(*) DESC LIMIT 1) AS top_count",
    STRING_COLUMNS)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS surplus,"
    f" count(*) FILTER (WHERE n > 1) AS repeated_groups"
    f" FROM (SELECT {', '.join(chr(34) + c + chr(34) for c in cols)}, count(*) AS n FROM {t} GROUP BY ALL)"
    for t, cols in COLUMNS.items())
