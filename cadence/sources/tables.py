"""Fixed schemas and readers for the six raw inputs.

Every job reads its input with an explicit schema, so a changed export fails
loudly at the scan instead of silently re-typing columns. Parquet is the
default layout (``<tables_dir>/<name>.parquet``); CSV and JSON readers cover
the original export formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import ensure_utc

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "feed_actions": _schema(
        ("user_id", L), ("post_id", L), ("action", S), ("time", TS), ("os", S)
    ),
    "message_actions": _schema(
        ("user_id", L), ("reciever_id", L), ("time", TS), ("os", S)
    ),
    "retail_lines": _schema(
        ("InvoiceNo", S), ("StockCode", S), ("Description", S), ("Quantity", L),
        ("InvoiceDate", S), ("UnitPrice", D), ("CustomerID", L), ("Country", S),
    ),
    "measurements": _schema(
        ("numeric", D), ("date", S), ("string", S), ("user_ids", L)
    ),
    "deliveries": _schema(
        ("order_id", L), ("delivery_time", D), ("district", S), ("experiment_group", S)
    ),
    "cars": _schema(
        ("car_ID", L), ("symboling", L), ("CarName", S), ("fueltype", S),
        ("aspiration", S), ("doornumber", S), ("carbody", S), ("drivewheel", S),
        ("enginelocation", S), ("wheelbase", D), ("carlength", D), ("carwidth", D),
        ("carheight", D), ("curbweight", L), ("enginetype", S), ("cylindernumber", S),
        ("enginesize", L), ("fuelsystem", S), ("boreratio", D), ("stroke", D),
        ("compressionratio", D), ("horsepower", L), ("peakrpm", L), ("citympg", L),
        ("highwaympg", L), ("price", D),
    ),
}

INPUT_TABLES = tuple(SCHEMAS)


#: Begins a ``tables_dir`` that is a database of the catalog instead of a folder.
CATALOG = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so that NaN is 'missing', as analysts expect."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one input with its fixed schema from ``<tables_dir>/<name>.parquet``.

    With ``catalog:<database>`` as ``tables_dir`` it is the catalog table of that
    name, whatever columns that has.
    """
    ensure_utc(spark)
    if tables_dir.startswith(CATALOG):
        df = spark.table(f"{tables_dir.removeprefix(CATALOG)}.{name}")
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return nan_to_null(df) if nan_as_null else df


def read_csv(spark: SparkSession, path: str, name: str, encoding: str = "UTF-8", sep: str = ",") -> DataFrame:
    """Read a headed CSV export of one input (e.g. the Latin-1 retail export)."""
    ensure_utc(spark)
    return nan_to_null(
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("encoding", encoding)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_json(spark: SparkSession, path: str, name: str, multiline: bool = True) -> DataFrame:
    """Read flat JSON records: one top-level array (``multiline``) or JSON Lines.

    A single array file cannot be split between tasks; large feeds should be
    delivered as JSON Lines, which splits freely.
    """
    ensure_utc(spark)
    return nan_to_null(
        spark.read.schema(SCHEMAS[name]).option("multiLine", multiline).json(path)
    )


def table_reader(spark: SparkSession, tables_dir: str):
    """Return ``name -> DataFrame`` for the tables in ``tables_dir``."""
    return lambda name: read_table(spark, tables_dir, name)
