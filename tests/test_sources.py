"""Exports in other encodings, stored schemas and heavily tied values."""

from cadence.operators import distributions
from cadence.plans import profiles, retail
from cadence.sources.tables import INPUT_TABLES, SCHEMAS


def test_latin1_export_keeps_accents(spark, tmp_path):
    # A made-up invoice.
    (tmp_path / "export.csv").write_bytes(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "5000000001,10001,CAFÉ CRÈME SET,2,1/5/2023 9:30,1.5,7,France\n".encode("latin-1"))
    rows = retail.retail_lines_clean_load(spark, "unused", out=str(tmp_path / "out"), csv=str(tmp_path / "export.csv")).collect()
    assert [(r.description, r.revenue, r.month) for r in rows] == [("CAFÉ CRÈME SET", 3.0, 1)]


def test_shape_reports_columns_as_stored(spark, tmp_path):
    for name in INPUT_TABLES:
        table = spark.createDataFrame([], SCHEMAS[name])
        if name == "cars":
            table = table.selectExpr("cast(1 as smallint) AS extra", "*")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = profiles.table_shape_summary(spark, str(tmp_path)).where("table_name = 'cars' AND position = 1").first()
    assert (found.column_name, found.data_type, found.columns) == ("extra", "smallint", len(SCHEMAS["cars"].fields) + 1)


def test_ranks_of_a_value_with_many_ties(spark):
    values = spark.range(25_003).selectExpr("'g' AS g", "CASE WHEN id < 25000 THEN 5.0D ELSE cast(id AS double) END AS v")
    rows = distributions.ranks(values, "v", ["g"]).orderBy("i").collect()
    assert [r.i for r in rows] == list(range(1, 25_004)) and {r.n for r in rows} == {25_003}
    assert [r.value for r in rows[24_999:]] == [5.0, 25_000.0, 25_001.0, 25_002.0]
