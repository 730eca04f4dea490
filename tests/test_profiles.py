import pytest

from cadence.plans import profiles as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.column_null_profile, Q.COLUMN_NULL_PROFILE_SQL, ["table_name", "column_name"]),
    (Q.column_duplicate_profile, Q.COLUMN_DUPLICATE_PROFILE_SQL, ["table_name", "column_name"]),
    (Q.exact_duplicate_rows, Q.EXACT_DUPLICATE_ROWS_SQL, ["table_name"]),
    (Q.column_cardinality, Q.COLUMN_CARDINALITY_SQL, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, key, which):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables, sql), key)


def test_shape(spark, sf001):
    rows = Q.table_shape_summary(spark, sf001).collect()
    feed = sorted((r.position, r.column_name, r.data_type) for r in rows if r.table_name == "feed_actions")
    assert feed == [(1, "user_id", "bigint"), (2, "post_id", "bigint"), (3, "action", "string"),
                    (4, "time", "timestamp_ntz"), (5, "os", "string")]
    n = duck(sf001, "SELECT count(*) AS n FROM cars")["n"][0]
    cars = [r for r in rows if r.table_name == "cars"]
    assert len(cars) == 26 and all(r.rows == n and r.columns == 26 for r in cars)


def test_safe_corr_is_null_for_a_constant_side(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from cadence.operators.stats import safe_corr

    rows = [(1.0, 2.0, 5.0), (2.0, 1.0, 5.0), (4.0, 7.0, 5.0), (3.0, 3.5, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = df.agg(safe_corr("x", "y").alias("r"), safe_corr("x", "c").alias("rc"),
                 safe_corr(F.col("x"), F.col("x")).alias("rx")).first()
    xs, ys = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    assert got.r == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-12)
    assert got.rc is None
    assert got.rx == pytest.approx(1.0)
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert one.agg(safe_corr("x", "y").alias("r")).first().r is None


def test_spread_widens_only_narrow_inputs(spark):
    from cadence.session import spread

    narrow = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=12)
    widened = spread(narrow, 4)
    assert widened.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in widened.collect()) == list(range(1000))
    assert spread(wide, 4) is wide
