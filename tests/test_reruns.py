"""Reruns of jobs over changed inputs and settings, and the tails behind their tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cadence.operators.distributions import poisson_cdf
from cadence.plans import measurements as MS
from cadence.plans import reports as R
from cadence.plans import streams as ST


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("rate", [1, 740, 800, 1000, 1_000_000])
def test_poisson_weights_have_the_rate_as_mean_and_variance(rate):
    first, cdf = poisson_cdf(rate)
    p = np.diff(cdf, prepend=0.0)
    k = first + np.arange(len(p))
    mean = (k * p).sum()
    assert mean == pytest.approx(rate, rel=1e-9) and ((k - mean) ** 2 * p).sum() == pytest.approx(rate, rel=1e-6)


def test_a_reload_drops_days_that_left_the_input(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/measurements.parquet")
    out = str(tmp_path / "out")
    MS.measurements_clean_load(spark, small, out).count()
    some = tmp_path / "later"
    table.where(F.col("date") < "2021-06-01").write.parquet(str(some / "measurements.parquet"))
    rows = MS.measurements_clean_load(spark, str(some), out)
    assert rows.agg(F.max("day").cast("string")).first()[0] < "2021-06-01"


def test_a_report_without_rows_is_an_empty_partition(spark, small, tmp_path):
    out = str(tmp_path / "kpi")
    assert R.daily_kpi_digest_job(spark, small, "1999-01-01", out=out).count() == 0
    assert R.daily_kpi_digest_job(spark, small, out=out).count() == 7
    none = tmp_path / "none"
    spark.read.parquet(f"{small}/feed_actions.parquet").limit(0).write.parquet(str(none / "feed_actions.parquet"))
    assert R.daily_kpi_digest_job(spark, str(none), out=out).count() == 0


def test_a_merge_resumes_with_another_batch_size(spark, small, tmp_path):
    whole = sorted(ST.user_daily_activity_merge(spark, small, out=str(tmp_path / "a")).collect())
    out = str(tmp_path / "b")
    feed = ST._feed_with_order(spark, small)
    name = feed.select("_file").first()[0]
    ST.merge_batch(spark, feed.where("_row < 1000").withColumn("_batch", F.lit(0)), f"{out}/rows", f"{out}/activity")
    spark.createDataFrame([(name, 0, 1000)], "file string, batch long, batch_rows long").write.parquet(f"{out}/_merged")
    assert sorted(ST.user_daily_activity_merge(spark, small, out=out).collect()) == whole
