import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import experiments as X
from cadence.operators.normality import shapiro_wilk
from cadence.plans import measurements as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.daily_resample_stats, Q.DAILY_RESAMPLE_STATS_SQL, ["day"]),
    (Q.monthly_mean_resample, Q.MONTHLY_MEAN_RESAMPLE_SQL, ["month_end"]),
    (Q.day_of_month_distinct_strings, Q.DAY_OF_MONTH_DISTINCT_STRINGS_SQL, ["day_of_month"]),
    (Q.month_of_year_mean, Q.MONTH_OF_YEAR_MEAN_SQL, ["month"]),
    (Q.hour_of_day_top_means, Q.HOUR_OF_DAY_TOP_MEANS_SQL, ["hour"]),
    (Q.latest_hourly_medians, Q.LATEST_HOURLY_MEDIANS_SQL, ["hour"]),
    (Q.bucket_stats_enrichment, Q.BUCKET_STATS_ENRICHMENT_SQL, None),
    (Q.rolling_day_mean, Q.ROLLING_DAY_MEAN_SQL, None),
    (Q.player_activity_profile, Q.PLAYER_ACTIVITY_PROFILE_SQL, ["user_ids"]),
    (Q.char_frequency, Q.CHAR_FREQUENCY_SQL, ["character"]),
    (Q.blank_strings_without_digits, Q.BLANK_STRINGS_WITHOUT_DIGITS_SQL, None),
    (Q.hash_bucket_assignment, Q.HASH_BUCKET_ASSIGNMENT_SQL, ["user_ids"]),
    (Q.arm_assignment_shares, Q.ARM_ASSIGNMENT_SHARES_SQL, ["arm"]),
    (Q.shifted_arm_summary, Q.SHIFTED_ARM_SUMMARY_SQL, ["arm"]),
    (Q.uplift_vs_control, Q.UPLIFT_VS_CONTROL_SQL, ["arm"]),
    (Q.quantile_interval, Q.QUANTILE_INTERVAL_SQL, ["arm"]),
    (Q.normal_interval, Q.NORMAL_INTERVAL_SQL, ["arm"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, key, which):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables, sql), key, rtol=1e-9, atol=1e-9)


def test_clean_load_writes_and_matches(spark, sf001, tmp_path):
    got = Q.measurements_clean_load(spark, sf001, out=str(tmp_path / "m"))
    assert_same(got, duck(sf001, Q.MEASUREMENTS_CLEAN_LOAD_SQL))
    assert (tmp_path / "m" / "quarantine").exists() and (tmp_path / "m" / "profile").exists()
    assert any(p.name.startswith("day=") for p in (tmp_path / "m" / "clean").iterdir())


def test_hour_exclusion_edges(spark):
    from cadence.operators.cleaning import exclude_hours
    rows = [(dt.datetime(2024, 1, 1, 0, 59, 59),), (dt.datetime(2024, 1, 1, 1, 0, 0),),
            (dt.datetime(2024, 1, 1, 3, 59, 59),), (dt.datetime(2024, 1, 1, 4, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    kept = sorted(r.ts for r in exclude_hours(df, "ts").collect())
    assert kept == [rows[0][0], rows[3][0]]


def test_bucket_example(spark):
    df = spark.range(1, 9).withColumnRenamed("id", "user_ids")
    got = [r.bucket for r in X.assign_arms(df, "user_ids").orderBy("user_ids").collect()]
    assert got == [0, 2, 3, 3, 3, 2, 3, 1]
    got3 = [r.b for r in df.select(X.bucket_of("user_ids", n=3).alias("b")).orderBy("user_ids").collect()]
    assert got3 == [2, 0, 2, 1, 1, 2, 2, 2]


def _arms(spark):
    rows = [(0, float(v)) for v in (1, 2, 3, 4)] + [(1, float(v)) for v in (2, 4, 6, 8)] + [(2, float(v)) for v in (5, 6, 7, 12)]
    return spark.createDataFrame(rows, "arm int, numeric double")


def test_levene_anova_tukey_examples(spark):
    lev = X.levene(_arms(spark), "arm", "numeric").collect()[0]
    assert lev.statistic == pytest.approx(0.545455, abs=1e-6) and (lev.df1, lev.df2) == (2, 9)
    an = X.anova(_arms(spark), "arm", "numeric").collect()[0]
    assert an.statistic == pytest.approx(4.166667, abs=1e-6)
    assert an.p_value == pytest.approx(0.052375, abs=1e-5)
    tk = {(r.group1, r.group2): r for r in X.tukey_hsd(_arms(spark), "arm", "numeric").collect()}
    se = np.sqrt(6 / 2 * (1 / 4 + 1 / 4))
    for pair, q in {(0, 1): 2.041241, (0, 2): 4.082483, (1, 2): 2.041241}.items():
        assert abs(tk[pair].meandiff) / se == pytest.approx(q, abs=1e-6)
    # Studentized range 0.95 quantile for k=3, df=9 is 3.948 (published tables).
    assert (tk[(0, 2)].upper - tk[(0, 2)].meandiff) / se == pytest.approx(3.9485, abs=2e-3)
    assert tk[(0, 2)].reject and not tk[(0, 1)].reject


def test_required_sample_size_example(spark):
    # A column with population std exactly 15: values 55 and 85 alternating.
    df = spark.createDataFrame([(55.0,), (85.0,)] * 10, "numeric double")
    r = X.required_sample_size(df, "numeric", 1.5, 0.05, 0.2).collect()[0]
    assert r.sigma == pytest.approx(15.0) and r.n_per_arm == 1569


def test_planted_effect_found(spark, sf001):
    rows = Q.game_ab_test_job(spark, sf001).collect() if hasattr(Q, "game_ab_test_job") else Q.tukey_hsd(spark, sf001).collect()
    for r in rows:
        if 2 in (r.group1, r.group2):
            assert r.reject


def test_samples_exact_and_stable(spark, sf001):
    a = Q.normality_sample(spark, sf001)
    rows = a.collect()
    assert len(rows) == 1000 and len(set(rows)) == 1000
    b = sorted(Q.normality_sample(spark, sf001).collect())
    assert sorted(rows) == b
    s = Q.stratified_sample_per_arm(spark, sf001)
    counts = {r.arm: r["count"] for r in s.groupBy("arm").count().collect()}
    assert all(v == 1500 for v in counts.values()) and s.distinct().count() == s.count()


def test_shapiro_known_values():
    # Royston's classic example of eleven weights.
    w, p = shapiro_wilk(np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], float))
    assert w == pytest.approx(0.789, abs=1e-3) and p == pytest.approx(0.0067, abs=5e-4)
    rng = np.random.default_rng(0)
    rate = np.mean([shapiro_wilk(rng.normal(size=300))[1] < 0.05 for _ in range(300)])
    assert 0.02 <= rate <= 0.09
    assert shapiro_wilk(rng.exponential(size=500))[1] < 1e-6


def test_kde_integrates_to_one(spark, sf001):
    rows = sorted(Q.kde_density(spark, sf001).collect(), key=lambda r: r.g)
    assert len(rows) == 200
    xs = np.array([r.x for r in rows])
    ds = np.array([r.density for r in rows])
    assert 0.9 < np.trapezoid(ds, xs) < 1.01


def test_histogram_counts_sum(spark, sf001):
    h = Q.measurement_value_histogram(spark, sf001)
    per = {r.arm: r.s for r in h.groupBy("arm").agg(F.sum("count").alias("s")).collect()}
    want = duck(sf001, Q.CLEAN_MEASUREMENTS_CTE + " SELECT " + Q._arm_sql("user_ids")
                + " AS arm, count(numeric) AS n FROM clean GROUP BY 1")
    assert per == dict(zip(want["arm"], want["n"]))
    assert h.where("bin < 1 or bin > 50").count() == 0


def test_rolling_mean_edges(spark):
    from cadence.operators.timeseries import rolling_time_mean
    t0 = dt.datetime(2024, 1, 2, 10, 0, 0)
    rows = [(1.0, t0 - dt.timedelta(days=1)), (2.0, t0 - dt.timedelta(days=1) + dt.timedelta(microseconds=1)),
            (None, t0 - dt.timedelta(hours=5)), (4.0, t0), (6.0, t0), (10.0, t0 + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "numeric double, ts timestamp_ntz")
    got = {(r.ts, r.numeric): (r.rolling_mean, r.rolling_rows) for r in rolling_time_mean(df).collect()}
    assert got[(t0, 4.0)] == (pytest.approx(4.0), 4)
    assert got[(rows[0][1], 1.0)] == (1.0, 1)
    assert got[(rows[2][1], None)] == (pytest.approx(1.5), 3)
    assert got[(rows[5][1], 10.0)] == (10.0, 1)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 2 * 86400])
def test_rolling_mean_any_bucket_width_matches_brute_force(spark, bucket_seconds):
    import random

    from cadence.operators.timeseries import rolling_time_mean
    rnd = random.Random(7)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(300):
        ts = t0 + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400))
        rows.append((None if rnd.random() < 0.05 else float(rnd.randrange(100)), ts))
    rows += [rows[10], rows[10], (3.0, rows[20][1])]
    df = spark.createDataFrame(rows, "numeric double, ts timestamp_ntz")
    got = sorted((r.ts, -1.0 if r.numeric is None else r.numeric, r.rolling_mean, r.rolling_rows)
                 for r in rolling_time_mean(df, bucket_seconds=bucket_seconds).collect())
    span = dt.timedelta(days=1)
    want = []
    for x, ts in rows:
        inside = [v for v, t in rows if ts - span < t <= ts]
        vals = [v for v in inside if v is not None]
        want.append((ts, -1.0 if x is None else x, sum(vals) / len(vals) if vals else None, len(inside)))
    want.sort(key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3] == w[3]
        assert (g[2] is None and w[2] is None) or g[2] == pytest.approx(w[2], rel=1e-9)


def test_kde_equals_the_sum_over_all_values(spark, sf001):
    x = np.array([r[0] for r in Q.clean_measurements(spark, sf001).where("numeric IS NOT NULL").select("numeric").collect()])
    width = x.std(ddof=1) * len(x) ** -0.2
    for r in Q.kde_density(spark, sf001, points=7).collect():
        assert r.x == pytest.approx(x.min() + r.g * (x.max() - x.min()) / 6)
        assert r.density == pytest.approx(np.exp(-0.5 * ((r.x - x) / width) ** 2).sum() / (len(x) * width * np.sqrt(2 * np.pi)))


def test_bayesian_means_example(spark):
    got = {r.arm: r for r in X.bayesian_means(_arms(spark), "arm", "numeric").collect()}
    # Means 2.5 and 5, sample variances 5/3 and 20/3, four rows each.
    assert got[1].diff == pytest.approx(2.5) and got[1].diff_sd == pytest.approx((25 / 12) ** 0.5)
    assert got[1].prob_better == pytest.approx(0.958368, abs=1e-5) and got[1].cohens_d == pytest.approx(2.5 / (25 / 6) ** 0.5)
