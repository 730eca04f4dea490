import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.functions.normal import normal_cdf, normal_ppf
from cadence.plans import deliveries as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.delivery_arm_balance, Q.DELIVERY_ARM_BALANCE_SQL, ["district"]),
    (Q.delivery_group_describe, Q.DELIVERY_GROUP_DESCRIBE_SQL, ["experiment_group", "district"]),
    (Q.delivery_time_ecdf, Q.DELIVERY_TIME_ECDF_SQL, ["experiment_group", "i"]),
    (Q.delivery_box_stats, Q.BOX_STATS_SQL, ["district", "experiment_group"]),
    (Q.histogram_equal_width, Q.HISTOGRAM_EQUAL_WIDTH_SQL, ["experiment_group", "bin"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, key, which):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables, sql), key, rtol=1e-9, atol=1e-9)


def _times(tables, group=None):
    df = duck(tables, Q.TEST_ORDERS_CTE + " SELECT experiment_group, delivery_time FROM t")
    if group:
        return np.sort(df[df.experiment_group == group].delivery_time.to_numpy())
    return {g: np.sort(d.delivery_time.to_numpy()) for g, d in df.groupby("experiment_group")}


def test_bootstrap_close_to_resampling(spark, sf001, tmp_path):
    got = Q.delivery_quantile_bootstrap_test(spark, sf001, out=str(tmp_path / "b")).collect()[0]
    times = _times(sf001)
    c, t = times["control"], times["test"]
    assert got.control_q == pytest.approx(np.quantile(c, 0.9))
    assert got.test_q == pytest.approx(np.quantile(t, 0.9))
    rng = np.random.default_rng(7)
    diffs = [np.quantile(rng.choice(t, t.size), 0.9) - np.quantile(rng.choice(c, c.size), 0.9) for _ in range(4000)]
    lo, hi = np.quantile(diffs, [0.025, 0.975])
    assert abs(got.ci_low - lo) <= 1.0 and abs(got.ci_high - hi) <= 1.0
    assert got.has_effect == (not (got.ci_low < 0 < got.ci_high))
    assert spark.read.parquet(str(tmp_path / "b" / "replicates")).count() == 1000


def test_interval_methods(spark, sf001):
    rows = {r.method: r for r in Q.bootstrap_interval_methods(spark, sf001).collect()}
    assert set(rows) == {"percentile", "normal", "basic"}
    p, b = rows["percentile"], rows["basic"]
    assert b.ci_low == pytest.approx(2 * p.estimate - p.ci_high)
    assert b.ci_high == pytest.approx(2 * p.estimate - p.ci_low)


def test_qq_normal_matches_numpy(spark, sf001):
    got = Q.delivery_time_qq_normal(spark, sf001).where("experiment_group = 'test'").orderBy("i").toPandas()
    x = _times(sf001, "test")
    n = x.size
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    th = normal_ppf(m)
    slope, intercept = np.polyfit(th, x, 1)
    assert np.allclose(got.value, x) and np.allclose(got.theoretical, th, atol=1e-12)
    assert got.slope[0] == pytest.approx(slope) and got.intercept[0] == pytest.approx(intercept)
    assert got.r[0] == pytest.approx(np.corrcoef(th, x)[0, 1])


def test_qq_geometric_matches_numpy(spark, sf001):
    got = Q.delivery_time_qq_geometric(spark, sf001).orderBy("p").toPandas()
    x = _times(sf001, "control")
    n = x.size
    u = np.arange(1, n + 1) / (n + 1)
    t = np.array([next(k for k in range(1, 200) if 1 - 0.5 ** k >= ui) for ui in u], float)
    ps = np.arange(1001) / 1000
    assert len(got) == 1001
    assert np.allclose(got["sample"], np.quantile(x, ps)) and np.allclose(got["theoretical"], np.quantile(t, ps))


def test_ks_statistic(spark, sf001):
    rows = {r.experiment_group: r for r in Q.delivery_time_ks_normal(spark, sf001, standardize=True).collect()}
    for g, x in _times(sf001).items():
        z = (x - x.mean()) / x.std()
        cdf = normal_cdf(z)
        n = x.size
        d = max(np.max(np.arange(1, n + 1) / n - cdf), np.max(cdf - np.arange(n) / n))
        assert rows[g].statistic == pytest.approx(d, abs=1e-12)
        assert 0.0 <= rows[g].p_value <= 1.0
    raw = {r.experiment_group: r for r in Q.delivery_time_ks_normal(spark, sf001).collect()}
    assert all(r.statistic > 0.99 and r.p_value < 1e-10 for r in raw.values())


def test_jitter_law_and_stability(spark, sf001):
    a = Q.jittered_delivery_times(spark, sf001, seed=3)
    d = a.select((F.col("jittered") - F.col("delivery_time")).alias("d"))
    s = d.agg(F.max(F.abs("d")).alias("m"), F.avg("d").alias("mu")).collect()[0]
    assert s.m <= 0.5 and abs(s.mu) < 0.05
    b = Q.jittered_delivery_times(spark, sf001, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_proportion_sample_size(spark, sf001):
    rows = Q.proportion_sample_size(spark, sf001).collect()
    want = duck(sf001, Q.TEST_ORDERS_CTE + """
        SELECT district, count(*) AS orders, avg(CASE WHEN delivery_time > 60 THEN 1.0 ELSE 0.0 END) AS p
        FROM t GROUP BY 1""")
    z = normal_ppf(0.975)
    for r in rows:
        w = want[want.district == r.district].iloc[0]
        assert r.orders == w.orders and r.p == pytest.approx(w.p)
        assert r.n_required == math.ceil((z / 0.01) ** 2 * w.p * (1 - w.p))


def _t_two_sided_by_quadrature(t, df):
    """P(|T| > |t|) from Simpson's rule on the Student t density over [0, |t|]."""
    x = np.linspace(0.0, abs(t), 20001)
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    f = np.exp(logc - (df + 1) / 2 * np.log1p(x * x / df))
    h = x[1] - x[0]
    inner = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return 1.0 - 2.0 * inner


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_mean_welch_matches_sql_and_tail(spark, request, which):
    tables = request.getfixturevalue(which)
    got = Q.delivery_mean_welch_test(spark, tables)
    cols = ["district", "all_districts", "control_orders", "test_orders", "control_mean", "test_mean",
            "difference", "t", "df"]
    assert_same(got.select(*cols), duck(tables, Q.DELIVERY_MEAN_WELCH_MOMENTS_SQL), ["district", "all_districts"],
                rtol=1e-9, atol=1e-9)
    rows = got.collect()
    assert sum(r.all_districts for r in rows) == 1
    for r in rows:
        if r.t is not None and r.df is not None:
            assert r.p_value == pytest.approx(_t_two_sided_by_quadrature(r.t, r.df), abs=1e-8)
            assert r.significant == (r.p_value < 0.05)


def test_mean_welch_single_order_group_is_null(spark, tmp_path):
    import os
    rows = [(1, "north", "control", 30.0), (2, "north", "control", 34.0), (3, "north", "test", 20.0),
            (4, "south", "control", 40.0), (5, "south", "control", 42.0), (6, "south", "test", 35.0),
            (7, "south", "test", 33.0), (7, "south", "test", 33.0), (8, "south", "test", None)]
    df = spark.createDataFrame(rows, "order_id long, district string, experiment_group string, delivery_time double")
    folder = str(tmp_path / "t")
    os.makedirs(folder)
    df.write.parquet(os.path.join(folder, "deliveries.parquet"))
    got = {r.district: r for r in Q.delivery_mean_welch_test(spark, folder).collect()}
    assert got["north"].t is None and got["north"].significant is False
    s = got["south"]
    assert (s.control_orders, s.test_orders) == (2, 2)
    assert s.difference == pytest.approx(-7.0)
    assert s.t == pytest.approx(-7.0 / math.sqrt(2.0 / 2 + 2.0 / 2))
    pooled = got[None]
    assert pooled.all_districts and (pooled.control_orders, pooled.test_orders) == (4, 3)
