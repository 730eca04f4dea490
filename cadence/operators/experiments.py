"""A/B/n experiment operators: assignment, arm summaries and tests.

Assignment is a pure function of the unit id (a salted MD5 digest), so it
needs no lookup table and no join. Tests aggregate to one row per arm in
Spark; only those few rows meet the tail-probability functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.hashing import salted_bucket
from cadence.functions.normal import normal_cdf, normal_ppf, normal_sf
from cadence.functions.tails import f_sf_udf, t_two_sided_udf, tukey_tails_udf
from cadence.operators.quantiles import nsjoin, quantile_columns
from cadence.operators.stats import with_totals
from cadence.session import checkpoint_root

DEFAULT_SALT = "exp_mess_1"


def small_table(per_arm: DataFrame) -> DataFrame:
    """Materialise a per-arm summary once (reliable checkpoint), so the self-joins
    and totals built on it do not re-read the raw rows."""
    checkpoint_root(per_arm.sparkSession)
    return per_arm.checkpoint(eager=True)


def bucket_of(key: str | Column, salt: str = DEFAULT_SALT, n: int = 4) -> Column:
    """Bucket 0..n-1: MD5 of ``'<key>-<salt>'`` as a 128-bit integer, modulo n."""
    return salted_bucket(key, salt, n)


def arm_of(bucket: Column, merge: dict[int, int] | None = None) -> Column:
    """Arm from bucket; by default bucket 1 merges into 0 (a 50/25/25 split of four)."""
    merge = {1: 0} if merge is None else merge
    expr = bucket
    for src, dst in merge.items():
        expr = F.when(bucket == src, F.lit(dst)).otherwise(expr)
    return expr.cast("int")


def assign_arms(df: DataFrame, key: str, salt: str = DEFAULT_SALT, n: int = 4) -> DataFrame:
    b = bucket_of(key, salt, n)
    return df.withColumn("bucket", b).withColumn("arm", arm_of(F.col("bucket")))


def arm_summary(df: DataFrame, arm: str, value: str) -> DataFrame:
    """Rows, mean and population standard deviation per arm."""
    return df.groupBy(arm).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"))


def _one_way(groups: DataFrame, arm: str, z: str) -> DataFrame:
    """Between/within sums of squares of ``z`` across arms: one summary row."""
    per = small_table(groups.groupBy(arm).agg(
        F.count(F.col(z)).alias("n_i"), F.avg(z).alias("m_i"), F.var_pop(z).alias("v_i")))
    tot = per.agg(
        F.sum("n_i").alias("N"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n_i") * F.col("m_i")) / F.sum("n_i")).alias("grand"))
    parts = with_totals(per, tot).agg(
        F.first("N").alias("N"), F.first("k").alias("k"),
        F.sum(F.col("n_i") * (F.col("m_i") - F.col("grand")) ** 2).alias("ssb"),
        F.sum(F.col("n_i") * F.col("v_i")).alias("ssw"))
    stat = (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k")))
    return parts.select(
        stat.alias("statistic"),
        (F.col("k") - 1).cast("long").alias("df1"),
        (F.col("N") - F.col("k")).cast("long").alias("df2"))


def anova(df: DataFrame, arm: str, value: str, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA F test across arms."""
    base = _one_way(df.where(F.col(value).isNotNull()), arm, value)
    p = f_sf_udf(F.col("statistic"), F.col("df1").cast("double"), F.col("df2").cast("double"))
    out = base.withColumn("p_value", p)
    return out.withColumn("significant", F.col("p_value") < alpha)


def levene(df: DataFrame, arm: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test of equal variances."""
    rows = df.where(F.col(value).isNotNull()).select(arm, F.col(value).cast("double").alias("_x"))
    med = quantile_columns(rows, "_x", {"_med": 0.5}, [arm])
    z = rows.join(F.broadcast(med), arm).select(arm, F.abs(F.col("_x") - F.col("_med")).alias("_z"))
    base = _one_way(z, arm, "_z")
    p = f_sf_udf(F.col("statistic"), F.col("df1").cast("double"), F.col("df2").cast("double"))
    out = base.withColumn("p_value", p)
    return out.withColumn("equal_variance", F.col("p_value") >= alpha)


def tukey_hsd(df: DataFrame, arm: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Tukey's honestly significant difference for every pair of arms."""
    per = small_table(df.where(F.col(value).isNotNull()).groupBy(arm).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("m"), F.var_pop(value).alias("v")))
    tot = per.agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("arms"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"))
    per = with_totals(per, tot).withColumn("msw", F.col("ssw") / (F.col("total") - F.col("arms")))
    a = per.select(*[F.col(c).alias(f"a_{c}") for c in per.columns])
    b = per.select(*[F.col(c).alias(f"b_{c}") for c in [arm, "n", "m"]])
    pairs = a.join(b, F.col(f"a_{arm}") < F.col(f"b_{arm}"))
    se = F.sqrt(F.col("a_msw") / 2.0 * (1.0 / F.col("a_n") + 1.0 / F.col("b_n")))
    out = pairs.select(
        F.col(f"a_{arm}").cast("int").alias("group1"), F.col(f"b_{arm}").cast("int").alias("group2"),
        (F.col("b_m") - F.col("a_m")).alias("meandiff"), se.alias("_se"),
        F.col("a_arms").cast("double").alias("_k"), (F.col("a_total") - F.col("a_arms")).cast("double").alias("_df"))
    out = out.withColumn("_q", F.abs(F.col("meandiff")) / F.col("_se"))
    tails = tukey_tails_udf(F.col("_q"), F.col("_k"), F.col("_df"), F.lit(1.0 - alpha))
    out = out.withColumn("_t", tails).withColumn("p_adj", F.col("_t.p_adj")).withColumn("_crit", F.col("_t.crit"))
    return out.select(
        "group1", "group2", "meandiff",
        (F.col("meandiff") - F.col("_crit") * F.col("_se")).alias("lower"),
        (F.col("meandiff") + F.col("_crit") * F.col("_se")).alias("upper"),
        "p_adj", (F.col("p_adj") < alpha).alias("reject"))


def uplift(df: DataFrame, arm: str, value: str, control=0) -> DataFrame:
    """Relative change of each arm's mean against the control arm's mean."""
    per = small_table(df.where(F.col(value).isNotNull()).groupBy(arm).agg(F.avg(value).alias("arm_mean")))
    ctrl = per.where(F.col(arm) == control).select(F.col("arm_mean").alias("control_mean"))
    out = with_totals(per.where(F.col(arm) != control), ctrl)
    return out.select(
        F.col(arm).cast("int").alias("arm"), "control_mean", "arm_mean",
        (F.col("arm_mean") - F.col("control_mean")).alias("diff"),
        F.try_divide(F.col("arm_mean") - F.col("control_mean"), F.col("control_mean")).alias("uplift"))


def bayesian_means(df: DataFrame, arm: str, value: str, control=0, level: float = 0.95) -> DataFrame:
    """Normal-approximation Bayesian comparison of each arm's mean with the control.

    With a flat prior the posterior of each mean is Normal(mean, s^2/n); the
    difference has variance s_a^2/n_a + s_c^2/n_c. Reports the posterior
    mean difference, a credible interval, P(arm mean > control mean) and
    Cohen's d (difference over the pooled sample standard deviation).
    """
    per = small_table(df.where(F.col(value).isNotNull()).groupBy(arm).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("m"), F.var_samp(value).alias("v")))
    ctrl = per.where(F.col(arm) == control).select(
        F.col("n").alias("cn"), F.col("m").alias("cm"), F.col("v").alias("cv"))
    out = with_totals(per.where(F.col(arm) != control), ctrl)
    z = normal_ppf(0.5 + level / 2.0)
    sd = F.sqrt(F.col("v") / F.col("n") + F.col("cv") / F.col("cn"))
    diff = F.col("m") - F.col("cm")
    pooled = F.sqrt(((F.col("n") - 1) * F.col("v") + (F.col("cn") - 1) * F.col("cv")) / (F.col("n") + F.col("cn") - 2))
    return out.select(
        F.col(arm).cast("int").alias("arm"), F.col("cm").alias("control_mean"), F.col("m").alias("arm_mean"),
        diff.alias("diff"), sd.alias("diff_sd"),
        (diff - F.lit(z) * sd).alias("ci_low"), (diff + F.lit(z) * sd).alias("ci_high"),
        normal_cdf(diff / sd).alias("prob_better"),
        F.try_divide(diff, pooled).alias("cohens_d"))


def required_sample_size(df: DataFrame, value: str, mde: float, alpha: float = 0.05, beta: float = 0.2) -> DataFrame:
    """Rows per arm to detect a mean shift ``mde`` with sigma (population std) from the data."""
    z = normal_ppf(1.0 - alpha / 2.0) + normal_ppf(1.0 - beta)
    out = df.agg(F.stddev_pop(value).alias("sigma"))
    n = F.floor(F.lit(z * z) * 2.0 * F.col("sigma") ** 2 / F.lit(mde * mde))
    return out.select("sigma", F.lit(float(mde)).alias("mde"), n.cast("long").alias("n_per_arm"))


def proportion_sample_size(df: DataFrame, cond: Column, by: list[str], margin: float, alpha: float = 0.05) -> DataFrame:
    """Sample size to estimate a share within ``margin``: ceil((z/D)^2 p(1-p))."""
    z = normal_ppf(1.0 - alpha / 2.0)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("orders"), F.avg(cond.cast("double")).alias("p"))
    need = F.ceil(F.lit((z / margin) ** 2) * F.col("p") * (1.0 - F.col("p")))
    need = F.when((F.col("p") <= 0) | (F.col("p") >= 1), F.lit(0)).otherwise(need)
    return out.select(*by, "orders", "p", need.cast("long").alias("n_required"))


def welch_t(per_half: DataFrame, keys: list[str], half: str, value_n: str, value_m: str, value_v: str) -> DataFrame:
    """Welch two-sample t test from per-half ``(n, mean, sample variance)`` rows.

    ``t`` is mean of half 0 minus mean of half 1 over its standard error.
    Keys match NULL to NULL. A half with one row or two constant halves give
    a NULL statistic instead of an error.
    """
    a = per_half.where(F.col(half) == 0).select(*keys, F.col(value_n).alias("n0"), F.col(value_m).alias("m0"), F.col(value_v).alias("v0"))
    b = per_half.where(F.col(half) == 1).select(*keys, F.col(value_n).alias("n1"), F.col(value_m).alias("m1"), F.col(value_v).alias("v1"))
    j = nsjoin(a, b, keys)
    s0 = F.try_divide(F.col("v0"), F.col("n0"))
    s1 = F.try_divide(F.col("v1"), F.col("n1"))
    se2 = s0 + s1
    t = F.try_divide(F.col("m0") - F.col("m1"), F.sqrt(se2))
    dfree = F.try_divide(se2 ** 2, F.try_divide(s0 ** 2, F.col("n0") - 1) + F.try_divide(s1 ** 2, F.col("n1") - 1))
    return j.select(*keys, "n0", "n1", "m0", "m1", t.alias("t"), dfree.alias("df")).withColumn(
        "p_value", t_two_sided_udf(F.col("t"), F.col("df")))


def ratio_test(users: DataFrame, arm: str, top: str, bottom: str, control=0, alpha: float = 0.05) -> DataFrame:
    """Compare the ratio ``sum(top) / sum(bottom)`` of each arm with the control's.

    ``users`` has one row per independent unit. The error comes from the spread
    between units (delta method), so repeating the events inside them does not
    make a result look more certain. Quotients by zero are NULL.
    """
    t, b = F.col(top).cast("double"), F.col(bottom).cast("double")
    arms = small_table(users.groupBy(F.col(arm).alias("arm")).agg(
        F.count("*").alias("users"), F.try_divide(F.sum(t), F.sum(b)).alias("ratio"), F.avg(b).alias("_mean"),
        F.var_samp(t).alias("_tt"), F.var_samp(b).alias("_bb"), F.covar_samp(t, b).alias("_tb")))
    r = F.col("ratio")
    spread = F.col("_tt") - 2 * r * F.col("_tb") + r * r * F.col("_bb")
    # Rounding can leave a little less than nothing where all units are alike.
    arms = arms.select("arm", "users", "ratio", F.try_divide(F.when(spread < 0, 0.0).otherwise(spread), F.col("users") * F.col("_mean") ** 2).alias("_var"))
    base = arms.where(F.col("arm") == control).select(
        F.col("users").alias("control_users"), F.col("ratio").alias("control_ratio"), F.col("_var").alias("_control_var"))
    out = with_totals(arms.where(F.col("arm") != control), base).withColumn("diff", r - F.col("control_ratio")).withColumn(
        "se", F.sqrt(F.col("_var") + F.col("_control_var")))
    z = float(normal_ppf(1 - alpha / 2))
    p = 2 * normal_sf(F.abs(F.try_divide(F.col("diff"), F.col("se"))))
    return out.select(
        "arm", "users", "control_users", "ratio", "control_ratio", "diff", "se", (F.col("diff") - z * F.col("se")).alias("lower"),
        (F.col("diff") + z * F.col("se")).alias("upper"), p.alias("p_value"), (p < alpha).alias("is_significant"))
