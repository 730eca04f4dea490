"""Courier A/B test on delivery times.

"Test orders" are the deliveries with each ``order_id`` once (repeated rows
are copies) and a known ``delivery_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.hashing import salted_bucket
from cadence.operators import distributions as DI
from cadence.operators import experiments as X
from cadence.operators.cleaning import jitter
from cadence.operators.normality import normality_of_all
from cadence.operators.quantiles import exact_quantiles, quantile_columns
from cadence.operators.stats import box_stats, describe, histogram, with_totals
from cadence.session import output_dir, spread
from cadence.sources.tables import read_table

GROUPS = ("control", "test")


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order once, missing times kept."""
    return read_table(spark, tables_dir, "deliveries").dropDuplicates(["order_id"])


def test_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order once, with a known delivery time."""
    return orders(spark, tables_dir).where(F.col("delivery_time").isNotNull())


TEST_ORDERS_CTE = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM deliveries ORDER BY order_id),
t AS (SELECT * FROM o WHERE delivery_time IS NOT NULL)
"""


def delivery_arm_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per group in each district and overall, with the gap and test share."""
    o = orders(spark, tables_dir)
    both = o.unionByName(o.withColumn("district", F.lit(None).cast("string")))
    g = both.groupBy("district").agg(
        F.count_if(F.col("experiment_group") == "control").alias("control_orders"),
        F.count_if(F.col("experiment_group") == "test").alias("test_orders"))
    return g.select(
        "district", "control_orders", "test_orders",
        F.abs(F.col("control_orders") - F.col("test_orders")).alias("gap"),
        F.try_divide(F.col("test_orders").cast("double"),
                     (F.col("control_orders") + F.col("test_orders")).cast("double")).alias("test_share"))


DELIVERY_ARM_BALANCE_SQL = TEST_ORDERS_CTE + """
SELECT district, count(*) FILTER (WHERE experiment_group = 'control') AS control_orders,
       count(*) FILTER (WHERE experiment_group = 'test') AS test_orders,
       abs(count(*) FILTER (WHERE experiment_group = 'control') - count(*) FILTER (WHERE experiment_group = 'test')) AS gap,
       count(*) FILTER (WHERE experiment_group = 'test')
         / nullif(count(*) FILTER (WHERE experiment_group IN ('control', 'test')), 0) AS test_share
FROM o GROUP BY GROUPING SETS ((district), ())
"""


def delivery_group_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe tables of delivery time per group and district, and per group."""
    t = test_orders(spark, tables_dir)
    both = t.unionByName(t.withColumn("district", F.lit(None).cast("string")))
    return describe(both, "delivery_time", ["experiment_group", "district"], pop_std=True)


DELIVERY_GROUP_DESCRIBE_SQL = TEST_ORDERS_CTE + """
SELECT experiment_group, district, count(*) AS count, avg(delivery_time) AS mean, stddev_samp(delivery_time) AS std,
       stddev_pop(delivery_time) AS std_pop, min(delivery_time) AS min, quantile_cont(delivery_time, 0.25) AS q25,
       quantile_cont(delivery_time, 0.5) AS q50, quantile_cont(delivery_time, 0.75) AS q75, max(delivery_time) AS max
FROM t GROUP BY GROUPING SETS ((experiment_group, district), (experiment_group))
"""


def bootstrap_differences(spark: SparkSession, tables_dir: str, q: float = 0.9, replicates: int = 1000,
                          seed: int = 42) -> DataFrame:
    """``(b, diff)``: test minus control q-quantile for each bootstrap replicate."""
    t = test_orders(spark, tables_dir).where(F.col("experiment_group").isin(*GROUPS))
    reps = DI.bootstrap_quantile_replicates(t, "delivery_time", "experiment_group", q, replicates, seed)
    wide = reps.groupBy("b").agg(
        F.max(F.when(F.col("experiment_group") == "test", F.col("quantile"))).alias("_t"),
        F.max(F.when(F.col("experiment_group") == "control", F.col("quantile"))).alias("_c"))
    return wide.select(F.col("b").cast("int").alias("replicate"), (F.col("_t") - F.col("_c")).alias("diff"))


def _estimate(spark, tables_dir, q):
    t = test_orders(spark, tables_dir).where(F.col("experiment_group").isin(*GROUPS))
    qs = exact_quantiles(t, "delivery_time", [q], ["experiment_group"])
    return qs.agg(
        F.max(F.when(F.col("experiment_group") == "control", F.col("quantile"))).alias("control_q"),
        F.max(F.when(F.col("experiment_group") == "test", F.col("quantile"))).alias("test_q"),
    ).withColumn("estimate", F.col("test_q") - F.col("control_q"))


def delivery_quantile_bootstrap_test(
    spark: SparkSession, tables_dir: str, q: float = 0.9, replicates: int = 1000, alpha: float = 0.05,
    seed: int = 42, out: str | None = None,
) -> DataFrame:
    """Bootstrap test of the q-quantile difference (test minus control).

    Writes the replicate differences (``replicates``) and the verdict row
    (``verdict``) below ``out`` and returns the verdict.
    """
    out = out or output_dir(spark, "delivery_quantile_bootstrap_test", tables_dir)
    diffs = bootstrap_differences(spark, tables_dir, q, replicates, seed)
    diffs.write.mode("overwrite").parquet(f"{out}/replicates")
    stored = spark.read.parquet(f"{out}/replicates")
    ci = quantile_columns(stored, "diff", {"ci_low": alpha / 2, "ci_high": 1 - alpha / 2}, method="buffer")
    verdict = with_totals(_estimate(spark, tables_dir, q), ci).select(
        "control_q", "test_q", "estimate", "ci_low", "ci_high",
        (~((F.col("ci_low") < 0) & (F.col("ci_high") > 0))).alias("has_effect"),
        ((F.col("ci_high") < 0) | (F.col("ci_low") > 0)).alias("excludes_zero"))
    verdict.coalesce(1).write.mode("overwrite").parquet(f"{out}/verdict")
    return spark.read.parquet(f"{out}/verdict")


def bootstrap_interval_methods(
    spark: SparkSession, tables_dir: str, q: float = 0.9, replicates: int = 1000, alpha: float = 0.05, seed: int = 42
) -> DataFrame:
    """Percentile, normal and basic bootstrap intervals for the quantile difference."""
    diffs = bootstrap_differences(spark, tables_dir, q, replicates, seed)
    stats = quantile_columns(diffs, "diff", {"_lo": alpha / 2, "_hi": 1 - alpha / 2}, method="buffer")
    sd = diffs.agg(F.stddev_samp("diff").alias("_sd"))
    z = 1.959964
    base = with_totals(with_totals(_estimate(spark, tables_dir, q), stats), sd)
    e = F.col("estimate")
    rows = F.array(
        F.struct(F.lit("percentile").alias("method"), F.col("_lo").alias("ci_low"), F.col("_hi").alias("ci_high")),
        F.struct(F.lit("normal").alias("method"), (e - z * F.col("_sd")).alias("ci_low"),
                 (e + z * F.col("_sd")).alias("ci_high")),
        F.struct(F.lit("basic").alias("method"), (2 * e - F.col("_hi")).alias("ci_low"),
                 (2 * e - F.col("_lo")).alias("ci_high")),
    )
    return base.select("estimate", F.explode(rows).alias("_m")).select(
        "_m.method", "estimate", "_m.ci_low", "_m.ci_high")


def delivery_time_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plotting positions i/(n+1) of sorted delivery times per group."""
    return DI.ecdf_positions(test_orders(spark, tables_dir), "delivery_time", ["experiment_group"])


DELIVERY_TIME_ECDF_SQL = TEST_ORDERS_CTE + """
SELECT experiment_group, row_number() OVER w AS i, delivery_time AS value,
       row_number() OVER w / (count(*) OVER (PARTITION BY experiment_group) + 1) AS position
FROM t WINDOW w AS (PARTITION BY experiment_group ORDER BY delivery_time)
"""


def delivery_time_qq_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal probability plot data with the least-squares line per group."""
    return DI.qq_normal(test_orders(spark, tables_dir), "delivery_time", ["experiment_group"])


def delivery_time_qq_geometric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control delivery-time quantiles against geometric(0.5) quantiles, 1,001 points."""
    control = test_orders(spark, tables_dir).where(F.col("experiment_group") == "control")
    return DI.qq_geometric(control, "delivery_time", 1000)


def delivery_time_ks_normal(
    spark: SparkSession, tables_dir: str, mean: float = 0.0, std: float = 1.0, standardize: bool = False
) -> DataFrame:
    """One-sample KS test of delivery times against Normal(mean, std) per group."""
    return DI.ks_normal(test_orders(spark, tables_dir), "delivery_time", ["experiment_group"], mean, std, standardize)


def jittered_delivery_times(spark: SparkSession, tables_dir: str, limit: float = 0.5, seed: int = 42) -> DataFrame:
    """Each test order with uniform noise in [-limit, limit] keyed by order and seed."""
    t = test_orders(spark, tables_dir)
    return jitter(t, "delivery_time", "order_id", limit, seed).select(
        "order_id", "district", "experiment_group", "delivery_time", "jittered")


def aa_test_false_positive_rate(spark: SparkSession, tables_dir: str, splits: int = 200, alpha: float = 0.05) -> DataFrame:
    """Share of salted random halvings of control orders that a Welch t-test rejects.

    Each order meets every salt inside its own task (an explode feeding a
    partial aggregate), so only per-salt sums are shuffled. A narrow input is
    spread over the cluster first so the salted copies are made in parallel.
    """
    control = spread(test_orders(spark, tables_dir).where(F.col("experiment_group") == "control")
                     .select("order_id", "delivery_time"))
    salted = control.select("order_id", "delivery_time",
                            F.explode(F.sequence(F.lit(1), F.lit(splits))).alias("_s"))
    salt = F.concat(F.lit("aa-"), F.col("_s").cast("string"))
    half = salted_md5_half(F.col("order_id"), salt)
    per = salted.withColumn("half", half).groupBy("_s", "half").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delivery_time").alias("m"), F.var_samp("delivery_time").alias("v"))
    tests = X.welch_t(per, ["_s"], "half", "n", "m", "v")
    return tests.agg(
        F.count(F.lit(1)).alias("splits"),
        F.count_if(F.col("p_value") < alpha).cast("long").alias("rejections"),
    ).withColumn("false_positive_rate", F.col("rejections") / F.col("splits"))


def delivery_mean_welch_test(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Welch t test of mean delivery time, test minus control, per district and over all districts.

    One scan feeds both grouping sets; only per (district, group) moments
    reach the test. ``all_districts`` marks the pooled row (its district is
    NULL), so a NULL district keeps a row of its own.
    """
    t = test_orders(spark, tables_dir).where(F.col("experiment_group").isin("test", "control"))
    g = t.groupingSets([["district", "experiment_group"], ["experiment_group"]], "district", "experiment_group").agg(
        (F.grouping("district") == 1).alias("all_districts"), F.count(F.lit(1)).alias("n"),
        F.avg("delivery_time").alias("m"), F.var_samp("delivery_time").alias("v"))
    per = g.withColumn("_half", F.when(F.col("experiment_group") == "test", 0).otherwise(1))
    res = X.welch_t(per, ["district", "all_districts"], "_half", "n", "m", "v")
    return res.select(
        "district", "all_districts", F.col("n1").alias("control_orders"), F.col("n0").alias("test_orders"),
        F.col("m1").alias("control_mean"), F.col("m0").alias("test_mean"),
        (F.col("m0") - F.col("m1")).alias("difference"), "t", "df", "p_value",
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"))


DELIVERY_MEAN_WELCH_MOMENTS_SQL = TEST_ORDERS_CTE + """
, g AS (
  SELECT district, false AS all_districts, experiment_group, count(*) AS n, avg(delivery_time) AS m,
         var_samp(delivery_time) AS v FROM t WHERE experiment_group IN ('test', 'control') GROUP BY 1, 3
  UNION ALL
  SELECT NULL, true, experiment_group, count(*), avg(delivery_time), var_samp(delivery_time)
  FROM t WHERE experiment_group IN ('test', 'control') GROUP BY 3
)
SELECT c.district, c.all_districts, c.n AS control_orders, e.n AS test_orders, c.m AS control_mean,
       e.m AS test_mean, e.m - c.m AS difference,
       (e.m - c.m) / sqrt(e.v / e.n + c.v / c.n) AS t,
       (e.v / e.n + c.v / c.n) ^ 2 / ((e.v / e.n) ^ 2 / (e.n - 1) + (c.v / c.n) ^ 2 / (c.n - 1)) AS df
FROM g c JOIN g e ON c.district IS NOT DISTINCT FROM e.district AND c.all_districts = e.all_districts
WHERE c.experiment_group = 'control' AND e.experiment_group = 'test'
"""


def salted_md5_half(key, salt) -> F.Column:
    """0 or 1 from the MD5 of '<key>-<salt>' as a 128-bit integer: its parity is the last hex digit's."""
    h = F.md5(F.concat(key.cast("string"), F.lit("-"), salt))
    return F.pmod(F.conv(F.substring(h, 32, 1), 16, 10).cast("int"), F.lit(2))


def histogram_equal_width(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of delivery times per group."""
    return histogram(test_orders(spark, tables_dir), "delivery_time", bins, ["experiment_group"])


def delivery_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of delivery time per district and group."""
    return box_stats(test_orders(spark, tables_dir), "delivery_time", ["district", "experiment_group"])


BOX_STATS_SQL = TEST_ORDERS_CTE + """
, q AS (SELECT district, experiment_group, count(*) AS n, quantile_cont(delivery_time, 0.25) AS q1,
               quantile_cont(delivery_time, 0.5) AS median, quantile_cont(delivery_time, 0.75) AS q3
        FROM t GROUP BY 1, 2)
SELECT q.district, q.experiment_group, n, q1, median, q3, q3 - q1 AS iqr,
       min(delivery_time) FILTER (WHERE delivery_time >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(delivery_time) FILTER (WHERE delivery_time <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE delivery_time < q1 - 1.5 * (q3 - q1) OR delivery_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN t ON q.district = t.district AND q.experiment_group = t.experiment_group GROUP BY ALL
"""


def proportion_sample_size(
    spark: SparkSession, tables_dir: str, threshold: float = 60.0, margin: float = 0.01, alpha: float = 0.05
) -> DataFrame:
    """Orders needed per district to estimate the share of slow deliveries within ``margin``."""
    t = test_orders(spark, tables_dir)
    return X.proportion_sample_size(t, F.col("delivery_time") > threshold, ["district"], margin, alpha)


HISTOGRAM_EQUAL_WIDTH_SQL = TEST_ORDERS_CTE + """
, r AS (SELECT experiment_group, min(delivery_time) AS a, max(delivery_time) AS b FROM t GROUP BY 1),
spine AS (SELECT experiment_group, a, b, unnest(range(1, CASE WHEN b > a THEN 21 ELSE 2 END)) AS bin FROM r),
binned AS (
  SELECT t.experiment_group,
         CASE WHEN b = a THEN 1 ELSE least(CAST(floor((delivery_time - a) / ((b - a) / 20)) AS INTEGER) + 1, 20) END AS bin
  FROM t JOIN r USING (experiment_group)
)
SELECT s.experiment_group, CAST(s.bin AS INTEGER) AS bin,
       CASE WHEN b > a THEN a + (s.bin - 1) * (b - a) / 20 ELSE a END AS lower,
       CASE WHEN b > a THEN CASE WHEN s.bin = 20 THEN b ELSE a + s.bin * (b - a) / 20 END ELSE a END AS upper,
       count(binned.bin) AS count
FROM spine s LEFT JOIN binned ON s.experiment_group = binned.experiment_group AND s.bin = binned.bin
GROUP BY ALL
"""


def delivery_normality_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the mean test's assumption holds: normality of all delivery times per district and group."""
    return normality_of_all(test_orders(spark, tables_dir), "delivery_time", ["district", "experiment_group"])
