"""Game measurements: cleaning, time buckets and the A/B/n test on players.

"Clean measurements" are the rows of :func:`clean_measurements`: the date
text parsed as ``yyyy-MM-dd HH:mm:ss`` (unparsable rows quarantined),
exact repeated records kept once and the night maintenance hours 01:00 to
03:59:59 dropped. Every later query starts from them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import experiments as X
from cadence.operators import normality as N
from cadence.operators import power_fits as PF
from cadence.operators import timeseries as TS
from cadence.operators.cleaning import (
    blank_without_digits,
    dedupe,
    exclude_hours,
    parse_timestamp,
    sample_n,
    sample_per_group,
)
from cadence.operators.profiling import column_duplicates, null_profile
from cadence.operators.quantiles import nsjoin, quantile_columns
from cadence.operators.stats import histogram, with_totals
from cadence.session import materialize, output_dir
from cadence.sources.sinks import replace_table
from cadence.sources.tables import read_table

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
SHIFT_ARM, SHIFT = 2, 2.0
CLEAN_COLUMNS = ["numeric", "ts", "string", "user_ids"]


def split_measurements(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (with ``day``) and quarantined rows whose date does not parse."""
    parsed = raw.withColumn("ts", parse_timestamp("date", DATE_FORMAT))
    bad = parsed.where(F.col("ts").isNull()).select(
        "numeric", "date", "string", "user_ids", F.lit("unparsable date").alias("reason"))
    good = exclude_hours(parsed.where(F.col("ts").isNotNull()), "ts", 1, 3)
    clean = dedupe(good, ["numeric", "date", "string", "user_ids"]).select(
        *CLEAN_COLUMNS, F.to_date("ts").alias("day"))
    return clean, bad


def clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_measurements(read_table(spark, tables_dir, "measurements"))[0]


CLEAN_MEASUREMENTS_CTE = """
WITH clean AS (
  SELECT DISTINCT numeric, strptime(date, '%Y-%m-%d %H:%M:%S') AS ts, string, user_ids
  FROM measurements
  WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND hour(try_strptime(date, '%Y-%m-%d %H:%M:%S')) NOT BETWEEN 1 AND 3
)
"""

def _arm_sql(col: str) -> str:
    """SQL for the arm: salted MD5 of '<id>-exp_mess_1' modulo 4, bucket 1 merged into 0."""
    big = f"CAST(('0x' || md5(CAST({col} AS VARCHAR) || '-exp_mess_1'))::UHUGEINT % 4 AS INTEGER)"
    return f"CASE WHEN {big} = 1 THEN 0 ELSE {big} END"


def measurements_clean_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw measurements and publish them partitioned by day.

    Writes, below ``out``: ``profile`` (missing values and repeated values
    per column of the raw records), ``quarantine`` (unparsable dates, with a
    reason) and ``clean`` (partitioned by ``day``). Returns the clean table.
    """
    out = out or output_dir(spark, "measurements_clean_load", tables_dir)
    raw = read_table(spark, tables_dir, "measurements")
    prof = null_profile(raw, "measurements").join(
        column_duplicates(raw, "measurements").drop("rows"), ["table_name", "column_name"])
    prof.coalesce(1).write.mode("overwrite").parquet(f"{out}/profile")
    clean, bad = split_measurements(raw)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    replace_table(clean, f"{out}/clean", ["day"])
    return spark.read.schema(clean.schema).parquet(f"{out}/clean").select("numeric", "ts", "string", "user_ids", "day")


MEASUREMENTS_CLEAN_LOAD_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT numeric, ts, string, user_ids, CAST(ts AS DATE) AS day FROM clean
"""


def daily_resample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows, distinct codes, mean and median, empty days included."""
    return TS.daily_series(materialize(clean_measurements(spark, tables_dir)))


DAILY_RESAMPLE_STATS_SQL = CLEAN_MEASUREMENTS_CTE + """
, d AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS rows, count(DISTINCT string) AS distinct_strings,
         avg(numeric) AS mean, quantile_cont(numeric, 0.5) AS median
  FROM clean GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM d
)
SELECT s.day, coalesce(d.rows, 0) AS rows, coalesce(d.distinct_strings, 0) AS distinct_strings, d.mean, d.median
FROM spine s LEFT JOIN d ON s.day = d.day
"""


def monthly_mean_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean labelled by the month's last day, empty months included."""
    return TS.monthly_series(clean_measurements(spark, tables_dir))


MONTHLY_MEAN_RESAMPLE_SQL = CLEAN_MEASUREMENTS_CTE + """
, m AS (SELECT date_trunc('month', ts) AS month, count(*) AS rows, avg(numeric) AS mean FROM clean GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m)
SELECT CAST(last_day(s.month) AS DATE) AS month_end, coalesce(m.rows, 0) AS rows, m.mean
FROM spine s LEFT JOIN m ON s.month = m.month
"""


def day_of_month_distinct_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes per day of month, pooled over all months."""
    return TS.day_of_month_distinct(clean_measurements(spark, tables_dir))


DAY_OF_MONTH_DISTINCT_STRINGS_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT CAST(day(ts) AS INTEGER) AS day_of_month, count(DISTINCT string) AS distinct_strings FROM clean GROUP BY 1
"""


def month_of_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean measurement per calendar month, years pooled."""
    return TS.month_of_year_mean(clean_measurements(spark, tables_dir))


MONTH_OF_YEAR_MEAN_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS rows, avg(numeric) AS mean FROM clean GROUP BY 1
"""


def hour_of_day_top_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per hour of day for the five latest hours present."""
    return TS.hour_of_day_means(clean_measurements(spark, tables_dir), top=5)


HOUR_OF_DAY_TOP_MEANS_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, round(avg(numeric), 2) AS mean FROM clean GROUP BY 1
ORDER BY 1 DESC LIMIT 5
"""


def latest_hourly_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of each of the ten latest clock hours with data."""
    return TS.latest_hourly_medians(clean_measurements(spark, tables_dir), top=10)


LATEST_HOURLY_MEDIANS_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT date_trunc('hour', ts) AS hour, round(quantile_cont(numeric, 0.5), 2) AS median
FROM clean GROUP BY 1 ORDER BY 1 DESC LIMIT 10
"""


def bucket_stats_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row with its hour's and day's mean and median."""
    return TS.attach_bucket_stats(materialize(clean_measurements(spark, tables_dir)), keep=CLEAN_COLUMNS)


BUCKET_STATS_ENRICHMENT_SQL = CLEAN_MEASUREMENTS_CTE + """
, h AS (SELECT date_trunc('hour', ts) AS hour, avg(numeric) AS hour_mean, quantile_cont(numeric, 0.5) AS hour_median
        FROM clean GROUP BY 1),
d AS (SELECT CAST(ts AS DATE) AS day, avg(numeric) AS day_mean, quantile_cont(numeric, 0.5) AS day_median
      FROM clean GROUP BY 1)
SELECT c.numeric, c.ts, c.string, c.user_ids, h.hour_mean, h.hour_median, d.day_mean, d.day_median
FROM clean c JOIN h ON date_trunc('hour', c.ts) = h.hour JOIN d ON CAST(c.ts AS DATE) = d.day
"""


def rolling_day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row with the mean over the preceding 24 hours."""
    return TS.rolling_time_mean(materialize(clean_measurements(spark, tables_dir).select(*CLEAN_COLUMNS)))


ROLLING_DAY_MEAN_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT numeric, ts, string, user_ids,
       avg(numeric) OVER w AS rolling_mean, count(*) OVER w AS rolling_rows
FROM clean
WINDOW w AS (ORDER BY ts RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""


def player_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share and mean value per player."""
    return TS.player_profile(clean_measurements(spark, tables_dir))


PLAYER_ACTIVITY_PROFILE_SQL = CLEAN_MEASUREMENTS_CTE + """
SELECT user_ids, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share, avg(numeric) AS mean,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM clean GROUP BY user_ids
"""


def char_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-folded character counts over the stored string codes."""
    return TS.char_frequency(read_table(spark, tables_dir, "measurements"), "string")


CHAR_FREQUENCY_SQL = """
SELECT ch AS character, count(*) AS freq
FROM (SELECT unnest(string_split(lower(string), '')) AS ch FROM measurements WHERE string IS NOT NULL)
WHERE ch <> '' GROUP BY 1
"""


def blank_strings_without_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, with digit-free string codes emptied."""
    return blank_without_digits(read_table(spark, tables_dir, "measurements"), "string")


BLANK_STRINGS_WITHOUT_DIGITS_SQL = """
SELECT numeric, date,
       CASE WHEN string IS NULL THEN NULL WHEN regexp_matches(string, '[0-9]') THEN string ELSE '' END AS string,
       user_ids
FROM measurements
"""


# --- experiment on players ------------------------------------------------

def hash_bucket_assignment(
    spark: SparkSession, tables_dir: str, salt: str = X.DEFAULT_SALT, n: int = 4
) -> DataFrame:
    """Bucket and arm of every distinct player id."""
    players = read_table(spark, tables_dir, "measurements").select("user_ids").distinct()
    return X.assign_arms(players, "user_ids", salt, n).select("user_ids", "bucket", "arm")


HASH_BUCKET_ASSIGNMENT_SQL = """
SELECT user_ids,
       CAST(('0x' || md5(CAST(user_ids AS VARCHAR) || '-exp_mess_1'))::UHUGEINT % 4 AS INTEGER) AS bucket,
       """ + _arm_sql("user_ids") + """ AS arm
FROM (SELECT DISTINCT user_ids FROM measurements)
"""


def clean_with_arms(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_measurements(spark, tables_dir)
    return clean.withColumn("arm", X.arm_of(X.bucket_of("user_ids")))


def experiment_rows(clean_armed: DataFrame) -> DataFrame:
    """Clean rows with a value, arm attached, and the planted +2 shift in arm 2."""
    rows = clean_armed.where(F.col("numeric").isNotNull())
    shifted = F.when(F.col("arm") == SHIFT_ARM, F.col("numeric") + F.lit(SHIFT)).otherwise(F.col("numeric"))
    return rows.select("arm", shifted.alias("numeric"), "ts", "string", "user_ids")


def arm_assignment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players and rows per arm: a player split is not a row split."""
    rows = clean_with_arms(spark, tables_dir)
    per = rows.groupBy("arm").agg(F.count_distinct("user_ids").alias("users"), F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("users").alias("_u"), F.sum("rows").alias("_r"))
    return with_totals(per, tot).select(
        "arm", "users", "rows", (F.col("users") / F.col("_u")).alias("user_share"),
        (F.col("rows") / F.col("_r")).alias("row_share"))


ARM_ASSIGNMENT_SHARES_SQL = CLEAN_MEASUREMENTS_CTE + """
, a AS (SELECT *, """ + _arm_sql("user_ids") + """ AS arm FROM clean)
SELECT arm, count(DISTINCT user_ids) AS users, count(*) AS rows,
       count(DISTINCT user_ids) / sum(count(DISTINCT user_ids)) OVER () AS user_share,
       count(*) / sum(count(*)) OVER () AS row_share
FROM a GROUP BY arm
"""

EXPERIMENT_ROWS_CTE = CLEAN_MEASUREMENTS_CTE + """
, e AS (
  SELECT """ + _arm_sql("user_ids") + """ AS arm, numeric AS raw, ts, string, user_ids FROM clean
  WHERE numeric IS NOT NULL
), x AS (SELECT arm, CASE WHEN arm = 2 THEN raw + 2 ELSE raw END AS numeric, raw, ts, string, user_ids FROM e)
"""


def shifted_arm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-arm rows, mean and population std before and after the planted shift."""
    rows = clean_with_arms(spark, tables_dir).where(F.col("numeric").isNotNull())
    after = F.when(F.col("arm") == SHIFT_ARM, F.col("numeric") + F.lit(SHIFT)).otherwise(F.col("numeric"))
    return rows.groupBy("arm").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("numeric").alias("mean_before"),
        F.stddev_pop("numeric").alias("std_before"), F.avg(after).alias("mean_after"),
        F.stddev_pop(after).alias("std_after"))


SHIFTED_ARM_SUMMARY_SQL = EXPERIMENT_ROWS_CTE + """
SELECT arm, count(*) AS rows, avg(raw) AS mean_before, stddev_pop(raw) AS std_before,
       avg(numeric) AS mean_after, stddev_pop(numeric) AS std_after
FROM x GROUP BY arm
"""


def _experiment(spark, tables_dir):
    return experiment_rows(clean_with_arms(spark, tables_dir))


def game_ab_test_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Whole A/B/n test: assign players, plant the shift, test variances, compare all pairs.

    Writes the player-to-arm table, the experiment rows (shifted values) and
    the per-arm summary below ``out``, then runs Levene and Tukey HSD on the
    written experiment rows. Returns the Tukey rows with the Levene p-value.
    """
    out = out or output_dir(spark, "game_ab_test_job", tables_dir)
    hash_bucket_assignment(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/player_arms")
    experiment = _experiment(spark, tables_dir)
    experiment.write.mode("overwrite").partitionBy("arm").parquet(f"{out}/experiment_rows")
    rows = spark.read.schema(experiment.schema).parquet(f"{out}/experiment_rows")
    X.arm_summary(rows, "arm", "numeric").coalesce(1).write.mode("overwrite").parquet(f"{out}/arm_summary")
    lev = X.levene(rows, "arm", "numeric").select(F.col("p_value").alias("levene_p"))
    return with_totals(X.tukey_hsd(rows, "arm", "numeric"), lev)


def levene_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-centred Levene test across arms on the experiment rows."""
    return X.levene(materialize(_experiment(spark, tables_dir)), "arm", "numeric")  # medians first, then distances


def anova_f_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA across arms on the experiment rows."""
    return X.anova(_experiment(spark, tables_dir), "arm", "numeric")


def tukey_hsd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey HSD for all arm pairs on the experiment rows."""
    return X.tukey_hsd(_experiment(spark, tables_dir), "arm", "numeric")


def uplift_vs_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change of each arm's mean against arm 0."""
    return X.uplift(_experiment(spark, tables_dir), "arm", "numeric", 0)


UPLIFT_VS_CONTROL_SQL = EXPERIMENT_ROWS_CTE + """
, m AS (SELECT arm, avg(numeric) AS arm_mean FROM x GROUP BY arm)
SELECT m.arm, c.arm_mean AS control_mean, m.arm_mean, m.arm_mean - c.arm_mean AS diff,
       (m.arm_mean - c.arm_mean) / nullif(c.arm_mean, 0) AS uplift
FROM m, (SELECT arm_mean FROM m WHERE arm = 0) c WHERE m.arm <> 0
"""


def bayesian_mean_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior comparison of each arm's mean with arm 0, with Cohen's d."""
    return X.bayesian_means(_experiment(spark, tables_dir), "arm", "numeric", 0)


def required_sample_size(
    spark: SparkSession, tables_dir: str, alpha: float = 0.05, beta: float = 0.2, mde: float = 1.5
) -> DataFrame:
    """Rows per arm to detect a shift of ``mde`` with sigma from the clean data."""
    return X.required_sample_size(clean_measurements(spark, tables_dir), "numeric", mde, alpha, beta)


def stratified_sample_per_arm(spark: SparkSession, tables_dir: str, n: int = 1500, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, arm rows)`` experiment rows per arm, seeded, without replacement."""
    rows = _experiment(spark, tables_dir)
    return sample_per_group(rows, ["arm"], n, seed).select("arm", "numeric", "ts", "string", "user_ids")


def normality_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` clean rows with a value."""
    rows = clean_measurements(spark, tables_dir).where(F.col("numeric").isNotNull()).select(*CLEAN_COLUMNS)
    return sample_n(rows, n, seed)


def segment_normality_screen(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk on a seeded sample of clean values per arm and overall."""
    rows = clean_with_arms(spark, tables_dir).select(F.col("arm").cast("string").alias("segment"), "numeric",
                                                     "ts", "string", "user_ids")
    everything = rows.withColumn("segment", F.lit("all"))
    return N.shapiro_screen(rows.unionByName(everything), "numeric", ["segment"], n, seed)


def distribution_fit_ranking(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Common families fitted to the clean values, ranked by histogram SSE."""
    return N.fit_distributions(clean_measurements(spark, tables_dir), "numeric", bins)


def _with_overall(df: DataFrame) -> DataFrame:
    return df.unionByName(df.withColumn("arm", F.lit(None).cast("int")))


def quantile_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2.5th and 97.5th percentiles per arm and overall (arm NULL)."""
    rows = _with_overall(clean_with_arms(spark, tables_dir).where(F.col("numeric").isNotNull()))
    qs = quantile_columns(rows, "numeric", {"low": 0.025, "high": 0.975}, ["arm"])
    n = rows.groupBy("arm").agg(F.count(F.lit(1)).alias("n"))
    return nsjoin(n, qs, ["arm"]).select("arm", "n", "low", "high")


QUANTILE_INTERVAL_SQL = CLEAN_MEASUREMENTS_CTE + """
, a AS (SELECT """ + _arm_sql("user_ids") + """ AS arm, numeric FROM clean WHERE numeric IS NOT NULL)
SELECT arm, count(*) AS n, quantile_cont(numeric, 0.025) AS low, quantile_cont(numeric, 0.975) AS high
FROM a GROUP BY GROUPING SETS ((arm), ())
"""


def normal_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mean -/+ 1.959964 population std per arm and overall (arm NULL)."""
    rows = clean_with_arms(spark, tables_dir).where(F.col("numeric").isNotNull())
    z = 1.959964
    out = rows.rollup("arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("numeric").alias("mean"), F.stddev_pop("numeric").alias("std"),
        F.grouping("arm").alias("overall")).where("overall = 1 OR arm IS NOT NULL")
    return out.select("arm", "n", "mean", "std", (F.col("mean") - z * F.col("std")).alias("low"),
                      (F.col("mean") + z * F.col("std")).alias("high"))


NORMAL_INTERVAL_SQL = CLEAN_MEASUREMENTS_CTE + """
, a AS (SELECT """ + _arm_sql("user_ids") + """ AS arm, numeric FROM clean WHERE numeric IS NOT NULL)
SELECT arm, count(*) AS n, avg(numeric) AS mean, stddev_pop(numeric) AS std,
       avg(numeric) - 1.959964 * stddev_pop(numeric) AS low, avg(numeric) + 1.959964 * stddev_pop(numeric) AS high
FROM a GROUP BY GROUPING SETS ((arm), ())
"""


def measurement_value_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of clean values per arm."""
    rows = clean_with_arms(spark, tables_dir).where(F.col("numeric").isNotNull())
    return histogram(rows, "numeric", bins, ["arm"])


def kde_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of clean values on a fixed grid (Scott's bandwidth).

    Each task adds up its values' kernels at the grid points and passes on
    ``points`` sums. Without values there are no rows; the density of equal
    values is NULL.
    """
    vals = clean_measurements(spark, tables_dir).where(F.col("numeric").isNotNull()).select("numeric")
    n, low, high, std = vals.agg(F.count("numeric"), F.min("numeric"), F.max("numeric"), F.stddev_samp("numeric")).first()
    width = (std or 0.0) * max(n, 1) ** -0.2
    grid = np.linspace(low, high, points) if n else np.empty(0)

    def kernel_sums(batches):
        sums = np.zeros(len(grid))
        for batch in batches:
            x = batch["numeric"].to_numpy()
            for i, at in enumerate(grid):
                sums[i] += np.exp(-0.5 * ((at - x) / width) ** 2).sum() if width else np.nan
        yield pd.DataFrame({"g": np.arange(len(grid)), "x": grid, "s": sums})

    scale = n * width * math.sqrt(2 * math.pi)
    return vals.mapInPandas(kernel_sums, "g int, x double, s double").groupBy("g", "x").agg(
        (F.sum(F.nanvl("s", F.lit(None).cast("double"))) / F.lit(scale or None).cast("double")).alias("density"))


def power_family_fits(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    """Power-law and exponential-power fits of the clean measurement values, with their distance from the histogram."""
    return PF.power_family_fits(clean_measurements(spark, tables_dir), "numeric", bins)
