"""Feed and messenger metrics: one query per dashboard panel.

Each query takes ``(spark, tables_dir)`` plus its parameters and reads the
raw inputs with their fixed schemas. The ``*_SQL`` constants state the
same results in plain SQL over tables of the same names; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import product as P
from cadence.operators.experiments import DEFAULT_SALT, assign_arms, ratio_test
from cadence.operators.sessions import sessions_daily
from cadence.session import output_dir
from cadence.sources.catalog import EVENT_TABLES, load_event_tables
from cadence.sources.tables import read_table

AS_OF = "2025-12-01"
NOW = "2025-11-30 18:30:00"


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_actions")


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "message_actions")


def event_tables_daily_load(
    spark: SparkSession, tables_dir: str, database: str | None = None, out: str | None = None
) -> DataFrame:
    """Load feed and messenger history into catalog tables stored by day; say what each day holds.

    The reports of this module read only the days they need from these tables
    when they get ``"catalog:" + database`` as ``tables_dir``. Every load
    replaces both tables with all rows of the inputs, repeats and NULLs included.
    """
    out = out or output_dir(spark, "event_tables", tables_dir)
    tables = load_event_tables(spark, tables_dir, database or f"events_{out.rsplit('/', 1)[-1]}", out)
    parts = [
        read_table(spark, tables, name).groupBy(F.lit(name).alias("source"), "day").agg(
            F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        for name in EVENT_TABLES]
    return parts[0].unionByName(parts[1])


EVENT_TABLES_DAILY_LOAD_SQL = """
SELECT source, CAST(time AS DATE) AS day, count(*) AS rows, count(DISTINCT user_id) AS users,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT 'feed_actions' AS source, user_id, time FROM feed_actions
      UNION ALL SELECT 'message_actions', user_id, time FROM message_actions)
GROUP BY 1, 2
"""


def feed_kpi_yesterday(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Yesterday's likes, views, DAU and CTR in exactly one row."""
    return P.kpi_day(_feed(spark, tables_dir), as_of)


FEED_KPI_YESTERDAY_SQL = """
SELECT max(CAST(time AS DATE)) AS day,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(DISTINCT user_id) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '2025-11-30'
"""


def feed_kpi_last_week(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Likes, views, DAU and CTR per day for the seven days before ``as_of``."""
    return P.kpi_daily(_feed(spark, tables_dir), as_of, 7)


FEED_KPI_LAST_WEEK_SQL = """
SELECT CAST(time AS DATE) AS day,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(DISTINCT user_id) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
GROUP BY 1
"""


def feed_kpi_digest_text(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Chat digest lines for each of the last seven days."""
    return P.kpi_digest(P.kpi_daily(_feed(spark, tables_dir), as_of, 7))


def feed_dau_30d(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily distinct feed users for the thirty days ending yesterday."""
    return P.daily_distinct_users(_feed(spark, tables_dir), as_of, 30)


FEED_DAU_30D_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
GROUP BY 1
"""


def feed_service_dau_7d(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily distinct feed users for the seven days ending yesterday."""
    return P.daily_distinct_users(_feed(spark, tables_dir), as_of, 7)


FEED_SERVICE_DAU_7D_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
GROUP BY 1
"""


def messenger_dau_7d(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily distinct message senders for the seven days ending yesterday."""
    return P.daily_distinct_users(_messages(spark, tables_dir), as_of, 7)


MESSENGER_DAU_7D_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM message_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
GROUP BY 1
"""


def feed_wau_60d(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct feed users per Monday-based week over the last sixty days."""
    return P.weekly_distinct_users(_feed(spark, tables_dir), as_of, 60)


FEED_WAU_60D_SQL = """
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week_start,
       count(DISTINCT user_id) AS wau
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2025-10-02' AND DATE '2025-11-30'
GROUP BY 1
"""


def weekly_user_lifecycle(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """New, retained and gone feed users per week."""
    return P.weekly_lifecycle(_feed(spark, tables_dir), as_of)


WEEKLY_USER_LIFECYCLE_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week
  FROM feed_actions WHERE CAST(time AS DATE) <= DATE '2025-12-01'
), st AS (
  SELECT a.week AS week, CASE WHEN b.user_id IS NULL THEN 'new' ELSE 'retained' END AS status
  FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.week = CAST(a.week - INTERVAL 7 DAY AS DATE)
  UNION ALL
  SELECT CAST(a.week + INTERVAL 7 DAY AS DATE) AS week, 'gone' AS status
  FROM uw a LEFT JOIN uw b ON a.user_id = b.user_id AND b.week = CAST(a.week + INTERVAL 7 DAY AS DATE)
  WHERE b.user_id IS NULL
)
SELECT week, status,
       CAST(CASE WHEN status = 'gone' THEN -count(*) ELSE count(*) END AS BIGINT) AS num_users
FROM st
WHERE NOT (status = 'gone' AND week = DATE '2025-12-08')
GROUP BY week, status
"""


def weekly_cohort_retention(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Feed users by first active week, and the share of them active in each later week."""
    return P.weekly_cohort_retention(_feed(spark, tables_dir), as_of)


WEEKLY_COHORT_RETENTION_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week
  FROM feed_actions WHERE CAST(time AS DATE) <= DATE '2025-12-01' AND user_id IS NOT NULL
), c AS (
  SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1
), s AS (
  SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1
), g AS (
  SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, uw.week) / 7 AS INTEGER) AS week_offset,
         count(*) AS users
  FROM uw JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, week_offset, CAST(users AS BIGINT) AS users, CAST(cohort_users AS BIGINT) AS cohort_users,
       users / cohort_users AS retention
FROM g JOIN s USING (cohort_week)
"""


def new_users_by_first_day(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Users whose first ever feed action fell on each of the last seven days."""
    return P.new_users(_feed(spark, tables_dir), as_of, 7)


NEW_USERS_BY_FIRST_DAY_SQL = """
SELECT first_day, count(*) AS new_users FROM (
  SELECT user_id, CAST(min(time) AS DATE) AS first_day FROM feed_actions GROUP BY user_id
) WHERE first_day BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
GROUP BY first_day
"""


def hourly_views_by_os(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """View events per clock hour and OS since the start of yesterday."""
    return P.hourly_views(_feed(spark, tables_dir), now)


HOURLY_VIEWS_BY_OS_SQL = """
SELECT date_trunc('hour', time) AS hour, os, count(*) AS views
FROM feed_actions
WHERE action = 'view' AND time <= TIMESTAMP '2025-11-30 18:30:00'
  AND date_trunc('hour', time) >= TIMESTAMP '2025-11-29 00:00:00'
GROUP BY 1, 2
"""


def hourly_post_events(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """Feed events naming a post, per clock hour, since the start of yesterday."""
    return P.hourly_post_events(_feed(spark, tables_dir), now)


HOURLY_POST_EVENTS_SQL = """
SELECT date_trunc('hour', time) AS hour, count(post_id) AS post_events
FROM feed_actions
WHERE time BETWEEN TIMESTAMP '2025-11-29 00:00:00' AND TIMESTAMP '2025-11-30 18:30:00'
GROUP BY 1
"""


def hourly_actions_by_type(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """Views and likes per clock hour since the start of yesterday."""
    return P.hourly_actions(_feed(spark, tables_dir), now)


HOURLY_ACTIONS_BY_TYPE_SQL = """
SELECT date_trunc('hour', time) AS hour, action, count(*) AS events
FROM feed_actions
WHERE time BETWEEN TIMESTAMP '2025-11-29 00:00:00' AND TIMESTAMP '2025-11-30 18:30:00'
GROUP BY 1, 2
"""


def hourly_active_senders_by_os(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """Distinct message senders per clock hour and OS since the start of yesterday."""
    return P.hourly_active_senders(_messages(spark, tables_dir), now)


HOURLY_ACTIVE_SENDERS_BY_OS_SQL = """
SELECT date_trunc('hour', time) AS hour, os, count(DISTINCT user_id) AS senders
FROM message_actions
WHERE time <= TIMESTAMP '2025-11-30 18:30:00'
  AND date_trunc('hour', time) >= TIMESTAMP '2025-11-29 00:00:00'
GROUP BY 1, 2
"""


def messages_sent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent per day over the whole history."""
    return P.messages_sent(_messages(spark, tables_dir))


MESSAGES_SENT_DAILY_SQL = """
SELECT CAST(time AS DATE) AS day, count(user_id) AS messages FROM message_actions GROUP BY 1
"""


def messages_received_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a known receiver per day over the whole history."""
    return P.messages_received(_messages(spark, tables_dir))


MESSAGES_RECEIVED_DAILY_SQL = """
SELECT CAST(time AS DATE) AS day, count(reciever_id) AS received FROM message_actions GROUP BY 1
"""


def exclusive_service_users(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per day, users active only in the feed, only in the messenger, or in both."""
    return P.exclusive_users(_feed(spark, tables_dir), _messages(spark, tables_dir), as_of, 7)


EXCLUSIVE_SERVICE_USERS_SQL = """
WITH f AS (
  SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
), m AS (
  SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM message_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
), j AS (
  SELECT coalesce(f.day, m.day) AS day, f.user_id IS NOT NULL AS in_f, m.user_id IS NOT NULL AS in_m
  FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id
), d AS (
  SELECT day,
         count(*) FILTER (WHERE in_f AND NOT in_m) AS feed_only,
         count(*) FILTER (WHERE in_m AND NOT in_f) AS messenger_only,
         count(*) FILTER (WHERE in_f AND in_m) AS both_
  FROM j GROUP BY day
)
SELECT day, 'feed_only' AS audience, feed_only AS users FROM d
UNION ALL SELECT day, 'messenger_only', messenger_only FROM d
UNION ALL SELECT day, 'both', both_ FROM d
"""


def ctr_metric_alerts(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Days whose feed CTR leaves the band of the preceding week."""
    return P.metric_alerts(P.daily_ctr(_feed(spark, tables_dir)), "ctr", k, 7)


CTR_METRIC_ALERTS_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions GROUP BY 1
), b AS (
  SELECT a.day, a.ctr,
         CASE WHEN count(p.ctr) = 7 THEN avg(p.ctr) END AS mean_prev,
         CASE WHEN count(p.ctr) = 7 THEN stddev_samp(p.ctr) END AS std_prev
  FROM d a LEFT JOIN d p ON p.day BETWEEN a.day - INTERVAL 7 DAY AND a.day - INTERVAL 1 DAY
  GROUP BY a.day, a.ctr
)
SELECT day, ctr, mean_prev, std_prev, mean_prev - 3 * std_prev AS lower, mean_prev + 3 * std_prev AS upper,
       coalesce(ctr IS NOT NULL AND mean_prev IS NOT NULL
                AND (ctr < mean_prev - 3 * std_prev OR ctr > mean_prev + 3 * std_prev), false) AS is_alert
FROM b
"""


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct feed users by a HyperLogLog++ estimate."""
    return P.approx_daily_users(_feed(spark, tables_dir))


def feed_sessions_daily(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Feed sessions by the day they start on; a session ends after ``gap_minutes`` without an action."""
    return sessions_daily(_feed(spark, tables_dir), gap_minutes)


FEED_SESSIONS_DAILY_SQL = """
WITH r AS (SELECT DISTINCT user_id, post_id, action, time, os FROM feed_actions),
b AS (
  SELECT user_id, time,
         CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM r
), n AS (
  SELECT user_id, time, sum(begins) OVER (PARTITION BY user_id ORDER BY time, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM b
), s AS (
  SELECT user_id, min(time) AS first_time, max(time) AS last_time, count(*) AS actions FROM n GROUP BY user_id, session
), l AS (SELECT *, (epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS seconds FROM s)
SELECT CAST(first_time AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS users, sum(actions) AS actions,
       avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds
FROM l GROUP BY 1
"""


def feed_ctr_ab_test(spark: SparkSession, tables_dir: str, salt: str = DEFAULT_SALT, n: int = 4) -> DataFrame:
    """Click-through rate of each hashed user arm against arm 0, with users as the independent units."""
    users = _feed(spark, tables_dir).groupBy("user_id").agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes")).where("views + likes > 0")
    return ratio_test(assign_arms(users, "user_id", salt, n), "arm", "likes", "views").withColumnsRenamed(
        {"ratio": "ctr", "control_ratio": "control_ctr"})
