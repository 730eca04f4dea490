import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.operators import product as P
from cadence.plans import product as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.feed_kpi_yesterday, Q.FEED_KPI_YESTERDAY_SQL, None),
    (Q.feed_kpi_last_week, Q.FEED_KPI_LAST_WEEK_SQL, ["day"]),
    (Q.feed_dau_30d, Q.FEED_DAU_30D_SQL, ["day"]),
    (Q.feed_service_dau_7d, Q.FEED_SERVICE_DAU_7D_SQL, ["day"]),
    (Q.messenger_dau_7d, Q.MESSENGER_DAU_7D_SQL, ["day"]),
    (Q.feed_wau_60d, Q.FEED_WAU_60D_SQL, ["week_start"]),
    (Q.weekly_user_lifecycle, Q.WEEKLY_USER_LIFECYCLE_SQL, ["week", "status"]),
    (Q.weekly_cohort_retention, Q.WEEKLY_COHORT_RETENTION_SQL, ["cohort_week", "week_offset"]),
    (Q.new_users_by_first_day, Q.NEW_USERS_BY_FIRST_DAY_SQL, ["first_day"]),
    (Q.hourly_views_by_os, Q.HOURLY_VIEWS_BY_OS_SQL, None),
    (Q.hourly_post_events, Q.HOURLY_POST_EVENTS_SQL, ["hour"]),
    (Q.hourly_actions_by_type, Q.HOURLY_ACTIONS_BY_TYPE_SQL, None),
    (Q.hourly_active_senders_by_os, Q.HOURLY_ACTIVE_SENDERS_BY_OS_SQL, None),
    (Q.messages_sent_daily, Q.MESSAGES_SENT_DAILY_SQL, ["day"]),
    (Q.messages_received_daily, Q.MESSAGES_RECEIVED_DAILY_SQL, ["day"]),
    (Q.exclusive_service_users, Q.EXCLUSIVE_SERVICE_USERS_SQL, ["day", "audience"]),
    (Q.ctr_metric_alerts, Q.CTR_METRIC_ALERTS_SQL, ["day"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, key, which):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables, sql), key)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "user_id long, post_id long, action string, time timestamp_ntz, os string")


def test_kpi_day_small(spark):
    t = dt.datetime(2024, 1, 30, 10)
    rows = [(1, 1, "view", t, "iOS"), (1, 1, "view", t, "iOS"), (1, 1, "like", t, "iOS"),
            (2, 2, "view", t, "iOS"), (2, 2, "view", t, None), (3, 3, "view", t - dt.timedelta(days=1), "iOS")]
    r = P.kpi_day(_feed(spark, rows), "2024-01-31").collect()[0]
    assert (r.likes, r.views, r.dau, r.ctr) == (1, 4, 2, 0.25)


def test_kpi_day_no_views_gives_null_ctr(spark):
    t = dt.datetime(2024, 1, 30, 10)
    r = P.kpi_day(_feed(spark, [(1, 1, "like", t, "iOS")]), "2024-01-31").collect()[0]
    assert r.ctr is None and r.likes == 1


def test_kpi_day_empty_is_one_row(spark):
    r = P.kpi_day(_feed(spark, [(1, 1, "like", dt.datetime(2020, 1, 1), "iOS")]), "2024-01-31").collect()
    assert len(r) == 1 and r[0].day is None and r[0].dau == 0


def test_lifecycle_small(spark):
    rows = [(1, 1, "view", dt.datetime(2024, 1, d, 12), "iOS") for d in (1, 8, 22)]
    got = {(r.week.isoformat(), r.status): r.num_users
           for r in P.weekly_lifecycle(_feed(spark, rows), "2024-01-24").collect()}
    assert got == {("2024-01-01", "new"): 1, ("2024-01-08", "retained"): 1,
                   ("2024-01-15", "gone"): -1, ("2024-01-22", "new"): 1}


def test_lifecycle_identity(spark, sf001):
    # retained(w) - gone(w) = new(w-1) + retained(w-1)
    rows = Q.weekly_user_lifecycle(spark, sf001).collect()
    c = {(r.week, r.status): r.num_users for r in rows}
    weeks = sorted({r.week for r in rows})
    for w in weeks[1:-1]:
        prev = w - dt.timedelta(days=7)
        lhs = c.get((w, "retained"), 0) - c.get((w, "gone"), 0)
        rhs = c.get((prev, "new"), 0) + c.get((prev, "retained"), 0)
        assert lhs == rhs, w


def test_digest_formatting(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 30), 1234567, 950, 12, 0.2), (dt.date(2024, 1, 29), 5, 0, 1, None),
         (dt.date(2024, 1, 28), 100, 0, 3, 0.0), (dt.date(2024, 1, 27), 100000, 18996, 3, 0.18996)],
        "day date, views long, likes long, dau long, ctr double")
    got = {r.day.isoformat(): r.message for r in P.kpi_digest(df).collect()}
    assert got["2024-01-30"] == "Key metrics for 2024-01-30\nViews - 1,234,567\nLikes - 950\nDAU - 12\nCTR - 0.2"
    assert got["2024-01-29"].endswith("CTR - n/a")
    assert got["2024-01-28"].endswith("CTR - 0")
    assert got["2024-01-27"].endswith("CTR - 0.18996")


def test_approx_dau_within_bound(spark, sf001):
    est = {r.day: r.dau_estimate for r in Q.approx_daily_active_users(spark, sf001).collect()}
    exact = duck(sf001, "SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS n FROM feed_actions GROUP BY 1")
    assert len(est) == len(exact)
    for day, n in zip(exact["day"], exact["n"]):
        assert abs(est[day.date()] - n) <= 0.05 * n


def test_trailing_window_reaches_scan(spark, sf001):
    plan = Q.feed_kpi_last_week(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "time" in plan.split("PushedFilters")[1][:300]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_ignore_partitioning(spark, sf001):
    feed = Q._feed(spark, sf001)
    a = sorted(P.daily_distinct_users(feed).collect())
    b = sorted(P.daily_distinct_users(feed.repartition(13, F.rand(3))).collect())
    assert a == b


def test_cohort_retention_edges(spark):
    mon = dt.datetime(2025, 11, 3, 12)
    rows = [(1, 1, "view", mon, "iOS"), (1, 2, "view", mon + dt.timedelta(days=14), "iOS"),
            (2, 3, "like", mon + dt.timedelta(days=6), "Android"), (2, 3, "view", mon + dt.timedelta(days=7), None),
            (3, None, "view", mon + dt.timedelta(days=8), "iOS"),
            (None, 4, "view", mon, "iOS"), (1, 5, "view", dt.datetime(2025, 12, 2, 1), "iOS")]
    rows += [(4, 9, "view", mon + dt.timedelta(days=7, minutes=i), "iOS") for i in range(50)]
    got = {(r.cohort_week, r.week_offset): (r.users, r.cohort_users, r.retention)
           for r in P.weekly_cohort_retention(_feed(spark, rows), "2025-12-01").collect()}
    w0, w1 = dt.date(2025, 11, 3), dt.date(2025, 11, 10)
    assert got == {
        (w0, 0): (2, 2, 1.0), (w0, 1): (1, 2, 0.5), (w0, 2): (1, 2, 0.5),
        (w1, 0): (2, 2, 1.0),
    }
