"""Sessions, returns, product pairs and ratio tests against SQL and plain versions."""

import datetime as dt
import random

import numpy as np
import pytest

from cadence.operators.baskets import frequent_pairs
from cadence.operators.experiments import ratio_test
from cadence.operators.returns import matched_cancellations
from cadence.operators.sessions import sessions
from cadence.plans import product as PQ
from cadence.plans import retail as RQ
from tests.oracle import assert_same, duck

CASES = [
    (PQ.feed_sessions_daily, PQ.FEED_SESSIONS_DAILY_SQL, ["day"]),
    (RQ.cancelled_line_matching, RQ.CANCELLED_LINE_MATCHING_SQL, None),
    (RQ.stock_code_pairs, RQ.STOCK_CODE_PAIRS_SQL, ["code_a", "code_b"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, key, which):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables, sql), key)


def test_a_gap_of_exactly_thirty_minutes_does_not_split(spark):
    start = dt.datetime(2025, 9, 1, 23, 0)
    minutes = [0, 30, 60, 60, 90, 120.5, 240, 270.0001]
    events = spark.createDataFrame([(1, start + dt.timedelta(minutes=m)) for m in minutes] + [(2, start)], "user_id long, time timestamp_ntz")
    found = sorted((r.user, r.actions, (r["last"] - r["first"]) / 6e7) for r in sessions(events).collect())
    assert found == [(1, 1, 0), (1, 1, 0), (1, 1, 0), (1, 5, 90), (2, 1, 0)]


def test_cancellations_equal_a_comparison_with_every_sale(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        sale = rng.random() < 0.6
        units = rng.choice([1, 2, 3, 4, 7, 8, 9, 15, 16, 1000])
        rows.append((f"{'5' if sale else 'C'}{i % 97:03}", rng.choice("ab"), units if sale else -units, f"1/{rng.randint(1, 9)}/2023 {rng.randint(8, 9)}:00", rng.choice([1, 2, None])))
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Quantity long, InvoiceDate string, CustomerID long")

    def at(text):
        return dt.datetime.strptime(text, "%m/%d/%Y %H:%M")

    want = set()
    for invoice, code, quantity, date, customer in rows:
        if invoice[0] == "C":
            sales = [(at(d), i) for i, c, q, d, who in rows if i[0] == "5" and customer is not None and (c, who) == (code, customer) and q >= -quantity and at(d) < at(date)]
            sold = max(sales, default=(None, None))[0]
            want.add((invoice, code, customer, at(date), -quantity, min((i for t, i in sales if t == sold), default=None), sold, sold and (at(date).date() - sold.date()).days))
    got = [tuple(r) for r in matched_cancellations(lines).collect()]
    assert len(got) == len(want) and set(got) == want
    assert matched_cancellations(lines.limit(0)).count() == 0


def test_pairs_of_a_small_shop(spark):
    baskets = {"51": "abc", "52": "ab", "53": "a", "54": "cd", "C5": "ab"}
    lines = spark.createDataFrame([(i, c) for i, codes in baskets.items() for c in codes * 2], "InvoiceNo string, StockCode string")
    found = {(r.code_a, r.code_b): (r.invoices, r.support, r.confidence_ab, r.confidence_ba, r.lift) for r in frequent_pairs(lines, 0.5).collect()}
    assert found == {("a", "b"): (2, 0.5, 2 / 3, 1.0, 0.5 / (0.75 * 0.5))}
    assert frequent_pairs(lines.limit(0)).count() == 0


def test_ratio_error_follows_the_units(spark, sf001):
    rng = np.random.default_rng(2)
    views = rng.integers(1, 60, 900)
    rows = [(i % 3, int(rng.binomial(v, 0.2 + 0.05 * (i % 3 == 2))), int(v)) for i, v in enumerate(views)]
    users = spark.createDataFrame(rows, "arm int, likes long, views long")
    got = {r.arm: r for r in ratio_test(users, "arm", "likes", "views").collect()}
    parts = {}
    for arm in range(3):
        t, b = np.array([r[1:] for r in rows if r[0] == arm], float).T
        ratio = t.sum() / b.sum()
        parts[arm] = ratio, np.var(t - ratio * b, ddof=1) / len(t) / b.mean() ** 2
    for arm in (1, 2):
        assert got[arm]["diff"] == pytest.approx(parts[arm][0] - parts[0][0])
        assert got[arm].se == pytest.approx(np.sqrt(parts[arm][1] + parts[0][1]))
    assert got[2].is_significant and not got[1].is_significant
    feed = PQ.feed_ctr_ab_test(spark, sf001).collect()
    assert [r.arm for r in sorted(feed)] == [2, 3] and all(r.lower < r["diff"] < r.upper for r in feed)


def test_tasks_of_sessions_follow_the_rows(spark, monkeypatch):
    from cadence.operators import sessions as S
    events = spark.range(1000).selectExpr("id % 50 AS user_id", "timestamp_seconds(id * 600) AS time")
    whole = sorted(S.sessions(events).collect())
    monkeypatch.setattr(S, "TASK_ROWS", 50)
    found = S.sessions(events)
    assert found.rdd.getNumPartitions() == 21 and sorted(found.collect()) == whole
