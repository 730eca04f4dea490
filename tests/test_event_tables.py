import pytest
from pyspark.sql import functions as F

from cadence.plans import product as Q
from cadence.sources.catalog import load_by_day
from cadence.sources.tables import table_path
from tests.oracle import assert_same, duck


@pytest.fixture
def loaded(spark, sf001, tmp_path):
    Q.event_tables_daily_load(spark, sf001, "events_test", str(tmp_path))
    yield "catalog:events_test"
    spark.sql("DROP DATABASE events_test CASCADE")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_days_match_sql_and_loading_again_changes_nothing(spark, request, which):
    tables = request.getfixturevalue(which)
    for _ in range(2):
        assert_same(Q.event_tables_daily_load(spark, tables), duck(tables, Q.EVENT_TABLES_DAILY_LOAD_SQL), ["source", "day"])


def files_read(df):
    """How many files the scans of an executed query opened."""
    df.collect()
    plan, seen = df._jdf.queryExecution().executedPlan(), []

    def visit(node):
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        if node.nodeName().startswith("Scan"):
            seen.append(node.metrics().apply("numFiles").value())
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(plan)
    return sum(seen)


REPORTS = [
    (Q.feed_kpi_yesterday, 1), (Q.feed_kpi_last_week, 7), (Q.feed_dau_30d, 30), (Q.feed_service_dau_7d, 7), (Q.messenger_dau_7d, 7),
    (Q.feed_wau_60d, 60), (Q.hourly_views_by_os, 2), (Q.hourly_post_events, 2), (Q.hourly_actions_by_type, 2),
    (Q.hourly_active_senders_by_os, 2), (Q.exclusive_service_users, 14)]


@pytest.mark.parametrize("report, days", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_read_only_their_days(spark, sf001, loaded, report, days):
    from_table = report(spark, loaded)
    assert sorted(map(str, from_table.collect())) == sorted(map(str, report(spark, sf001).collect()))
    assert 0 < files_read(from_table) <= days


def test_a_load_replaces_the_table_and_an_empty_one_stays_readable(spark, sf001, loaded, tmp_path):
    feed = spark.read.parquet(table_path(sf001, "feed_actions"))
    folder = str(tmp_path / "again")
    one_day = feed.where(F.to_date("time") == "2025-10-01")
    assert load_by_day(one_day, "events_test.feed_actions", folder).select("day").distinct().count() == 1
    assert load_by_day(feed.limit(0), "events_test.feed_actions", folder).count() == 0
    assert Q.feed_kpi_last_week(spark, loaded).count() == 0
