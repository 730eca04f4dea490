import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.plans import measurements as MS
from cadence.plans import product as PD
from cadence.plans import reports as R
from cadence.plans import streams as ST
from tests.oracle import assert_same, duck


def test_daily_job_rerun_replaces_partition(spark, sf001, tmp_path):
    out = str(tmp_path / "kpi")
    a = R.daily_kpi_digest_job(spark, sf001, out=out).collect()
    R.daily_kpi_digest_job(spark, sf001, "2025-11-20", out=out)
    b = R.daily_kpi_digest_job(spark, sf001, out=out).collect()
    assert sorted(a) == sorted(b) and len(a) == 7
    assert sorted(p.name for p in (tmp_path / "kpi").iterdir() if p.name.startswith("report_date=")) == [
        "report_date=2025-11-20", "report_date=2025-12-01"]
    base = {r.day: r for r in PD.feed_kpi_last_week(spark, sf001).collect()}
    digests = [r for r in b if r.digest is not None]
    assert len(digests) == 1 and digests[0].day == dt.date(2025, 11, 30)
    for r in b:
        k = base[r.day]
        assert (r.views, r.likes, r.dau, r.ctr) == (k.views, k.likes, k.dau, k.ctr)


def test_backfill_resumes(spark, sf001, tmp_path):
    out = str(tmp_path / "bf")
    R.kpi_report_backfill(spark, sf001, "2025-10-01", "2025-10-10", out=out)
    full = R.kpi_report_backfill(spark, sf001, "2025-10-01", "2025-10-20", out=out)
    assert full.select("report_date").distinct().count() == 20
    assert full.count() == full.select("report_date", "day").distinct().count()
    one = R.daily_kpi_digest_job(spark, sf001, "2025-10-15", out=str(tmp_path / "one")).drop("report_date")
    assert sorted(one.collect()) == sorted(full.where("report_date = '2025-10-15'").drop("report_date").collect())


def test_business_report(spark, sf001, tmp_path):
    got = R.business_report_job(spark, sf001, out=str(tmp_path / "biz"))
    metrics = {r.metric for r in got.select("metric").distinct().collect()}
    assert len(metrics) == 11
    life = {(r.period_start.date(), r.segment): r.value for r in got.where("metric = 'lifecycle'").collect()}
    want = {(r.week, r.status): r.num_users for r in PD.weekly_user_lifecycle(spark, sf001).collect()}
    assert life == want


def test_game_ab_job(spark, sf001, tmp_path):
    rows = MS.game_ab_test_job(spark, sf001, out=str(tmp_path / "ab")).collect()
    assert len(rows) == 3 and all(r.levene_p is not None for r in rows)
    assert all(r.reject for r in rows if 2 in (r.group1, r.group2))


def test_activity_merge(spark, sf001, tmp_path):
    out = str(tmp_path / "merge")
    got = ST.user_daily_activity_merge(spark, sf001, batch_rows=12000, out=out)
    assert_same(got, duck(sf001, ST.USER_DAILY_ACTIVITY_MERGE_SQL), ["user_id", "day"])
    again = ST.user_daily_activity_merge(spark, sf001, batch_rows=12000, out=out)
    assert again.count() == got.count()


def test_stream_ingest_and_aggregates(spark, sf001, tmp_path):
    got = ST.feed_actions_stream_ingest(spark, sf001, out=str(tmp_path / "ing"))
    assert_same(got, duck(sf001, ST.FEED_ACTIONS_STREAM_INGEST_SQL))
    again = ST.feed_actions_stream_ingest(spark, sf001, out=str(tmp_path / "ing"))
    assert again.count() == got.count()
    assert_same(ST.streaming_hourly_actions(spark, sf001, out=str(tmp_path / "h")),
                duck(sf001, ST.STREAMING_HOURLY_ACTIONS_SQL), ["hour", "action"])
    assert_same(ST.streaming_daily_active_users(spark, sf001, out=str(tmp_path / "d")),
                duck(sf001, ST.STREAMING_DAILY_ACTIVE_USERS_SQL), ["day"])
    assert got.where(F.col("action").isin("view", "like")).count() == got.count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_streaming_hourly_senders(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    out = str(tmp_path / "s")
    got = ST.streaming_hourly_senders(spark, tables, out=out)
    assert_same(got, duck(tables, ST.STREAMING_HOURLY_SENDERS_SQL), ["hour", "os"])
    again = ST.streaming_hourly_senders(spark, tables, out=out)
    assert_same(again, got.toPandas(), ["hour", "os"])


def test_activity_merge_one_batch_per_file(spark, odd_dir, tmp_path):
    import os
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    feed = spark.read.parquet(os.path.join(odd_dir, "feed_actions.parquet"))
    feed.repartition(3).write.parquet(os.path.join(folder, "feed_actions.parquet"))
    out = str(tmp_path / "merge")
    got = ST.user_daily_activity_merge(spark, folder, out=out)
    assert_same(got, duck(odd_dir, ST.USER_DAILY_ACTIVITY_MERGE_SQL), ["user_id", "day"])
    merged = spark.read.parquet(f"{out}/_merged").count()
    assert merged == len([f for f in os.listdir(os.path.join(folder, "feed_actions.parquet")) if f.endswith(".parquet")])
    again = ST.user_daily_activity_merge(spark, folder, out=out)
    assert_same(again, got.toPandas(), ["user_id", "day"])


def test_many_waiting_files_take_few_merges(spark, odd_dir, tmp_path, monkeypatch):
    folder, merges = str(tmp_path / "tables"), []
    spark.read.parquet(f"{odd_dir}/feed_actions.parquet").repartition(7).write.parquet(f"{folder}/feed_actions.parquet")
    merge = ST.merge_batch
    monkeypatch.setattr(ST, "merge_batch", lambda *args: merges.append(merge(*args)))
    got = ST.user_daily_activity_merge(spark, folder, out=str(tmp_path / "merge"))
    assert_same(got, duck(odd_dir, ST.USER_DAILY_ACTIVITY_MERGE_SQL), ["user_id", "day"])
    assert len(merges) == 3
    ST.user_daily_activity_merge(spark, folder, out=str(tmp_path / "merge"))
    assert len(merges) == 3


def test_stream_ingest_drops_repeats_across_batches(spark, odd_dir, tmp_path):
    import os

    from cadence.streaming.feed import ingest_feed
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    feed = spark.read.parquet(os.path.join(odd_dir, "feed_actions.parquet"))
    feed.repartition(3).write.parquet(os.path.join(folder, "feed_actions.parquet"))
    out = str(tmp_path / "ing")
    clean, _ = ingest_feed(spark, folder, out, max_files=1)
    got = spark.read.parquet(clean).select("user_id", "post_id", "action", "time", "os", "event_date")
    assert_same(got, duck(odd_dir, ST.FEED_ACTIONS_STREAM_INGEST_SQL))
    ingest_feed(spark, folder, out, max_files=1)
    assert spark.read.parquet(clean).count() == got.count()
