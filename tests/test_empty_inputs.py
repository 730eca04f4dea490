"""Jobs on inputs without rows leave empty, readable tables, and work when rows arrive later."""

import shutil

import pytest

from cadence.plans import measurements, product, reports, retail, streams
from cadence.sources.tables import SCHEMAS

JOBS = [
    reports.kpi_report_backfill, measurements.measurements_clean_load, retail.retail_lines_clean_load, streams.user_daily_activity_merge,
    streams.feed_actions_stream_ingest, measurements.game_ab_test_job, product.event_tables_daily_load]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_rows(spark, empty_dir, tmp_path, job):
    found = job(spark, empty_dir, out=str(tmp_path / "out"))
    assert found.count() == 0 and found.columns == job(spark, empty_dir, out=str(tmp_path / "again")).columns


def test_rows_that_arrive_after_an_empty_start(spark, empty_dir, sf001, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    shutil.copytree(f"{empty_dir}/feed_actions.parquet", tables / "feed_actions.parquet")
    assert streams.feed_actions_stream_ingest(spark, str(tables), out).count() == 0
    shutil.copy(f"{sf001}/feed_actions.parquet", tables / "feed_actions.parquet" / "new.parquet")
    later = streams.feed_actions_stream_ingest(spark, str(tables), out).count()
    assert later == streams.feed_actions_stream_ingest(spark, sf001, str(tmp_path / "at once")).count() > 0
