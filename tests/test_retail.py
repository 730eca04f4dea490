import math

import pytest
from pyspark.sql import functions as F

from cadence.plans import retail as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.stock_code_price_variants, Q.STOCK_CODE_PRICE_VARIANTS_SQL, ["stock_code"]),
    (Q.weekly_revenue, Q.WEEKLY_REVENUE_SQL, ["year", "week"]),
    (Q.smoothed_weekly_revenue, Q.SMOOTHED_WEEKLY_REVENUE_SQL, ["year", "week"]),
    (Q.revenue_by_weekday, Q.REVENUE_BY_WEEKDAY_SQL, ["weekday"]),
    (Q.revenue_by_quarter, Q.REVENUE_BY_QUARTER_SQL, ["quarter"]),
    (Q.quarter_week_distribution, Q.QUARTER_WEEK_DISTRIBUTION_SQL, ["quarter"]),
    (Q.daily_revenue_drilldown, Q.DAILY_REVENUE_DRILLDOWN_SQL, ["invoice_date"]),
    (Q.weeks_split_across_quarters, Q.WEEKS_SPLIT_ACROSS_QUARTERS_SQL, ["week_start"]),
    (Q.weekday_calendar_coverage, Q.WEEKDAY_CALENDAR_COVERAGE_SQL, ["weekday"]),
    (Q.weekday_quarter_box_stats, Q.WEEKDAY_QUARTER_BOX_STATS_SQL, ["weekday", "quarter"]),
    (Q.retail_monthly_dashboard, Q.RETAIL_MONTHLY_DASHBOARD_SQL, ["month"]),
    (Q.revenue_by_country_month, Q.REVENUE_BY_COUNTRY_MONTH_SQL, ["country", "year", "month"]),
    (Q.invoice_class_shares, Q.INVOICE_CLASS_SHARES_SQL, ["prefix"]),
    (Q.countries_without_cancellations, Q.COUNTRIES_WITHOUT_CANCELLATIONS_SQL, ["country", "month"]),
    (Q.unknown_country_audit, Q.UNKNOWN_COUNTRY_AUDIT_SQL, None),
    (Q.price_tail_profile, Q.PRICE_TAIL_PROFILE_SQL, None),
    (Q.quantity_tail_profile, Q.QUANTITY_TAIL_PROFILE_SQL, None),
    (Q.price_band_profile, Q.PRICE_BAND_PROFILE_SQL, ["band"]),
    (Q.band_exclusive_stock_codes, Q.BAND_EXCLUSIVE_STOCK_CODES_SQL, ["stock_code"]),
    (Q.top_countries_share, Q.TOP_COUNTRIES_SHARE_SQL, ["rank"]),
    (Q.known_vs_anonymous_describe, Q.KNOWN_VS_ANONYMOUS_DESCRIBE_SQL, ["segment", "measure"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, key, which):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), duck(tables, sql), key, rtol=1e-9, atol=1e-6)


def test_clean_load(spark, sf001, tmp_path):
    got = Q.retail_lines_clean_load(spark, sf001, out=str(tmp_path / "r"))
    assert_same(got, duck(sf001, Q.RETAIL_LINES_CLEAN_LOAD_SQL))
    assert any(p.name.startswith("year=") for p in (tmp_path / "r" / "clean").iterdir())


def test_approx_percentile_rank_bound(spark, sf001):
    est = Q.approx_price_percentiles(spark, sf001)
    lines = Q._lines(spark, sf001).select(F.col("Country").alias("country"), "UnitPrice")
    ranks = lines.join(est, "country").groupBy("country", "p", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("UnitPrice") < F.col("value")).alias("below"),
        F.count_if(F.col("UnitPrice") <= F.col("value")).alias("at_or_below"))
    for r in ranks.collect():
        # The value occupies ranks below+1 .. at_or_below; one of them must be within the bound.
        target = r.p * r.n
        slack = 0.001 * r.n + 1
        assert r.below + 1 - slack <= target <= r.at_or_below + slack, r


def test_log_histogram_counts(spark, sf001):
    rows = Q.log_price_histogram(spark, sf001).collect()
    used = duck(sf001, "SELECT count(*) AS n FROM retail_lines WHERE UnitPrice > 0")["n"][0]
    assert sum(r["count"] for r in rows) == used and len(rows) == 30
    lo = duck(sf001, "SELECT ln(min(UnitPrice)) AS a FROM retail_lines WHERE UnitPrice > 0")["a"][0]
    assert math.isclose(min(r.lower for r in rows), lo, rel_tol=1e-12)
