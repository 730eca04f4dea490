"""Online-shop exploration over the invoice-line export.

Revenue of a line is ``Quantity * UnitPrice`` (cancellations negative);
dates come from ``InvoiceDate`` read as ``M/D/YYYY H:MM``. ISO weeks are
paired with the calendar year on purpose, so 2023-01-01 is (2023, 52).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import retail as R
from cadence.operators.baskets import frequent_pairs
from cadence.operators.returns import matched_cancellations
from cadence.session import output_dir
from cadence.sources.sinks import replace_table
from cadence.sources.tables import read_csv, read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "retail_lines")


DATED_LINES_CTE = """
WITH l AS (
  SELECT *, Quantity * UnitPrice AS revenue,
         CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS d
  FROM retail_lines
), dl AS (
  SELECT *, CAST(year(d) AS INTEGER) AS yr, CAST(quarter(d) AS INTEGER) AS qtr, CAST(month(d) AS INTEGER) AS mon,
         CAST(weekofyear(d) AS INTEGER) AS wk, CAST(isodow(d) - 1 AS INTEGER) AS wd
  FROM l WHERE d IS NOT NULL
)
"""


def retail_lines_clean_load(
    spark: SparkSession, tables_dir: str, out: str | None = None, csv: str | None = None, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Type the raw export, quarantine bad lines and publish by year and month.

    With ``csv``, the lines come from that headed export instead of the stored table.
    """
    out = out or output_dir(spark, "retail_lines_clean_load", tables_dir)
    lines = read_csv(spark, csv, "retail_lines", encoding) if csv else _lines(spark, tables_dir)
    clean, bad = R.split_lines(lines)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    replace_table(clean, f"{out}/clean", ["year", "month"])
    cols = ["invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id",
            "country", "revenue", "invoice_date", "year", "quarter", "month", "iso_week", "day", "weekday",
            "is_cancelled"]
    return spark.read.schema(clean.schema).parquet(f"{out}/clean").select(*cols)


RETAIL_LINES_CLEAN_LOAD_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description, Quantity AS quantity,
       ts AS invoice_ts, UnitPrice AS unit_price, coalesce(CustomerID, 0) AS customer_id, Country AS country,
       Quantity * UnitPrice AS revenue, CAST(ts AS DATE) AS invoice_date, CAST(year(ts) AS INTEGER) AS year,
       CAST(quarter(ts) AS INTEGER) AS quarter, CAST(month(ts) AS INTEGER) AS month,
       CAST(weekofyear(ts) AS INTEGER) AS iso_week, CAST(day(ts) AS INTEGER) AS day,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday, NOT starts_with(InvoiceNo, '5') AS is_cancelled
FROM (SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts FROM retail_lines)
WHERE ts IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
"""


def stock_code_price_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes sold at two or more unit prices."""
    return R.price_variants(_lines(spark, tables_dir))


STOCK_CODE_PRICE_VARIANTS_SQL = """
SELECT StockCode AS stock_code, count(DISTINCT UnitPrice) AS distinct_prices, min(UnitPrice) AS min_price,
       max(UnitPrice) AS max_price, count(*) AS lines
FROM retail_lines WHERE starts_with(InvoiceNo, '5') GROUP BY 1 HAVING count(DISTINCT UnitPrice) >= 2
"""


def weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar year and ISO week."""
    return R.weekly_revenue(_lines(spark, tables_dir))


WEEKLY_REVENUE_SQL = DATED_LINES_CTE + """
SELECT yr AS year, wk AS week, sum(revenue) AS revenue FROM dl GROUP BY 1, 2
"""


def smoothed_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue with a four-row moving mean."""
    weekly = R.weekly_revenue(_lines(spark, tables_dir))
    return R.rolling_rows_mean(weekly, "revenue", ["year", "week"], 4, "revenue_ma4")


SMOOTHED_WEEKLY_REVENUE_SQL = WEEKLY_REVENUE_SQL.replace(
    "SELECT yr AS year, wk AS week, sum(revenue) AS revenue FROM dl GROUP BY 1, 2",
    """, w AS (SELECT yr AS year, wk AS week, sum(revenue) AS revenue FROM dl GROUP BY 1, 2)
SELECT year, week, revenue,
       CASE WHEN row_number() OVER (ORDER BY year, week) >= 4
            THEN avg(revenue) OVER (ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) END AS revenue_ma4
FROM w""")


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per weekday (Monday 0)."""
    return R.revenue_by(_lines(spark, tables_dir), "weekday")


REVENUE_BY_WEEKDAY_SQL = DATED_LINES_CTE + """
SELECT wd AS weekday, sum(revenue) AS revenue, count(*) AS lines FROM dl GROUP BY 1
"""


def revenue_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines per quarter, years pooled."""
    return R.revenue_by(_lines(spark, tables_dir), "quarter")


REVENUE_BY_QUARTER_SQL = DATED_LINES_CTE + """
SELECT qtr AS quarter, sum(revenue) AS revenue, count(*) AS lines FROM dl GROUP BY 1
"""


def quarter_week_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of weekly revenue within each quarter."""
    return R.quarter_week_distribution(_lines(spark, tables_dir))


QUARTER_WEEK_DISTRIBUTION_SQL = DATED_LINES_CTE + """
, t AS (SELECT qtr AS quarter, wk, sum(revenue) AS total FROM dl GROUP BY 1, 2),
q AS (SELECT quarter, count(*) AS weeks, avg(total) AS mean, quantile_cont(total, 0.25) AS q1,
             quantile_cont(total, 0.5) AS median, quantile_cont(total, 0.75) AS q3 FROM t GROUP BY 1)
SELECT q.quarter, weeks, mean, q1, median, q3,
       min(total) FILTER (WHERE total >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(total) FILTER (WHERE total <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN t ON q.quarter = t.quarter GROUP BY ALL
"""


def daily_revenue_drilldown(
    spark: SparkSession, tables_dir: str, year: int = 2023, quarter: int = 4, week: int = 48
) -> DataFrame:
    """Revenue, lines and invoices per day of one chosen week."""
    return R.daily_drilldown(_lines(spark, tables_dir), year, quarter, week)


DAILY_REVENUE_DRILLDOWN_SQL = DATED_LINES_CTE + """
SELECT d AS invoice_date, sum(revenue) AS revenue, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM dl WHERE yr = 2023 AND qtr = 4 AND wk = 48 GROUP BY 1
"""


def weeks_split_across_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday-based weeks whose trading days fall into two quarters."""
    return R.split_weeks(_lines(spark, tables_dir))


WEEKS_SPLIT_ACROSS_QUARTERS_SQL = DATED_LINES_CTE + """
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, list_sort(list_distinct(list(qtr))) AS quarters,
       count(DISTINCT d) AS days
FROM dl GROUP BY 1 HAVING count(DISTINCT (yr, qtr)) >= 2
"""


def weekday_calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and trading dates for each of the seven weekdays."""
    return R.weekday_coverage(_lines(spark, tables_dir))


WEEKDAY_CALENDAR_COVERAGE_SQL = DATED_LINES_CTE + """
, g AS (SELECT wd, count(*) AS lines, count(DISTINCT d) AS dates FROM dl GROUP BY 1)
SELECT CAST(s.wd AS INTEGER) AS weekday, coalesce(g.lines, 0) AS lines, coalesce(g.dates, 0) AS dates
FROM range(7) s(wd) LEFT JOIN g ON g.wd = s.wd
"""


def weekday_quarter_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of daily revenue per weekday and quarter."""
    return R.weekday_quarter_box(_lines(spark, tables_dir))


WEEKDAY_QUARTER_BOX_STATS_SQL = DATED_LINES_CTE + """
, t AS (SELECT d, wd, qtr, sum(revenue) AS total FROM dl GROUP BY 1, 2, 3),
q AS (SELECT wd, qtr, count(*) AS days, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
             quantile_cont(total, 0.75) AS q3 FROM t GROUP BY 1, 2)
SELECT q.wd AS weekday, q.qtr AS quarter, days, q1, median, q3,
       min(total) FILTER (WHERE total >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(total) FILTER (WHERE total <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN t ON q.wd = t.wd AND q.qtr = t.qtr GROUP BY ALL
"""


def retail_monthly_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly customers, anonymous share, lines, mean line revenue, lines per customer, assortment."""
    return R.monthly_dashboard(_lines(spark, tables_dir))


RETAIL_MONTHLY_DASHBOARD_SQL = DATED_LINES_CTE + """
SELECT mon AS month, count(DISTINCT CustomerID) AS customers,
       count(*) FILTER (WHERE CustomerID IS NULL) / count(*) AS anonymous_share, count(*) AS lines,
       avg(revenue) AS mean_line_revenue,
       count(*) / nullif(count(DISTINCT CustomerID), 0) AS lines_per_customer,
       count(DISTINCT StockCode) AS assortment
FROM dl GROUP BY 1
"""


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, lines, known customers and share of the month's revenue per country and month."""
    return R.revenue_by_country_month(_lines(spark, tables_dir))


REVENUE_BY_COUNTRY_MONTH_SQL = DATED_LINES_CTE + """
SELECT Country AS country, yr AS year, mon AS month, sum(revenue) AS revenue, count(*) AS lines,
       count(DISTINCT CustomerID) AS customers,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY yr, mon), 0) AS revenue_share
FROM dl GROUP BY 1, 2, 3
"""


def approx_price_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price percentiles per country with rank error at most n/10000."""
    return R.approx_percentiles(_lines(spark, tables_dir), "UnitPrice", "Country",
                                [0.01, 0.25, 0.5, 0.75, 0.95, 0.99])


def invoice_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and share by first character of the invoice number."""
    return R.invoice_classes(_lines(spark, tables_dir))


INVOICE_CLASS_SHARES_SQL = """
SELECT substr(InvoiceNo, 1, 1) AS prefix, substr(InvoiceNo, 1, 1) <> '5' AS is_cancelled, count(*) AS lines,
       count(*) / sum(count(*)) OVER () AS share
FROM retail_lines GROUP BY 1
"""


def countries_without_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and country-months without any cancelled line."""
    return R.segments_without_cancellations(_lines(spark, tables_dir))


COUNTRIES_WITHOUT_CANCELLATIONS_SQL = """
WITH l AS (SELECT *, NOT starts_with(InvoiceNo, '5') AS c,
                  strftime(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), '%Y-%m') AS month FROM retail_lines)
SELECT Country AS country, CAST(NULL AS VARCHAR) AS month, count(*) AS lines FROM l GROUP BY 1
HAVING count(*) FILTER (WHERE c) = 0
UNION ALL
SELECT Country, month, count(*) FROM l WHERE month IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE c) = 0
"""


def unknown_country_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with an unspecified country, those also anonymous, and all anonymous lines."""
    return R.unknown_audit(_lines(spark, tables_dir))


UNKNOWN_COUNTRY_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE Country = 'Unspecified') AS unspecified_lines,
       count(*) FILTER (WHERE Country = 'Unspecified' AND CustomerID IS NULL) AS unspecified_anonymous_lines,
       count(*) FILTER (WHERE CustomerID IS NULL) AS anonymous_lines
FROM retail_lines
"""


def price_tail_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 99th percentile of unit price and the lines above it."""
    return R.tail_profile_price(_lines(spark, tables_dir), 0.99)


PRICE_TAIL_PROFILE_SQL = """
WITH t AS (SELECT quantile_cont(UnitPrice, 0.99) AS threshold FROM retail_lines),
a AS (SELECT l.* FROM retail_lines l, t WHERE l.UnitPrice > t.threshold),
m AS (SELECT UnitPrice AS mode_price FROM a GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT t.threshold, (SELECT count(*) FROM a) AS lines_above, (SELECT mode_price FROM m) AS mode_price,
       (SELECT min(UnitPrice) FROM a) AS min_above, (SELECT max(UnitPrice) FROM a) AS max_above,
       (SELECT count(DISTINCT StockCode) FROM a) AS distinct_codes_above
FROM t
"""


def quantity_tail_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 95th percentile of quantity and the lines above it."""
    return R.tail_profile_quantity(_lines(spark, tables_dir), 0.95)


QUANTITY_TAIL_PROFILE_SQL = """
WITH t AS (SELECT quantile_cont(Quantity, 0.95) AS threshold FROM retail_lines),
a AS (SELECT l.* FROM retail_lines l, t WHERE l.Quantity > t.threshold),
m AS (SELECT Quantity AS mode_quantity FROM a GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT t.threshold, (SELECT count(*) FROM a) AS lines_above, (SELECT mode_quantity FROM m) AS mode_quantity,
       (SELECT max(Quantity) FROM a) AS max_quantity,
       (SELECT count(*) FROM a) / (SELECT count(*) FROM retail_lines) AS share_above
FROM t
"""


def price_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, codes and quantities in the expensive price bands."""
    return R.price_bands(_lines(spark, tables_dir))


PRICE_BAND_PROFILE_SQL = """
WITH b(band, lo, hi, closed) AS (VALUES ('over_1000', 1000.0, NULL, false), ('over_5000', 5000.0, NULL, false),
                                        ('from_18_to_999.999', 18.0, 999.999, true)),
j AS (SELECT b.band, l.StockCode, l.Quantity FROM b JOIN retail_lines l
      ON (CASE WHEN b.closed THEN l.UnitPrice >= b.lo ELSE l.UnitPrice > b.lo END)
         AND (b.hi IS NULL OR l.UnitPrice <= b.hi))
SELECT b.band, count(j.band) AS lines, count(DISTINCT j.StockCode) AS distinct_codes,
       coalesce(list_sort(list_distinct(list(j.Quantity) FILTER (WHERE j.Quantity IS NOT NULL))), []) AS quantities,
       coalesce(sum(j.Quantity), 0) AS total_quantity
FROM b LEFT JOIN j ON b.band = j.band GROUP BY b.band
"""


def band_exclusive_stock_codes(spark: SparkSession, tables_dir: str, lo: float = 18.0, hi: float = 999.999) -> DataFrame:
    """Codes sold inside (lo, hi) and never at or below lo."""
    return R.band_exclusive_codes(_lines(spark, tables_dir), lo, hi)


BAND_EXCLUSIVE_STOCK_CODES_SQL = """
SELECT StockCode AS stock_code, count(*) FILTER (WHERE UnitPrice > 18 AND UnitPrice < 999.999) AS lines,
       list_sort(list_distinct(list(UnitPrice) FILTER (WHERE UnitPrice > 18 AND UnitPrice < 999.999))) AS prices,
       count(DISTINCT UnitPrice) FILTER (WHERE UnitPrice > 18 AND UnitPrice < 999.999) AS distinct_prices
FROM retail_lines GROUP BY 1
HAVING count(*) FILTER (WHERE UnitPrice > 18 AND UnitPrice < 999.999) > 0
   AND count(*) FILTER (WHERE UnitPrice <= 18) = 0
"""


def top_countries_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty countries with most lines, with share and running share."""
    return R.top_countries(_lines(spark, tables_dir), 20)


TOP_COUNTRIES_SHARE_SQL = """
WITH g AS (SELECT Country AS country, count(*) AS lines FROM retail_lines GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY lines DESC, country) AS INTEGER) AS rank, country, lines,
             lines / sum(lines) OVER () AS share FROM g)
SELECT rank, country, lines, share, sum(share) OVER (ORDER BY rank) AS cum_share FROM r QUALIFY rank <= 20
"""


def known_vs_anonymous_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe tables of price and quantity for known and anonymous lines."""
    return R.known_anonymous_describe(_lines(spark, tables_dir))


KNOWN_VS_ANONYMOUS_DESCRIBE_SQL = """
WITH l AS (
  SELECT CASE WHEN CustomerID IS NOT NULL THEN 'known' ELSE 'anonymous' END AS segment, 'UnitPrice' AS measure,
         CAST(UnitPrice AS DOUBLE) AS v FROM retail_lines
  UNION ALL
  SELECT CASE WHEN CustomerID IS NOT NULL THEN 'known' ELSE 'anonymous' END, 'Quantity', CAST(Quantity AS DOUBLE)
  FROM retail_lines
)
SELECT segment, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1, 2 HAVING count(v) > 0
"""


def log_price_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of log unit price over positive prices."""
    return R.log_price_histogram(_lines(spark, tables_dir), bins)


def cancelled_line_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cancelled line with the sale it reverses, so that returns count for the month they came from."""
    return matched_cancellations(_lines(spark, tables_dir))


CANCELLED_LINE_MATCHING_SQL = """
WITH l AS (SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS line_time FROM retail_lines),
c AS (
  SELECT DISTINCT InvoiceNo AS cancel_invoice, StockCode AS stock_code, CustomerID AS customer_id, line_time AS cancelled_at, -Quantity AS units
  FROM l WHERE InvoiceNo LIKE 'C%' AND Quantity < 0
), s AS (SELECT InvoiceNo, StockCode, CustomerID, line_time, Quantity FROM l WHERE InvoiceNo LIKE '5%')
SELECT c.*, InvoiceNo AS sale_invoice, line_time AS sold_at, date_diff('day', CAST(line_time AS DATE), CAST(cancelled_at AS DATE)) AS days_to_return
FROM c LEFT JOIN s ON customer_id = CustomerID AND stock_code = StockCode AND Quantity >= units AND line_time < cancelled_at
QUALIFY row_number() OVER (PARTITION BY cancel_invoice, stock_code, customer_id, cancelled_at, units ORDER BY line_time DESC, InvoiceNo) = 1
"""


def stock_code_pairs(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products bought together in at least ``min_support`` of all sale invoices."""
    return frequent_pairs(_lines(spark, tables_dir), min_support)


STOCK_CODE_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines WHERE InvoiceNo LIKE '5%'),
t AS (SELECT count(DISTINCT InvoiceNo) AS n FROM i),
c AS (SELECT StockCode, count(*) AS n FROM i GROUP BY 1),
p AS (
  SELECT a.StockCode AS code_a, b.StockCode AS code_b, count(*) AS invoices
  FROM i a JOIN i b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY 1, 2
)
SELECT code_a, code_b, invoices, invoices / t.n AS support, invoices / ca.n AS confidence_ab, invoices / cb.n AS confidence_ba,
       (invoices / t.n) / ((ca.n / t.n) * (cb.n / t.n)) AS lift
FROM p, t, c ca, c cb WHERE ca.StockCode = code_a AND cb.StockCode = code_b AND invoices / t.n >= 0.01
"""
