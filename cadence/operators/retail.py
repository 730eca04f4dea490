"""Online-shop invoice lines: typing, revenue calendars and exploration.

``with_calendar`` types a raw export once (parsed time, revenue and
calendar parts) and every analysis is a grouped aggregate on top of it.
Analyses of whole-calendar tables (weekly or daily totals) work on inputs
whose size is fixed by the calendar, so their box statistics use a single
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.cleaning import parse_timestamp
from cadence.operators.quantiles import exact_quantiles
from cadence.operators.stats import box_stats, describe, histogram, with_totals

INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def is_cancelled(invoice: str = "InvoiceNo") -> F.Column:
    """A line is cancelled when its invoice number does not start with '5'."""
    return ~F.col(invoice).startswith("5")


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add ``invoice_ts, revenue, invoice_date, year, quarter, month, iso_week, day, weekday``."""
    ts = parse_timestamp("InvoiceDate", INVOICE_DATE_FORMAT)
    out = lines.withColumn("invoice_ts", ts).withColumn("invoice_date", F.to_date("invoice_ts"))
    d = F.col("invoice_date")
    return out.withColumns({
        "revenue": F.col("Quantity") * F.col("UnitPrice"),
        "year": F.year(d), "quarter": F.quarter(d), "month": F.month(d),
        "iso_week": F.weekofyear(d), "day": F.dayofmonth(d), "weekday": F.weekday(d),
    })


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed clean lines and quarantined raw lines (bad date, missing quantity or price)."""
    typed = with_calendar(lines)
    ok = F.col("invoice_ts").isNotNull() & F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()
    reason = (F.when(F.col("invoice_ts").isNull(), F.lit("unparsable InvoiceDate"))
              .when(F.col("Quantity").isNull(), F.lit("missing Quantity"))
              .otherwise(F.lit("missing UnitPrice")))
    bad = typed.where(~ok).select(*lines.columns, reason.alias("reason"))
    clean = typed.where(ok).select(
        F.col("InvoiceNo").alias("invoice_no"), F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"), F.col("Quantity").alias("quantity"), "invoice_ts",
        F.col("UnitPrice").alias("unit_price"), F.coalesce("CustomerID", F.lit(0)).alias("customer_id"),
        F.col("Country").alias("country"), "revenue", "invoice_date", "year", "quarter", "month",
        "iso_week", "day", "weekday", is_cancelled().alias("is_cancelled"))
    return clean, bad


def dated(lines: DataFrame) -> DataFrame:
    return with_calendar(lines).where(F.col("invoice_date").isNotNull())


def price_variants(lines: DataFrame) -> DataFrame:
    sales = lines.where(F.col("InvoiceNo").startswith("5"))
    g = sales.groupBy(F.col("StockCode").alias("stock_code")).agg(
        F.count_distinct("UnitPrice").alias("distinct_prices"), F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"), F.count(F.lit(1)).alias("lines"))
    return g.where(F.col("distinct_prices") >= 2)


def weekly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per (calendar year, ISO week); returns netted in."""
    return dated(lines).groupBy(F.col("year"), F.col("iso_week").alias("week")).agg(
        F.sum("revenue").alias("revenue"))


def rolling_rows_mean(df: DataFrame, value: str, order: list[str], n: int = 4, out: str = "ma") -> DataFrame:
    """Mean of this row and the n-1 rows before it in ``order``; NULL for the first n-1 rows.

    The window has no partition key, so use it on calendar-sized tables only.
    """
    w = Window.orderBy(*order)
    frame = w.rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.when(F.row_number().over(w) >= n, F.avg(value).over(frame)))


def revenue_by(lines: DataFrame, part: str) -> DataFrame:
    return dated(lines).groupBy(part).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))


def quarter_week_distribution(lines: DataFrame) -> DataFrame:
    weekly = dated(lines).groupBy("quarter", "iso_week").agg(F.sum("revenue").alias("total"))
    box = box_stats(weekly, "total", ["quarter"], method="buffer")
    means = weekly.groupBy("quarter").agg(F.count(F.lit(1)).alias("weeks"), F.avg("total").alias("mean"))
    return means.join(box, "quarter").select(
        "quarter", "weeks", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def daily_drilldown(lines: DataFrame, year: int, quarter: int, week: int) -> DataFrame:
    d = dated(lines).where((F.col("year") == year) & (F.col("quarter") == quarter) & (F.col("iso_week") == week))
    return d.groupBy("invoice_date").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"))


def split_weeks(lines: DataFrame) -> DataFrame:
    d = dated(lines).withColumn("week_start", F.trunc("invoice_date", "week"))
    g = d.groupBy("week_start").agg(
        F.count_distinct("year", "quarter").alias("_yq"),
        F.sort_array(F.collect_set("quarter")).alias("quarters"),
        F.count_distinct("invoice_date").alias("days"))
    return g.where(F.col("_yq") >= 2).select("week_start", "quarters", "days")


def weekday_coverage(lines: DataFrame) -> DataFrame:
    """Exactly seven rows: lines and distinct dates per weekday, zeros included."""
    g = dated(lines).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_date").alias("dates"))
    spine = lines.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    return spine.join(F.broadcast(g), "weekday", "left").select(
        "weekday", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("dates", F.lit(0)).alias("dates"))


def weekday_quarter_box(lines: DataFrame) -> DataFrame:
    daily = dated(lines).groupBy("invoice_date", "weekday", "quarter").agg(F.sum("revenue").alias("total"))
    box = box_stats(daily, "total", ["weekday", "quarter"], method="buffer")
    return box.select("weekday", "quarter", F.col("n").alias("days"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def monthly_dashboard(lines: DataFrame, by_year: bool = False) -> DataFrame:
    """Customers, anonymous share, lines, mean line revenue, lines per customer, assortment."""
    keys = ["year", "month"] if by_year else ["month"]
    g = dated(lines).groupBy(*keys).agg(
        F.count_distinct("CustomerID").alias("customers"),
        (F.count_if(F.col("CustomerID").isNull()) / F.count(F.lit(1))).alias("anonymous_share"),
        F.count(F.lit(1)).alias("lines"),
        F.avg("revenue").alias("mean_line_revenue"),
        F.count_distinct("StockCode").alias("assortment"))
    return g.select(*keys, "customers", "anonymous_share", "lines", "mean_line_revenue",
                    F.try_divide(F.col("lines").cast("double"), F.col("customers").cast("double")).alias("lines_per_customer"),
                    "assortment")


def revenue_by_country_month(lines: DataFrame) -> DataFrame:
    """Revenue, lines and known customers per country and calendar month.

    ``revenue_share`` is the country's part of that month's revenue; the
    window runs over the grouped table (countries x months), not the lines.
    """
    g = dated(lines).groupBy(F.col("Country").alias("country"), "year", "month").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("CustomerID").alias("customers"))
    month = Window.partitionBy("year", "month")
    return g.select("country", "year", "month", "revenue", "lines", "customers",
                    F.try_divide(F.col("revenue"), F.sum("revenue").over(month)).alias("revenue_share"))


def approx_percentiles(lines: DataFrame, value: str, by: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles per group; rank error at most n / accuracy."""
    arr = F.percentile_approx(F.col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
    g = lines.where(F.col(value).isNotNull()).groupBy(by).agg(arr.alias("_v"))
    return g.select(F.col(by).alias(by.lower()), F.posexplode("_v").alias("_i", "value")).select(
        by.lower(), F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), "value")


def invoice_classes(lines: DataFrame) -> DataFrame:
    g = lines.groupBy(F.substring("InvoiceNo", 1, 1).alias("prefix")).agg(F.count(F.lit(1)).alias("lines"))
    tot = g.agg(F.sum("lines").alias("_all"))
    return with_totals(g, tot).select(
        "prefix", (F.col("prefix") != "5").alias("is_cancelled"), "lines",
        (F.col("lines") / F.col("_all")).alias("share"))


def segments_without_cancellations(lines: DataFrame) -> DataFrame:
    d = with_calendar(lines).withColumn("_c", is_cancelled()).withColumn(
        "month", F.date_format("invoice_ts", "yyyy-MM"))
    countries = d.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_c").alias("_k")).where(F.col("_k") == 0)
    months = d.where(F.col("month").isNotNull()).groupBy(F.col("Country").alias("country"), "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_c").alias("_k")).where(F.col("_k") == 0)
    return countries.select("country", F.lit(None).cast("string").alias("month"), "lines").unionByName(
        months.select("country", "month", "lines"))


def unknown_audit(lines: DataFrame) -> DataFrame:
    u = F.col("Country") == "Unspecified"
    anon = F.col("CustomerID").isNull()
    return lines.agg(
        F.count_if(u).cast("long").alias("unspecified_lines"),
        F.count_if(u & anon).cast("long").alias("unspecified_anonymous_lines"),
        F.count_if(anon).cast("long").alias("anonymous_lines"))


def _mode(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v"))).alias("_m"))


def tail_profile_price(lines: DataFrame, p: float = 0.99) -> DataFrame:
    """Exact p-quantile of UnitPrice and a profile of the lines strictly above it."""
    thr = exact_quantiles(lines, "UnitPrice", [p]).select(F.col("quantile").alias("threshold"))
    above = with_totals(lines, thr).where(F.col("UnitPrice") > F.col("threshold"))
    stats = above.agg(
        F.count(F.lit(1)).alias("lines_above"), F.min("UnitPrice").alias("min_above"),
        F.max("UnitPrice").alias("max_above"), F.count_distinct("StockCode").alias("distinct_codes_above"))
    mode = _mode(above, "UnitPrice").select(F.col("_m.v").alias("mode_price"))
    return with_totals(with_totals(thr, stats), mode).select(
        "threshold", "lines_above", "mode_price", "min_above", "max_above", "distinct_codes_above")


def tail_profile_quantity(lines: DataFrame, p: float = 0.95) -> DataFrame:
    thr = exact_quantiles(lines, "Quantity", [p]).select(F.col("quantile").alias("threshold"))
    flagged = with_totals(lines, thr)
    stats = flagged.agg(
        F.count_if(F.col("Quantity") > F.col("threshold")).alias("lines_above"),
        F.max(F.when(F.col("Quantity") > F.col("threshold"), F.col("Quantity"))).alias("max_quantity"),
        F.count(F.lit(1)).alias("_all"))
    mode = _mode(flagged.where(F.col("Quantity") > F.col("threshold")), "Quantity").select(
        F.col("_m.v").alias("mode_quantity"))
    return with_totals(with_totals(thr, stats), mode).select(
        "threshold", F.col("lines_above").cast("long"), F.col("mode_quantity").cast("long"),
        F.col("max_quantity").cast("long"), (F.col("lines_above") / F.col("_all")).alias("share_above"))


BANDS = [("over_1000", 1000.0, None, False), ("over_5000", 5000.0, None, False),
         ("from_18_to_999.999", 18.0, 999.999, True)]


def price_bands(lines: DataFrame, bands=BANDS) -> DataFrame:
    """Lines, distinct codes and quantities per price band; each line may fall into several bands."""
    p = F.col("UnitPrice")
    tags = []
    for name, lo, hi, closed in bands:
        cond = (p >= lo) if closed else (p > lo)
        if hi is not None:
            cond = cond & (p <= hi)
        tags.append(F.when(cond, F.lit(name)))
    tagged = lines.select(F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("band"),
                          "StockCode", "Quantity")
    g = tagged.groupBy("band").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("StockCode").alias("distinct_codes"),
        F.sort_array(F.collect_set("Quantity")).alias("quantities"), F.sum("Quantity").alias("total_quantity"))
    spine = lines.sparkSession.createDataFrame([(b[0],) for b in bands], "band string")
    return spine.join(F.broadcast(g), "band", "left").select(
        "band", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("distinct_codes", F.lit(0)).cast("long").alias("distinct_codes"),
        F.coalesce("quantities", F.array().cast("array<bigint>")).alias("quantities"),
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"))


def band_exclusive_codes(lines: DataFrame, lo: float = 18.0, hi: float = 999.999) -> DataFrame:
    """Codes with lines inside (lo, hi) and no line at or below lo, in one grouped pass."""
    p = F.col("UnitPrice")
    inside = (p > lo) & (p < hi)
    g = lines.groupBy(F.col("StockCode").alias("stock_code")).agg(
        F.count_if(inside).alias("lines"), F.count_if(p <= lo).alias("_low"),
        F.sort_array(F.collect_set(F.when(inside, p))).alias("prices"))
    return g.where((F.col("lines") > 0) & (F.col("_low") == 0)).select(
        "stock_code", F.col("lines").cast("long"), "prices", F.size("prices").cast("long").alias("distinct_prices"))


def top_countries(lines: DataFrame, k: int = 20) -> DataFrame:
    """Countries ranked by lines; share and running share (window over one row per country)."""
    g = lines.groupBy(F.col("Country").alias("country")).agg(F.count(F.lit(1)).alias("lines"))
    tot = g.agg(F.sum("lines").alias("_all"))
    w = Window.orderBy(F.col("lines").desc(), F.col("country"))
    ranked = with_totals(g, tot).withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.withColumn("share", F.col("lines") / F.col("_all")).withColumn(
        "cum_share", F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.where(F.col("rank") <= k).select("rank", "country", "lines", "share", "cum_share")


def known_anonymous_describe(lines: DataFrame) -> DataFrame:
    seg = F.when(F.col("CustomerID").isNotNull(), F.lit("known")).otherwise(F.lit("anonymous"))
    long = lines.select(seg.alias("segment"), F.explode(F.array(
        F.struct(F.lit("UnitPrice").alias("measure"), F.col("UnitPrice").cast("double").alias("v")),
        F.struct(F.lit("Quantity").alias("measure"), F.col("Quantity").cast("double").alias("v")),
    )).alias("_s")).select("segment", "_s.measure", "_s.v")
    return describe(long, "v", ["segment", "measure"])


def log_price_histogram(lines: DataFrame, bins: int = 30) -> DataFrame:
    pos = lines.where(F.col("UnitPrice") > 0).select(F.log("UnitPrice").alias("v"))
    return histogram(pos, "v", bins)
