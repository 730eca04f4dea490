"""Products bought together: frequent pairs of stock codes over sale invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import materialize


def frequent_pairs(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of stock codes that at least ``min_support`` of all baskets hold, with confidence and lift.

    A pair is no more frequent than its rarer code, so codes below the threshold
    go before pairs are made. What is left of a basket is bounded however large
    it was: at most ``codes per basket / min_support`` codes pass. Pairs are
    counted inside the tasks before they are shuffled.
    """
    items = materialize(lines.where(F.col("InvoiceNo").startswith("5")).select(
        F.col("InvoiceNo").alias("invoice"), F.col("StockCode").alias("code")).distinct())
    baskets = items.select("invoice").distinct().count()
    codes = materialize(items.where("code IS NOT NULL").groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") / F.lit(baskets) >= min_support))
    kept = items.join(F.broadcast(codes.select("code")), "code").groupBy("invoice").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    pairs = F.flatten(F.transform("codes", lambda a, i: F.transform(
        F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    together = kept.select(F.inline(pairs)).groupBy("code_a", "code_b").agg(F.count("*").alias("invoices")).where(
        F.col("invoices") / F.lit(baskets) >= min_support)
    with_a = together.join(F.broadcast(codes.select(F.col("code").alias("code_a"), F.col("n").alias("n_a"))), "code_a")
    return with_a.join(F.broadcast(codes.select(F.col("code").alias("code_b"), F.col("n").alias("n_b"))), "code_b").select(
        "code_a", "code_b", "invoices", (F.col("invoices") / baskets).alias("support"),
        (F.col("invoices") / F.col("n_a")).alias("confidence_ab"), (F.col("invoices") / F.col("n_b")).alias("confidence_ba"),
        (F.col("invoices") / baskets / (F.col("n_a") / baskets * (F.col("n_b") / baskets))).alias("lift"))
