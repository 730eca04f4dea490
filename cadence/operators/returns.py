"""Trace cancelled invoice lines back to the sale they reverse.

For a cancelled line of ``u`` units the latest earlier sale of at least ``u``
units is wanted, an as-of join with a condition. Comparing every cancellation
with every sale of the same customer and product is avoided by binary digits: a
quantity is above ``u`` exactly if, for one digit where ``u`` has 0, it has 1
there and the same digits before. A sale is listed once under each prefix of its
quantity, a cancellation looks under its own few prefixes, and in each list the
latest sale before it is found by one sorted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.cleaning import parse_timestamp
from cadence.operators.retail import INVOICE_DATE_FORMAT
from cadence.session import materialize

CANCELLATION = ["cancel_invoice", "stock_code", "customer_id", "cancelled_at", "units"]


def matched_cancellations(lines: DataFrame) -> DataFrame:
    """Each distinct cancelled line with the latest sale that can have been its origin.

    The sale has the same customer and product, at least as many units and an
    earlier time; of several at one time the smallest invoice number is taken.
    ``sale_invoice``, ``sold_at`` and ``days_to_return`` are NULL where there is
    none, and for lines without a customer.
    """
    typed = lines.select(
        F.col("InvoiceNo").alias("invoice"), F.col("StockCode").alias("stock_code"), F.col("CustomerID").alias("customer_id"),
        parse_timestamp("InvoiceDate", INVOICE_DATE_FORMAT).alias("at"), F.col("Quantity").alias("quantity"))
    cancelled = materialize(typed.where(F.col("invoice").startswith("C") & (F.col("quantity") < 0)).select(
        F.col("invoice").alias("cancel_invoice"), "stock_code", "customer_id", F.col("at").alias("cancelled_at"),
        (-F.col("quantity")).alias("units")).distinct())
    keys = ["customer_id", "stock_code"]
    sold = typed.where(F.col("invoice").startswith("5") & (F.col("quantity") > 0)).join(cancelled.select(*keys).distinct(), keys, "left_semi")
    sales = materialize(sold.groupBy(*keys, "quantity", "at").agg(F.min("invoice").alias("invoice")))
    digits = len(f"{sales.agg(F.max('quantity')).first()[0] or 1:b}")

    listed = sales.withColumn("dropped", F.explode(F.sequence(F.lit(0), F.length(F.bin("quantity")) - 1))).groupBy(
        *keys, "dropped", F.call_function("shiftright", "quantity", "dropped").alias("prefix"), "at").agg(F.min("invoice").alias("invoice"))
    # The full number finds equal quantities; each digit 0 of the units, turned to 1, finds larger ones.
    own = F.struct(F.lit(0).alias("dropped"), F.col("units").alias("prefix"))
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(digits - 1)), lambda d: F.struct(
        d.alias("dropped"), F.call_function("shiftright", F.col("units"), d).alias("prefix")))
    larger = F.transform(F.filter(prefixes, lambda p: p["prefix"] % 2 == 0), lambda p: F.struct(
        p["dropped"].alias("dropped"), (p["prefix"] + 1).alias("prefix")))
    asked = cancelled.where("customer_id IS NOT NULL AND cancelled_at IS NOT NULL").select(
        *CANCELLATION, F.col("cancelled_at").alias("at"), F.inline(F.concat(F.array(own), larger)).alias("dropped", "prefix"))
    # A sale at the very time of the cancellation comes after it.
    earlier = Window.partitionBy(*keys, "dropped", "prefix").orderBy("at", F.col("cancel_invoice").isNull()).rowsBetween(
        Window.unboundedPreceding, -1)
    sale = F.when(F.col("cancel_invoice").isNull(), F.struct("at", "invoice"))
    found = (
        asked.unionByName(listed, allowMissingColumns=True).withColumn("sale", F.last(sale, ignorenulls=True).over(earlier))
        .where("cancel_invoice IS NOT NULL AND sale IS NOT NULL")
        .groupBy(*CANCELLATION).agg(F.min(F.struct(
            (-F.unix_micros(F.col("sale.at").cast("timestamp"))).alias("latest"), F.col("sale.invoice").alias("sale_invoice"), F.col("sale.at").alias("sold_at"))).alias("sale"))
        .select(*CANCELLATION, "sale.sale_invoice", "sale.sold_at"))
    without = cancelled.join(found, CANCELLATION, "left_anti").select(
        *CANCELLATION, F.lit(None).cast("string").alias("sale_invoice"), F.lit(None).cast("timestamp_ntz").alias("sold_at"))
    return found.unionByName(without).withColumn("days_to_return", F.datediff("cancelled_at", "sold_at"))
