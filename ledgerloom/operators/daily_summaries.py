"""Mergeable daily summaries of the sales ledger.

A day's summary is a few kilobytes, whatever its sales: exact count and
revenue, a HyperLogLog sketch of the products sold and a KLL sketch of the
sale totals. Any range of dates is answered by merging its days, without
reading sales again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date
from ledgerloom.operators.reports import completed
from ledgerloom.sources.tables import once

# Standard errors: 0.6% of the distinct products, 0.1% of the rank of a total.
PRODUCT_SKETCH_BITS = 15
TOTAL_SKETCH_SIZE = 2000


def summarize_days(sales: DataFrame, lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per local day with completed sales: (sale_date, sale_count, revenue, products, totals)."""
    dated = once(completed(sales).filter("created_at is not null"), "id", "created_at", "total_amount").select(
        "id", local_date(F.col("created_at"), tz).alias("sale_date"), "total_amount"
    )
    cents = (F.col("total_amount") * 100).cast("bigint")
    per_day = dated.groupBy("sale_date").agg(
        F.count("*").alias("sale_count"), F.sum("total_amount").alias("revenue"), F.kll_sketch_agg_bigint(cents, TOTAL_SKETCH_SIZE).alias("totals")
    )
    # A sketch counts repeated lines once by itself.
    sold = lines.filter("product_id is not null").select("transaction_id", "product_id")
    products = (
        sold.join(dated, F.col("transaction_id") == F.col("id")).groupBy("sale_date")
        .agg(F.hll_sketch_agg("product_id", PRODUCT_SKETCH_BITS).alias("products"))
    )
    return per_day.join(products, "sale_date", "left").select("sale_date", "sale_count", "revenue", "products", "totals")


def merge_days(summaries: DataFrame, *period: str) -> DataFrame:
    """The figures of each period, from the summaries of its days alone; days may be missing or without sales."""
    money = lambda rank: (F.kll_sketch_get_quantile_bigint("totals", F.lit(rank)).cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return (
        summaries.filter("sale_count > 0")
        .groupBy(*period)
        .agg(
            F.sum("sale_count").alias("sale_count"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.hll_union_agg("products").alias("products"), F.kll_merge_agg_bigint("totals", TOTAL_SKETCH_SIZE).alias("totals"),
        )
        .select(
            *period, "sale_count", "revenue", F.coalesce(F.hll_sketch_estimate("products"), F.lit(0)).alias("distinct_products"),
            money(0.5).alias("p50"), money(0.9).alias("p90"),
        )
    )
