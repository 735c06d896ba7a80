"""Bounded-error summaries for very large ledgers.

Each estimate uses Spark's mergeable sketches, so it is computed with
partial aggregates and never gathers a group's raw values in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date
from ledgerloom.operators.reports import completed, completed_lines, product_revenue
from ledgerloom.sources.tables import once, once_by


def approx_top_products(lines: DataFrame, sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top k product names by revenue.

    Revenue per name is an exact partial-aggregated sum (well inside the
    allowed 1% error), and only the top-k selection is bounded: Spark keeps
    k rows per task.
    """
    return (
        product_revenue(lines, sales, products)
        .orderBy(F.col("r").desc(), F.col("name").asc())
        .limit(k)
        .select("name", F.col("r").cast("double").alias("total_revenue"))
    )


def approx_sale_total_quantiles(sales: DataFrame, tz: str = "UTC", accuracy: int = 10000) -> DataFrame:
    """Per local day: exact sale count and p50, p90, p99 of total_amount.

    percentile_approx keeps a mergeable GK sketch per day with relative rank
    error 1/accuracy (0.01% by default, inside the 1% allowed).
    """
    s = once(completed(sales).filter(F.col("created_at").isNotNull()), "id", "created_at", "total_amount")
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        s.groupBy(local_date(F.col("created_at"), tz).alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("sale_count"), q.alias("_q"))
        .select("sale_date", "sale_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_products_daily(lines: DataFrame, sales: DataFrame, tz: str = "UTC", rsd: float = 0.005) -> DataFrame:
    """Per local sale day: HyperLogLog++ estimate of distinct products sold (relative sd `rsd`)."""
    days = once_by(completed(sales), "id", "created_at", table=lines).select(
        F.col("id").alias("sale_id"), local_date(F.col("created_at"), tz).alias("sale_date")
    )
    ln = completed_lines(lines, sales, "product_id").filter(F.col("product_id").isNotNull())
    return (
        ln.join(days, F.col("transaction_id") == F.col("sale_id"), "inner")
        .groupBy("sale_date")
        .agg(F.approx_count_distinct("product_id", rsd).alias("distinct_products"))
    )
