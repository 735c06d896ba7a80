"""Keep daily summaries of the sales ledger, and answer weeks, months and years from them.

The first run summarises every day of the extract. Later runs follow the
sales table through its change feed and renew only days whose sales changed.
Each renewal is a folder of its own, numbered by the change batches applied
before it, so a job killed at any point is repeated without harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date
from ledgerloom.operators.daily_summaries import merge_days, summarize_days
from ledgerloom.session import finished_runs, path_exists, run_dir
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming.sales_replica import current_sales, run_replica


def _write(summaries: DataFrame, out: str, batches: int) -> None:
    summaries.write.mode("overwrite").parquet(f"{out}/summaries/run={batches:010d}")


def renew_summaries(spark: SparkSession, location: str, out: str, tz: str = "UTC") -> None:
    """Bring the summaries below `out` up to date with the tables and changes under `location`."""
    t = Tables(spark, location)
    if not finished_runs(spark, f"{out}/summaries"):
        _write(summarize_days(t.pos_transactions, t.transaction_lines, tz), out, 0)
    run_replica(spark, location, out)
    if not path_exists(spark, f"{out}/changes"):
        return
    done = int(finished_runs(spark, f"{out}/summaries")[-1].removeprefix("run="))
    changes = spark.read.parquet(f"{out}/changes")
    applied = changes.agg(F.max("batch_id")).first()[0]
    if applied is None or applied < done:
        return
    # A changed sale touches the day it was on before and the day it is on now.
    touched = changes.filter(F.col("batch_id") >= done).select(F.col("transaction_id").alias("id")).distinct()
    versions = t.pos_transactions.select("id", "created_at").unionByName(changes.select(F.col("transaction_id").alias("id"), "created_at"))
    date = local_date(F.col("created_at"), tz).alias("sale_date")
    days = versions.join(touched, "id", "left_semi").filter("created_at is not null").select(date).distinct()
    sales = current_sales(spark, location, out).withColumn("sale_date", date).join(days, "sale_date", "left_semi")
    renewed = days.join(summarize_days(sales.drop("sale_date"), t.transaction_lines, tz), "sale_date", "left")
    _write(renewed.fillna(0, ["sale_count"]), out, applied + 1)


def stored_summaries(spark: SparkSession, out: str) -> DataFrame:
    """The newest summary of each day."""
    paths = [f"{out}/summaries/{run}" for run in finished_runs(spark, f"{out}/summaries")]
    kept = spark.read.option("basePath", f"{out}/summaries").parquet(*paths)
    newest = F.max_by(F.struct("sale_count", "revenue", "products", "totals"), "run")
    return kept.groupBy("sale_date").agg(newest.alias("s")).select("sale_date", "s.*")


def merge_daily_reports(spark: SparkSession, location: str, out: str | None = None, tz: str = "UTC") -> DataFrame:
    """Renew the daily summaries, then report every week, month and year from them.

    Counts and revenue are exact. Distinct products and the quantiles of sale
    totals are estimates. A run with the `out` of an earlier one reads only new changes.
    """
    out = (out or run_dir(spark, "merge_daily_reports")).rstrip("/")
    renew_summaries(spark, location, out, tz)
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("sale_date", p).alias("period_start")) for p in ("week", "month", "year")))
    return merge_days(stored_summaries(spark, out).select("*", F.inline(starts)), "period", "period_start")
