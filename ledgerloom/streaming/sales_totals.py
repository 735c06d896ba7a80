"""Running sales totals per local day or hour while sale rows stream in.

Redelivered copies are dropped by a state store keyed on the sale id, with
no watermark: a copy or a late sale can arrive any time later and must
still be matched, and no row is ever dropped for lateness. State grows by
one key per sale (kept in RocksDB when configured) and one per bucket.
Totals are emitted in update mode; each micro-batch's updates are written
under its batch id, so a retried batch overwrites itself and the latest
update per bucket is the current total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date, local_hour
from ledgerloom.session import path_exists
from ledgerloom.sources.schemas import POS_TRANSACTIONS


def sale_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """pos_transactions rows read as a stream from the files under `source`."""
    reader = spark.readStream.schema(POS_TRANSACTIONS).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A glob lets the table be one file or a folder of files.
    return reader.parquet(source.rstrip("/") + "*")


def bucket_totals(sales: DataFrame, tz: str = "UTC", hourly: bool = False) -> DataFrame:
    """Streaming count of distinct completed sales and their revenue per local date (and hour)."""
    done = sales.filter((F.col("refund_status") == F.lit("completed")) & F.col("created_at").isNotNull())
    once = done.select("id", "created_at", "total_amount").dropDuplicates(["id"])
    keys = [local_date(F.col("created_at"), tz).alias("sale_date")]
    if hourly:
        keys.append(local_hour(F.col("created_at"), tz).alias("hour"))
    return once.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
    )


def run_totals(
    spark: SparkSession,
    source: str,
    out: str,
    tz: str = "UTC",
    hourly: bool = False,
    max_files: int | None = None,
) -> None:
    """Process everything available under `source`, then stop; resumes from `out`/checkpoint."""
    totals = bucket_totals(sale_stream(spark, source, max_files), tz, hourly)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    (
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def current_totals(spark: SparkSession, out: str, hourly: bool = False) -> DataFrame:
    """The latest emitted total of every bucket."""
    keys = ["sale_date", "hour"] if hourly else ["sale_date"]
    schema = "sale_date date, " + ("hour int, " if hourly else "") + "transaction_count bigint, revenue decimal(20,2)"
    if not path_exists(spark, f"{out}/updates"):  # no micro-batch has run yet
        return spark.createDataFrame([], schema)
    updates = spark.read.parquet(f"{out}/updates")
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct("transaction_count", "revenue"), "batch_id").alias("v")
    )
    return latest.select(*keys, "v.transaction_count", "v.revenue")
