"""Dashboard figures that follow a live sales table through its change feed.

Figures are sums over sales, so a changed sale must first be taken out with its
old values and then be added with its new ones. The stored sales open the
stream, as the first change of each sale; the change feed follows. The state
store keeps the changes of each sale with the time of the batch that brought
them. So a batch sees what counted before it and what counts now, and writes the
difference ("moves"). It reads nothing but its own changes and their sales.

The highest change_id decides, so late, repeated and disordered changes end in
the same figures. Outputs are written under the batch id and overwritten on
retry, with the batch time that the checkpoint remembers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date, local_hour, lookback_start
from ledgerloom.operators.reports import COMPLETED
from ledgerloom.session import path_exists
from ledgerloom.sources.schemas import SALE_CHANGES
from ledgerloom.sources.tables import table_path
from ledgerloom.streaming.sales_replica import OPERATIONS
from ledgerloom.streaming.sales_totals import sale_stream

VALUES = ("created_at", "payment_method", "refund_status", "total_amount", "tax_amount")
SUMS = ("n", "revenue", "tax")
DAILY_DAYS, HOURLY_DAYS = 30, 7


def sale_histories(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """All changes of each sale so far, (transaction_id, changes); of a stream, for the sales that a batch touches."""
    stored = sales.select(F.col("id").alias("transaction_id"), F.lit(-1).cast("bigint").alias("change_id"), F.lit("insert").alias("op"), *VALUES)
    known = changes.filter(F.col("op").isin(*OPERATIONS)).select("transaction_id", "change_id", "op", *VALUES)
    change = F.struct("change_id", F.current_timestamp().alias("batch_time"), "op", *VALUES)
    return stored.unionByName(known).select("transaction_id", change.alias("change")).groupBy("transaction_id").agg(F.collect_set("change").alias("changes"))


def moves(histories: DataFrame) -> DataFrame:
    """What the latest batch takes out of the figures and adds to them, by (created_at, payment_method, completed)."""
    now = F.array_max(F.transform("changes", lambda c: c["batch_time"]))
    timed = histories.select("changes", now.alias("now"))
    both = timed.select(
        F.array_max(F.filter("changes", lambda c: c["batch_time"] < F.col("now"))).alias("before"), F.array_max("changes").alias("after")
    ).filter("before is null or before.change_id < after.change_id")
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("n"), F.col("before").alias("sale")), F.struct(F.lit(1).alias("n"), F.col("after").alias("sale"))))
    rows = both.select(signed.alias("move")).select("move.n", "move.sale.*").filter("op != 'delete'")
    completed = F.coalesce(F.col("refund_status") == COMPLETED, F.lit(False)).alias("completed")
    return rows.groupBy("created_at", "payment_method", completed).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("total_amount")).alias("revenue"), F.sum(F.col("n") * F.col("tax_amount")).alias("tax")
    )


def quarter_of(instant: Column) -> Column:
    """The quarter of an hour that an instant is in. Days and hours begin with one in every time zone."""
    return F.timestamp_micros(F.unix_micros(instant) - F.pmod(F.unix_micros(instant), F.lit(900_000_000)))


def apply_batch(out: str, histories: DataFrame, batch_id: int) -> None:
    """Write a batch's moves in the order of time, and their sums by quarter of an hour."""
    at = f"{out}/moves/batch_id={batch_id}"
    moves(histories).repartitionByRange("created_at").sortWithinPartitions("created_at").write.mode("overwrite").parquet(at)
    written = histories.sparkSession.read.parquet(at)
    sums = written.groupBy(quarter_of(F.col("created_at")).alias("quarter"), "payment_method", "completed").agg(*(F.sum(c).alias(c) for c in SUMS))
    sums.write.mode("overwrite").parquet(f"{out}/quarters/batch_id={batch_id}")


def run_dashboard(spark: SparkSession, location: str, out: str, max_files: int | None = None) -> None:
    """Follow all sales and changes available under `location`, then stop; resumes from `out`/checkpoint."""
    reader = spark.readStream.schema(SALE_CHANGES).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A glob lets the table be one file or a folder of files.
    changes = reader.parquet(table_path(location, "sale_changes") + "*")
    (
        sale_histories(sale_stream(spark, table_path(location, "pos_transactions"), max_files), changes)
        .writeStream.outputMode("update")
        .foreachBatch(lambda histories, batch_id: apply_batch(out, histories, batch_id))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def current_figures(spark: SparkSession, out: str, tz: str = "UTC") -> DataFrame:
    """(report, label, transaction_count, revenue, total_tax) of the summary, daily, hourly and payment reports.

    The look-backs end at the latest sale of any status. They begin within a
    quarter of an hour, for which single moves are read; sums serve all else.
    """
    if not path_exists(spark, f"{out}/quarters"):  # no micro-batch has run yet
        return spark.createDataFrame([], "report string, label string, transaction_count bigint, revenue decimal(20,2), total_tax decimal(20,2)")
    single, sums = spark.read.parquet(f"{out}/moves"), spark.read.parquet(f"{out}/quarters")
    last = lambda df, at: df.groupBy(at).agg(F.sum("n").alias("n")).filter("n > 0").agg(F.max(at)).scalar()
    latest = last(single.filter(quarter_of(F.col("created_at")) == last(sums, "quarter")), "created_at")

    def since(days: int) -> DataFrame:
        start = lookback_start(latest, days)
        first = single.filter((F.col("created_at") >= start) & (quarter_of(F.col("created_at")) == quarter_of(start)))
        whole = sums.filter(F.col("quarter") > start).withColumnRenamed("quarter", "created_at")
        return whole.select("created_at", "completed", *SUMS).unionByName(first.select("created_at", "completed", *SUMS))

    money = lambda c: c.cast("decimal(20,2)")
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS]

    def report(name: str, df: DataFrame, label: Column) -> DataFrame:
        found = df.filter("completed").groupBy(label.cast("string").alias("label")).agg(*totals).filter("n > 0")
        return found.select(F.lit(name).alias("report"), "label", F.col("n").alias("transaction_count"), money(F.col("revenue")).alias("revenue"), money(F.lit(None)).alias("total_tax"))

    summary = sums.filter("completed").agg(*totals).select(
        F.lit("summary").alias("report"), F.lit(None).cast("string").alias("label"), F.col("n").alias("transaction_count"),
        money(F.col("revenue")).alias("revenue"), money(F.col("tax")).alias("total_tax"),
    )
    at = F.col("created_at")
    return (
        summary.unionByName(report("daily", since(DAILY_DAYS), local_date(at, tz)))
        .unionByName(report("hourly", since(HOURLY_DAYS), local_hour(at, tz)))
        .unionByName(report("payments", sums, F.col("payment_method")))
    )
