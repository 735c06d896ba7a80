"""What the sales ledger said at the end of each past day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date
from ledgerloom.sources.tables import once
from ledgerloom.streaming.sales_replica import OPERATIONS

VALUES = ("created_at", "total_amount", "refund_status")
COUNTS = ("sales", "completed", "refunded", "newly_refunded")
AMOUNTS = ("revenue", "newly_refunded_amount")


def _measures(row: Column, sign: int, newly: Column) -> list[Column]:
    """What one sale adds to its month's figures, or takes from them with `sign` -1."""
    status, total = F.coalesce(row["refund_status"], F.lit("")), F.coalesce(row["total_amount"], F.lit(0)).cast("decimal(20,2)")
    count = lambda holds: F.when(holds, sign).otherwise(0).cast("bigint")
    return [
        F.lit(sign).cast("bigint").alias("sales"),
        count(status == "completed").alias("completed"),
        count(status == "refunded").alias("refunded"),
        count(newly).alias("newly_refunded"),
        F.when(status == "completed", total * sign).otherwise(0).cast("decimal(20,2)").alias("revenue"),
        F.when(newly, total).otherwise(0).cast("decimal(20,2)").alias("newly_refunded_amount"),
    ]


def ledger_as_of(sales: DataFrame, changes: DataFrame, tz: str = "UTC") -> DataFrame:
    """Figures per sale month as they stood after each local day with changes.

    `sales` is the ledger before the first change. At the end of a day, the
    highest change_id so far decides about a sale, whenever it arrived. Only
    changed sales are followed one by one: each change takes the sale's former
    values out of its month and puts the new ones in. Running sums of these
    differences over the days, on top of the ledger's sums, give every state,
    and no state is ever built in full.
    """
    month = lambda row: F.trunc(local_date(row["created_at"], tz), "month").alias("sale_month")
    start = once(sales, "id", *VALUES)
    values = F.struct(*VALUES)
    daily = (
        changes.filter(F.col("op").isin(*OPERATIONS))
        .groupBy("transaction_id", local_date(F.col("changed_at"), tz).alias("as_of"))
        .agg(F.max_by(F.struct("change_id", "op", values.alias("now")), "change_id").alias("change"))
    )
    days = Window.partitionBy("transaction_id").orderBy("as_of")
    newest = F.max_by("change", "change.change_id").over(days.rowsBetween(Window.unboundedPreceding, 0))
    followed = daily.withColumn("newest", newest).withColumn("former", F.lag("newest").over(days))
    known = start.select(F.col("id").alias("transaction_id"), values.alias("stored"))
    state = lambda change: F.when(F.col(f"{change}.op") != "delete", F.col(f"{change}.now"))
    steps = followed.join(known, "transaction_id", "left").select(
        "as_of",
        state("newest").alias("now"),
        F.when(F.col("former").isNull(), F.col("stored")).otherwise(state("former")).alias("before"),
    )
    was, now = F.col("before"), F.col("now")
    refunded = lambda row: F.coalesce(row["refund_status"] == "refunded", F.lit(False))
    never = F.lit(False)
    out = F.struct(month(was), *_measures(was, -1, never))
    into = F.struct(month(now), *_measures(now, 1, refunded(now) & ~refunded(was)))
    parts = F.array_compact(F.array(F.when(was.isNotNull(), out), F.when(now.isNotNull(), into)))
    sums = [F.sum(c).alias(c) for c in (*COUNTS, *AMOUNTS)]
    moved = steps.select("as_of", F.explode(parts).alias("part")).select("as_of", "part.*").groupBy("as_of", "sale_month").agg(*sums)
    base = start.select(values.alias("row")).select(month(F.col("row")), *_measures(F.col("row"), 1, never)).groupBy("sale_month").agg(*sums)
    known_parts = base.withColumn("as_of", F.lit(None).cast("date")).unionByName(moved)
    # Every month needs a row on every day with changes, also where nothing moved.
    dates = daily.agg(F.collect_set("as_of")).scalar()
    nothing = [F.lit(0).cast("bigint").alias(c) for c in COUNTS] + [F.lit(0).cast("decimal(20,2)").alias(c) for c in AMOUNTS]
    grid = known_parts.select("sale_month").distinct().select("sale_month", F.explode(dates).alias("as_of"), *nothing)
    per_day = known_parts.unionByName(grid).groupBy("as_of", "sale_month").agg(*sums)
    so_far = Window.partitionBy("sale_month").orderBy(F.col("as_of").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = {c: F.sum(c).over(so_far) for c in ("sales", "completed", "refunded", "revenue")}
    return (
        per_day.withColumns(running)
        .filter("as_of is not null and sales > 0")
        .select(
            "as_of", "sale_month", "completed", F.col("revenue").cast("decimal(20,2)").alias("revenue"), "refunded",
            "newly_refunded", F.col("newly_refunded_amount").cast("decimal(20,2)").alias("newly_refunded_amount"),
        )
    )
