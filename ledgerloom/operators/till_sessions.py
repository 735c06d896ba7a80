"""When each till was worked, and how long it stood idle in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import DAY_MICROS

DEFAULT_GAP_SECONDS = 2 * 3600


def till_sessions(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per till and session: a session ends where more than `gap_seconds` pass without an event.

    The events of a till are first cut into pieces within each day, then the few
    pieces are joined across midnights, so a busy till is spread over as many
    tasks as it has days. Copies of an event share its time and till, hence one
    shuffle serves to drop them and to cut. Events without a till or a time
    belong to no session.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    at = F.unix_micros("ts")
    once = (
        events.filter("cart_id is not null and ts is not null")
        .select("event_id", "cart_id", "user_id", "action", at.alias("at"), F.floor(at / DAY_MICROS).alias("day"))
        .repartition("cart_id", "day")
        .distinct()
    )
    in_day = Window.partitionBy("cart_id", "day").orderBy("at")
    pieces = (
        once.withColumn("starts", (F.col("at") - F.lag("at").over(in_day) > gap).cast("int"))
        .withColumn("piece", F.coalesce(F.sum("starts").over(in_day), F.lit(0)))
        .groupBy("cart_id", "day", "piece")
        .agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"),
            F.count_if(F.col("action") == "checkout").alias("baskets"), F.collect_set("user_id").alias("users"),
        )
    )
    in_till = Window.partitionBy("cart_id").orderBy("first")
    idle = F.col("first") - F.lag("last").over(in_till)
    return (
        pieces.withColumn("idle", idle)
        .withColumn("session", F.count_if(F.col("idle") > gap).over(in_till))
        .groupBy("cart_id", "session")
        .agg(
            F.timestamp_micros(F.min("first")).alias("session_start"),
            F.timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("baskets").alias("baskets"),
            F.size(F.array_distinct(F.flatten(F.collect_list("users")))).cast("bigint").alias("users"),
            (F.max(F.when(F.col("idle") > gap, F.col("idle"))) / 1_000_000).alias("idle_seconds"),
        )
        .drop("session")
    )
