"""What became of parked carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WITHIN_SECONDS = 24 * 3600


def first_sales_after(holds: DataFrame, sales: DataFrame, within_seconds: int = DEFAULT_WITHIN_SECONDS) -> DataFrame:
    """(hold_id, sale_id): the first sale in time that follows a hold and shares a product with it.

    `holds` has (hold_id, user_id, product_id, at) and `sales` has (sale_id,
    user_id, product_id, at), with times in microseconds. Time is cut into
    spans of the longest wait, so a hold looks into its own span and the next.
    There, one pass from the latest row to the earliest carries the next sale
    along: the work grows with the rows, not with pairs of holds and sales, and
    a busy cashier's rows are spread over products and spans.
    """
    width = within_seconds * 1_000_000
    span = F.floor(F.col("at") / width)
    key = ("user_id", "product_id", "span")
    here = F.struct(span.alias("span"), F.col("at").alias("from"))
    following = F.struct((span + 1).alias("span"), ((span + 1) * width).alias("from"))
    nothing = F.lit(None).cast("struct<at:bigint,sale_id:bigint>")
    asked = holds.select("*", F.inline(F.array(here, following))).select(*key, "from", "hold_id", F.col("at").alias("parked"), nothing.alias("sale"))
    offered = sales.select(
        "user_id", "product_id", span.alias("span"), F.col("at").alias("from"), F.lit(None).cast("bigint").alias("hold_id"),
        F.lit(None).cast("bigint").alias("parked"), F.struct("at", "sale_id").alias("sale"),
    )
    # Of rows at the same instant, sales come first, for a sale may be made at the very time of the hold.
    backwards = Window.partitionBy(*key).orderBy(F.desc("from"), F.col("hold_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        asked.unionByName(offered)
        .withColumn("next", F.min("sale").over(backwards))
        .filter((F.col("hold_id").isNotNull()) & (F.col("next.at") < F.col("parked") + width))
        .groupBy("hold_id")
        .agg(F.min("next").alias("next"))
        .select("hold_id", "next.sale_id")
    )


def hold_outcomes(
    holds: DataFrame,
    cart_lines: DataFrame,
    released: DataFrame,
    sales: DataFrame,
    lines: DataFrame,
    within_seconds: int = DEFAULT_WITHIN_SECONDS,
) -> DataFrame:
    """sold, released or forgotten for each hold, with the sale that followed and the cart's value.

    `cart_lines` are the lines of resumable holds and `released` the ids of
    deleted ones. Repeated sales, lines and products change nothing.
    """
    parked = holds.select(F.col("id").alias("hold_id"), F.col("cashier_id").alias("user_id"), F.unix_micros("created_at").alias("at"))
    wanted = cart_lines.filter("product_id is not null").select("hold_id", "product_id").distinct()
    asked = parked.filter("user_id is not null and at is not null").join(wanted, "hold_id")
    headers = sales.filter("created_at is not null").select(F.col("id").alias("sale_id"), "user_id", F.unix_micros("created_at").alias("at"))
    # Only sales of cashiers who park carts can matter.
    headers = headers.join(asked.select("user_id").distinct(), "user_id", "left_semi")
    sold = lines.select(F.col("transaction_id").alias("sale_id"), "product_id").join(headers, "sale_id")
    values = cart_lines.groupBy("hold_id").agg(F.sum(F.col("price") * F.col("quantity")).cast("decimal(32,5)").alias("cart_value"))
    gone = released.select("hold_id").distinct().withColumn("gone", F.lit(True))
    outcome = F.when(F.col("sale_id").isNotNull(), "sold").when(F.col("gone"), "released").otherwise("forgotten")
    return (
        parked.select("hold_id")
        .join(first_sales_after(asked, sold, within_seconds), "hold_id", "left")
        .join(gone, "hold_id", "left")
        .join(values, "hold_id", "left")
        .select("hold_id", outcome.alias("outcome"), "sale_id", "cart_value")
    )
