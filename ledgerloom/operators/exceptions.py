"""What the service accepts from its staff without a check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.carts import voided_lines
from ledgerloom.sources.tables import once

AMOUNT = "decimal(32,5)"


def underpriced_by_sale(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold below the product's current price, (transaction_id, lines, shortfall). Lines of unknown products don't count."""
    prices = products.select(F.col("id").alias("product_id"), "price")
    cheap = lines.select("id", "transaction_id", "product_id", "quantity", "unit_price").join(prices, "product_id").filter("unit_price < price")
    missing = ((F.col("price") - F.col("unit_price")) * F.col("quantity")).cast(AMOUNT)
    return cheap.distinct().groupBy("transaction_id").agg(F.count("*").alias("lines"), F.sum(missing).alias("shortfall"))


def cashier_exceptions(
    users: DataFrame, sales: DataFrame, lines: DataFrame, products: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """One row per user: prices below the catalogue, discounts above the subtotal and goods voided from carts.

    The busiest users may have a large share of all sales. Everything is summed
    per user before it meets the users, so they cost one row each.
    """
    headers = once(sales, "id", "user_id", "subtotal", "discount_amount")
    sold = (
        headers.join(underpriced_by_sale(lines, products), F.col("id") == F.col("transaction_id"), "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(F.col("discount_amount") > F.col("subtotal")).alias("over_discounts"),
            F.sum("lines").alias("underpriced_lines"),
            F.sum("shortfall").alias("shortfall"),
        )
    )
    value = (F.col("quantity") * F.col("unit_price")).cast(AMOUNT)
    voided = voided_lines(events, catalog).groupBy("user_id").agg(F.count("*").alias("voided_lines"), F.sum(value).alias("voided_value"))
    every = users.select(F.col("id").alias("user_id"), "username").join(sold, "user_id", "left").join(voided, "user_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT).alias(c)
    return every.select(
        "user_id", "username", count("sale_count"), count("over_discounts"), count("underpriced_lines"), amount("shortfall"),
        count("voided_lines"), amount("voided_value"),
    )
