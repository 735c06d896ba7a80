"""Display text for report tables: history labels, chart points and receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import hour_label, money_label, plain_amount, trim_decimal
from ledgerloom.functions.timecols import local_wallclock


def format_history(history: DataFrame, symbol: Column, tz: str = "UTC") -> DataFrame:
    """History rows (with created_at) rendered as the dashboard shows them.

    `symbol` is the display currency. Dates read 'MMM d, yyyy, hh:mm a' in
    English; money has thousands separators and two decimals.
    """
    discount = F.col("discount")
    return history.select(
        "transaction_id",
        F.concat(F.lit("#"), F.col("transaction_id").cast("string")).alias("id_label"),
        F.date_format(local_wallclock(F.col("created_at"), tz), "MMM d, yyyy, hh:mm a").alias("date_label"),
        F.coalesce(F.upper("payment_method"), F.lit("")).alias("method_label"),
        money_label(F.col("subtotal"), symbol).alias("subtotal_label"),
        F.when(discount > 0, F.concat(F.lit("-"), money_label(discount, symbol)))
        .otherwise(F.lit("—"))
        .alias("discount_label"),
        money_label(F.col("tax"), symbol).alias("tax_label"),
        money_label(F.col("total"), symbol).alias("total_label"),
        F.when(F.col("refund_status") == F.lit("refunded"), F.lit("Refunded"))
        .otherwise(F.lit("Completed"))
        .alias("status_label"),
    )


def chart_series(daily: DataFrame, top: DataFrame, payments: DataFrame, hourly: DataFrame) -> DataFrame:
    """(kind, label, value) chart points from the four trend reports."""
    return (
        daily.select(
            F.lit("daily").alias("kind"),
            F.date_format("sale_date", "yyyy-MM-dd").alias("label"),
            F.col("daily_revenue").cast("double").alias("value"),
        )
        .unionByName(
            top.select(F.lit("products").alias("kind"), F.col("name").alias("label"), F.col("total_revenue").alias("value"))
        )
        .unionByName(
            payments.select(
                F.lit("payments").alias("kind"),
                F.coalesce(F.upper("payment_method"), F.lit("")).alias("label"),
                F.col("count").cast("double").alias("value"),
            )
        )
        .unionByName(
            hourly.select(
                F.lit("hourly").alias("kind"),
                hour_label(F.col("hour")).alias("label"),
                F.col("transaction_count").cast("double").alias("value"),
            )
        )
    )


def format_receipts(details: DataFrame, symbol: Column) -> DataFrame:
    """Printable receipt text of each looked-up sale, one line per item."""
    sym = F.col("_sym")

    def item_line(x: Column) -> Column:
        """'name xQty — ₱amount'."""
        return F.concat(
            x["product_name"], F.lit(" x"), trim_decimal(x["quantity"]), F.lit(" — "), sym, plain_amount(x["line_total"])
        )

    header = F.array(
        F.concat(F.lit("Transaction #"), F.col("transaction_id").cast("string")),
        F.concat(F.lit("Cashier: "), F.col("cashier")),
        F.concat(F.lit("Total: "), sym, plain_amount(F.col("total_amount"))),
        F.concat(F.lit("Payment: "), F.coalesce(F.upper("payment_method"), F.lit(""))),
    )
    return details.withColumn("_sym", symbol).select(
        "transaction_id",
        F.array_join(F.concat(header, F.transform("items", item_line)), "\n").alias("receipt"),
    )
