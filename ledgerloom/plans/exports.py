"""Exports, the dashboard refresh, display labels and bounded-error summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import plain_amount
from ledgerloom.functions.timecols import timestamp_text
from ledgerloom.operators import approx as X
from ledgerloom.operators import labels as B
from ledgerloom.operators import reports as R
from ledgerloom.operators.catalog import display_currency
from ledgerloom.operators.ids import with_positions
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import Tables, once

# Column header of the transaction export, in file order.
CSV_HEADER = (
    "Transaction ID",
    "Date",
    "Cashier",
    "Payment Method",
    "Subtotal",
    "Discount",
    "Tax",
    "Total",
    "Status",
)
CSV_FIELDS = ("transaction_id", "date", "cashier", "payment_method", "subtotal", "discount", "tax", "total", "status")

# Writer options matching Python's default csv dialect: minimal quoting with
# doubled quotes, CRLF line ends, empty fields for nulls and empty strings.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_dir(spark, job)).rstrip("/")


def export_rows(sales: DataFrame, users: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every sale with a known cashier as export text fields, with created_at kept for ordering."""
    s = once(
        sales,
        "id",
        "user_id",
        "created_at",
        "payment_method",
        "subtotal",
        "discount_amount",
        "tax_amount",
        "total_amount",
        "refund_status",
    )
    u = users.select(F.col("id").alias("uid"), "username")
    return s.join(u, F.col("user_id") == F.col("uid"), "inner").select(
        F.col("id").alias("sale_id"),
        "created_at",
        F.col("id").cast("string").alias("transaction_id"),
        timestamp_text(F.col("created_at"), tz).alias("date"),
        F.col("username").alias("cashier"),
        "payment_method",
        *[
            F.when(F.col(src).isNotNull(), plain_amount(F.col(src))).alias(dst)
            for src, dst in (
                ("subtotal", "subtotal"),
                ("discount_amount", "discount"),
                ("tax_amount", "tax"),
                ("total_amount", "total"),
            )
        ],
        F.col("refund_status").alias("status"),
    )


def export_transactions_csv(
    spark: SparkSession, location: str, out: str | None = None, tz: str = "UTC", single_file: bool = False
) -> DataFrame:
    """Write every sale with its cashier to CSV, newest first; return the data lines with positions.

    Part files are range-ordered (part 0 holds the newest rows); with
    `single_file` the sorted rows are written as one file.
    """
    t = Tables(spark, location)
    out = _out(spark, out, "export_transactions_csv")
    rows = export_rows(t.pos_transactions, t.users, tz)
    order = [F.col("created_at").desc_nulls_first(), F.col("sale_id").desc()]
    numbered = with_positions(rows, order)
    # The numbered rows keep the range-sorted partitions they were checkpointed in, so sorting
    # within each partition restores global order with no second shuffle; part files follow it.
    body = numbered.sortWithinPartitions("position").select(
        *[F.col(f).alias(h) for f, h in zip(CSV_FIELDS, CSV_HEADER)]
    )
    writer_input = body.coalesce(1) if single_file else body
    writer_input.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out}/transactions_csv")
    # Each field as the text written to the file: a null field is empty text.
    return numbered.select("position", *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in CSV_FIELDS])


def export_rows_json(spark: SparkSession, location: str, out: str | None = None, tz: str = "UTC") -> DataFrame:
    """Write the transaction history as JSON lines (nulls kept); return (transaction_id, line)."""
    t = Tables(spark, location)
    out = _out(spark, out, "export_rows_json")
    history = R.history_rows(t.pos_transactions, t.users, tz)
    line = F.to_json(F.struct(*R.HISTORY_COLUMNS), {"ignoreNullFields": "false"})
    lines = history.select("transaction_id", line.alias("line"))
    lines.select("line").write.mode("overwrite").text(f"{out}/transaction_history_json")
    return lines


DASHBOARD_REPORTS = ("summary", "daily_sales", "hourly_trend", "top_products", "payment_methods", "transaction_history")


def _dashboard_reports(t: Tables, as_of=None, tz: str = "UTC") -> dict[str, DataFrame]:
    """The six manager reports over one read of each table (one file listing, one snapshot)."""
    sales, lines, products, users = t.pos_transactions, t.transaction_lines, t.products, t.users
    return {
        "summary": R.sales_summary(sales),
        "daily_sales": R.daily_sales(sales, as_of, 30, tz),
        "hourly_trend": R.hourly_trend(sales, as_of, 7, tz),
        "top_products": R.top_products(lines, sales, products),
        "payment_methods": R.payment_method_mix(sales),
        "transaction_history": R.transaction_history(sales, users, tz),
    }


def refresh_manager_dashboard(
    spark: SparkSession, location: str, out: str | None = None, as_of=None, tz: str = "UTC"
) -> DataFrame:
    """Write each dashboard report as JSON lines and return (report, row_count)."""
    out = _out(spark, out, "refresh_manager_dashboard")
    reports = _dashboard_reports(Tables(spark, location), as_of, tz)
    counts = []
    for name in DASHBOARD_REPORTS:
        path = f"{out}/{name}"
        reports[name].write.mode("overwrite").option("ignoreNullFields", "false").option(
            "dateFormat", "yyyy-MM-dd"
        ).json(path)
        counts.append(
            spark.read.text(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def format_history_labels(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """The sale history as display text in the store's currency."""
    t = Tables(spark, location)
    return B.format_history(R.history_rows(t.pos_transactions, t.users, tz), display_currency(t.store_settings), tz)


def chart_series(spark: SparkSession, location: str, as_of=None, tz: str = "UTC") -> DataFrame:
    """Chart points of the daily, product, payment and hourly reports."""
    t = Tables(spark, location)
    sales = t.pos_transactions
    return B.chart_series(
        R.daily_sales(sales, as_of, 30, tz),
        R.top_products(t.transaction_lines, sales, t.products),
        R.payment_method_mix(sales),
        R.hourly_trend(sales, as_of, 7, tz),
    )


def format_receipts(spark: SparkSession, location: str) -> DataFrame:
    """Printable receipt text of every looked-up sale."""
    t = Tables(spark, location)
    ids = t.api_requests.filter(F.col("route") == "GET /api/transactions").select("transaction_id").distinct()
    details = R.transaction_detail(ids, t.pos_transactions, t.users, t.transaction_lines, t.products)
    return B.format_receipts(details, display_currency(t.store_settings))


def approx_top_products(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """Top product names by revenue within the stated error bounds."""
    t = Tables(spark, location)
    return X.approx_top_products(t.transaction_lines, t.pos_transactions, t.products, k)


def approx_sale_total_quantiles(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Median, 90th and 99th percentile sale total per local day."""
    return X.approx_sale_total_quantiles(Tables(spark, location).pos_transactions, tz)


def approx_distinct_products_daily(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Estimated distinct products sold per local day."""
    t = Tables(spark, location)
    return X.approx_distinct_products_daily(t.transaction_lines, t.pos_transactions, tz)
