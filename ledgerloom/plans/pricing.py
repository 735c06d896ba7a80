"""Checkout parsing and pricing jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import pricing as P
from ledgerloom.operators.ledger import checkout_outcomes
from ledgerloom.session import run_dir, write_and_read
from ledgerloom.sources.tables import Tables, route_requests

CHECKOUT_ROUTE = "POST /api/checkout"


def parsed_checkouts(spark: SparkSession, location: str) -> DataFrame:
    """Checkout requests (earliest copies) parsed, with typed items for valid ones."""
    return P.parse_checkouts(route_requests(Tables(spark, location).api_requests, CHECKOUT_ROUTE))


def parse_checkout_documents(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validity, reason, item count, payment method and discount of each checkout body.

    Writes the parsed requests, items typed for pricing, to `<out>/checkouts`, and
    the bodies of invalid ones with their reason to `<out>/invalid_checkouts`.
    """
    out = (out or run_dir(spark, "parse_checkout_documents")).rstrip("/")
    requests = route_requests(Tables(spark, location).api_requests, CHECKOUT_ROUTE)
    P.parse_checkouts(requests).write.mode("overwrite").parquet(f"{out}/checkouts")
    parsed = spark.read.parquet(f"{out}/checkouts")
    invalid = requests.select("request_id", "user_id", "received_at", "body").join(parsed.filter("not valid").select("request_id", "reason"), "request_id")
    invalid.write.mode("overwrite").parquet(f"{out}/invalid_checkouts")
    return parsed.select(
        "request_id", "valid", "reason", "item_count", "payment_method", "discount_amount"
    )


def price_lines(spark: SparkSession, location: str) -> DataFrame:
    """Priced lines of every valid checkout whose items fit their columns."""
    return P.price_lines(parsed_checkouts(spark, location))


def basket_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Exact subtotal and gross tax of every valid checkout."""
    return P.basket_subtotals(parsed_checkouts(spark, location), Tables(spark, location).tax_rates)


def resolve_discounts(spark: SparkSession, location: str) -> DataFrame:
    """The till's discount of every valid checkout, capped at its subtotal."""
    return P.resolve_discounts(parsed_checkouts(spark, location), Tables(spark, location).tax_rates)


def quote_till_totals(spark: SparkSession, location: str) -> DataFrame:
    """The till screen's totals at the live store's flat rate."""
    t = Tables(spark, location)
    return P.quote_till_totals(parsed_checkouts(spark, location), t.tax_rates, t.store_settings)


def checkout_totals(spark: SparkSession, location: str) -> DataFrame:
    """The booked subtotal, discount, tax and total of every valid checkout."""
    return P.checkout_totals(parsed_checkouts(spark, location), Tables(spark, location).tax_rates)


def resolve_line_tax_rates(spark: SparkSession, location: str) -> DataFrame:
    """The tax class and rate of every stored sale line."""
    t = Tables(spark, location)
    return P.resolve_line_tax_rates(t.transaction_lines, t.products, t.tax_rates)


def cash_up_daily(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Per day, cashier and payment method: what the till asked for against what the server booked."""
    t = Tables(spark, location)
    parsed = write_and_read(parsed_checkouts(spark, location), "cash_up_checkouts")
    posted = checkout_outcomes(parsed, t.users, t.products, t.tax_rates).filter("outcome = 'posted'")
    return P.cash_up(posted, P.quote_till_totals(parsed, t.tax_rates, t.store_settings), tz)
