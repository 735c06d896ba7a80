"""Report jobs: read the tables under a location and build one report.

Each job takes (spark, location) plus the report's own parameters. When
`as_of` is None the look-back ends at the latest sale of the snapshot,
which is what a scheduled run over a closed day of data wants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import reports as R
from ledgerloom.operators.catalog import active_catalog
from ledgerloom.operators.exceptions import cashier_exceptions
from ledgerloom.operators.ledger_history import ledger_as_of as ledger_states
from ledgerloom.operators.similar_names import near_duplicate_products as near_duplicates
from ledgerloom.operators.till_sessions import DEFAULT_GAP_SECONDS
from ledgerloom.operators.till_sessions import till_sessions as find_till_sessions
from ledgerloom.sources.tables import Tables


def sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Completed sales of all time: count, revenue after discount with tax, average sale and tax."""
    return R.sales_summary(Tables(spark, location).pos_transactions)


def daily_sales(spark: SparkSession, location: str, as_of=None, days: int = 30, tz: str = "UTC") -> DataFrame:
    """Completed sales per local day over the trailing `days` (default 30) before `as_of`, oldest first."""
    return R.daily_sales(Tables(spark, location).pos_transactions, as_of, days, tz)


def hourly_trend(spark: SparkSession, location: str, as_of=None, days: int = 7, tz: str = "UTC") -> DataFrame:
    """Completed sales per local hour of day, pooled over the trailing `days` (default 7)."""
    return R.hourly_trend(Tables(spark, location).pos_transactions, as_of, days, tz)


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    """Completed sales per payment method exactly as stored; null is its own group."""
    return R.payment_method_mix(Tables(spark, location).pos_transactions)


def top_products(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k product names with the highest line revenue on completed sales."""
    t = Tables(spark, location)
    return R.top_products(t.transaction_lines, t.pos_transactions, t.products, k)


def rank_top_products(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The top products numbered 1 to k, ties broken by name."""
    return R.rank_top_products(top_products(spark, location, k))


def transaction_history(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Every sale with a known cashier, newest first, with its time as text in `tz`."""
    t = Tables(spark, location)
    return R.transaction_history(t.pos_transactions, t.users, tz)


def transaction_detail(spark: SparkSession, location: str) -> DataFrame:
    """Header, cashier and product-named lines of every sale looked up in the request log."""
    t = Tables(spark, location)
    ids = t.api_requests.filter(F.col("route") == "GET /api/transactions").select("transaction_id").distinct()
    return R.transaction_detail(ids, t.pos_transactions, t.users, t.transaction_lines, t.products)


def status_counts(spark: SparkSession, location: str) -> DataFrame:
    """History rows in total, completed and refunded."""
    t = Tables(spark, location)
    return R.status_counts(R.history_rows(t.pos_transactions, t.users))


def transactions_by_status(spark: SparkSession, location: str, status: str = "all") -> DataFrame:
    """History rows of one status tab ('all', 'completed' or 'refunded')."""
    t = Tables(spark, location)
    return R.transactions_by_status(t.pos_transactions, t.users, status)


def trailing_window_sales(spark: SparkSession, location: str, as_of=None, days: int = 30) -> DataFrame:
    """Sales created at or after as_of minus `days` days, any status."""
    return R.trailing_window_sales(Tables(spark, location).pos_transactions, as_of, days)


def paginate_history(
    spark: SparkSession, location: str, status: str = "all", page: int = 1, per_page: int = 10
) -> DataFrame:
    """One page of the history under a status tab, with row positions."""
    t = Tables(spark, location)
    return R.paginate(R.history_rows(t.pos_transactions, t.users), status, page, per_page)


def page_info(
    spark: SparkSession, location: str, status: str = "all", page: int = 1, per_page: int = 10
) -> DataFrame:
    """Row count, page count and shown rows of one history page."""
    t = Tables(spark, location)
    return R.page_info(R.history_rows(t.pos_transactions, t.users), status, page, per_page)


def cashier_sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per cashier: completed count and revenue, refunded count and discounts given."""
    t = Tables(spark, location)
    return R.cashier_sales_summary(t.pos_transactions, t.users)


def sales_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Line revenue and quantity of completed sales per category name."""
    t = Tables(spark, location)
    return R.sales_by_category(t.transaction_lines, t.pos_transactions, t.products, t.categories)


def refunds_by_sale_day(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Refunded sales and amounts per local day of the original sale."""
    return R.refunds_by_sale_day(Tables(spark, location).pos_transactions, tz)


def discount_usage_summary(spark: SparkSession, location: str) -> DataFrame:
    """Completed sales with a positive discount, per discount type."""
    return R.discount_usage_summary(Tables(spark, location).pos_transactions)


def request_log_health_daily(spark: SparkSession, location: str, tz: str = "UTC", lag_minutes: int = 10) -> DataFrame:
    """Per local day and route: distinct requests, retries, late arrivals and anonymous requests."""
    return R.request_log_health_daily(Tables(spark, location).api_requests, tz, lag_minutes)


def reconcile_stored_totals(spark: SparkSession, location: str) -> DataFrame:
    """Each sale's line count and line sum against its stored subtotal and parts."""
    t = Tables(spark, location)
    return R.reconcile_stored_totals(t.pos_transactions, t.transaction_lines)


def stock_movements_daily(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Per product and local sale day: quantity sold, refunded and net."""
    t = Tables(spark, location)
    return R.stock_movements_daily(t.transaction_lines, t.pos_transactions, tz)


def weekday_hour_sales(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Completed sales per local weekday and hour of day."""
    return R.weekday_hour_sales(Tables(spark, location).pos_transactions, tz)


def stock_cover(spark: SparkSession, location: str, as_of=None, days: int = 28) -> DataFrame:
    """Active products with daily units sold over the trailing `days`, stock and days of cover."""
    t = Tables(spark, location)
    return R.stock_cover(t.transaction_lines, t.pos_transactions, t.products, as_of, days)


def page_product_ranking(spark: SparkSession, location: str, per_page: int = 10) -> DataFrame:
    """Every product name by revenue, with its rank and its page of `per_page` rows."""
    t = Tables(spark, location)
    return R.page_product_ranking(t.transaction_lines, t.pos_transactions, t.products, per_page)


def tax_by_class_monthly(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Taxable sales and tax per local month and tax class."""
    t = Tables(spark, location)
    return R.tax_by_class_monthly(t.transaction_lines, t.pos_transactions, t.products, t.tax_rates, tz)


def products_bought_together(spark: SparkSession, location: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of products that share more baskets than chance would give, for shelf placement and bundles."""
    t = Tables(spark, location)
    return R.products_bought_together(t.transaction_lines, t.pos_transactions, t.products, min_share)


def cashier_exception_report(spark: SparkSession, location: str) -> DataFrame:
    """Per user: prices below the catalogue, discounts above the subtotal and goods voided from carts."""
    t = Tables(spark, location)
    catalog = active_catalog(t.products, t.categories)
    return cashier_exceptions(t.users, t.pos_transactions, t.transaction_lines, t.products, t.cart_events, catalog)


def till_sessions(spark: SparkSession, location: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Working sessions of each till, with baskets, users and the idle time before."""
    return find_till_sessions(Tables(spark, location).cart_events, gap_seconds)


def ledger_as_of(spark: SparkSession, location: str, tz: str = "UTC") -> DataFrame:
    """Sales and refunds per month as the ledger showed them after each day with changes."""
    t = Tables(spark, location)
    return ledger_states(t.pos_transactions, t.sale_changes, tz)


def near_duplicate_products(spark: SparkSession, location: str) -> DataFrame:
    """Product names that look like one name typed in two ways, with the revenue of each."""
    t = Tables(spark, location)
    return near_duplicates(t.products, R.product_revenue(t.transaction_lines, t.pos_transactions, t.products))
