"""Manager reports over the sales ledger.

Every report reads whole tables. Sales and lines may hold redelivered
copies, so each report first keeps one row per id (see `once`). Revenue
reports count only sales whose refund_status is exactly 'completed'.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timecols import local_date, local_hour, lookback_start, timestamp_text
from ledgerloom.operators.ids import with_positions
from ledgerloom.operators.pricing import lookup_rate, rate_map
from ledgerloom.session import write_and_read
from ledgerloom.sources.tables import latest_instant, once, once_by, spread

COMPLETED = "completed"
REFUNDED = "refunded"


def completed(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("refund_status") == F.lit(COMPLETED))


def resolve_as_of(sales: DataFrame, as_of) -> Column:
    """`as_of` as a timestamp column; None means the latest sale in the snapshot."""
    if as_of is None:
        return latest_instant(sales, "created_at")
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def trailing_window(sales: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Sales created at or after as_of − days × 24h; nothing later is cut."""
    start = lookback_start(resolve_as_of(sales, as_of), days)
    return sales.filter(F.col("created_at") >= start)


def trailing_window_sales(sales: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    return once(trailing_window(sales, as_of, days), "id", "created_at", "refund_status")


def sales_summary(sales: DataFrame) -> DataFrame:
    """Count, revenue (after discount, with tax), average and tax of completed sales."""
    s = once(completed(sales), "id", "total_amount", "tax_amount")
    agg = s.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tax_amount").alias("tax"),
    )
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    return agg.select(
        F.col("n").alias("transaction_count"),
        revenue.alias("revenue"),
        F.when(F.col("n") > 0, revenue / F.col("n")).otherwise(F.lit(0.0)).alias("average_sale"),
        F.coalesce(F.col("tax").cast("double"), F.lit(0.0)).alias("total_tax"),
    )


def daily_sales(sales: DataFrame, as_of=None, days: int = 30, tz: str = "UTC") -> DataFrame:
    """Completed sales per local day over a trailing look-back, oldest day first."""
    s = once(completed(trailing_window(sales, as_of, days)), "id", "created_at", "total_amount")
    return (
        s.groupBy(local_date(F.col("created_at"), tz).alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_amount").alias("rev"))
        .select("sale_date", "transaction_count", F.col("rev").cast("double").alias("daily_revenue"))
        .orderBy("sale_date")
    )


def hourly_trend(sales: DataFrame, as_of=None, days: int = 7, tz: str = "UTC") -> DataFrame:
    """Completed sales per local hour of day, pooled over a trailing week."""
    s = once(completed(trailing_window(sales, as_of, days)), "id", "created_at", "total_amount")
    return (
        s.groupBy(local_hour(F.col("created_at"), tz).alias("hour"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total_amount").alias("rev"))
        .select("hour", "transaction_count", F.col("rev").cast("double").alias("hourly_revenue"))
        .orderBy("hour")
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Completed sales per payment method exactly as stored (null is its own group)."""
    s = once(completed(sales), "id", "payment_method", "total_amount")
    return s.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("count"), F.sum("total_amount").cast("double").alias("total")
    )


def completed_lines(lines: DataFrame, sales: DataFrame, *cols: str) -> DataFrame:
    """Lines (once per id) of completed sales.

    The semi join shuffles lines by transaction_id; the following distinct
    groups on columns that include transaction_id, so it reuses that
    partitioning instead of shuffling the largest table a second time.
    """
    # The ids are dealt too, since Spark moves a semi join below a shuffle of the lines.
    ids = spread(completed(sales).select(F.col("id").alias("sale_id")), lines, "sale_id")
    keep = list(dict.fromkeys(["id", "transaction_id", *cols]))
    found = lines.select(*keep).join(ids, F.col("transaction_id") == F.col("sale_id"), "left_semi")
    return spread(found, lines, "transaction_id").distinct()  # no second shuffle, unless the ids were broadcast


def product_revenue(lines: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """total_sold and total_revenue per product name over lines of completed sales.

    Lines are first summed per product_id: the partial aggregate absorbs hot
    products before any shuffle, and the product join then sees one row per
    product instead of one per line.
    """
    per_product = (
        completed_lines(lines, sales, "product_id", "quantity", "line_total")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("q"), F.sum("line_total").alias("r"))
    )
    named = per_product.join(
        products.select(F.col("id").alias("product_id"), "name"), "product_id", "inner"
    )
    return named.groupBy("name").agg(F.sum("q").alias("q"), F.sum("r").alias("r"))


def top_products(lines: DataFrame, sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest line revenue; ties by name."""
    return (
        product_revenue(lines, sales, products)
        .orderBy(F.col("r").desc(), F.col("name").asc())
        .limit(k)
        .select(
            "name",
            F.col("q").cast("double").alias("total_sold"),
            F.col("r").cast("double").alias("total_revenue"),
        )
    )


def rank_top_products(top: DataFrame) -> DataFrame:
    """1-based ranks over the k top rows, distinct and gap-free.

    The window has no partition key, which is fine here: its input is the
    k-row top list, never a fact table.
    """
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "total_revenue")


def history_order() -> tuple:
    """Newest first with null times first, ties by id descending."""
    return (F.col("created_at").desc_nulls_first(), F.col("transaction_id").desc())


def history_rows(sales: DataFrame, users: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every sale with a known cashier, all statuses, with created_at kept for ordering."""
    s = once(
        sales,
        "id",
        "user_id",
        "created_at",
        "subtotal",
        "discount_amount",
        "tax_amount",
        "total_amount",
        "payment_method",
        "refund_status",
    )
    u = users.select(F.col("id").alias("uid"), F.col("username").alias("cashier"))
    return s.join(u, F.col("user_id") == F.col("uid"), "inner").select(
        F.col("id").alias("transaction_id"),
        "created_at",
        timestamp_text(F.col("created_at"), tz).alias("date"),
        F.col("subtotal").cast("double").alias("subtotal"),
        F.col("discount_amount").cast("double").alias("discount"),
        F.col("tax_amount").cast("double").alias("tax"),
        F.col("total_amount").cast("double").alias("total"),
        "payment_method",
        "refund_status",
        "cashier",
    )


HISTORY_COLUMNS = (
    "transaction_id",
    "date",
    "subtotal",
    "discount",
    "tax",
    "total",
    "payment_method",
    "refund_status",
    "cashier",
)


def transaction_history(sales: DataFrame, users: DataFrame, tz: str = "UTC") -> DataFrame:
    """Sale history, newest first (null times first), ties by id descending."""
    return history_rows(sales, users, tz).orderBy(*history_order()).select(*HISTORY_COLUMNS)


def filter_by_status(history: DataFrame, status: str) -> DataFrame:
    if status == "all":
        return history
    return history.filter(F.col("refund_status") == F.lit(status))


def transactions_by_status(sales: DataFrame, users: DataFrame, status: str = "all") -> DataFrame:
    h = filter_by_status(history_rows(sales, users), status)
    return h.select("transaction_id", "refund_status")


def status_counts(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("refund_status") == F.lit(COMPLETED)).alias("completed"),
        F.count_if(F.col("refund_status") == F.lit(REFUNDED)).alias("refunded"),
    )


def paginate(history: DataFrame, status: str = "all", page: int = 1, per_page: int = 10) -> DataFrame:
    """One page of the filtered history, with each row's position in the filtered order.

    Paging is a bounded top-k: Spark keeps only page × per_page rows per
    task (TakeOrderedAndProject with an offset).
    """
    skip = (page - 1) * per_page
    rows = filter_by_status(history, status).orderBy(*history_order()).offset(skip).limit(per_page)
    w = Window.orderBy(*history_order())
    return rows.select(
        (F.row_number().over(w) + F.lit(skip)).cast("bigint").alias("position"),
        "transaction_id",
        "refund_status",
    )


def page_info(history: DataFrame, status: str = "all", page: int = 1, per_page: int = 10) -> DataFrame:
    total = filter_by_status(history, status).agg(F.count(F.lit(1)).alias("total"))
    t = F.col("total")
    return total.select(
        t.alias("total"),
        F.ceil(t / F.lit(per_page)).cast("bigint").alias("total_pages"),
        F.when(t == 0, F.lit(0)).otherwise(F.lit((page - 1) * per_page + 1)).cast("bigint").alias("first_row"),
        F.least(F.lit(page * per_page).cast("bigint"), t).alias("last_row"),
    )


def transaction_detail(
    ids: DataFrame, sales: DataFrame, users: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Header, cashier and product-named lines of each requested sale.

    `ids` has one column, transaction_id. A sale without matching lines gets
    an empty items array; an id that is not a sale with a known user gives no row.
    """
    want = ids.select(F.col("transaction_id").alias("want_id")).filter(F.col("want_id").isNotNull())
    header = (
        once(
            sales,
            "id",
            "user_id",
            "subtotal",
            "tax_amount",
            "total_amount",
            "payment_method",
            "created_at",
            "refund_status",
        )
        .join(want, F.col("id") == F.col("want_id"), "left_semi")
        .join(
            users.select(F.col("id").alias("uid"), F.col("username").alias("cashier")),
            F.col("user_id") == F.col("uid"),
            "inner",
        )
    )
    item = F.struct(
        F.col("id").alias("line_id"),
        "quantity",
        "unit_price",
        "line_total",
        F.col("pname").alias("product_name"),
        "product_id",
    )
    items = (
        once(lines, "id", "transaction_id", "product_id", "quantity", "unit_price", "line_total")
        .join(want, F.col("transaction_id") == F.col("want_id"), "left_semi")
        .join(
            products.select(F.col("id").alias("pid"), F.col("name").alias("pname")),
            F.col("product_id") == F.col("pid"),
            "inner",
        )
        .groupBy(F.col("transaction_id").alias("tid"))
        .agg(F.array_sort(F.collect_list(item)).alias("items"))
    )
    drop_id = F.transform(
        "items",
        lambda x: F.struct(
            x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"),
            x["line_total"].alias("line_total"),
            x["product_name"].alias("product_name"),
            x["product_id"].alias("product_id"),
        ),
    )
    empty = F.array().cast(
        "array<struct<quantity:decimal(10,3),unit_price:decimal(10,2),line_total:decimal(10,2),"
        "product_name:string,product_id:bigint>>"
    )
    return header.join(items, F.col("id") == F.col("tid"), "left").select(
        F.col("id").alias("transaction_id"),
        "subtotal",
        "tax_amount",
        "total_amount",
        "payment_method",
        "created_at",
        "refund_status",
        "cashier",
        F.coalesce(drop_id, empty).alias("items"),
    )


def cashier_sales_summary(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per cashier: completed count and revenue, refunded count and discounts given."""
    s = once(sales, "id", "user_id", "total_amount", "discount_amount", "refund_status")
    is_done = F.col("refund_status") == F.lit(COMPLETED)
    per_user = s.groupBy("user_id").agg(
        F.count_if(is_done).alias("completed_count"),
        F.coalesce(F.sum(F.when(is_done, F.col("total_amount"))), F.lit(0).cast("decimal(20,2)")).alias(
            "completed_revenue"
        ),
        F.count_if(F.col("refund_status") == F.lit(REFUNDED)).alias("refunded_count"),
        F.coalesce(
            F.sum(F.when(is_done & (F.col("discount_amount") > 0), F.col("discount_amount"))),
            F.lit(0).cast("decimal(20,2)"),
        ).alias("discount_total"),
    )
    u = users.select(F.col("id").alias("uid"), "username", "role")
    return per_user.join(u, F.col("user_id") == F.col("uid"), "inner").select(
        "user_id",
        "username",
        "role",
        "completed_count",
        F.col("completed_revenue").cast("decimal(20,2)").alias("completed_revenue"),
        "refunded_count",
        F.col("discount_total").cast("decimal(20,2)").alias("discount_total"),
    )


def sales_by_category(
    lines: DataFrame, sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Line revenue and quantity of completed sales per category name (null for none)."""
    per_product = (
        completed_lines(lines, sales, "product_id", "quantity", "line_total")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("quantity").alias("q"),
            F.sum("line_total").alias("r"),
        )
    )
    prod = products.select(F.col("id").alias("product_id"), "category_id")
    cats = categories.select(F.col("id").alias("cid"), F.col("name").alias("category_name"))
    named = per_product.join(prod, "product_id", "inner").join(
        cats, F.col("category_id") == F.col("cid"), "left"
    )
    return named.groupBy("category_name").agg(
        F.sum("n").cast("bigint").alias("line_count"),
        F.sum("q").cast("decimal(20,3)").alias("quantity"),
        F.sum("r").cast("decimal(20,2)").alias("revenue"),
    )


def refunds_by_sale_day(sales: DataFrame, tz: str = "UTC") -> DataFrame:
    s = once(
        sales.filter((F.col("refund_status") == F.lit(REFUNDED)) & F.col("created_at").isNotNull()),
        "id",
        "created_at",
        "total_amount",
    )
    return s.groupBy(local_date(F.col("created_at"), tz).alias("sale_date")).agg(
        F.count(F.lit(1)).alias("refunded_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("refunded_amount"),
    )


def discount_usage_summary(sales: DataFrame) -> DataFrame:
    s = once(
        completed(sales).filter(F.col("discount_amount") > 0),
        "id",
        "discount_type",
        "discount_amount",
        "subtotal",
    )
    return s.groupBy("discount_type").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("discount_amount").cast("decimal(20,2)").alias("discount_total"),
        F.count_if(F.col("discount_amount") > F.col("subtotal")).alias("over_subtotal"),
    )


def request_log_health_daily(requests: DataFrame, tz: str = "UTC", lag_minutes: int = 10) -> DataFrame:
    """Per local day and route: distinct requests, retries, late arrivals and anonymous ones.

    Each request is reduced to its earliest copy with the copy count in one
    aggregation, so the log is shuffled once.
    """
    first = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "sent_at", "route", "user_id")).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    lag = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lag_minutes))
    late = (F.col("r.received_at") - F.col("r.sent_at")) > lag
    return first.groupBy(
        local_date(F.col("r.received_at"), tz).alias("received_date"), F.col("r.route").alias("route")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("retries"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("r.user_id").isNull()).alias("anonymous"),
    )


def reconcile_stored_totals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sale: its line count and line sum against its stored subtotal and parts."""
    per_sale = (
        once_by(lines, "transaction_id", "id", "line_total")
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total"))
    )
    s = once_by(sales, "id", "subtotal", "discount_amount", "tax_amount", "total_amount", table=lines)
    j = s.join(per_sale, F.col("id") == F.col("transaction_id"), "left")
    lt = F.coalesce(F.col("lines_total"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    parts = F.col("subtotal") - F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)")) + F.col(
        "tax_amount"
    )
    return j.select(
        F.col("id").alias("transaction_id"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        lt.alias("lines_total"),
        (F.col("subtotal") - lt).cast("decimal(21,2)").alias("subtotal_gap"),
        (F.col("total_amount") - parts).cast("decimal(22,2)").alias("total_gap"),
    )


def stock_movements_daily(lines: DataFrame, sales: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per product and local sale day: quantity sold, quantity refunded and net."""
    s = once_by(sales, "id", "created_at", "refund_status", table=lines).select(
        F.col("id").alias("sale_id"),
        local_date(F.col("created_at"), tz).alias("movement_date"),
        (F.col("refund_status") == F.lit(REFUNDED)).alias("is_refunded"),
    )
    known = lines.filter(F.col("product_id").isNotNull())
    ln = once_by(known, "transaction_id", "id", "product_id", "quantity", table=lines)
    j = ln.join(s, F.col("transaction_id") == F.col("sale_id"), "inner")
    zero = F.lit(0).cast("decimal(10,3)")
    agg = spread(j, lines, "product_id", "movement_date").groupBy("product_id", "movement_date").agg(
        F.sum("quantity").alias("sold"),
        F.sum(F.when(F.col("is_refunded"), F.col("quantity")).otherwise(zero)).alias("refunded"),
    )
    return agg.select(
        "product_id",
        "movement_date",
        F.col("sold").cast("decimal(20,3)").alias("sold"),
        F.col("refunded").cast("decimal(20,3)").alias("refunded"),
        (F.col("sold") - F.col("refunded")).cast("decimal(21,3)").alias("net"),
    )


def weekday_hour_sales(sales: DataFrame, tz: str = "UTC") -> DataFrame:
    """Completed sales per local weekday (1 = Sunday … 7 = Saturday) and hour, all time: the busy-hours grid."""
    s = once(completed(sales).filter(F.col("created_at").isNotNull()), "id", "created_at", "total_amount")
    return s.groupBy(
        F.dayofweek(local_date(F.col("created_at"), tz)).alias("weekday"),
        local_hour(F.col("created_at"), tz).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
    )


def stock_cover(lines: DataFrame, sales: DataFrame, products: DataFrame, as_of=None, days: int = 28, tz: str = "UTC") -> DataFrame:
    """Per active product: units sold per day over the trailing `days`, stock on hand and days of cover.

    Products that sold nothing in the window have a null rate and cover.
    Stock at or below zero gives zero cover.
    """
    window = trailing_window(sales, as_of, days)
    sold = (
        completed_lines(lines, window, "product_id", "quantity")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("q"))
    )
    active = products.filter(F.col("is_active")).select(F.col("id").alias("product_id"), "name", "stock_quantity")
    rate = (F.col("q") / F.lit(days)).cast("decimal(20,6)")
    return active.join(sold, "product_id", "left").select(
        "product_id",
        "name",
        "stock_quantity",
        rate.alias("daily_units"),
        F.when(F.col("stock_quantity") <= 0, F.lit(0).cast("decimal(20,2)"))
        .when(F.col("q") > 0, F.round(F.col("stock_quantity") / rate, 2).cast("decimal(20,2)"))
        .alias("days_of_cover"),
    )


def page_product_ranking(lines: DataFrame, sales: DataFrame, products: DataFrame, per_page: int = 10) -> DataFrame:
    """Every product name ranked by line revenue of completed sales, ties by name, with its page.

    Ranks come from a range sort over many partitions, not from one window over all names.
    """
    ranked = with_positions(product_revenue(lines, sales, products), [F.col("r").desc(), F.col("name").asc()], "rank")
    return ranked.select(
        F.ceil(F.col("rank") / F.lit(per_page)).cast("bigint").alias("page"),
        "rank",
        "name",
        F.col("q").cast("decimal(20,3)").alias("total_sold"),
        F.col("r").cast("decimal(20,2)").alias("total_revenue"),
    )


def tax_by_class_monthly(
    lines: DataFrame, sales: DataFrame, products: DataFrame, tax_rates: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Taxable sales and tax per local month and tax class, for the store's tax return.

    A sale's discount is spread over its lines in proportion to their value, as checkout does.
    Sales without lines or with a value of zero or less bear no tax. Nothing is rounded.
    """
    s = once_by(completed(sales).filter("created_at is not null"), "id", "created_at", "discount_amount", table=lines)
    classes = products.select(F.col("id").alias("product_id"), "tax_type").distinct()
    tax_type = F.coalesce(F.nullif(F.col("tax_type"), F.lit("")), F.lit("standard")).alias("tax_type")
    per_class = (
        completed_lines(lines, sales, "product_id", "quantity", "unit_price")
        .groupBy("transaction_id", "product_id")
        .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
        .join(classes, "product_id", "left")
        .groupBy("transaction_id", tax_type)
        .agg(F.sum("value").alias("value"))
    )
    whole = F.sum("value").over(Window.partitionBy("transaction_id"))  # one row per class of a sale
    due = per_class.withColumn("whole", whole).filter("whole > 0").join(s, F.col("transaction_id") == F.col("id"))
    left = F.col("whole") - F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(10,2)"))
    taxable = F.col("value").cast("double") * left.cast("double") / F.col("whole").cast("double")
    monthly = due.groupBy(F.trunc(local_date(F.col("created_at"), tz), "month").alias("sale_month"), "tax_type").agg(
        F.count(F.lit(1)).alias("sale_count"), F.coalesce(F.sum(taxable), F.lit(0.0)).alias("taxable")
    )
    rated = monthly.withColumn("_rates", rate_map(tax_rates)).withColumn("rate", lookup_rate(F.col("_rates"), F.col("tax_type")))
    return rated.select("sale_month", "tax_type", "rate", "sale_count", "taxable", (F.col("taxable") * F.col("rate")).alias("tax"))


def products_bought_together(lines: DataFrame, sales: DataFrame, products: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Pairs of products found together in at least `min_share` of all baskets, with their lift over chance.

    A pair is never more frequent than its products, so rarer products are left out before
    pairs are formed; what remains of a basket is short, and pairs are counted before the shuffle.
    """
    known = products.select(F.col("id").alias("product_id")).distinct()
    sold = completed_lines(lines, sales, "product_id").select("transaction_id", "product_id").distinct()
    baskets = write_and_read(sold.join(known, "product_id", "left_semi"), "baskets")
    total = spread(baskets, baskets, "transaction_id").agg(F.count_distinct("transaction_id")).scalar()
    least = F.lit(Decimal(str(min_share))) * F.col("baskets")
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).withColumn("baskets", total)
    frequent = counts.filter(F.col("n") >= least)
    items = (
        spread(baskets, baskets, "transaction_id").join(frequent.select("product_id"), "product_id", "left_semi")
        .groupBy("transaction_id").agg(F.collect_list("product_id").alias("items"))
    )
    first = items.select(F.explode("items").alias("product_a"), "items")
    pairs = first.select("product_a", F.explode(F.filter("items", lambda x: x > F.col("product_a"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    a = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a"), "baskets")
    b = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    n = F.col("together").cast("double")
    return together.join(a, "product_a").filter(F.col("together") >= least).join(b, "product_b").select(
        "product_a",
        "product_b",
        "together",
        (n / F.col("baskets")).alias("share"),
        (n * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
