"""Reports on a few sales made up for the test, with each parameter and the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom.operators import catalog as C
from ledgerloom.operators import quality as Q
from ledgerloom.operators import reports as R
from ledgerloom.sources.schemas import CATEGORIES, POS_TRANSACTIONS, PRODUCTS, USERS

# id: (created_at in UTC, total, status). Sale 4 was delivered twice; sale 7 has no time.
SALES = {
    1: ("2025-03-01 10:00:00", "10.00", "completed"),
    2: ("2025-03-08 15:59:59", "20.00", "completed"),
    3: ("2025-03-08 16:00:00", "30.00", "completed"),
    4: ("2025-03-09 23:30:00", "40.00", "completed"),
    5: ("2025-03-09 23:45:00", "50.00", "refunded"),
    6: ("2025-03-10 00:00:00", "60.00", "pending"),
    7: (None, "70.00", "completed"),
}
MANILA = "Asia/Manila"  # eight hours ahead of UTC all year


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (i, 1, Decimal(total), Decimal("0.00"), Decimal(total), "cash", at and dt.datetime.fromisoformat(at), Decimal("0.00"), None, status)
        for i, (at, total, status) in [*SALES.items(), (4, SALES[4])]
    ]
    return spark.createDataFrame(rows, POS_TRANSACTIONS)


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(1, "ana", "Ana", "cashier", True)], USERS)


@pytest.mark.parametrize(
    "as_of, days, expected",
    [
        (None, 30, {1, 2, 3, 4, 5, 6}),  # counted back from the latest sale
        (None, 1, {4, 5, 6}),
        ("2025-03-09 16:00:00", 1, {3, 4, 5, 6}),  # a sale exactly a day before counts, and so do later ones
        ("2025-03-09 16:00:01", 1, {4, 5, 6}),
        ("2025-04-30 00:00:00", 7, set()),
    ],
)
def test_look_back(sales, as_of, days, expected):
    got = R.trailing_window_sales(sales, as_of, days).collect()
    assert sorted(r.id for r in got) == sorted(expected)


def test_daily_sales_by_zone_and_window(sales):
    rows = lambda **given: [tuple(r) for r in R.daily_sales(sales, **given).collect()]
    assert rows() == [(day("2025-03-01"), 1, 10.0), (day("2025-03-08"), 2, 50.0), (day("2025-03-09"), 1, 40.0)]
    assert rows(tz=MANILA) == [(day("2025-03-01"), 1, 10.0), (day("2025-03-08"), 1, 20.0), (day("2025-03-09"), 1, 30.0), (day("2025-03-10"), 1, 40.0)]
    assert rows(as_of="2025-03-09 16:00:00", days=1) == [(day("2025-03-08"), 1, 30.0), (day("2025-03-09"), 1, 40.0)]


def test_hourly_trend_by_zone_and_window(sales):
    rows = lambda **given: [tuple(r) for r in R.hourly_trend(sales, **given).collect()]
    assert rows() == [(15, 1, 20.0), (16, 1, 30.0), (23, 1, 40.0)]  # the sale of 1 March is over a week old
    assert rows(days=10, tz=MANILA) == [(0, 1, 30.0), (7, 1, 40.0), (18, 1, 10.0), (23, 1, 20.0)]


@pytest.mark.parametrize("status, expected", [("all", [7, 6, 5, 4, 3, 2, 1]), ("completed", [7, 4, 3, 2, 1]), ("refunded", [5]), ("Completed", [])])
def test_status_and_pages(sales, users, status, expected):
    assert sorted(r.transaction_id for r in R.transactions_by_status(sales, users, status).collect()) == sorted(expected)
    history = R.history_rows(sales, users)
    for per_page in (2, 3, 10):
        pages = -(-len(expected) // per_page)
        for page in range(1, pages + 2):
            shown = expected[(page - 1) * per_page : page * per_page]
            first = (page - 1) * per_page + 1
            got = [(r.position, r.transaction_id) for r in R.paginate(history, status, page, per_page).collect()]
            assert got == list(enumerate(shown, first))
            if shown:
                assert tuple(R.page_info(history, status, page, per_page).first()) == (len(expected), pages, first, first + len(shown) - 1)


def test_catalogue_by_category_and_new_tax_class(spark):
    products = spark.createDataFrame(
        [(i, None, name, Decimal("1.00"), category, "quantity", None, active, tax)
         for i, name, category, active, tax in [(1, "rice", 1, True, "standard"), (2, "milk", 2, True, None), (3, "salt", 1, False, "reduced"), (4, "bag", None, True, "standard")]],
        PRODUCTS,
    )
    categories = spark.createDataFrame([(1, "Dry goods", None), (2, "Dairy ", None)], CATEGORIES)
    catalog = C.active_catalog(products, categories)
    named = lambda category: {r.id for r in C.products_in_category(catalog, category).collect()}
    assert {c: named(c) for c in ("All", "Dry goods", "Dairy ", "Dairy")} == {"All": {1, 2, 4}, "Dry goods": {1}, "Dairy ": {2}, "Dairy": set()}
    taxed = lambda *given: {r.id: r.tax_type for r in C.reclassify_tax(products, *given).collect()}
    assert taxed() == {1: "exempt", 2: None, 3: "exempt", 4: "standard"}
    assert taxed(2, "reduced") == {1: "standard", 2: "reduced", 3: "reduced", 4: "standard"}


def test_rows_without_an_id_are_rejected(spark):
    users = spark.createDataFrame([(None, "ana", "Ana", "owner", True), (1, "ben", "Ben", "cashier", True)], USERS)
    got = {r.username: (r.status, r.reasons) for r in Q.validate_table("users", users, {"users": users}).collect()}
    assert got == {"ana": ("rejected", ["domain", "not_null"]), "ben": ("valid", [])}
