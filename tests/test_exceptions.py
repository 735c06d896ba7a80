"""The exception report against hand-written rows, and voids against a sequential till."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from ledgerloom.operators.carts import voided_lines
from ledgerloom.operators.catalog import active_catalog
from ledgerloom.operators.exceptions import cashier_exceptions
from ledgerloom.sources.schemas import CART_EVENTS, CATEGORIES, POS_TRANSACTIONS, PRODUCTS, TRANSACTION_LINES, USERS

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def products(spark):
    rows = [(i, None, f"p{i}", D(10 * i), None, "quantity", D(0), i < 4, None) for i in range(1, 5)]
    return spark.createDataFrame(rows, PRODUCTS)


@pytest.fixture(scope="module")
def catalog(spark, products):
    return active_catalog(products, spark.createDataFrame([], CATEGORIES))


def sequential_voids(events):
    """Lines that removals and clears drop, edit by edit."""
    carts, voids = {}, []
    for _, cart, seq, _, _, user, action, product in sorted(events, key=lambda e: (e[1], e[2])):
        lines = carts.setdefault(cart, {})
        if action == "add" and product in (1, 2, 3):
            lines[product] = lines.get(product, 0) + 1
        elif action in ("increase", "decrease") and product in lines:
            lines[product] += 1 if action == "increase" else -1
            if not lines[product]:
                del lines[product]
        elif action == "remove" and product in lines:
            voids.append((user, cart, seq, product, lines.pop(product)))
        elif action in ("clear", "hold", "checkout"):
            voids += [(user, cart, seq, p, n) for p, n in lines.items() if action == "clear"]
            lines.clear()
    return sorted(voids)


@pytest.mark.parametrize("chunk", [3, 4096])
def test_voids_equal_a_sequential_till(spark, catalog, chunk):
    r = random.Random(chunk)
    actions = ["add"] * 8 + ["increase"] * 3 + ["decrease"] * 3 + ["remove"] * 4 + ["clear", "hold", "checkout", "noop"]
    events = [(i, i % 3, i // 3, T0, T0, r.randrange(5), r.choice(actions), r.choice([1, 2, 3, 4])) for i in range(900)]
    r.shuffle(events)
    got = voided_lines(spark.createDataFrame(events + events[:50], CART_EVENTS), catalog, chunk).collect()
    want = sequential_voids(events)
    assert want and sorted((v.user_id, v.cart_id, v.seq, v.product_id, int(v.quantity)) for v in got) == want


def test_report_counts_what_each_user_did(spark, products, catalog):
    users = spark.createDataFrame([(1, "ana", None, "cashier", True), (2, "ben", None, "manager", True), (3, "cy", None, None, None)], USERS)
    sale = lambda i, user, discount: (i, user, D("20.00"), D(0), D(0), "cash", T0, discount, "fixed", "refunded" if i == 2 else "completed")
    sales = [sale(1, 1, D("20.01")), sale(2, 1, D("20.00")), sale(3, 2, None), sale(4, 9, D(99)), sale(5, None, D(99))]
    line = lambda i, of, product, quantity, price: (i, of, product, D(quantity), D(price), D(0))
    lines = [
        line(1, 1, 1, "2.500", "9.99"), line(2, 1, 2, "1", "20.00"), line(3, 2, 4, "-1", "39.00"), line(4, 3, 1, "1", "11.00"),
        line(5, 3, 77, "1", "0.01"), line(6, 4, 1, "1", "1.00"), line(7, 99, 1, "1", "1.00"), line(8, 3, None, "1", "1.00"),
    ]
    events = [(1, 1, 1, T0, T0, 1, "add", 2), (2, 1, 2, T0, T0, 1, "add", 2), (3, 1, 3, T0, T0, 1, "add", 1), (4, 1, 4, T0, T0, 2, "remove", 2), (5, 1, 5, T0, T0, 8, "clear", None)]
    got = cashier_exceptions(
        users, spark.createDataFrame(sales + sales[:2], POS_TRANSACTIONS), spark.createDataFrame(lines + lines[:2], TRANSACTION_LINES),
        products, spark.createDataFrame(events, CART_EVENTS), catalog,
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, "ana", 2, 1, 2, D("-0.97500"), 0, D(0)),
        (2, "ben", 1, 0, 0, D(0), 1, D(40)),
        (3, "cy", 0, 0, 0, D(0), 0, D(0)),
    ]
