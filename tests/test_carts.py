"""Distributed cart replay equals a sequential replay, on built edits and on the sf0.01 table."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import carts as K
from ledgerloom.operators.catalog import active_catalog
from ledgerloom.sources.schemas import CART_EVENTS, CATEGORIES, PRODUCTS
from ledgerloom.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1)


def _catalog(spark, active=(1, 2, 3)):
    rows = [(i, None, f"p{i}", Decimal("10.00"), None, "quantity", Decimal(0), i in active, None if i == 3 else "reduced") for i in range(1, 5)]
    return active_catalog(spark.createDataFrame(rows, PRODUCTS), spark.createDataFrame([], CATEGORIES))


def _events(spark, edits):
    """edits: (cart, seq, action, product); the event id follows list order, which is arrival order."""
    rows = [(i, c, s, T0, T0, 7, a, p) for i, (c, s, a, p) in enumerate(edits)]
    return spark.createDataFrame(rows, CART_EVENTS)


def sequential(edits, active):
    carts, baskets = collections.defaultdict(dict), {}
    for c, s, a, p in sorted(set(edits), key=lambda e: (e[0], e[1])):
        cart = carts[c]
        if a == "add" and p in active:
            cart.setdefault(p, [0, s])[0] += 1
        elif a == "increase" and p in cart:
            cart[p][0] += 1
        elif a == "decrease" and p in cart:
            cart[p][0] -= 1
            if cart[p][0] <= 0:
                del cart[p]
        elif a == "remove":
            cart.pop(p, None)
        elif a in K.RESET_ACTIONS:
            if a != "clear":
                baskets.update({(c, s, q): n for q, (n, _) in cart.items()})
            carts[c] = {}
    open_lines = {(c, p): (n, fs) for c, cart in carts.items() for p, (n, fs) in cart.items()}
    return open_lines, baskets


@pytest.mark.parametrize(
    "edits,expected",
    [
        ([(1, 1, "add", 1), (1, 2, "add", 1), (1, 3, "decrease", 1)], {(1, 1): 1}),
        ([(1, 1, "add", 1), (1, 2, "decrease", 1), (1, 3, "increase", 1)], {}),
        ([(1, 1, "decrease", 1), (1, 2, "add", 1)], {(1, 1): 1}),
        ([(1, 1, "add", 1), (1, 2, "add", 1), (1, 3, "clear", None), (1, 4, "add", 1)], {(1, 1): 1}),
        ([(1, 2, "add", 2), (1, 1, "add", 2)], {(1, 2): 2}),
        ([(1, 1, "add", 4), (1, 2, "ADD", 1), (1, 3, " add", 1), (1, 4, "noop", 1), (1, 5, None, 1)], {}),
    ],
)
def test_replay_rules(spark, edits, expected):
    got = {(r.cart_id, r.product_id): int(r.quantity) for r in K.replay_carts(_events(spark, edits), _catalog(spark)).collect()}
    assert got == expected


def test_replay_equals_sequential_on_random_edits(spark):
    rng = random.Random(7)
    actions = ["add", "add", "add", "increase", "decrease", "remove", "clear", "hold", "checkout", "noop"]
    edits = []
    for cart in (1, 2, 3):
        for seq in range(1, 400):
            a = rng.choice(actions)
            edits.append((cart, seq, a, None if a in K.RESET_ACTIONS else rng.choice([1, 2, 3, 4, None])))
    rng.shuffle(edits)
    edits += edits[:20]  # redelivered copies
    ev, cat = _events(spark, edits), _catalog(spark)
    # copies must be identical rows: give repeated edits the same event id
    ids = {}
    rows = [(ids.setdefault(e, len(ids)), e[0], e[1], T0, T0, 7, e[2], e[3]) for e in edits]
    ev = spark.createDataFrame(rows, CART_EVENTS)
    want_open, want_baskets = sequential(edits, {1, 2, 3})
    for chunk in (5, 64, K.CHUNK):
        got_open = {(r.cart_id, r.product_id): (int(r.quantity), r.first_seq) for r in K.replay_carts(ev, cat, chunk).collect()}
        got_baskets = {(r.cart_id, r.close_seq, r.product_id): int(r.quantity) for r in K.closed_baskets(ev, cat, chunk).collect()}
        assert got_open == want_open
        assert got_baskets == want_baskets


def test_next_marked_event_is_found_in_one_pass(spark):
    """Also with missing actions and products, repeated rows and several chunks. An event without a product looks no further than its chunk."""
    rng = random.Random(3)
    edits = [(1, seq, rng.choice(["add", "add", "remove", None]), rng.choice([1, 2, None])) for seq in range(1, 90)]
    events = K.clean_events(_events(spark, edits).unionByName(_events(spark, edits)), 8)
    found = K.with_next(events, ["cart_id", "product_id"], F.col("action") == "remove", "void_seq")
    got = {r.seq: r.void_seq for r in found.collect()}
    assert got == {
        s: min((t for _, t, a, q in edits if t >= s and a == "remove" and q == p and (p or t // 8 == s // 8)), default=None) for _, s, _, p in edits
    }
    # A frame up to the end of its window costs the square of the window's rows.
    assert "unboundedfollowing" not in found._jdf.queryExecution().executedPlan().toString().lower()


def test_replay_matches_sequential_on_table(spark, sf001):
    t = Tables(spark, sf001)
    cat = active_catalog(t.products, t.categories)
    active = {r.id for r in cat.select("id").collect()}
    edits = [(r.cart_id, r.seq, r.action, r.product_id) for r in t.cart_events.select("cart_id", "seq", "action", "product_id").distinct().collect()]
    want_open, want_baskets = sequential(edits, active)
    got_open = {(r.cart_id, r.product_id): (int(r.quantity), r.first_seq) for r in K.replay_carts(t.cart_events, cat).collect()}
    got_baskets = {(r.cart_id, r.close_seq, r.product_id): int(r.quantity) for r in K.closed_baskets(t.cart_events, cat).collect()}
    assert got_open == want_open
    assert got_baskets == want_baskets


def test_build_carts_counts_exact_adds(spark):
    edits = [(1, 1, "add", 1), (1, 2, "add", 1), (1, 3, "clear", None), (1, 4, "add", 4), (1, 5, "ADD", 1), (1, 6, "add", 2)]
    got = {(r.cart_id, r.product_id): (int(r.quantity), r.first_seq, r.tax_type) for r in K.build_carts(_events(spark, edits), _catalog(spark)).collect()}
    assert got == {(1, 1): (2, 1, "reduced"), (1, 2): (1, 6, "reduced")}


def test_checkouts_holds_and_values_follow_baskets(spark, sf001, out_dir):
    import json

    from ledgerloom.plans import carts as PC

    t = Tables(spark, sf001)
    cat = active_catalog(t.products, t.categories)
    baskets = K.closed_baskets(t.cart_events, cat).collect()
    by_basket = collections.defaultdict(list)
    for r in baskets:
        by_basket[(r.cart_id, r.close_seq)].append(r)
    checkouts = {(r.cart_id, r.close_seq): r for r in K.carts_to_checkouts(K.closed_baskets(t.cart_events, cat)).collect()}
    assert set(checkouts) == {k for k, v in by_basket.items() if v[0].close_action == "checkout"}
    for key, r in checkouts.items():
        lines = sorted(by_basket[key], key=lambda x: x.first_seq)
        assert [(i.product_id, i.quantity, i.unit_price, i.tax_type) for i in r.items] == [
            (x.product_id, x.quantity, x.unit_price, x.tax_type) for x in lines
        ]
        assert (r.payment_method, r.discount_type, r.discount_amount) == ("cash", "fixed", Decimal("0.00"))
    held = PC.hold_carts(spark, sf001, out_dir).collect()
    stored = {r.id: r for r in spark.read.parquet(f"{out_dir}/held_transactions").collect()}
    top = t.held_transactions.agg({"id": "max"}).first()[0]
    assert len(stored) == len(held) and min(stored) > top
    for r in held:
        lines = sorted(by_basket[(r.cart_id, r.close_seq)], key=lambda x: x.first_seq)
        assert lines[0].close_action == "hold" and r.item_count == len(lines)
        assert r.cart_total == sum(x.quantity * x.unit_price for x in lines)
    for s in stored.values():
        assert [set(o) for o in json.loads(s.cart_data)] == [{"id", "name", "price", "quantity", "tax_type"}] * len(json.loads(s.cart_data))
    rate = Decimal("0.12")
    values = {r.cart_id: r for r in PC.open_cart_values(spark, sf001).collect()}
    carts = collections.defaultdict(list)
    for r in K.replay_carts(t.cart_events, cat).collect():
        carts[r.cart_id].append(r)
    assert set(values) == set(carts)
    for cid, lines in carts.items():
        sub = sum(x.quantity * x.unit_price for x in lines)
        assert values[cid].line_count == len(lines)
        assert values[cid].subtotal == sub.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert values[cid].total == (sub + sub * rate).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
