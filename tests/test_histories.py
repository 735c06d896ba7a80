"""Till sessions, past ledger states, outcomes of parked carts and alike names against plain sequential versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from itertools import combinations

import pytest

from ledgerloom.operators.hold_outcomes import hold_outcomes
from ledgerloom.operators.ledger_history import ledger_as_of
from ledgerloom.operators.similar_names import similar_names
from ledgerloom.operators.till_sessions import till_sessions
from ledgerloom.sources.schemas import CART_EVENTS, HELD_TRANSACTIONS, POS_TRANSACTIONS, SALE_CHANGES, TRANSACTION_LINES

T0 = dt.datetime(2025, 1, 1, 20)
HOUR = dt.timedelta(hours=1)


def plain_sessions(events, gap):
    found, last = [], {}
    for _, till, _, ts, _, user, action, _ in sorted(set(events), key=lambda e: (e[1], e[3])):
        now = last.get(till)
        if now is None or ts - now["end"] > gap:
            idle = (ts - now["end"]).total_seconds() if now else None
            now = last[till] = {"till": till, "start": ts, "events": 0, "baskets": 0, "users": set(), "idle": idle}
            found.append(now)
        now["end"] = ts
        now["events"] += 1
        now["baskets"] += action == "checkout"
        now["users"].add(user)
    return sorted((s["till"], s["start"], s["end"], s["events"], s["baskets"], len(s["users"]), s["idle"]) for s in found)


def test_sessions_equal_a_sequential_pass(spark):
    r = random.Random(5)
    events = []
    for till in range(3):
        ts = T0
        for i in range(200):
            ts += r.choice([dt.timedelta(0), dt.timedelta(minutes=5), HOUR, 2 * HOUR, 2 * HOUR + dt.timedelta(microseconds=1), 30 * HOUR])
            events.append((till * 1000 + i, till, r.randrange(99), ts, T0, r.randrange(4), r.choice(["add", "checkout", "CHECKOUT", None]), None))
    sent = events + events[::7]
    r.shuffle(sent)
    got = till_sessions(spark.createDataFrame(sent, CART_EVENTS))
    assert got.columns == ["cart_id", "session_start", "session_end", "events", "baskets", "users", "idle_seconds"]
    assert sorted(map(tuple, got.collect())) == plain_sessions(events, 2 * HOUR)
    assert till_sessions(spark.createDataFrame([], CART_EVENTS)).count() == 0


def _sale(i, created, total, status):
    return (i, 1, D(0), D(0), D(total), "cash", created, None, None, status)


def plain_states(sales, changes):
    """Every state built in full, one after the other."""
    before = {s[0]: s[1:] for s in sales}
    known = {c for c in changes if c[2] in ("insert", "update", "delete")}
    rows = []
    for day in sorted({c[1].date() for c in known}):
        state = {s[0]: s[1:] for s in sales}
        for c in sorted(c for c in known if c[1].date() <= day):
            state[c[3]] = c[4:]
            if c[2] == "delete":
                del state[c[3]]
        months = {}
        for i, (_, _, _, total, _, created, _, _, status) in state.items():
            m = months.setdefault(created and created.date().replace(day=1), [0, D(0), 0, 0, D(0)])
            m[0] += status == "completed"
            m[1] += total if status == "completed" else 0
            m[2] += status == "refunded"
            if status == "refunded" and (i not in before or before[i][-1] != "refunded"):
                m[3] += 1
                m[4] += total
        rows += [(day, month, *m) for month, m in months.items()]
        before = state
    return sorted(rows, key=str)


def test_past_states_equal_states_built_in_full(spark):
    r = random.Random(8)
    when = lambda: r.choice([None, T0, T0 + 24 * 31 * HOUR, T0 + 24 * 60 * HOUR])
    sales = [_sale(i, when(), i, r.choice(["completed", "refunded", "pending", None])) for i in range(60)]
    changes = []
    for i in range(1, 300):
        op = r.choice(["insert", "update", "update", "delete", "noop"])
        row = _sale(r.randrange(90), when(), r.randrange(99), r.choice(["completed", "refunded", "refunded"]))
        # Commit times of this made-up feed go back and forth, so a higher change_id can be earlier.
        changes.append((i, T0 + r.randrange(12) * 9 * HOUR, op, row[0], *(row[1:] if op != "delete" else [None] * 9)))
    sent = changes + changes[::5]
    r.shuffle(sent)
    got = ledger_as_of(spark.createDataFrame(sales + sales[:9], POS_TRANSACTIONS), spark.createDataFrame(sent, SALE_CHANGES))
    assert sorted(map(tuple, got.collect()), key=str) == plain_states(sales, changes)


def test_hold_outcomes_equal_a_nested_loop(spark):
    r = random.Random(3)
    time = lambda: T0 + r.randrange(400) * HOUR / 2
    holds = [(i, r.choice([1, 1, 2, None]), "", None, r.choice([time(), time(), time(), None])) for i in range(80)]
    carts = [(i, r.randrange(12), D("1.50"), D("2.000")) for i in range(0, 80, 2) for _ in range(3)]
    sales = [(i, r.choice([1, 2, 3, None]), D(0), D(0), D(0), None, r.choice([time(), time(), None]), None, None, "refunded") for i in range(150)]
    lines = [(i, r.randrange(160), r.randrange(12), D(1), D(1), D(1)) for i in range(400)]
    day = 24 * HOUR
    want = []
    for i, cashier, _, _, at in holds:
        cart = {c[1] for c in carts if c[0] == i}
        fits = [
            (s[6], s[0]) for s in sales
            if cashier and at and s[1] == cashier and s[6] and at <= s[6] < at + day and any(n[1] == s[0] and n[2] in cart for n in lines)
        ]
        sale = min(fits)[1] if fits else None
        want.append((i, "sold" if fits else "released" if i < 20 else "forgotten", sale, D(9) if cart else None))
    assert {w[1] for w in want} == {"sold", "released", "forgotten"}
    got = hold_outcomes(
        spark.createDataFrame(holds, HELD_TRANSACTIONS),
        spark.createDataFrame(carts, "hold_id bigint, product_id bigint, price decimal(10,2), quantity decimal(10,3)"),
        spark.range(20).withColumnRenamed("id", "hold_id"),
        spark.createDataFrame(sales + sales[:20], POS_TRANSACTIONS),
        spark.createDataFrame(lines + lines[:20], TRANSACTION_LINES),
    )
    assert sorted(map(tuple, got.collect())) == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_full_comparison(spark):
    r = random.Random(11)
    names = {"Tea 1kg", "Tea 2kg", "tea  1kg ", "Piña", "Pina", "", "a", "ab", "abcde", "abcdf"}
    for base in ("Kalora Peñasco Rice 500g", "Sardines", "Oat Milk Family Pack", "Soap 12pcs", "Butter Roll"):
        for _ in range(45):
            text = list(base)
            for _ in range(r.randrange(4)):
                at = r.randrange(len(text))
                text[at : at + r.randrange(2)] = r.choice(["", "x", "é", " ", "1", "A"])
            names.add("".join(text))
    plain = {n: " ".join(n.lower().split()) for n in names}
    numbers = {n: [w for w in plain[n].split() if any("0" <= c <= "9" for c in w)] for n in names}
    want = []
    for a, b in combinations(sorted(names), 2):
        n = edits(plain[a], plain[b])
        if numbers[a] == numbers[b] and n <= 2 and 5 * n <= min(len(plain[a]), len(plain[b])):
            want.append((a, b, n))
    assert {n for *_, n in want} == {0, 1, 2}
    got = similar_names(spark.createDataFrame([(n,) for n in [*names, None, "a"]], "name string"))
    assert sorted(map(tuple, got.collect())) == want
