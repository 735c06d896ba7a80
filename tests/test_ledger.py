"""Ids, refunds, holds and stock on small built tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerloom.operators.ids import with_positions
from ledgerloom.sources.schemas import API_REQUESTS, POS_TRANSACTIONS, USERS

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def _req(spark, rows):
    """rows: (request_id, seconds after T0, user_id, route, transaction_id, hold_id, body)."""
    return spark.createDataFrame(
        [(r, T0, T0 + dt.timedelta(seconds=s), u, route, t, h, b) for r, s, u, route, t, h, b in rows], API_REQUESTS
    )


def _sales(spark, rows):
    """rows: (id, refund_status)."""
    return spark.createDataFrame(
        [(i, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), "cash", T0, Decimal("0.00"), None, st) for i, st in rows],
        POS_TRANSACTIONS,
    )


def _users(spark):
    return spark.createDataFrame([(1, "kiosk", "Kiosk", "cashier", True), (2, "boss", "Boss", "manager", True), (3, "x", "X", "Manager", True)], USERS)


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).withColumn("k", (F.col("id") * 7919) % 5000)
    got = with_positions(df, [F.col("k").desc()]).select("k", "position").collect()
    assert sorted((r.position, r.k) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]
