"""Pricing rules on small hand-built checkout bodies (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from ledgerloom.plans import pricing as pricing_jobs
from ledgerloom.sources.schemas import API_REQUESTS, TAX_RATES

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def _requests(spark, bodies):
    rows = [(i + 1, T0, T0, 2, "POST /api/checkout", None, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, API_REQUESTS)


def _rates(spark, rows=((1, "standard", "0.1200"), (2, "reduced", "0.0500"), (3, "exempt", "0.0000"))):
    return spark.createDataFrame([(i, n, Decimal(r), None) for i, n, r in rows], TAX_RATES)


def _body(items, discount=0, **extra):
    d = {"items": items, "payment_method": "cash", "discount_type": "fixed", "discount_value": 0, "discount_amount": discount}
    d.update(extra)
    return json.dumps(d)


def _item(pid, q, p, tax="standard"):
    return {"product_id": pid, "quantity": q, "unit_price": p, "tax_type": tax}


def test_invalid_bodies_are_kept_with_their_reason(spark, out_dir):
    # Invented request bodies, three of them broken.
    item = '{"product_id": 1, "quantity": 2, "unit_price": 3.5}'
    bodies = {1: f'{{"items": [{item}], "payment_method": "cash"}}', 2: "{", 3: '{"items": 5, "payment_method": "cash"}', 4: f'{{"items": [{item}]}}'}
    _requests(spark, bodies.values()).write.parquet(f"{out_dir}/in/api_requests.parquet")
    got = {r.request_id: r.reason for r in pricing_jobs.parse_checkout_documents(spark, f"{out_dir}/in", f"{out_dir}/out").collect()}
    assert got == {1: None, 2: "malformed", 3: "items", 4: "payment_method"}
    kept = spark.read.parquet(f"{out_dir}/out/invalid_checkouts").collect()
    assert {r.request_id: (r.reason, r.body) for r in kept} == {k: (got[k], bodies[k]) for k in (2, 3, 4)}
    (priced,) = spark.read.parquet(f"{out_dir}/out/checkouts").filter("valid").first()["items"]
    assert (priced.product_id, priced.quantity, priced.unit_price) == (1, 2, Decimal("3.5"))
