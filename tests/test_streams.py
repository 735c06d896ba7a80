"""Streams equal their batch counterparts over several micro-batches and a restart."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerloom.operators import reports as R
from ledgerloom.operators.carts import BASKET_COLUMNS, closed_baskets
from ledgerloom.operators.catalog import active_catalog
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.schemas import POS_TRANSACTIONS
from ledgerloom.streaming import live_dashboard as LD
from ledgerloom.streaming import open_carts as OC
from ledgerloom.streaming import sales_replica as SR
from ledgerloom.streaming import sales_totals as ST
from ledgerloom.functions.timecols import local_date
from ledgerloom.sources.tables import once


def _split(spark, src, dst, n):
    """Write `src` as `n` files in arrival order (by a hash, so late rows land in later files)."""
    df = spark.read.parquet(src)
    parts = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % n)
    for i in range(n):
        parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{dst}/part_{i}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_totals_stream_equals_batch(spark, data_dir, folder, out_dir):
    sf001 = f"{data_dir}/{folder}"
    staged = f"{out_dir}/staged"
    _split(spark, f"{sf001}/pos_transactions.parquet", staged, 4)
    src = f"{out_dir}/src/pos_transactions.parquet"
    # First run sees two files, the restart sees all four.
    for i in (0, 1):
        shutil.copytree(f"{staged}/part_{i}", f"{src}/part_{i}")
    ST.run_totals(spark, src, f"{out_dir}/totals", max_files=1)
    for i in (2, 3):
        shutil.copytree(f"{staged}/part_{i}", f"{src}/part_{i}")
    ST.run_totals(spark, src, f"{out_dir}/totals", max_files=1)
    got = {r.sale_date: (r.transaction_count, r.revenue) for r in ST.current_totals(spark, f"{out_dir}/totals").collect()}
    sales = Tables(spark, sf001).pos_transactions
    s = once(R.completed(sales).filter(F.col("created_at").isNotNull()), "id", "created_at", "total_amount")
    want = {
        r.sale_date: (r.n, r.rev)
        for r in s.groupBy(local_date(F.col("created_at"), "UTC").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast("decimal(20,2)").alias("rev"))
        .collect()
    }
    assert got == want


@pytest.mark.parametrize("folder, chunk", [("sf0.01", 64), ("odd", 4096)])
def test_open_carts_stream_equals_batch(spark, data_dir, folder, chunk, out_dir):
    sf001 = f"{data_dir}/{folder}"
    loc, staged = f"{out_dir}/loc", f"{out_dir}/staged"
    _split(spark, f"{sf001}/cart_events.parquet", staged, 3)
    os.makedirs(loc)
    for name in ("products", "categories"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{loc}/{name}.parquet")
    # The restart sees a new file, and the first one again.
    for i, run in ((0, 0), (1, 0), (2, 1), (0, 1)):
        shutil.copytree(f"{staged}/part_{i}", f"{loc}/cart_events.parquet/run_{run}_{i}")
        if i:
            OC.run_open_carts(spark, loc, f"{out_dir}/carts", max_files=1, chunk=chunk)
    OC.run_open_carts(spark, loc, f"{out_dir}/carts", max_files=1, chunk=chunk)
    got = sorted(OC.current_baskets(spark, loc, f"{out_dir}/carts", chunk).collect())
    t = Tables(spark, sf001)
    want = sorted(closed_baskets(t.cart_events, active_catalog(t.products, t.categories)).select(*BASKET_COLUMNS).collect())
    assert got == want


def test_a_batch_of_cart_edits_gets_only_the_chunks_it_changes(spark, out_dir):
    # Invented edits: each file adds one basket to the same till, far from the others.
    schema = "event_id bigint, cart_id bigint, seq bigint, ts timestamp, received_at timestamp, user_id bigint, action string, product_id bigint"
    for name, rows in (("products", "id bigint, sku string, name string, price decimal(10,2), category_id bigint, unit_type string, stock_quantity decimal(10,3), is_active boolean, tax_type string"), ("categories", "id bigint, name string, description string")):
        spark.createDataFrame([], rows).write.parquet(f"{out_dir}/loc/{name}.parquet")
    for i in range(6):
        rows = [(100 * i + k, 1, 100 * i + k, None, None, 1, "checkout" if k == 9 else "add", 5) for k in range(10)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out_dir}/loc/cart_events.parquet/part_{i}")
        OC.run_open_carts(spark, f"{out_dir}/loc", f"{out_dir}/carts", chunk=50)
    sizes = spark.read.parquet(f"{out_dir}/carts/chunks").groupBy("batch_id").agg(F.sum(F.size("edits")).alias("n")).collect()
    assert [r.n for r in sorted(sizes)] == [10] * 6


def _split_latest_first(spark, src, dst, n):
    """Write requests as `n` files so that the earliest received rows arrive last."""
    requests = spark.read.parquet(src)
    rows = sorted(requests.collect(), key=lambda r: r.received_at, reverse=True)
    for i in range(n):
        part = rows[i * len(rows) // n : (i + 1) * len(rows) // n]
        spark.createDataFrame(part, requests.schema).coalesce(1).write.parquet(f"{dst}/part_{i}")


LEDGER = ("products", "categories", "users", "tax_rates", "pos_transactions", "transaction_lines", "held_transactions")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_replica_follows_the_newest_change(spark, data_dir, folder, out_dir):
    source, loc = f"{data_dir}/{folder}", f"{out_dir}/loc"
    _split(spark, f"{source}/sale_changes.parquet", f"{loc}/sale_changes.parquet", 3)
    shutil.copy(f"{source}/pos_transactions.parquet", f"{loc}/pos_transactions.parquet")
    SR.run_replica(spark, loc, f"{out_dir}/copy", max_files=1)
    SR.run_replica(spark, loc, f"{out_dir}/copy", max_files=1)
    got = SR.current_sales(spark, loc, f"{out_dir}/copy").collect()
    want = {r.id: tuple(r) for r in spark.read.parquet(f"{source}/pos_transactions.parquet").collect()}
    changes = spark.read.parquet(f"{source}/sale_changes.parquet").collect()
    for c in sorted(changes, key=lambda c: c.change_id):
        if c.op == "delete":
            want.pop(c.transaction_id, None)
        elif c.op in ("insert", "update"):
            want[c.transaction_id] = (c.transaction_id, *(c[name] for name in POS_TRANSACTIONS.names[1:]))
    assert len(got) == len(want) and {r.id: tuple(r) for r in got} == want


@pytest.mark.parametrize("folder, tz", [("sf0.01", "Asia/Kolkata"), ("odd", "UTC")])
def test_live_dashboard_equals_reports_over_the_changed_sales(spark, data_dir, folder, tz, out_dir):
    source, loc, staged, out = f"{data_dir}/{folder}", f"{out_dir}/loc", f"{out_dir}/staged", f"{out_dir}/figures"
    _split(spark, f"{source}/sale_changes.parquet", staged, 3)
    _split(spark, f"{source}/pos_transactions.parquet", f"{loc}/pos_transactions.parquet", 2)
    shutil.copytree(f"{staged}/part_2", f"{loc}/sale_changes.parquet/part_2")
    LD.run_dashboard(spark, loc, out, max_files=1)
    for part in ("part_0", "part_1"):
        shutil.copytree(f"{staged}/{part}", f"{loc}/sale_changes.parquet/{part}")
    LD.run_dashboard(spark, loc, out)
    got = {(r.report, r.label): tuple(r)[2:] for r in LD.current_figures(spark, out, tz).collect()}

    SR.run_replica(spark, loc, f"{out_dir}/copy")
    sales = SR.current_sales(spark, source, f"{out_dir}/copy").cache()
    cents = lambda x: round(Decimal(x), 2)
    s = R.sales_summary(sales).first()
    want = {("summary", None): (s.transaction_count, cents(s.revenue), cents(s.total_tax))}
    want |= {("daily", str(r[0])): (r[1], cents(r[2]), None) for r in R.daily_sales(sales, tz=tz).collect()}
    want |= {("hourly", str(r[0])): (r[1], cents(r[2]), None) for r in R.hourly_trend(sales, tz=tz).collect()}
    want |= {("payments", r[0]): (r[1], cents(r[2]), None) for r in R.payment_method_mix(sales).collect()}
    assert got == want
