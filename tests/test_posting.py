"""The posting job: ids, appended rows, stock, quarantine and reruns."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import carts, ledger
from ledgerloom.sources.tables import Tables, route_requests


def test_post_checkout_requests(spark, sf001, out_dir):
    t = Tables(spark, sf001)
    outcomes = {r.request_id: r for r in ledger.post_checkout_requests(spark, sf001, out_dir).collect()}
    posted = {k: r for k, r in outcomes.items() if r.outcome == "posted"}
    rejected = {k: r for k, r in outcomes.items() if r.outcome == "rejected"}
    assert posted and rejected
    assert all(r.transaction_id is None and r.total_amount is None for r in rejected.values())
    # New ids: above every stored sale, increasing in arrival order.
    top = t.pos_transactions.agg(F.max("id")).first()[0]
    arrival = {
        r.request_id: (r.received_at, r.request_id)
        for r in route_requests(t.api_requests, "POST /api/checkout").select("request_id", "received_at").collect()
    }
    by_arrival = sorted(posted, key=lambda k: arrival[k])
    ids = [posted[k].transaction_id for k in by_arrival]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] > top
    # Appended sales carry the booked amounts; appended lines add up per sale.
    sales = {r.id: r for r in spark.read.parquet(f"{out_dir}/pos_transactions").collect()}
    assert set(sales) == set(ids)
    for r in posted.values():
        s = sales[r.transaction_id]
        assert (s.subtotal, s.tax_amount, s.total_amount, s.refund_status) == (
            r.subtotal, r.tax_amount, r.total_amount, "completed"
        )
    lines = spark.read.parquet(f"{out_dir}/transaction_lines")
    assert lines.select("id").distinct().count() == lines.count()
    assert lines.agg(F.min("id")).first()[0] > t.transaction_lines.agg(F.max("id")).first()[0]
    assert {r.transaction_id for r in lines.select("transaction_id").distinct().collect()} <= set(ids)
    # Stock falls by exactly the posted quantities.
    sold = {r.product_id: r.q for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    before = {r.id: r.stock_quantity for r in t.products.collect()}
    after = {r.id: r.stock_quantity for r in spark.read.parquet(f"{out_dir}/products").collect()}
    for pid, q in before.items():
        want = None if q is None else q - sold.get(pid, Decimal(0))
        assert after[pid] == want
    # Rejected requests are quarantined with a reason; a rerun posts nothing twice.
    quarantine = {r.request_id: r.reason for r in spark.read.parquet(f"{out_dir}/quarantine").collect()}
    assert set(quarantine) == set(rejected) and all(quarantine.values())
    again = ledger.post_checkout_requests(spark, sf001, out_dir).collect()
    assert {r.request_id for r in again} == set(rejected)
    assert spark.read.parquet(f"{out_dir}/pos_transactions").count() == len(posted)
    assert spark.read.parquet(f"{out_dir}/quarantine").count() == len(quarantine)
    assert {r.id: r.stock_quantity for r in spark.read.parquet(f"{out_dir}/products").collect()} == after


def _log_upto(spark, source, target, share):
    """The tables of `source` with links for all but the request log, of which the first part is kept."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name != "api_requests.parquet":
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    requests = spark.read.parquet(f"{source}/api_requests.parquet")
    requests.filter(F.pmod(F.xxhash64("request_id"), F.lit(100)) < share).write.parquet(f"{target}/api_requests.parquet")
    return target


def test_a_second_run_posts_the_rest_under_new_ids(spark, sf001, out_dir):
    half = _log_upto(spark, sf001, f"{out_dir}/half", 50)
    out = f"{out_dir}/ledger"
    first = ledger.post_checkout_requests(spark, half, out).filter("outcome = 'posted'").collect()
    second = ledger.post_checkout_requests(spark, sf001, out).filter("outcome = 'posted'").collect()
    ids = [r.transaction_id for r in first + second]
    assert first and second and len(set(ids)) == len(ids)
    lines = spark.read.parquet(f"{out}/transaction_lines")
    assert lines.select("id").distinct().count() == lines.count()


def test_a_posted_sale_can_be_refunded(spark, sf001, out_dir):
    posted = ledger.post_checkout_requests(spark, sf001, f"{out_dir}/out").filter("outcome = 'posted'").first()
    tables = _log_upto(spark, sf001, f"{out_dir}/later", 0)
    requests = spark.read.parquet(f"{sf001}/api_requests.parquet").filter("route = 'POST /api/refund' and user_id is not null")
    manager = Tables(spark, sf001).users.filter("role = 'manager' and is_active").first().id
    requests = requests.limit(1).withColumn("transaction_id", F.lit(posted.transaction_id)).withColumn("user_id", F.lit(manager))
    requests.write.mode("append").parquet(f"{tables}/api_requests.parquet")
    outcomes = ledger.post_refund_requests(spark, tables, f"{out_dir}/out").collect()
    assert [(r.transaction_id, r.outcome) for r in outcomes] == [(posted.transaction_id, "accepted")]
    sale = ledger.current_sales(spark, sf001, f"{out_dir}/out").filter(F.col("id") == posted.transaction_id).collect()
    assert [r.refund_status for r in sale] == ["refunded"]


def test_holds_are_stored_once(spark, sf001, out_dir):
    ledger.store_hold_requests(spark, sf001, out_dir).count()
    before = sorted(r.id for r in spark.read.parquet(f"{out_dir}/held_transactions").collect())
    ledger.store_hold_requests(spark, sf001, out_dir).count()
    assert sorted(r.id for r in spark.read.parquet(f"{out_dir}/held_transactions").collect()) == before
    ledger.release_hold_requests(spark, sf001, out_dir).count()
    assert set(before) <= {r.id for r in spark.read.parquet(f"{out_dir}/remaining_holds").collect()}
    parked = carts.hold_carts(spark, sf001, f"{out_dir}/carts").count()
    assert carts.hold_carts(spark, sf001, f"{out_dir}/carts").count() == parked
    assert spark.read.parquet(f"{out_dir}/carts/held_transactions").select("id").distinct().count() == parked


def test_post_refund_requests_updates_only_refunded_sales(spark, sf001, out_dir):
    outcomes = ledger.post_refund_requests(spark, sf001, out_dir).collect()
    accepted = {r.transaction_id for r in outcomes if r.outcome == "accepted"}
    updates = spark.read.parquet(f"{out_dir}/sale_updates").collect()
    assert {r.id for r in updates} == accepted and all(r.refund_status == "refunded" for r in updates)
    t = Tables(spark, sf001)
    stored = {r.id: r for r in t.pos_transactions.distinct().collect()}
    for r in updates:
        s = stored[r.id]
        assert (r.subtotal, r.tax_amount, r.total_amount) == (s.subtotal, s.tax_amount, s.total_amount)
    current = ledger.current_sales(spark, sf001, out_dir)
    assert current.count() == t.pos_transactions.count() - t.pos_transactions.filter(F.col("id").isin(list(accepted))).count() + len(updates)
    assert current.filter(F.col("id").isin(list(accepted)) & (F.col("refund_status") != "refunded")).count() == 0


def _ledger_state(spark, location, out):
    """Refunded sales, stock and remaining holds after all runs in `out`."""
    refunded = {r.id for r in ledger.current_sales(spark, location, out).filter("refund_status = 'refunded'").collect()}
    stock = {r.id: r.stock_quantity for r in spark.read.parquet(f"{out}/products").collect()}
    return refunded, stock, {r.id for r in spark.read.parquet(f"{out}/remaining_holds").collect()}


def _log_between(spark, source, target, first, last):
    """The tables of `source` with the part of the request log received in a range of months."""
    _log_upto(spark, source, target, 0)
    month = F.date_format("received_at", "yyyyMM")
    part = spark.read.parquet(f"{source}/api_requests.parquet").filter((month >= first) & (month < last))
    part.write.mode("append").parquet(f"{target}/api_requests.parquet")
    return target


def test_runs_with_separate_logs_equal_one_run_with_both(spark, sf001, out_dir):
    early = _log_between(spark, sf001, f"{out_dir}/early", "000000", "202510")
    late = _log_between(spark, sf001, f"{out_dir}/late", "202510", "999999")
    outcomes = {"once": {}, "twice": {}}
    for out, logs in (("once", [sf001]), ("twice", [early, late, late, early])):  # repeated logs change nothing
        for log in logs:
            for job in (ledger.post_refund_requests, ledger.release_hold_requests):
                outcomes[out].update(((job.__name__, r.request_id), r[-1]) for r in job(spark, log, f"{out_dir}/{out}").collect())
    assert outcomes["once"] == outcomes["twice"]
    assert _ledger_state(spark, sf001, f"{out_dir}/once") == _ledger_state(spark, sf001, f"{out_dir}/twice")


def test_a_sale_refunded_in_an_earlier_run_is_refunded_already(spark, sf001, out_dir):
    first = ledger.post_refund_requests(spark, sf001, f"{out_dir}/out").filter("outcome = 'accepted'").first()
    tables = _log_upto(spark, sf001, f"{out_dir}/later", 0)
    again = spark.read.parquet(f"{sf001}/api_requests.parquet").filter(F.col("request_id") == first.request_id).limit(1)
    again.withColumn("request_id", F.lit(-1).cast("bigint")).write.mode("append").parquet(f"{tables}/api_requests.parquet")
    assert [tuple(r) for r in ledger.post_refund_requests(spark, tables, f"{out_dir}/out").collect()] == [
        (-1, first.transaction_id, "already_refunded")
    ]


class Killed(Exception):
    pass


@pytest.mark.parametrize("job, writes", [("post_checkout_requests", 5), ("post_refund_requests", 2), ("store_hold_requests", 3), ("release_hold_requests", 1)])
def test_a_job_killed_after_any_write_can_be_repeated(spark, data_dir, out_dir, monkeypatch, job, writes):
    location, write = f"{data_dir}/sf0.001", ledger._write

    def run(out, last=None):
        done = []

        def counted(df, path):
            if len(done) == last:
                raise Killed
            done.append(path)
            return write(df, path)

        monkeypatch.setattr(ledger, "_write", counted)
        getattr(ledger, job)(spark, location, out)
        return len(done)

    def state(out):
        like = Tables(spark, location)
        new = [ledger._appended(spark, out, name, like[name], log) for name, log in (
            ("pos_transactions", "posted_requests"), ("transaction_lines", "posted_requests"), ("held_transactions", "stored_requests"))]
        products = spark.read.parquet(f"{out}/products").collect() if job.startswith("post") else []
        return [sorted(map(str, df.collect())) for df in (*new, ledger.current_sales(spark, location, out))], sorted(map(str, products))

    assert run(f"{out_dir}/sound") == writes
    for last in range(writes):  # killed again and again, each time one write later
        with pytest.raises(Killed):
            run(f"{out_dir}/killed", last)
    run(f"{out_dir}/killed")
    assert state(f"{out_dir}/killed") == state(f"{out_dir}/sound")


def test_assign_new_ids_laws_on_the_request_log(spark, sf001):
    first = {r.request_id: r.new_id for r in ledger.assign_new_ids(spark, sf001).collect()}
    second = {r.request_id: r.new_id for r in ledger.assign_new_ids(spark, sf001).collect()}
    assert first == second
    t = Tables(spark, sf001)
    top = t.pos_transactions.agg(F.max("id")).first()[0]
    reqs = route_requests(t.api_requests, "POST /api/checkout").select("request_id", "received_at").collect()
    assert set(first) == {r.request_id for r in reqs}
    ordered = [first[r.request_id] for r in sorted(reqs, key=lambda r: (r.received_at, r.request_id))]
    assert ordered == sorted(ordered) and len(set(ordered)) == len(ordered) and ordered[0] > top
