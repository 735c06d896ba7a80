"""Ledger jobs: post checkouts, refunds, holds and releases from the request log.

Each job reads the tables under `location` and writes what it changes below
`out` (by default a fresh folder under the session's shared work folder):
the appended rows, the rewritten dimension or hold table, the outcomes
and a quarantine of rejected requests. It returns the outcomes, read back
from what was written, so callers see exactly what was stored.

Runs that share an `out` build on each other. Each appends its rows in folders
of its own, `run=<id>`, and writes the requests it decided last. Only runs that
got that far count, so a job killed at any point can simply be repeated: what it
left unfinished is never read, and tables derived from all runs are written anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.frames import explode_items, keep_where
from ledgerloom.operators import holds as H
from ledgerloom.operators import ledger as L
from ledgerloom.operators import pricing as P
from ledgerloom.operators.hold_outcomes import DEFAULT_WITHIN_SECONDS
from ledgerloom.operators.hold_outcomes import hold_outcomes as judge_holds
from ledgerloom.operators.ids import assign_ids
from ledgerloom.session import finished_runs, run_dir, write_and_read
from ledgerloom.sources.tables import Tables, route_requests

CHECKOUT_ROUTE = "POST /api/checkout"
REFUND_ROUTE = "POST /api/refund"
HOLD_ROUTE = "POST /api/hold"
RELEASE_ROUTE = "DELETE /api/hold"


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_dir(spark, job)).rstrip("/")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _appended(spark: SparkSession, out: str, table: str, like: DataFrame, log: str = "posted_requests") -> DataFrame:
    """Rows of `table` from all runs that `log` lists as finished, in the columns of `like`."""
    paths = [f"{out}/{table}/{run}" for run in finished_runs(spark, f"{out}/{log}")]
    return spark.read.schema(like.schema).parquet(*paths) if paths else like.limit(0)


def _decided(spark: SparkSession, out: str, log: str) -> DataFrame | None:
    """What finished runs wrote to `log`; None before the first."""
    paths = [f"{out}/{log}/{run}" for run in finished_runs(spark, f"{out}/{log}")]
    return spark.read.parquet(*paths) if paths else None


def _not_yet(rows: DataFrame, decided: DataFrame | None, key: str = "request_id") -> DataFrame:
    """`rows` without those whose key is in `decided`."""
    return rows if decided is None else rows.join(decided.select(key).distinct(), key, "left_anti").select(rows.columns)


def _answers(requests: DataFrame, out: str, log: str) -> DataFrame:
    """The outcome of each of these requests, whichever run decided it."""
    return _decided(requests.sparkSession, out, log).join(requests.select("request_id"), "request_id", "left_semi")


def _write_stock(spark: SparkSession, t: Tables, out: str) -> None:
    """Stock after everything posted and refunded in `out`, always counted from the stored products."""
    sold = _appended(spark, out, "transaction_lines", t.transaction_lines)
    stock, refunds = L.deduct_stock(t.products, sold), _decided(spark, out, "refund_outcomes")
    if refunds is not None:
        stock = L.restore_stock(stock, t.transaction_lines.unionByName(sold), refunds.filter("outcome = 'accepted'"))
    stock.write.mode("overwrite").parquet(f"{out}/products")


def post_checkout_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Price and post checkout requests; append sales and lines, lower stock, quarantine rejects.

    Re-running with the same `out` skips request_ids it already posted: stock, ids and the
    quarantine stay as they are, and new requests get ids above all earlier ones.
    """
    t = Tables(spark, location)
    out, run = _out(spark, out, "post_checkout_requests"), f"run={uuid.uuid4().hex}"
    parsed = P.parse_checkouts(route_requests(t.api_requests, CHECKOUT_ROUTE))
    posting = L.post_checkouts(
        parsed,
        t.users,
        t.products,
        t.tax_rates,
        t.pos_transactions.select("id").unionByName(_appended(spark, out, "pos_transactions", t.pos_transactions).select("id")),
        t.transaction_lines.select("id").unionByName(_appended(spark, out, "transaction_lines", t.transaction_lines).select("id")),
        _decided(spark, out, "posted_requests"),
    )
    outcomes = _write(posting.outcomes, f"{out}/checkout_outcomes/{run}")
    _write(posting.sales, f"{out}/pos_transactions/{run}")
    _write(posting.lines, f"{out}/transaction_lines/{run}")
    _write(outcomes.filter("outcome = 'posted'").select("request_id", "transaction_id"), f"{out}/posted_requests/{run}")
    _write_stock(spark, t, out)
    rejected = outcomes.filter("outcome = 'rejected'").select("request_id", "reason")
    _write(_not_yet(rejected, _decided(spark, out, "quarantine")), f"{out}/quarantine/{run}")
    return outcomes.select(
        "request_id", "outcome", "transaction_id", "subtotal", "discount_amount", "tax_amount", "total_amount"
    )


def posted_checkout_lines(spark: SparkSession, location: str) -> DataFrame:
    """Priced lines of the checkout requests that posting accepts (nothing is written)."""
    t = Tables(spark, location)
    parsed = P.parse_checkouts(route_requests(t.api_requests, CHECKOUT_ROUTE))
    judged = L.checkout_outcomes(parsed, t.users, t.products, t.tax_rates).withColumn(
        "_posted", F.col("outcome") == "posted"
    )
    return explode_items(keep_where(judged, "_posted"), "items", ["request_id"]).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "item.product_id",
        "item.quantity",
        "item.unit_price",
        "item.tax_type",
        "item.line_total",
    )


def deduct_stock(spark: SparkSession, location: str) -> DataFrame:
    """Product stock after the checkouts that posting accepts."""
    t = Tables(spark, location)
    return L.deduct_stock(t.products, posted_checkout_lines(spark, location)).select("id", "stock_quantity")


def assign_new_ids(spark: SparkSession, location: str) -> DataFrame:
    """New sale ids for every distinct checkout request, in (received_at, request_id) order."""
    t = Tables(spark, location)
    reqs = route_requests(t.api_requests, CHECKOUT_ROUTE).select("request_id", "received_at")
    return assign_ids(reqs, t.pos_transactions, L.arrival_order(), "new_id").select("request_id", "new_id")


def refund_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every refund request, without writing anything."""
    t = Tables(spark, location)
    return L.post_refunds(route_requests(t.api_requests, REFUND_ROUTE), t.users, t.pos_transactions)


def classify_refund_requests(spark: SparkSession, location: str) -> DataFrame:
    """not_found, already_refunded or accepted per refund request (roles not checked)."""
    t = Tables(spark, location)
    return L.classify_refunds(route_requests(t.api_requests, REFUND_ROUTE), t.pos_transactions)


def post_refund_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Apply refunds: mark accepted sales refunded, restore their stock, write outcomes.

    Only the changed sale rows are written (`<out>/sale_updates`, whole rows with the new
    status), not the whole sales table; `current_sales` reads the table with them applied.
    With the `out` of a posting run, sales posted there can be refunded too. What an earlier
    run refunded stays refunded, and a request that it decided keeps its outcome.
    """
    t = Tables(spark, location)
    out, run = _out(spark, out, "post_refund_requests"), f"run={uuid.uuid4().hex}"
    requests = route_requests(t.api_requests, REFUND_ROUTE)
    sales = current_sales(spark, location, out)
    new = _not_yet(requests, _decided(spark, out, "refund_outcomes"))
    outcomes = write_and_read(L.post_refunds(new, t.users, sales), "refund_outcomes")
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    ids = accepted.select(F.col("transaction_id").alias("id")).distinct()
    changed = sales.join(ids, "id", "left_semi").distinct()
    _write(L.refund_sales(changed, accepted), f"{out}/sale_updates/{run}")
    _write(outcomes, f"{out}/refund_outcomes/{run}")
    _write_stock(spark, t, out)
    return _answers(requests, out, "refund_outcomes")


def current_sales(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Stored and posted sales, those that refund runs changed in their new state."""
    base = Tables(spark, location).pos_transactions
    base = base.unionByName(_appended(spark, out, "pos_transactions", base))
    updates = _appended(spark, out, "sale_updates", base, log="refund_outcomes")
    return base.join(updates.select("id"), "id", "left_anti").unionByName(updates)


def restore_stock(spark: SparkSession, location: str) -> DataFrame:
    """Product stock after the accepted refunds put their lines back."""
    t = Tables(spark, location)
    accepted = refund_outcomes(spark, location).filter(F.col("outcome") == "accepted")
    return L.restore_stock(t.products, t.transaction_lines, accepted).select("id", "stock_quantity")


def store_hold_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Store parked carts from hold requests; append the held rows.

    Re-running with the same `out` stores only requests that no earlier run stored.
    """
    t = Tables(spark, location)
    out, run = _out(spark, out, "store_hold_requests"), f"run={uuid.uuid4().hex}"
    requests = _not_yet(route_requests(t.api_requests, HOLD_ROUTE), _decided(spark, out, "stored_requests"))
    holds = t.held_transactions.select("id").unionByName(_stored_holds(spark, t, out).select("id"))
    posting = H.store_holds(requests, t.users, holds)
    outcomes = _write(posting.outcomes, f"{out}/hold_outcomes/{run}")
    _write(posting.holds, f"{out}/held_transactions/{run}")
    _write(outcomes.filter("hold_id is not null").select("request_id"), f"{out}/stored_requests/{run}")
    return outcomes


def _stored_holds(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    return _appended(spark, out, "held_transactions", t.held_transactions, log="stored_requests")


def release_hold_requests(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Delete holds whose owner asked; write the holds that remain to `<out>/remaining_holds`.

    A hold that an earlier run deleted stays deleted, and a request that it decided keeps its
    outcome. Holds that runs with the same `out` stored remain too: requests name older holds.
    """
    t = Tables(spark, location)
    out, run = _out(spark, out, "release_hold_requests"), f"run={uuid.uuid4().hex}"
    requests, decided = route_requests(t.api_requests, RELEASE_ROUTE), _decided(spark, out, "release_outcomes")
    held = _without_released(t.held_transactions, decided)
    _write(H.release_holds(_not_yet(requests, decided), held)[0], f"{out}/release_outcomes/{run}")
    remaining = _without_released(t.held_transactions, _decided(spark, out, "release_outcomes"))
    remaining.unionByName(_stored_holds(spark, t, out)).write.mode("overwrite").parquet(f"{out}/remaining_holds")
    return _answers(requests, out, "release_outcomes")


def _without_released(holds: DataFrame, decided: DataFrame | None) -> DataFrame:
    if decided is None:
        return holds
    return _not_yet(holds, decided.filter("deleted").select(F.col("hold_id").alias("id")), "id")


def list_holds(spark: SparkSession, location: str) -> DataFrame:
    """Every parked cart, newest first."""
    return H.list_holds(Tables(spark, location).held_transactions)


def parse_held_carts(spark: SparkSession, location: str) -> DataFrame:
    """Each stored cart checked: resumable or the reason it is broken."""
    return H.parse_held_carts(Tables(spark, location).held_transactions)


def resume_holds(spark: SparkSession, location: str) -> DataFrame:
    """Cart lines of every resumable hold at its stored prices."""
    return H.resume_holds(Tables(spark, location).held_transactions)


def hold_outcomes(spark: SparkSession, location: str, within_seconds: int = DEFAULT_WITHIN_SECONDS) -> DataFrame:
    """What became of each parked cart: sold soon after, released without a sale, or forgotten."""
    t = Tables(spark, location)
    deletions, _ = H.release_holds(route_requests(t.api_requests, RELEASE_ROUTE), t.held_transactions)
    carts = write_and_read(H.resume_holds(t.held_transactions), "held_cart_lines")
    return judge_holds(t.held_transactions, carts, deletions.filter("deleted"), t.pos_transactions, t.transaction_lines, within_seconds)
