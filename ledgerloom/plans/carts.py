"""Cart jobs over till edits and the active catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import carts as K
from ledgerloom.operators.catalog import active_catalog
from ledgerloom.operators.ids import assign_ids
from ledgerloom.operators.pricing import store_rate
from ledgerloom.session import path_exists, run_dir, write_and_read
from ledgerloom.sources.tables import Tables


def _inputs(spark: SparkSession, location: str):
    t = Tables(spark, location)
    return t, t.cart_events, active_catalog(t.products, t.categories)


def replay_cart_events(spark: SparkSession, location: str) -> DataFrame:
    """Each till's open cart after its last edit."""
    _, events, catalog = _inputs(spark, location)
    return K.replay_carts(events, catalog)


def build_carts_from_scans(spark: SparkSession, location: str) -> DataFrame:
    """Carts from scans alone: one unit per exact 'add' of an active product."""
    _, events, catalog = _inputs(spark, location)
    return K.build_carts(events, catalog)


def closed_baskets(spark: SparkSession, location: str) -> DataFrame:
    """Lines of every basket closed by a till checkout or hold."""
    _, events, catalog = _inputs(spark, location)
    return K.closed_baskets(events, catalog).select(*K.BASKET_COLUMNS)


def carts_to_checkouts(spark: SparkSession, location: str) -> DataFrame:
    """Checkout requests built from baskets closed by a till checkout."""
    _, events, catalog = _inputs(spark, location)
    return K.carts_to_checkouts(K.closed_baskets(events, catalog))


def hold_carts(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Park every basket closed by a till hold and append it to held_transactions with a new id.

    Ids are above every stored hold id and increase with (created_at, cart_id, close_seq).
    """
    t, events, catalog = _inputs(spark, location)
    out = (out or run_dir(spark, "hold_carts")).rstrip("/")
    held = K.hold_carts(K.closed_baskets(events, catalog))
    existing = t.held_transactions.select("id")
    if path_exists(spark, f"{out}/parked"):  # a rerun parks only what no earlier run did
        earlier = spark.read.parquet(f"{out}/parked")
        held = held.join(earlier.select("cart_id", "close_seq"), ["cart_id", "close_seq"], "left_anti").select(held.columns)
        existing = existing.unionByName(earlier.select(F.col("hold_id").alias("id")))
    order = [F.col("created_at").asc(), F.col("cart_id").asc(), F.col("close_seq").asc()]
    numbered = assign_ids(held, existing, order, "hold_id")
    new = write_and_read(numbered, "parked_carts")
    new.write.mode("append").parquet(f"{out}/parked")
    new.select(
        F.col("hold_id").alias("id"), "cashier_id", "cart_data", "label", "created_at"
    ).write.mode("append").parquet(f"{out}/held_transactions")
    return spark.read.parquet(f"{out}/parked").drop("cart_data", "hold_id")


def open_cart_values(spark: SparkSession, location: str) -> DataFrame:
    """Each open cart valued at the live store's flat tax rate."""
    t, events, catalog = _inputs(spark, location)
    return K.open_cart_values(K.replay_carts(events, catalog), store_rate(t.store_settings))
