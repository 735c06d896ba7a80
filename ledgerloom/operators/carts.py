"""Till carts rebuilt from recorded edits.

A till applies edits in seq order: 'add' puts one more unit of an active
product on its line (creating it at quantity 1), 'increase' and
'decrease' touch only an existing line (a decrease at 1 removes it),
'remove' drops the line, and 'clear', 'hold' and 'checkout' empty the
cart. Any other action does nothing.

Replaying this per till in one task would put a busy till's whole history
on one executor, so the replay is distributed:

* Resets split a till's history into baskets. Each edit's basket (the seq
  of the next reset) is found with a window inside fixed seq ranges
  ("chunks") plus a small per-till table of chunk-level resets, so no
  window spans more than one chunk of one till.
* Within a basket, lines of different products are independent. The
  edits of one line compose as functions n ↦ (n ≤ T ? C : n + A) on the
  line's quantity n (0 = absent), a family closed under composition, so
  each line is folded per chunk and the chunk results folded in order.
  No group ever holds more than one chunk of edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerloom.operators.catalog import DEFAULT_TAX_TYPE

LINE_ACTIONS = ("add", "increase", "decrease", "remove")
RESET_ACTIONS = ("clear", "hold", "checkout")
CLOSING_ACTIONS = ("hold", "checkout")

CHUNK = 4096  # seq values per chunk; bounds every window and every fold group
_ALWAYS = 1 << 40  # threshold that every quantity is below: the line is reset


def clean_events(events: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Events once per event_id, tagged with their seq chunk and hash-partitioned by (cart_id, chunk).

    Every later window and per-chunk fold groups by keys that include
    (cart_id, chunk), so this one shuffle serves the dedupe, the basket
    window and the first fold.
    """
    cols = ("event_id", "cart_id", "seq", "ts", "user_id", "action", "product_id")
    return (
        events.select(*cols)
        .withColumn("chunk", F.call_function("div", F.col("seq"), F.lit(chunk)))
        .repartition("cart_id", "chunk")
        .distinct()
    )


def sellable(catalog: DataFrame) -> DataFrame:
    """product_id, unit_price, tax_type (null or empty → 'standard') and name of active products."""
    tax = F.col("tax_type")
    return catalog.select(
        F.col("id").alias("product_id"),
        F.col("price").alias("unit_price"),
        F.when(tax.isNull() | (tax == F.lit("")), F.lit(DEFAULT_TAX_TYPE)).otherwise(tax).alias("tax_type"),
        "name",
    )


def with_next(ev: DataFrame, keys: list[str], marked: Column, name: str) -> DataFrame:
    """Adds `name`: the seq of the first event at or after each one for which `marked` holds, within the same non-null `keys`.

    `ev` comes from `clean_events`, and `keys` begin with cart_id.
    """
    # lead() steps forward through a window once; a minimum up to its end would be computed anew for each row.
    following = "lead({}) IGNORE NULLS OVER (PARTITION BY {} ORDER BY {})".format
    ev = ev.withColumn("_marked", F.when(marked, F.col("seq")))
    firsts = ev.groupBy(*keys, "chunk").agg(F.min("_marked").alias("_first"))
    ev = ev.withColumn("_next_in_chunk", F.coalesce("_marked", F.expr(following("_marked", ", ".join([*keys, "chunk"]), "seq"))))
    # One row per chunk and key: the first marked event of any later chunk. Its
    # window spans a till's chunks, not its events.
    table = firsts.select(*keys, "chunk", F.expr(following("_first", ", ".join(keys), "chunk")).alias("_later"))
    return (
        ev.join(table, [*keys, "chunk"], "left")
        .withColumn(name, F.coalesce(F.col("_next_in_chunk"), F.col("_later")))
        .drop("_marked", "_next_in_chunk", "_later")
    )


def with_baskets(ev: DataFrame) -> DataFrame:
    """Adds close_seq: the seq of the first reset at or after each event (null if the basket is open).

    `ev` comes from `clean_events`.
    """
    return with_next(ev, ["cart_id"], F.col("action").isin(*RESET_ACTIONS), "close_seq")


def _fn(t, c, cs, a) -> Column:
    return F.struct(
        F.lit(t).cast("bigint").alias("t") if not isinstance(t, Column) else t.cast("bigint").alias("t"),
        F.lit(c).cast("bigint").alias("c") if not isinstance(c, Column) else c.cast("bigint").alias("c"),
        F.lit(cs).cast("bigint").alias("cs") if not isinstance(cs, Column) else cs.cast("bigint").alias("cs"),
        F.lit(a).cast("bigint").alias("a") if not isinstance(a, Column) else a.cast("bigint").alias("a"),
    )


def _step(action: Column, seq: Column) -> Column:
    """The edit as a line function (t, c, cs, a): n ↦ n ≤ t ? c (created at cs) : n + a."""
    return (
        F.when(action == "add", _fn(0, 1, seq, 1))
        .when(action == "increase", _fn(0, 0, None, 1))
        .when(action == "decrease", _fn(1, 0, None, -1))
        .otherwise(_fn(_ALWAYS, 0, None, 0))
    )


def _identity() -> Column:
    return _fn(0, 0, None, 0)


def _then(f: Column, g: Column) -> Column:
    """Apply f, then g."""
    keep = f["c"] > g["t"]
    return F.struct(
        F.greatest(f["t"], g["t"] - f["a"]).alias("t"),
        F.when(keep, f["c"] + g["a"]).otherwise(g["c"]).alias("c"),
        F.when(keep, f["cs"]).otherwise(g["cs"]).alias("cs"),
        (f["a"] + g["a"]).alias("a"),
    )


def _fold(steps: Column) -> Column:
    """Compose the steps of a seq-sorted array of structs (k, fn)."""
    return F.aggregate(F.array_sort(steps), _identity(), lambda acc, x: _then(acc, x["fn"]))


def fold_lines(edits: DataFrame, keys: list[str]) -> DataFrame:
    """Final quantity and creation seq per `keys` + product_id line, from its edits in seq order.

    `edits` keep the chunk column of `clean_events`; the first fold groups
    within the (cart_id, chunk) partitioning, the second folds one result per
    chunk.
    """
    steps = edits.select(
        *keys,
        "product_id",
        "chunk",
        F.struct(F.col("seq").alias("k"), _step(F.col("action"), F.col("seq")).alias("fn")).alias("s"),
    )
    per_chunk = steps.groupBy(*keys, "product_id", "chunk").agg(
        _fold(F.collect_list(F.col("s"))).alias("fn")
    )
    whole = per_chunk.groupBy(*keys, "product_id").agg(
        _fold(F.collect_list(F.struct(F.col("chunk").alias("k"), F.col("fn")))).alias("fn")
    )
    return whole.select(
        *keys,
        "product_id",
        F.col("fn.c").alias("units"),
        F.col("fn.cs").alias("first_seq"),
    ).filter(F.col("units") > 0)


def _line_edits(events: DataFrame) -> DataFrame:
    """Edits of product lines.

    Lines of products outside the active catalogue are folded like any other
    and dropped by the final catalogue join: their adds never count, and
    lines of different products never interact.
    """
    return events.filter(F.col("action").isin(*LINE_ACTIONS) & F.col("product_id").isNotNull())


def replay_carts(events: DataFrame, catalog: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Each till's open cart after its last edit: one row per line."""
    ev = with_baskets(clean_events(events, chunk))
    lines = fold_lines(_line_edits(ev.filter(F.col("close_seq").isNull())), ["cart_id"])
    return lines.join(sellable(catalog), "product_id", "inner").select(
        "cart_id",
        "product_id",
        F.col("units").cast(DecimalType(10, 3)).alias("quantity"),
        "unit_price",
        "tax_type",
        "first_seq",
    )


def closed_baskets(events: DataFrame, catalog: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Lines of every basket closed by a 'checkout' or 'hold', as they stood just before the close."""
    ev = with_baskets(clean_events(events, chunk))
    closes = ev.filter(F.col("action").isin(*CLOSING_ACTIONS)).select(
        "cart_id",
        F.col("seq").alias("close_seq"),
        F.col("action").alias("close_action"),
        F.col("user_id").alias("close_user_id"),
        F.col("ts").alias("close_ts"),
    )
    lines = fold_lines(_line_edits(ev.filter(F.col("close_seq").isNotNull())), ["cart_id", "close_seq"])
    return (
        lines.join(closes, ["cart_id", "close_seq"], "inner")
        .join(sellable(catalog), "product_id", "inner")
        .select(
            "cart_id",
            "close_seq",
            "close_action",
            "product_id",
            F.col("units").cast(DecimalType(10, 3)).alias("quantity"),
            "unit_price",
            "tax_type",
            "first_seq",
            "name",
            "close_user_id",
            "close_ts",
        )
    )


def voided_lines(events: DataFrame, catalog: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Cart lines that a 'remove' or 'clear' dropped, as they stood just before: (user_id, cart_id, seq, product_id, quantity, unit_price).

    seq and user_id are those of the event that dropped the line. A removed line
    is absent, as after a reset. So the edits between two removals of a product
    in one basket, folded from nothing, give the quantity that the later removal drops.
    """
    ev = with_baskets(clean_events(events, chunk))
    edits = _line_edits(ev)
    cleared = fold_lines(edits.filter(F.col("close_seq").isNotNull()), ["cart_id", "close_seq"]).withColumnRenamed("close_seq", "seq")
    baskets = edits.withColumn("basket", F.coalesce("close_seq", F.lit(-1)))
    removals = with_next(baskets, ["cart_id", "basket", "product_id"], F.col("action") == "remove", "void_seq")
    kept = removals.filter(F.col("void_seq").isNotNull() & (F.col("action") != "remove"))
    removed = fold_lines(kept, ["cart_id", "void_seq"]).withColumnRenamed("void_seq", "seq")
    # A reset that is no clear drops lines too, but they are sold or held.
    voids = ev.filter(F.col("action").isin("remove", "clear")).select("cart_id", "seq", "user_id")
    return (
        cleared.unionByName(removed).join(voids, ["cart_id", "seq"]).join(sellable(catalog), "product_id")
        .select("user_id", "cart_id", "seq", "product_id", F.col("units").cast(DecimalType(10, 3)).alias("quantity"), "unit_price")
    )


BASKET_COLUMNS = ("cart_id", "close_seq", "close_action", "product_id", "quantity", "unit_price", "tax_type")


def build_carts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Carts from scans alone: each exact 'add' of an active product adds one unit."""
    scans = clean_events(events).filter(F.col("action") == "add").select("cart_id", "product_id", "seq")
    per_line = scans.groupBy("cart_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    return per_line.join(sellable(catalog), "product_id", "inner").select(
        "cart_id",
        "product_id",
        F.col("n").cast(DecimalType(10, 3)).alias("quantity"),
        "name",
        "unit_price",
        "tax_type",
        "first_seq",
    )


def _ordered_items(item: Column) -> Column:
    """Lines of a basket in first-add order (collected per basket, bounded by its line count)."""
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("first_seq").alias("k"), item.alias("v")))),
        lambda x: x["v"],
    )


def carts_to_checkouts(baskets: DataFrame) -> DataFrame:
    """Checkout requests from baskets closed by 'checkout': cash, fixed discount of 0."""
    item = F.struct("product_id", "quantity", "unit_price", "tax_type")
    return (
        baskets.filter(F.col("close_action") == "checkout")
        .groupBy("cart_id", "close_seq")
        .agg(_ordered_items(item).alias("items"))
        .select(
            "cart_id",
            "close_seq",
            "items",
            F.lit("cash").alias("payment_method"),
            F.lit("fixed").alias("discount_type"),
            F.lit(0).cast(DecimalType(10, 2)).alias("discount_amount"),
        )
    )


def hold_carts(baskets: DataFrame) -> DataFrame:
    """Held carts from baskets closed by 'hold', with the stored cart JSON in line order."""
    item = F.struct(
        F.col("product_id").alias("id"),
        "name",
        F.col("unit_price").alias("price"),
        "quantity",
        "tax_type",
    )
    return (
        baskets.filter(F.col("close_action") == "hold")
        .groupBy("cart_id", "close_seq")
        .agg(
            F.first("close_user_id").alias("cashier_id"),
            F.first("close_ts").alias("created_at"),
            F.count(F.lit(1)).cast("int").alias("item_count"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast(DecimalType(20, 5)).alias("cart_total"),
            _ordered_items(item).alias("cart"),
        )
        .select(
            "cart_id",
            "close_seq",
            "cashier_id",
            "created_at",
            F.lit("Held Sale").alias("label"),
            "item_count",
            "cart_total",
            F.to_json("cart").alias("cart_data"),
        )
    )


def open_cart_values(carts: DataFrame, rate: Column) -> DataFrame:
    """Each open cart valued at the flat store rate: subtotal, tax and total in cents."""
    per_cart = carts.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("sub"),
    )
    tax = F.col("sub") * rate
    return per_cart.select(
        "cart_id",
        "line_count",
        F.round(F.col("sub"), 2).cast(DecimalType(20, 2)).alias("subtotal"),
        F.round(tax, 2).cast(DecimalType(20, 2)).alias("tax"),
        F.round(F.col("sub") + tax, 2).cast(DecimalType(20, 2)).alias("total"),
    )
