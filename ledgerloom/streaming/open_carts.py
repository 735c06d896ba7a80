"""Till cart edits folded as they arrive; baskets emitted when a till checks out or holds.

A till numbers its edits, and edits can arrive late, so a basket that was
emitted may still change. The edits of a till are kept in the state store in
ranges of seqs ("chunks"), each under a key of its own. A micro-batch gets back
the chunks that it adds to, whole, and nothing else: its work does not grow with
the history, and a busy till is spread over many keys. Copies of an edit are
equal, so the state, which is a set, holds them once.

Of each changed chunk a batch writes

- the baskets that lie between two resets of the chunk, which are complete;
- its edges, the edits up to the first reset and after the last one. They belong
  to baskets that began in an earlier chunk or end in a later one.

What the last batch wrote of a chunk counts. `current_baskets` adds the baskets
that cross from chunk to chunk, which it replays from the edges. Outputs are
written under the batch id and overwritten on retry, and offsets and state are
checkpointed, so a restart neither loses nor repeats a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.carts import BASKET_COLUMNS, CHUNK, RESET_ACTIONS, closed_baskets
from ledgerloom.operators.catalog import active_catalog
from ledgerloom.session import path_exists
from ledgerloom.sources.schemas import CART_EVENTS
from ledgerloom.sources.tables import Tables, table_path

EDIT_COLUMNS = ("event_id", "seq", "ts", "user_id", "action", "product_id")


def chunk_edits(events: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """All edits of each chunk so far, (cart_id, chunk, edits); of a stream, those of the chunks that changed."""
    keyed = events.select("cart_id", F.expr(f"seq div {chunk}").alias("chunk"), F.struct(*EDIT_COLUMNS).alias("edit"))
    return keyed.groupBy("cart_id", "chunk").agg(F.collect_set("edit").alias("edits"))


def apply_batch(out: str, catalog: DataFrame, changed: DataFrame, batch_id: int, chunk: int = CHUNK) -> None:
    """Write the baskets and edges of the chunks that a batch changed."""
    spark, batch = changed.sparkSession, f"batch_id={batch_id}"
    resets = F.transform(F.filter("edits", lambda e: e["action"].isin(*RESET_ACTIONS)), lambda e: e["seq"])
    ends = changed.select("cart_id", "chunk", F.array_min(resets).alias("first"), F.array_max(resets).alias("last"), "edits")
    ends.write.mode("overwrite").parquet(f"{out}/chunks/{batch}")
    stored = spark.read.parquet(f"{out}/chunks/{batch}")
    edits = stored.select("cart_id", "chunk", "first", "last", F.explode("edits").alias("edit")).select("cart_id", "chunk", "first", "last", "edit.*")
    within = F.coalesce((F.col("seq") > F.col("first")) & (F.col("seq") <= F.col("last")), F.lit(False))
    complete = closed_baskets(edits.filter(within), catalog, chunk).select(F.expr(f"close_seq div {chunk}").alias("chunk"), *BASKET_COLUMNS)
    complete.write.mode("overwrite").parquet(f"{out}/baskets/{batch}")
    edits.filter(~within).select("cart_id", "chunk", *EDIT_COLUMNS).write.mode("overwrite").parquet(f"{out}/edges/{batch}")


def run_open_carts(spark: SparkSession, location: str, out: str, max_files: int | None = None, chunk: int = CHUNK) -> None:
    """Fold all edits available under `location`, then stop; resumes from `out`/checkpoint. `chunk` must stay the same."""
    t = Tables(spark, location)
    catalog = active_catalog(t.products, t.categories)
    reader = spark.readStream.schema(CART_EVENTS).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # A glob lets the table be one file or a folder of files.
    events = reader.parquet(table_path(location, "cart_events") + "*")
    (
        chunk_edits(events, chunk)
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: apply_batch(out, catalog, changed, batch_id, chunk))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def current_baskets(spark: SparkSession, location: str, out: str, chunk: int = CHUNK) -> DataFrame:
    """Every basket closed so far, by the newest state of each chunk."""
    t = Tables(spark, location)
    catalog = active_catalog(t.products, t.categories)
    if not path_exists(spark, f"{out}/chunks"):  # no micro-batch has run yet
        return closed_baskets(t.cart_events.limit(0), catalog).select(*BASKET_COLUMNS)
    newest = spark.read.parquet(f"{out}/chunks").groupBy("cart_id", "chunk").agg(F.max("batch_id").alias("batch_id"))
    current = lambda name: spark.read.parquet(f"{out}/{name}").join(newest, ["cart_id", "chunk", "batch_id"], "left_semi")
    crossing = closed_baskets(current("edges").drop("chunk", "batch_id"), catalog, chunk)
    return current("baskets").select(*BASKET_COLUMNS).unionByName(crossing.select(*BASKET_COLUMNS))
