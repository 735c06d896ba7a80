"""A copy of a live sales table, kept current from its change feed.

The copy starts from an extract. Each micro-batch writes, under its batch id,
the newest change of every sale it names; a retried batch overwrites itself.
Among all changes of a sale the highest change_id decides, so late, repeated
and disordered changes end in the same table. Reading applies the changes to
the extract: only changed sales are ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import path_exists
from ledgerloom.sources.schemas import POS_TRANSACTIONS, SALE_CHANGES
from ledgerloom.sources.tables import Tables, once, table_path

OPERATIONS = ("insert", "update", "delete")


def newest_changes(changes: DataFrame) -> DataFrame:
    """For each sale, its change with the highest change_id; changes of unknown kinds are ignored."""
    names = [c for c in SALE_CHANGES.names if c != "transaction_id"]
    known = changes.filter(F.col("op").isin(*OPERATIONS))
    newest = known.groupBy("transaction_id").agg(F.max_by(F.struct(*names), "change_id").alias("change"))
    return newest.select("transaction_id", "change.*")


def run_replica(spark: SparkSession, location: str, out: str, max_files: int | None = None) -> None:
    """Apply all changes available under `location`, then stop; resumes from `out`/checkpoint."""
    reader = spark.readStream.schema(SALE_CHANGES).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        newest_changes(batch).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    (
        # A glob lets the table be one file or a folder of files.
        reader.parquet(table_path(location, "sale_changes") + "*")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def current_sales(spark: SparkSession, location: str, out: str) -> DataFrame:
    """The copy in the columns of pos_transactions, each sale once, for any report to read."""
    extract = once(Tables(spark, location).pos_transactions)
    if not path_exists(spark, f"{out}/changes"):
        return extract
    newest = newest_changes(spark.read.schema(SALE_CHANGES).parquet(f"{out}/changes"))
    unchanged = extract.join(newest.select(F.col("transaction_id").alias("id")), "id", "left_anti")
    changed = newest.filter("op != 'delete'").withColumnRenamed("transaction_id", "id")
    return unchanged.select(POS_TRANSACTIONS.names).unionByName(changed.select(POS_TRANSACTIONS.names))
