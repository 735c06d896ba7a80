"""Data-quality jobs: validating, deduplicating, migrating and purging ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit as A
from ledgerloom.operators import ledger as L
from ledgerloom.operators import quality as Q
from ledgerloom.session import run_dir
from ledgerloom.sources.schemas import LEDGER_TABLES, TABLES
from ledgerloom.sources.tables import Tables, first_copies


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return (out or run_dir(spark, job)).rstrip("/")


def load_ledger_tables(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Validate the eight ledger tables; write clean tables and a quarantine with reasons.

    Each table is written once, split by status: `<out>/tables/<name>/status=valid`
    is the clean table and `status=rejected` its quarantine, with reasons.
    Returns one row per (table_name, row_id) with status and reasons, read
    back from the written status table.
    """
    t = Tables(spark, location)
    out = _out(spark, out, "load_ledger_tables")
    tables = {name: t[name] for name in LEDGER_TABLES}
    status = []
    for name, df in tables.items():
        # One pass per table: valid rows land under status=valid (the clean table),
        # rejected rows with their reasons under status=rejected (the quarantine).
        Q.validate_table(name, df, tables).write.mode("overwrite").partitionBy("status").parquet(
            f"{out}/tables/{name}"
        )
        written = spark.read.parquet(f"{out}/tables/{name}")
        status.append(
            written.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "status", "reasons").distinct()
        )
    result = status[0]
    for part in status[1:]:
        result = result.unionByName(part)
    return result


def check_row_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Sale and line rows that break NOT NULL, payment method, length, quantity or price rules."""
    t = Tables(spark, location)
    return Q.check_row_constraints(t.pos_transactions, t.transaction_lines)


KEYED_TABLES = (
    "categories",
    "products",
    "users",
    "pos_transactions",
    "transaction_lines",
    "held_transactions",
    "tax_rates",
)


def find_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Values of unique keys held by more than one distinct row."""
    t = Tables(spark, location)
    return Q.duplicate_keys({n: t[n] for n in KEYED_TABLES})


def find_orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose foreign key names no parent, for the five foreign keys."""
    t = Tables(spark, location)
    names = ("products", "categories", "pos_transactions", "users", "transaction_lines", "held_transactions")
    return Q.orphans({n: t[n] for n in names})


def dedupe_redelivered_rows(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Write sales, lines, cart events and the request log without copies; count what was removed."""
    t = Tables(spark, location)
    out = _out(spark, out, "dedupe_redelivered_rows")
    rows = []
    for name in ("pos_transactions", "transaction_lines", "cart_events", "api_requests"):
        df = t[name]
        kept = Q.dedupe_requests(df) if name == "api_requests" else Q.dedupe_identical_rows(df)
        kept.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append(
            df.agg(F.count(F.lit(1)).alias("rows_in")).select(
                F.lit(name).alias("table_name"),
                "rows_in",
                spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1))).scalar().alias("rows_out"),
            )
        )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result.withColumn("copies_removed", F.col("rows_in") - F.col("rows_out"))


def purge_transactions(
    spark: SparkSession, location: str, purge_ids: DataFrame, out: str | None = None
) -> DataFrame:
    """Remove the listed sales (column id) and all their lines; write both tables and count rows."""
    t = Tables(spark, location)
    out = _out(spark, out, "purge_transactions")
    sales, lines = t.pos_transactions, t.transaction_lines
    kept_sales, kept_lines = L.purge(sales, lines, purge_ids)
    kept_sales.write.mode("overwrite").parquet(f"{out}/pos_transactions")
    kept_lines.write.mode("overwrite").parquet(f"{out}/transaction_lines")
    parts = []
    for name, before in (("pos_transactions", sales), ("transaction_lines", lines)):
        after = spark.read.parquet(f"{out}/{name}")
        parts.append(
            before.agg(F.count(F.lit(1)).alias("_in")).select(
                F.lit(name).alias("table_name"),
                after.agg(F.count(F.lit(1))).scalar().alias("rows_kept"),
                (F.col("_in") - after.agg(F.count(F.lit(1))).scalar()).alias("rows_removed"),
            )
        )
    return parts[0].unionByName(parts[1])


def audit_request_authorization(spark: SparkSession, location: str) -> DataFrame:
    """Every request checked against the role rules, with non-manager discounts flagged."""
    t = Tables(spark, location)
    return A.authorize_requests(first_copies(t.api_requests), t.users)


def seed_dimension_rows(
    spark: SparkSession, rows: DataFrame, table: str = "products", out: str | None = None
) -> DataFrame:
    """Append feed rows with omitted columns to the `table` below `out`, filling declared defaults.

    Returns the appended rows in the table's declared schema.
    """
    out = _out(spark, out, "seed_dimension_rows")
    appended = Q.load_dimension(spark.createDataFrame([], TABLES[table]), rows, table)
    appended.write.mode("append").parquet(f"{out}/{table}")
    return appended


def migrate_legacy_rows(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union of current sale rows and upgraded older-version rows, in the current schema."""
    return Q.upgrade_sales(current).unionByName(Q.upgrade_sales(legacy))
