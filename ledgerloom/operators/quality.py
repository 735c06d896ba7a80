"""Data-quality rules of the ledger: constraints, keys, foreign keys, copies and schema upgrades.

Parquet enforces none of the database's declared rules, so each becomes a
DataFrame check that names every rule a row breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.frames import semi_join_checked
from ledgerloom.sources.schemas import TABLES
from ledgerloom.sources.tables import first_copies

# NOT NULL columns per table (the id is checked by the key rule).
NOT_NULL = {
    "categories": ("name",),
    "products": ("name", "price"),
    "store_settings": ("store_name", "tax_rate"),
    "users": ("username", "full_name", "role"),
    "pos_transactions": ("subtotal", "tax_amount", "total_amount"),
    "transaction_lines": ("quantity", "unit_price", "line_total"),
    "tax_rates": ("name", "rate"),
    "held_transactions": ("cart_data",),
}

# Enumerated columns and their allowed values, compared exactly.
DOMAINS = {
    "products": {"unit_type": ("quantity", "weight")},
    "users": {"role": ("cashier", "manager")},
    "pos_transactions": {"payment_method": ("cash", "card", "ewallet")},
}

# Maximum length in characters of text columns.
LENGTHS = {
    "categories": {"name": 100},
    "products": {"name": 150, "sku": 50, "tax_type": 20},
    "users": {"username": 50, "full_name": 150},
    "held_transactions": {"label": 100},
    "tax_rates": {"name": 50},
    "pos_transactions": {"discount_type": 20, "refund_status": 20},
}

# Unique keys besides id.
UNIQUE = {"products": ("sku",), "users": ("username",)}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = (
    ("products", "category_id", "categories"),
    ("pos_transactions", "user_id", "users"),
    ("transaction_lines", "transaction_id", "pos_transactions"),
    ("transaction_lines", "product_id", "products"),
    ("held_transactions", "cashier_id", "users"),
)

# Defaults of columns a feed may omit, as SQL literals; unit_type has none.
DEFAULTS = {
    "products": {"stock_quantity": "0", "is_active": "true", "tax_type": "'standard'"},
    "store_settings": {"tax_rate": "0.12", "currency_symbol": "'₱'"},
    "users": {"is_active": "true"},
    "pos_transactions": {"discount_amount": "0", "refund_status": "'completed'"},
}

# Columns added to sales after the first data version, with the value old rows take.
SALE_UPGRADES = {"discount_amount": "0", "discount_type": "null", "refund_status": "'completed'"}


def _rule_flags(table: str) -> list[Column]:
    flags = []
    for c in NOT_NULL.get(table, ()):
        flags.append(F.when(F.col(c).isNull(), F.lit("not_null")))
    for c, allowed in DOMAINS.get(table, {}).items():
        flags.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit("domain")))
    for c, n in LENGTHS.get(table, {}).items():
        flags.append(F.when(F.char_length(F.col(c)) > n, F.lit("length")))
    return flags


def _reasons(flags: list[Column]) -> Column:
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def row_rule_reasons(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, reasons) for every distinct row of every table, before key checks."""
    parts = []
    for name, df in tables.items():
        rows = df.distinct()
        parts.append(
            rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), _reasons(_rule_flags(name)).alias("reasons"))
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_name, key_value, row_count) for key values held by 2+ distinct rows."""
    parts = []
    for name, df in tables.items():
        rows = df.distinct()
        for key in ("id", *UNIQUE.get(name, ())):
            parts.append(
                rows.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1)
                .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_name"), "key_value", "row_count")
            )
    return _union(parts)


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(fk_name, row_id, missing_id) for non-null foreign keys without a parent row.

    The anti join runs on the distinct child keys, not on child rows, so a
    key carried by a large share of the rows (a best-selling product)
    costs one row there; only the missing keys are joined back to the rows.
    """
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        parent_ids = tables[parent].select(F.col("id").alias("_pid"))
        rows = tables[child].select(F.col("id").alias("row_id"), F.col(col).alias("missing_id")).filter(
            F.col("missing_id").isNotNull()
        )
        missing = (
            rows.select("missing_id")
            .distinct()
            .join(parent_ids, F.col("missing_id") == F.col("_pid"), "left_anti")
        )
        parts.append(
            semi_join_checked(rows, missing, "missing_id")
            .distinct()
            .select(F.lit(f"{child}.{col}").alias("fk_name"), "row_id", "missing_id")
        )
    return _union(parts)


def _flagged_ids(name: str, rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(id, flag) for rows sharing a unique key value or holding an orphan foreign key.

    Both sets are found on distinct key values first, so a value carried by
    a large share of the rows costs one row until the few offenders are
    matched back.
    """
    parts = []
    for key in UNIQUE.get(name, ()):
        shared = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        parts.append(rows.join(shared.select(key), key, "left_semi").select("id", F.lit("duplicate_key").alias("flag")))
    for child, col, parent in FOREIGN_KEYS:
        if child != name or parent not in tables:
            continue
        keys = rows.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        missing = keys.join(tables[parent].select(F.col("id").alias("_k")), "_k", "left_anti")
        parts.append(
            semi_join_checked(rows, missing, F.col(col) == F.col("_k")).select("id", F.lit("orphan").alias("flag"))
        )
    if not parts:
        return rows.sparkSession.createDataFrame([], "id bigint, flag string")
    return _union(parts).distinct()


def _rule_conditions(table: str) -> dict[str, Column]:
    """Rule name → condition that a row breaks it, for the rules that apply to `table`."""
    conds: dict[str, Column] = {}

    def add(rule: str, cond: Column) -> None:
        conds[rule] = conds[rule] | cond if rule in conds else cond

    for c in NOT_NULL.get(table, ()):
        add("not_null", F.col(c).isNull())
    for c, allowed in DOMAINS.get(table, {}).items():
        add("domain", F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
    for c, n in LENGTHS.get(table, {}).items():
        add("length", F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)))
    return conds


def validate_table(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one ledger table with `status` and `reasons` columns.

    reasons is the sorted distinct list of broken rules among not_null,
    domain, length, duplicate_key and orphan, over every distinct row with
    that id (two different rows sharing an id both get duplicate_key). The
    rows are shuffled once, by id: the copy removal, the per-id rollup (plain
    boolean ORs, so it stays a code-generated hash aggregate) and the join
    back all reuse that partitioning. A row without an id is always rejected, as not_null.
    """
    rows = df.filter(F.col("id").isNotNull()).repartition("id").distinct()
    conds = _rule_conditions(name)
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.bool_or(c).alias(f"_{r}") for r, c in conds.items()]
    )
    flags = _flagged_ids(name, rows, tables).groupBy("id").agg(
        F.bool_or(F.col("flag") == "duplicate_key").alias("_dup_key"),
        F.bool_or(F.col("flag") == "orphan").alias("_orphan"),
    )
    broken = [F.when(F.col(f"_{r}"), F.lit(r)) for r in conds]
    broken.append(F.when((F.col("_rows") > 1) | F.coalesce(F.col("_dup_key"), F.lit(False)), F.lit("duplicate_key")))
    broken.append(F.when(F.coalesce(F.col("_orphan"), F.lit(False)), F.lit("orphan")))
    reasons = F.array_sort(F.array_compact(F.array(*broken)))
    verdict = per_id.join(flags, "id", "left").select(
        "id",
        F.when(F.size(reasons) > 0, F.lit("rejected")).otherwise(F.lit("valid")).alias("status"),
        reasons.alias("reasons"),
    )
    others = [F.when(broken, F.lit(rule)) for rule, broken in conds.items() if rule != "not_null"]
    nameless = df.filter(F.col("id").isNull()).distinct().withColumns(
        {"status": F.lit("rejected"), "reasons": F.array_sort(F.array_compact(F.array(F.lit("not_null"), *others)))}
    )
    return rows.join(verdict, "id").unionByName(nameless)


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, status, reasons) over the ledger tables; see `validate_table`."""
    return _union(
        [
            validate_table(name, df, tables)
            .select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "status", "reasons")
            .distinct()
            for name, df in tables.items()
        ]
    )


def check_row_constraints(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale and line rows breaking NOT NULL, payment method, length, quantity or price rules."""
    s = sales.distinct()
    sale_flags = [F.when(F.col(c).isNull(), F.lit("not_null")) for c in NOT_NULL["pos_transactions"]] + [
        F.when(F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*DOMAINS["pos_transactions"]["payment_method"]), F.lit("payment_method")),
        F.when(F.char_length("discount_type") > 20, F.lit("length")),
        F.when(F.char_length("refund_status") > 20, F.lit("length")),
    ]
    ln = lines.distinct()
    line_flags = [F.when(F.col(c).isNull(), F.lit("not_null")) for c in NOT_NULL["transaction_lines"]] + [
        F.when(F.col("quantity") <= 0, F.lit("nonpositive_quantity")),
        F.when(F.col("unit_price") < 0, F.lit("negative_price")),
    ]
    parts = [
        s.select(F.lit("pos_transactions").alias("table_name"), F.col("id").alias("row_id"), _reasons(sale_flags).alias("r")),
        ln.select(F.lit("transaction_lines").alias("table_name"), F.col("id").alias("row_id"), _reasons(line_flags).alias("r")),
    ]
    flagged = _union(parts).filter(F.size("r") > 0)
    return flagged.groupBy("table_name", "row_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("r")))).alias("reasons")
    )


def dedupe_identical_rows(df: DataFrame) -> DataFrame:
    """Identical redelivered rows kept once."""
    return df.distinct()


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Retries kept once: the earliest received_at copy of each request_id."""
    return first_copies(requests)


def with_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Rows in the table's declared schema; omitted columns take their default (or null)."""
    schema = TABLES[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.expr(defaults.get(f.name, "null")).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def load_dimension(existing: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """`existing` with `rows` appended, omitted columns filled with their declared defaults."""
    return existing.unionByName(with_defaults(rows, table))


def upgrade_sales(rows: DataFrame) -> DataFrame:
    """Sale rows in the current schema: columns an older version lacks are added with defaults.

    Stored values, including nulls, are left as they are.
    """
    out = rows
    for c, v in SALE_UPGRADES.items():
        if c not in out.columns:
            out = out.withColumn(c, F.expr(v))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TABLES["pos_transactions"].fields if f.name in out.columns])
