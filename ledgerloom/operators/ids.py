"""Dense, ordered ids without a single-partition window.

A global row_number() moves every row through one task. Instead the rows
are range-sorted across many partitions, each row is tagged with its
partition and its index inside it, per-partition counts give each
partition's starting offset, and the offsets (one row per partition) are
broadcast back. The sorted rows are checkpointed once so the counts and
the tagged rows come from the same materialisation and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import work_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds `name` = 1, 2, … in the total order `order` (which must be unique per row)."""
    work_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_mid") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + index + 1).cast("bigint"))
        .drop("_part", "_mid", "_off")
    )


def assign_ids(
    rows: DataFrame, existing: DataFrame, order: list[Column], name: str = "new_id", id_col: str = "id"
) -> DataFrame:
    """Unique ids above the largest existing id, increasing in `order`, the same on every run."""
    top = F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0).cast("bigint"))
    return with_positions(rows, order, "_pos").withColumn(name, top + F.col("_pos")).drop("_pos")
