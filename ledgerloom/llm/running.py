"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(df: DataFrame, group: str, order: list[str], part: Column, value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same group that come earlier.

    Rows are ordered by `part`, a non-negative number, then by `order`. A
    first pass sums each part, so no task sorts more than one part of a group
    or more than the list of parts.
    """
    parts = df.withColumn("_part", part)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        parts.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
        .select(group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.join(sums, [group, "_part"])
        .withColumn(out, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_part", "_base")
    )
