"""DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import write_and_read


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column `flag` is true.

    The optimizer pushes a filter below the projections that compute its
    inputs, so a filter on a flag derived from parsed JSON or item arrays
    evaluates that work twice. Here the flag becomes the output of an outer
    generator, evaluated once on the projected row, and the filter tests
    that output, which cannot move below the generator. (A plain explode
    would not do: Spark infers a size filter from it and pushes that down.)
    """
    keep = F.explode_outer(F.when(F.col(flag), F.array(F.lit(True))))
    return df.select("*", keep.alias("_keep")).filter(F.col("_keep")).drop("_keep")


def explode_items(df: DataFrame, items: str, keep: list[str]) -> DataFrame:
    """One row per element of the array column `items`, with its 0-based `pos` and the element `item`.

    Rows with a null or empty array give no rows. Uses an outer generator and
    a filter on its output for the same reason as `keep_where`.
    """
    return (
        df.select(*keep, F.posexplode_outer(items).alias("pos", "item"))
        .filter(F.col("pos").isNotNull())
    )


def semi_join_checked(big: DataFrame, small: DataFrame, on, how: str = "left_semi") -> DataFrame:
    """Join `big` to `small` after writing `small` to the shared work folder.

    `small` is an already reduced frame, such as the missing keys of a
    foreign-key check. Spark knows the size in bytes of what was written, and
    broadcasts it or shuffles both sides by its own limit.
    """
    return big.join(write_and_read(small, "small_sides"), on, how)
