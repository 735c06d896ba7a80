"""Product names that differ only by case, spaces or typing errors.

Two edits can touch at most two of a name's four quarters, so two quarters of
the longer name stand unchanged in the shorter one, moved by at most two
places. Names meet only where two such quarters agree, and only these pairs are
compared in full. No alike pair is missed.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
LETTERS_PER_EDIT = 5
QUARTERS = 4


def plain_name(name: Column) -> Column:
    """Lower case, without white space at the ends, inner runs of it as one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n\x0B\f]+", " "))


def _moves() -> list[tuple[int, int, int]]:
    """(longer by, shift of the first quarter, shift of the second) that `MOST_EDITS` insertions and deletions can cause."""
    reach = range(-MOST_EDITS, MOST_EDITS + 1)
    return [
        (more, a, b) for more, a, b in product(range(MOST_EDITS + 1), reach, reach)
        if abs(a) + abs(b - a) + abs(-more - b) <= MOST_EDITS
    ]


def _keys(text: Column, length: Column, numbers: Column, a: Column, b: Column) -> Column:
    """A hash for each two quarters of a name of `length` characters, read from `text` at places moved by `a` and `b`."""

    def quarter(i: int, shift: Column) -> Column:
        start, end = (F.floor(length * at / QUARTERS).cast("int") for at in (i, i + 1))
        # Quarters that would begin before the text match nothing.
        return F.when(start + shift >= 0, F.substring(text, start + shift + 1, end - start))

    pairs = combinations(range(QUARTERS), 2)
    return F.array(*(F.xxhash64(numbers, length, F.lit(i), F.lit(j), quarter(i, a), quarter(j, b)) for i, j in pairs))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (name_a, name_b, edits) of alike texts in the column `name`, name_a first by code point.

    Alike are names with the same words with digits in the same order, whose
    plain forms are at most two edits apart and at most one for every five
    characters of the shorter. Null names are left out.
    """
    stored = names.filter("name is not null").select("name").distinct().withColumn("plain", plain_name(F.col("name")))
    numbers = F.array_join(F.filter(F.split("plain", " "), lambda w: w.rlike("[0-9]")), " ")
    plain = stored.select("plain").distinct().select("plain", numbers.alias("numbers"), F.length("plain").alias("length"))
    long_enough = plain.filter(F.col("length") >= LETTERS_PER_EDIT)
    unmoved = _keys(F.col("plain"), F.col("length"), F.col("numbers"), F.lit(0), F.lit(0))
    whole = long_enough.select(F.col("plain").alias("longer"), F.explode(unmoved).alias("key"))
    moves = F.array(*(F.struct(F.lit(more).alias("more"), F.lit(a).alias("a"), F.lit(b).alias("b")) for more, a, b in _moves()))
    moved = _keys(F.col("plain"), F.col("length") + F.col("more"), F.col("numbers"), F.col("a"), F.col("b"))
    probes = long_enough.select("*", F.inline(moves)).select(F.col("plain").alias("shorter"), F.explode(moved).alias("key"))
    edits = F.levenshtein("shorter", "longer", MOST_EDITS)
    digits = lambda c: F.filter(F.split(c, " "), lambda w: w.rlike("[0-9]"))
    near = (
        probes.join(whole, "key")
        .filter(F.col("shorter") != F.col("longer"))
        .withColumn("edits", edits)
        .filter((F.col("edits") > 0) & (F.col("edits") * LETTERS_PER_EDIT <= F.length("shorter")) & (digits("shorter") == digits("longer")))
        .select(F.least("shorter", "longer").alias("plain_a"), F.greatest("shorter", "longer").alias("plain_b"), "edits")
        .distinct()
    )
    one, other = stored.toDF("one", "plain_a"), stored.toDF("other", "plain_b")
    ordered = (F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"))
    apart = near.join(one, "plain_a").join(other, "plain_b").select(*ordered, "edits")
    same = one.join(other, F.col("plain_a") == F.col("plain_b")).filter("one < other").select(*ordered, F.lit(0).alias("edits"))
    return apart.unionByName(same)


def near_duplicate_products(names: DataFrame, revenue: DataFrame) -> DataFrame:
    """Alike names with the revenue of each; `revenue` has (name, r) for names with sales."""
    amount = lambda side: F.coalesce(F.col(f"r_{side}"), F.lit(0)).cast("decimal(20,2)").alias(f"revenue_{side}")
    return (
        similar_names(names)
        .join(revenue.select(F.col("name").alias("name_a"), F.col("r").alias("r_a")), "name_a", "left")
        .join(revenue.select(F.col("name").alias("name_b"), F.col("r").alias("r_b")), "name_b", "left")
        .select("name_a", "name_b", "edits", amount("a"), amount("b"))
    )
