"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the k smallest distinct hashes of a text's shingles. Sketches
of parts merge into the sketch of the whole, and two sketches estimate
resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let, words

K = 64
SHINGLE_WORDS = 5
MAX_HASH = 2.0**63


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A non-negative hash for each run of `size` words.

    Runs that start before the text count too, with blanks for the missing
    words, so a text of n words has n shingles and short texts have some.
    """
    blanks = F.array_repeat(F.lit(0).cast("bigint"), size - 1)
    hashed = F.concat(blanks, F.transform(words(text), lambda w: F.xxhash64(w)))
    return let(
        hashed,
        lambda h: F.transform(
            F.slice(h, size, F.greatest(F.size(h) - (size - 1), F.lit(0))),
            lambda x, i: F.xxhash64(*(F.get(h, i + j) for j in range(size - 1)), x).bitwiseAND(F.lit(2**63 - 1)),
        ),
    )


def sketch(hashes: Column, k: int = K) -> Column:
    """The k smallest distinct hashes, in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact for fewer than k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * MAX_HASH / F.element_at(a, -1))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two shingle sets, 0 to 1; two empty sets are alike."""
    return let(
        merged(a, b, k),
        lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
            F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
        ),
    )


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k) / distinct_shingles(a, k))
    )


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(df: DataFrame, key: str, columns: list[str], to: str) -> DataFrame:
    """Add struct `to`: the given columns of the row with the next larger key; the last row gets the first one's.

    Rows go by ranges of keys, cut at about as many random keys as a range has
    rows, so neither the list of cuts nor a range grows as fast as the table.
    The first row of each range is also sent to the range before it. Null keys
    come first; rows with one key follow each other by the given columns.
    """
    place = F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63)))
    keys = df.select(place.alias("place"))
    rows, first = keys.agg(F.count("*"), F.min("place")).first()
    if not rows:
        return df.withColumn(to, F.struct(*columns))
    every = max(1, int(rows**0.5))
    cuts = [r[0] for r in keys.filter(F.pmod(F.xxhash64("place"), F.lit(every)) == 0).distinct().collect()]
    cuts = sorted({first, *cuts})
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")

    def search(x: Column) -> Column:  # number of cuts up to x, by halving
        step = lambda lo, bit: F.when(
            (lo + bit <= len(cuts)) & (F.coalesce(F.get(listed, (lo + bit - 1).cast("int")), x) <= x), lo + bit
        ).otherwise(lo)
        halves = F.array(*(F.lit(1 << b) for b in reversed(range(len(cuts).bit_length()))))
        return F.aggregate(halves, F.lit(0), step)

    at = let(place, search)
    before = F.when(at > 1, at - 1).otherwise(len(cuts))
    is_cut = F.array_contains(listed, place)
    given = df.select(
        F.struct(*(df[c] for c in df.columns)).alias("row"), place.alias("place"), F.struct(*columns).alias("own"), at.alias("at")
    )
    lent = df.filter(is_cut).select(
        F.lit(None).alias("row"), place.alias("place"), F.struct(*columns).alias("own"), before.alias("at")
    )
    # A range's own rows come before what the next range lends it, also where the last range borrows from the first.
    order = Window.partitionBy("at").orderBy(F.col("row").isNull(), "place", "own")
    return (
        given.unionByName(lent).withColumn(to, F.lead("own").over(order)).filter(F.col("row").isNotNull()).select("row.*", to)
    )


def edited(text: Column, other: Column) -> Column:
    """The text with its last half replaced by as many first code points of the other text, or all it has."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def add_fingerprint(df: DataFrame, text: str = "text", to: str = "sketch", k: int = K) -> DataFrame:
    """Add the sketch of a text column; null and empty texts have an empty sketch."""
    return df.withColumn(to, sketch(shingle_hashes(F.coalesce(F.col(text), F.lit(""))), k))
