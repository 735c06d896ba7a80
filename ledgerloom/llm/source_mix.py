"""Mix document sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equally many words. Slot t of the schedule takes the t-th van der Corput point
through the cumulative block counts of the sources, so that every stretch of
the schedule holds the sources in nearly their target shares. The k-th slot of
a source takes its k-th block, starting over when all blocks are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import words
from ledgerloom.llm.running import running_start
from ledgerloom.session import write_and_read

BLOCK_WORDS = 256
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: rows (source_no, source, source_size, target).

    Sources in code-point order, null last, have the given weights in turn and
    share the words of all sources by them. No source gives more than `most`
    times what it has; what it can't give goes to the others by weight.
    The window runs over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights)).cast("int") + 1)
    per_source = (
        per_source.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * most)
    )
    # The sources that reach their limit come first when ordered by limit per weight.
    ranked = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, rest = ranked.rowsBetween(Window.unboundedPreceding, -1), ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest)
    full = per_source.withColumn("full", F.col("most") <= level * F.col("weight")).withColumn("total", total)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(left * F.col("weight") / free)
    return full.select("source_no", "source", "source_size", target.alias("target"))


def van_der_corput(index: Column, bits: int) -> Column:
    """The `bits` lowest bits of `index` in reverse order: point `index` of the sequence times 2^bits."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("bigint")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix in order: rows (slot, source_no, block, words), `words` being the most to take.

    A source has as many slots as its target needs; its last one may be short.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.round("target").cast("bigint")
    rest = quota % F.col("source_size")
    need = F.expr("quota div source_size") * F.col("blocks") + F.ceil(rest / block_words)
    earlier = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        targets.filter("source_size > 0").withColumn("blocks", blocks).withColumn("quota", quota)
        .withColumn("need", need)
        .withColumn("first", F.coalesce(F.sum("need").over(earlier), F.lit(0)))
    )
    slots = plan.agg(F.sum("need")).first()[0] or 0
    bits = max(1, int(slots - 1).bit_length())
    points = (
        targets.sparkSession.range(1 << bits if slots else 0).withColumnRenamed("id", "slot")
        .withColumn("point", van_der_corput(F.col("slot"), bits))
        .filter(F.col("point") < slots)
    )
    taken = points.join(
        F.broadcast(plan),  # one row for each source
        (points.point >= plan["first"]) & (points.point < plan["first"] + plan["need"]),
    ).withColumn("one", F.lit(1))
    part = F.expr(f"slot div {1 << (bits + 1) // 2}")
    ranked = running_start(taken, "source_no", ["slot"], part, "one", "rank")
    used = F.expr("(rank div blocks) * source_size") + (F.col("rank") % F.col("blocks")) * block_words
    return ranked.select(
        "slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
        F.least(F.lit(block_words), F.col("quota") - used).alias("words"),
    )


def lay_out(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add to each row of `sizes` its source's number and `start`, its place in the source's shuffled words."""
    numbered = sizes.join(
        F.broadcast(targets), sizes["source"].eqNullSafe(targets["source"])  # one row for each source
    ).select(sizes["*"], "source_no", "source_size", "target")
    rows = sizes.count()
    parts = max(1, int(rows**0.5))
    mark = F.xxhash64(F.lit(seed), "doc_id", "size")
    return running_start(
        numbered.withColumn("mark", mark), "source_no", ["mark", "doc_id", "size"], F.pmod("mark", F.lit(parts)), "size", "start"
    ).drop("mark")


def mix_sources(
    df: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The documents' places and the mix.

    The first frame has one row for each row of `df`: (doc_id, source, size,
    source_no, source_size, target, start). The second is the mix: rows (slot,
    source_no, start, from_word, words), each a stretch of the document that
    starts at `start` in its source. Null and empty texts have size 0 and are
    never taken. Null keys and null sources are values like others. The same
    rows and seed give the same mix.
    """
    sizes = write_and_read(
        df.select(
            F.col(key).alias("doc_id"), F.col(source).alias("source"),
            F.size(words(F.coalesce(F.col(text), F.lit("")))).cast("bigint").alias("size"),
        ),
        "source_mix_sizes",
    )
    targets = write_and_read(source_targets(sizes, weights, most), "source_mix_targets")
    places = write_and_read(lay_out(sizes, targets, seed), "source_mix_places")
    last = F.col("start") + F.col("size") - 1
    pieces = (
        places.filter("size > 0")
        .select("source_no", "start", "size",
                F.explode(F.sequence(F.expr(f"start div {block_words}"), F.floor(last / block_words))).alias("block"))
        .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
        .withColumn("offset", F.greatest(F.lit(0), F.col("start") - F.col("block") * block_words))
        .withColumn("length", F.least(F.col("size") - F.col("from_word"), F.lit(block_words) - F.col("offset")))
    )
    slots = schedule(targets, block_words)
    mix = (
        slots.join(pieces, ["source_no", "block"])
        .withColumn("words", F.least(F.col("length"), F.col("words") - F.col("offset")))
        .filter("words > 0")
        .select("slot", "source_no", "start", "from_word", "words")
    )
    return places, mix


def taken_words(places: DataFrame, mix: DataFrame) -> DataFrame:
    """Add to each document's row `taken`, the words that the mix takes of it, and `slots`, where it begins in the mix.

    Repeats count in both. A document with words is the only one at its place,
    so (source_no, start) names it. One that is never taken has no slots.
    """
    begins = F.when(F.col("from_word") == 0, F.col("slot"))
    sums = mix.groupBy("source_no", "start").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(begins)).alias("slots"))
    some = places.filter("size > 0").join(sums, ["source_no", "start"], "left")
    every = some.unionByName(places.filter("size = 0"), allowMissingColumns=True)
    return every.fillna(0, ["taken"]).withColumn("slots", F.coalesce("slots", F.array().cast("array<bigint>")))
