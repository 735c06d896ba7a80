"""Remove passages that repeat across documents.

A passage is a run of lines with at least two that hold text, or one very long
line. Every longer passage consists of shortest ones: its long lines, and its
neighbouring lines with text, with the blank lines between them. So a digest
of each shortest passage finds every repeat, whatever text stands around it,
and together the repeats of a longer passage cover all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import let, words
from ledgerloom.session import write_and_read

LONG_LINE_WORDS = 50
# Shorter repeats are closing brackets, greetings and the like, which belong to their text.
LEAST_WORDS = 20


def _digest(text: Column) -> Column:
    """128 bits of SHA-256: unlike texts with equal digests are not to be expected in any corpus, and cannot be made on purpose."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def passages(text: Column, long_line_words: int = LONG_LINE_WORDS) -> Column:
    """The text's shortest passages: array of (start, end, digest), with the numbers of the first and the last line."""

    def spans(sizes: Column) -> Column:
        filled = F.filter(F.sequence(F.lit(0), F.size(sizes) - 1), lambda i: F.get(sizes, i) > 0)
        span = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
        pairs = let(filled, lambda at: F.transform(F.slice(at, 2, F.size(at)), lambda end, k: span(F.get(at, k), end)))
        long = F.filter(F.sequence(F.lit(0), F.size(sizes) - 1), lambda i: F.get(sizes, i) >= long_line_words)
        return F.concat(pairs, F.transform(long, lambda i: span(i, i)))

    def digests(lines: Column) -> Column:
        body = lambda s: F.array_join(F.slice(lines, s["start"] + 1, s["end"] - s["start"] + 1), "\n")
        found = let(F.transform(lines, lambda x: F.size(words(x))), spans)
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _digest(body(s)).alias("digest")))

    return let(F.split(text, "\n", -1), digests)


def remove_repeated_chunks(
    df: DataFrame, text: str = "text", key: str = "doc_id", long_line_words: int = LONG_LINE_WORDS, least_words: int = LEAST_WORDS
) -> DataFrame:
    """`df` with repeated passages cut out of its text, and `removed_chunks`, the number of places where lines went.

    Of equal passages, the one in the document with the smallest key stays (null
    keys come first), and in it the first. A single line stays unless it has
    `long_line_words` words or repeats together with a neighbour, and so does
    any repeat of fewer than `least_words` words in all. Every row
    stays, a fully repeated text as an empty one; null texts stay null. Rows
    that agree in key and text count as one document. Other columns may have any
    names; one called `removed_chunks` is replaced.
    """
    mark = F.xxhash64(F.col(key), F.col(text))
    found = df.select(F.col(key).alias("doc"), mark.alias("mark"), F.explode(passages(F.col(text), long_line_words)).alias("p"))
    found = write_and_read(found.select("doc", "mark", "p.*"), "line_chunks")
    place = F.struct("doc", "mark", "start", "end")
    repeated = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = write_and_read(repeated.filter("first != last").drop("last"), "line_chunks_repeated")
    # In a run of one and the same line, a passage can overlap its first copy, whose lines stay.
    same = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("mark") == F.col("first.mark"))
    start = F.when(same, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start"))
    gone = (
        found.join(repeated, "digest")
        .filter(~place.eqNullSafe(F.col("first")))
        .groupBy("doc", "mark").agg(F.collect_set(F.struct(start.alias("start"), "end")).alias("gone"))
        .select("doc", "mark", F.array_distinct(F.flatten(F.transform("gone", lambda s: F.sequence(s["start"], s["end"])))).alias("gone"))
    )

    def cut(lines: Column) -> Column:
        body = lambda run: F.array_join(F.slice(lines, run["start"] + 1, run["end"] - run["start"] + 1), "\n")
        starts, ends = (F.sort_array(F.array_except("gone", F.transform("gone", lambda i: i + step))) for step in (1, -1))
        runs = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda run: F.size(words(body(run))) >= least_words)
        return let(runs, lambda found: F.struct(without(lines, found).alias("text"), F.size(found).alias("places")))

    def without(lines: Column, runs: Column) -> Column:
        numbers = F.flatten(F.transform(runs, lambda run: F.sequence(run["start"], run["end"])))
        left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers), lambda i: F.get(lines, i))
        filled = lambda x: F.exists(x, lambda line: F.size(words(line)) > 0)
        return let(left, lambda x: F.when((F.size(runs) == 0) | filled(x), F.array_join(x, "\n")).otherwise(""))

    body = F.col("row").getField(text)
    names = [c for c in df.columns if c not in (text, "removed_chunks")]
    return (
        df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), F.col(key).alias("_doc"), mark.alias("_mark"))
        .join(gone.hint("merge"), F.col("_mark").eqNullSafe(F.col("mark")) & F.col("_doc").eqNullSafe(F.col("doc")), "left")
        .select("row", F.when(F.col("gone").isNotNull(), let(F.split(body, "\n", -1), cut)).alias("cut"))
        .select(
            *(F.col("row").getField(c).alias(c) for c in names),
            F.when(F.col("cut").isNull(), body).otherwise(F.col("cut.text")).alias(text),
            F.coalesce("cut.places", F.lit(0)).alias("removed_chunks"),
        )
    )
