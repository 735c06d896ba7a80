"""Mine phrases whose words stand together more often than chance, by Toivonen's method.

A sample of the text proposes the phrases that may be frequent. A pass over all
documents then counts these together with their negative border: phrases that
were not proposed although both the phrase without its last word and the phrase
without its first word were. A frequent phrase can only be missed if one of the
border turns out to be frequent. Then it joins the proposals, and a further pass
counts what it brings into reach. Phrases that come into reach there bring longer
ones with them at once, so that one such pass leaves no frequent phrase out.

The first pass over all documents counts hashes, which are short to shuffle;
phrases with different words may share one. The further pass also spells out
what was frequent there and counts it exactly.

Proposals are held as a bitmap of their hashes, of bounded size, in which tasks
look up every phrase they read. A phrase that meets a foreign bit is counted
needlessly, which costs time but changes no result.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared_files import share_files
from ledgerloom.session import write_and_read

SAMPLED_SHARE = 0.125
MOST_BITS = 1 << 29
GROUP_BYTES = 8 << 20
RANKED_PARTS = 64

# A-Z in lower case, a tab as a space, and the bytes that end a piece of text as a full stop.
PIECE_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread each input bit over all bits of a 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class HashSet:
    """A set of phrase hashes as a bitmap; a few others may seem to be in it."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.file: str | None = None

    @classmethod
    def for_words(cls, words: int) -> HashSet:
        """An empty one with a bit for every eight words of the corpus, within bounds."""
        return cls(np.zeros(min(MOST_BITS, max(1 << 20, 1 << (words // 8).bit_length())) // 8, np.uint8))

    def share(self, spark: SparkSession) -> str:
        """The name under which tasks find it. It is sent once."""
        self.file = self.file or share_files(spark, lambda prefix: np.save(f"{prefix}.npy", self.bits)) + ".npy"
        return self.file

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def plus(self, found: DataFrame) -> HashSet:
        """Also those of the column `hash`. Spark sets the bits; only the bitmap comes to the driver."""
        place = F.col("hash").bitwiseAND(F.lit(8 * len(self.bits) - 1)) + 1
        parts = found.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bits = self.bits.copy()
        for row in parts.toLocalIterator():
            part = np.frombuffer(row.bits, np.uint8)
            at = (row.part - 1) * len(part)
            bits[at : at + len(part)] |= part
        return HashSet(bits)


class Text:
    """Texts of one language as numbered words. Texts and their pieces are parted by a full stop."""

    def __init__(self, texts: list[bytes], lang: str):
        tokens = pa.array(b".".join(texts).translate(PIECE_BYTES).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
        self.letters, self.place = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
        stop = pc.index(self.letters, pa.scalar(b".", pa.binary())).as_py()
        self.is_word = np.arange(len(self.letters)) != stop
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.letters.to_pylist()), np.uint64, len(self.letters))

    def spell(self, first: np.ndarray, words: int) -> pa.Array:
        """The phrases that begin at some positions."""
        parts = [self.letters.take(pa.array(self.place[first + i])) for i in range(words)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))


class Counts(NamedTuple):
    """Distinct phrases of one length."""

    words: int
    first: np.ndarray  # where each stands first
    hashes: np.ndarray
    proposed: np.ndarray
    counted: np.ndarray  # whether an earlier pass had it in reach
    n: np.ndarray


def count_phrases(text: Text, longest: int, proposed: HashSet, counted: HashSet | None = None) -> Iterator[Counts]:
    """Count the phrases of 2 to `longest` words that `proposed` brings into reach.

    `counted` is its state in the last pass. Phrases that were not in reach
    then count as proposed.
    """
    place, size = text.place, len(text.letters)
    inside = proposed.has(text.hashes)
    old = counted.has(text.hashes) if counted else np.zeros(size, bool)
    # Where phrases of the last length begin that bring longer ones into reach, and which phrase it is.
    hashes, start = text.hashes, np.flatnonzero((inside & text.is_word)[place])
    codes = place[start]
    for words in range(2, longest + 1):
        pairs = np.flatnonzero(np.diff(start) == 1)
        if not len(pairs):
            return
        start, before, after = start[pairs], codes[pairs], codes[pairs + 1]
        codes, unique = pd.factorize(before * size + place[start + words - 1])
        one = np.empty(len(unique), np.int64)
        one[codes] = np.arange(len(codes))
        first, done = start[one], old[before[one]] & old[after[one]]
        hashes = _mixed(hashes[before[one]] * STEP + text.hashes[place[first + words - 1]])
        inside = proposed.has(hashes) | ~done if counted else proposed.has(hashes)
        yield Counts(words, first, hashes, inside, done, np.bincount(codes, minlength=len(unique)))
        old = done & counted.has(hashes) if counted else done
        kept = np.flatnonzero(inside[codes])
        start, codes = start[kept], codes[kept]


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


@functools.lru_cache(maxsize=4)
def _opened(name: str) -> HashSet:
    return HashSet(np.load(SparkFiles.get(name), mmap_mode="r"))


def _for_each_language(docs: DataFrame, schema: str, sets: list[HashSet | None], count: Callable[..., Iterator[pa.RecordBatch]]) -> DataFrame:
    """What `count(text, lang, *sets)` finds in texts of one language at a time, several megabytes together."""
    names = [b.share(docs.sparkSession) if b else None for b in sets]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = [_opened(n) if n else None for n in names]
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                waiting[lang].append(text.as_py())
                size += len(waiting[lang][-1])
                if size > GROUP_BYTES:
                    for known, texts in waiting.items():
                        yield from count(Text(texts, known), known, *opened)
                    waiting, size = defaultdict(list), 0
        for known, texts in waiting.items():
            yield from count(Text(texts, known), known, *opened)

    return docs.mapInArrow(run, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in a language, (lang, phrase, hash, n); a null phrase stands for all words."""

    def count(text: Text, lang: str) -> Iterator[pa.RecordBatch]:
        n, real = np.bincount(text.place, minlength=len(text.letters)), text.is_word
        yield _batch(
            lang=pa.repeat(lang, real.sum() + 1),
            phrase=pa.concat_arrays([text.letters.filter(pa.array(real)), pa.array([None], pa.binary())]),
            hash=np.append(text.hashes[real], np.uint64(0)).view(np.int64),
            n=np.append(n[real], n[real].sum()),
        )

    found = _for_each_language(docs, "lang string, phrase binary, hash bigint, n bigint", [], count)
    return found.groupBy("lang", "phrase").agg(F.first("hash").alias("hash"), F.sum("n").alias("n"))


def count_hashes(docs: DataFrame, longest: int, proposed: HashSet, counted: HashSet | None = None) -> DataFrame:
    """How often phrases newly in reach occur, by hash: (hash, words, n). `words` is negative for those not proposed."""

    def count(text: Text, lang: str, *sets: HashSet | None) -> Iterator[pa.RecordBatch]:
        for c in count_phrases(text, longest, *sets):
            new = ~c.counted
            words = np.where(c.proposed[new], c.words, -c.words).astype(np.int8)
            yield _batch(hash=c.hashes[new].view(np.int64), words=words, n=c.n[new])

    found = _for_each_language(docs, "hash bigint, words tinyint, n bigint", [proposed, counted], count)
    return found.groupBy("hash", "words").agg(F.sum("n").alias("n"))


def count_spelled(docs: DataFrame, longest: int, proposed: HashSet, counted: HashSet, again: HashSet) -> DataFrame:
    """Exact counts of phrases newly in reach, and of those whose hash is in `again`: (lang, phrase, words, n)."""

    def count(text: Text, lang: str, proposed: HashSet, counted: HashSet, again: HashSet) -> Iterator[pa.RecordBatch]:
        for c in count_phrases(text, longest, proposed, counted):
            new = ~c.counted | again.has(c.hashes)
            words = pa.repeat(pa.scalar(c.words, pa.int32()), new.sum())
            yield _batch(lang=pa.repeat(lang, new.sum()), phrase=text.spell(c.first[new], c.words), words=words, n=c.n[new])

    found = _for_each_language(docs, "lang string, phrase binary, words int, n bigint", [proposed, counted, again], count)
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def sample_pieces(docs: DataFrame, share: float) -> DataFrame:
    """The documents with about `share` of their pieces. Whole documents would miss what only a few of them repeat."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            split = [text.as_py().translate(PIECE_BYTES).split(b".") for text in batch.column("text")]
            kept = [b".".join([pieces[i] for i in np.flatnonzero(chance.random(len(pieces)) < share)]) for pieces in split]
            yield _batch(lang=batch.column("lang"), text=pa.array(kept, pa.binary()))

    return docs.mapInArrow(pick, "lang string, text binary").filter("octet_length(text) > 0")


def frequent_phrases(docs: DataFrame, longest: int, least: int, share: float = SAMPLED_SHARE) -> tuple[DataFrame, DataFrame]:
    """All phrases that occur at least `least` times in a language, (lang, phrase, words, n), and each language's number of words."""
    words = write_and_read(count_words(docs).filter((F.col("n") >= least) | F.col("phrase").isNull()), "frequent_words")
    totals, words = words.filter("phrase is null").select("lang", F.col("n").alias("total")), words.filter("phrase is not null")
    found = [words.select("lang", "phrase", F.lit(1).alias("words"), "n")]
    if longest > 1:
        nothing = HashSet.for_words(totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0])
        proposed, counted = nothing.plus(words), None
        # A fifth of the count to expect, so that phrases that are just frequent enough are rarely missed by chance.
        sample, sample_least = write_and_read(sample_pieces(docs, share), "phrase_sample"), max(2, int(least * share / 5))
        for length in range(2, longest):
            sampled = count_hashes(sample, length, proposed, counted).filter(F.col("n") >= sample_least)
            proposed, counted = proposed.plus(sampled), proposed
        reached = write_and_read(count_hashes(docs, longest, proposed).filter(F.col("n") >= least), "frequent_hashes")
        missed = reached.filter((F.col("words") < 0) & (F.col("words") > -longest))
        spelled = count_spelled(docs, longest, proposed.plus(missed), proposed, nothing.plus(reached))
        found.append(write_and_read(spelled.filter(F.col("n") >= least), "frequent_phrases"))
    every = functools.reduce(DataFrame.unionByName, found)
    return every.withColumn("phrase", F.col("phrase").cast("string")), totals


def score_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its lowest-scoring cut in two: (lang, phrase, words, a, l, r, n, score).

    The score compares the count a of the phrase with those of its parts, l and
    r: floor(1000 a n / (l r)), n being all words of the language.
    """
    cuts = (
        phrases.filter("words > 1").withColumnRenamed("n", "a").join(totals, "lang")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
        .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    # The products may be longer than 64 bits; as decimals they are exact.
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * total) div (cast(l as decimal(38, 0)) * r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "words", "a", F.col("total").alias("n")).agg(lowest)
    return scored.select("lang", "phrase", "words", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def mine_collocations(
    df: DataFrame, longest: int = 5, least: int = 100, most: int = 2000, text: str = "text", lang: str = "lang", share: float = SAMPLED_SHARE
) -> DataFrame:
    """The `most` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Phrases have 2 to `longest` words, occur at least `least` times and cross
    none of .,;:!? or line ends. A phrase goes if a longer one that contains it
    is as frequent. Equal scores rank by count, then by phrase.

    A null language counts as `und`; null and empty texts have no phrases.
    Repeated rows count as often as they stand. Other columns are not read.
    """
    docs = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    phrases, totals = frequent_phrases(docs, longest, least, share)
    scored = score_cuts(phrases, totals)
    # A phrase within a longer one of its frequency is also within one that is a single word longer.
    longer = phrases.filter("words > 2")
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    within = longer.select("lang", shorter.alias("phrase"), F.col("n").alias("a")).distinct()
    ranked = scored.join(within, ["lang", "phrase", "a"], "left_anti").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    # Each language is ranked in parts first, so that no task sorts all of its phrases.
    for by in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
