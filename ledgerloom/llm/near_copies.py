"""Join documents whose word n-gram sets are alike, by MinHash banding.

Texts that agree in one band of MinHash values become candidates; their full
n-gram sets decide. A large group of near copies would have a number of pairs
that grows with its square, so each bucket first compares its members with one
leader, the member met in most buckets. Two members linked to it are connected
already. Only pairs with an unlinked member are compared further, and of those
only pairs that the distances to the leader allow: Jaccard distance obeys the
triangle inequality, so such pairs lose no link.

That connects the classes. How many texts each one is alike with is counted
within its class, over all pairs: blocks of texts meet block by block, and
only a number for each text leaves a task, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import write_and_read

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_HASHES = 96
BLOCK = 4096
#: Texts of a class, and n-grams of them, in one block.
COMPARED_TEXTS = 512
COMPARED_NGRAMS = 1 << 19

_random = np.random.default_rng(20240229)
LETTERS = _random.integers(1, 2**63, 256, dtype=np.uint64)
FACTORS = _random.integers(0, 2**63, MOST_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at `similarity` still meets with probability `recall`."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows))))
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            steps = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


def ngram_set(text: str | None, powers: Powers, size: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    letters = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.concatenate(([False], ~IS_SPACE[letters], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash is a polynomial over its letters, read off running sums over the whole text.
    up, down = powers.upto(len(letters))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(LETTERS[letters] * up, dtype=np.uint64)))
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    length = min(size, len(words))
    out = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        out = _mix(out * BASE + words[k : k + len(out)])
    return np.unique(out)


def band_keys(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key for each band: a hash of `rows` MinHash values."""
    low = np.full(bands * rows, 2**64 - 1, np.uint64)
    for at in range(0, len(ngrams), BLOCK):
        low = np.minimum(low, (ngrams[at : at + BLOCK, None] * FACTORS[: bands * rows]).min(axis=0))
    low = low.reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        key = _mix(key * BASE + low[:, k])
    return key.view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)]).view(np.int64)))


def _ngrams(texts: DataFrame, size: int, bands: int = 0, rows: int = 0) -> DataFrame:
    """Rows (node, keys) of band keys, or with no bands (node, ngrams), from rows (node, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = [ngram_set(t.as_py(), powers, size) for t in part.column("text")]
                out = [band_keys(s, bands, rows) if len(s) else s for s in sets] if bands else sets
                yield pa.RecordBatch.from_arrays([part.column("node"), _lists([a.view(np.int64) for a in out])], names=["node", "found"])

    return texts.mapInArrow(compute, "node bigint, found array<bigint>")


def _jaccard(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, group) from links (a, b): the smallest node of each connected component names it.

    Labels spread along links and jump to their labels' labels, so long chains take few rounds.
    """
    both = write_and_read(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "component_links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group"))
    labels = write_and_read(labels, "component_labels")
    while True:
        told = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "group")
        near = labels.unionByName(told).groupBy("node").agg(F.min("group").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("group").alias("far"))
        new = near.join(jump, "near").select("node", F.least("near", "far").alias("group"))
        new = write_and_read(new, "component_labels")
        if new.join(labels, ["node", "group"], "left_anti").isEmpty():
            return new
        labels = new


def alike_counts(sets: list[np.ndarray], second: np.ndarray, similarity: float) -> np.ndarray:
    """For each set, the number of sets alike in the other block; `second` tells the blocks apart. Sets of one block meet each other."""
    sizes = np.array([len(s) for s in sets])
    _, column, met = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = met > 1  # what only one set has is in no intersection
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    one = second.all() or not second.any()
    x, y = (np.arange(len(sets)),) * 2 if one else (np.flatnonzero(~second), np.flatnonzero(second))
    common = np.zeros((len(x), len(y)))
    width = min(BLOCK, int(shared.sum()))
    for at in range(0, int(shared.sum()), BLOCK):
        part = slice(*np.searchsorted(column, [at, at + BLOCK]))
        table = np.zeros((len(sets), width), np.float32)
        table[owner[part], column[part] - at] = 1
        common += table[x] @ table[y].T
    alike = common / (sizes[x][:, None] + sizes[y] - common) >= similarity
    out = np.zeros(len(sets), np.int64)
    out[x] = alike.sum(axis=1) - one  # not with itself
    if not one:
        out[y] = alike.sum(axis=0)
    return out


def count_links(sets: DataFrame, groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (node, n_links): with how many texts of its group each text is alike, from (node, ngrams, n) and (node, group)."""
    placed = groups.join(sets.select("node", "n"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / COMPARED_TEXTS, F.sum("n") / COMPARED_NGRAMS))
    placed = write_and_read(placed.join(placed.groupBy("group").agg(blocks.alias("blocks")), "group").drop("n"), "near_copy_blocks")
    own = F.pmod("node", "blocks")
    met = (
        sets.join(placed, "node")
        .select("node", "group", "ngrams", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select("node", "group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), (F.col("own") > F.col("other")).alias("second"), "ngrams")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, second, sets = None, [], [], []

        def counted() -> pa.RecordBatch:
            # A block whose partner is empty has no pairs here.
            apart = now[1] != now[2] and len(set(second)) == 1
            n = np.zeros(len(sets), np.int64) if apart else alike_counts(sets, np.array(second), similarity)
            return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(n)], names=["node", "n_links"])

        for batch in batches:
            ngrams = batch.column("ngrams")
            values, ends = ngrams.values.to_numpy(), ngrams.offsets.to_numpy()
            keys = zip(*(batch.column(c).to_pylist() for c in ("group", "x", "y")), strict=True)
            done = []
            for k, (key, node, side) in enumerate(zip(keys, batch.column("node").to_pylist(), batch.column("second").to_pylist(), strict=True)):
                if key != now:
                    if now:
                        done.append(counted())
                    now, nodes, second, sets = key, [], [], []
                nodes.append(node)
                second.append(side)
                sets.append(values[ends[k] : ends[k + 1]])
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if now:
            yield counted()

    dealt = met.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y")
    return dealt.mapInArrow(count, "node bigint, n_links bigint").groupBy("node").agg(F.sum("n_links").alias("n_links"))


def link_texts(
    texts: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, size: int = NGRAM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Links (a, b, similarity) that connect all texts alike, and the n-gram sets (node, ngrams, n) of all texts in them.

    `texts` has rows (node, text); equal nodes have equal texts.
    """
    bands, rows = choose_bands(similarity, recall)
    met = _ngrams(texts, size, bands, rows).select("node", F.explode("found").alias("key")).distinct()
    met = write_and_read(met, "near_copy_bands")
    sizes = met.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    met = write_and_read(met.join(sizes, "key"), "near_copy_buckets")
    known = met.groupBy("node").agg(F.sum("size").alias("known"))
    leaders = met.join(known, "node").groupBy("key").agg(F.max(F.struct("known", "node"))["node"].alias("leader"))
    met = write_and_read(met.join(leaders, "key"), "near_copy_leaders")

    sets = texts.join(met.select("node").distinct().hint("merge"), "node", "left_semi").select("node", "text")
    sets = _ngrams(sets, size).dropDuplicates(["node"]).withColumnRenamed("found", "ngrams")
    sets = write_and_read(sets.withColumn("n", F.size("ngrams")), "near_copy_sets")
    pairs = met.filter("node != leader").select("node", "leader").distinct()
    to_leader = (
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("ngrams").alias("others")), "leader")
        .select("node", "leader", _jaccard(F.col("ngrams"), F.col("others")).alias("alike"))
    )
    to_leader = write_and_read(to_leader, "near_copy_to_leader")
    links = to_leader.filter(F.col("alike") >= similarity).select(F.col("node").alias("a"), F.col("leader").alias("b"), "alike")

    # Buckets where some member is not linked to the leader: compare that one with the other members.
    rest = met.filter("size > 2 and node != leader").join(to_leader, ["node", "leader"]).withColumn("open", F.col("alike") < similarity)
    undecided = rest.groupBy("key").agg(F.max("open").alias("some")).filter("some").select("key")
    rest = rest.join(undecided, "key", "left_semi").join(sets, "node").select("key", "node", "alike", "open", "ngrams")
    rest = write_and_read(rest, "near_copy_rest")
    x, y = (rest.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "alike", "open", "ngrams"))) for side in "xy")
    n, m = F.size("ngrams_x"), F.size("ngrams_y")
    possible = (F.abs(F.col("alike_x") - F.col("alike_y")) <= 1 - similarity + 1e-9) & (F.least(n, m) >= similarity * F.greatest(n, m))
    further = x.join(
        y,
        (x["key"] == y["key"]) & F.col("open_x") & (~F.col("open_y") | (F.col("node_x") < F.col("node_y")))
        & F.when(possible, _jaccard(F.col("ngrams_x"), F.col("ngrams_y")) >= similarity).otherwise(False),
    ).select(F.col("node_x").alias("a"), F.col("node_y").alias("b"), _jaccard(F.col("ngrams_x"), F.col("ngrams_y")).alias("alike"))
    return write_and_read(links.unionByName(further).distinct(), "near_copy_links"), sets


def group_near_copies(df: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row for each row of `df`: (doc_id, node, class_id, copies, n_links).

    Documents are in one class when links of at least `similarity` connect
    them; the smallest id names the class. `node` names the text, `copies`
    counts its rows and `n_links` the other texts of its class that are alike. Null,
    empty and blank texts are alone, each row in a class of its own id.
    """
    body = F.col(text)
    filled = F.coalesce(body.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    texts = df.filter(filled).select(F.xxhash64(body).alias("node"), body.alias("text"))
    links, sets = link_texts(texts, similarity, recall)
    groups = connected(links)
    degrees = count_links(sets, groups, similarity)
    rows = write_and_read(df.select(F.col(key).alias("doc_id"), F.when(filled, F.xxhash64(body)).alias("node")), "near_copy_rows")
    per_text = rows.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    per_text = (
        per_text.join(groups, "node", "left").join(degrees, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    per_text = write_and_read(per_text, "near_copy_texts")
    classes = per_text.groupBy("group").agg(F.min("first").alias("class_id"))
    named = per_text.join(classes, "group").select("node", "class_id", "copies", "n_links")
    return rows.join(named, "node", "left").select(
        "doc_id", "node",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
