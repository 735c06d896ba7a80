"""Rank documents for each of a list of items by the words they share, without an index of the documents.

All terms of the items form one Aho-Corasick automaton. Every term is guarded
by a space on each side, and so is every word of a document, so the automaton
finds whole words only. One scan of the texts counts in how many documents each
term occurs, a second one scores the documents and keeps the best of each task.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared_files import share_files
from ledgerloom.session import write_and_read

# Items whose terms have more bytes than this are scanned for in several passes, since each task holds one automaton.
PASS_BYTES = 16 << 20
SCORED_TEXTS = 64
LAST_STEP_PARTS = 64

# Bytes of words stay, A-Z in lower case; all others become the guard.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(WORD_BYTES).split())


class TermScanner:
    """Counts the terms of a list in texts."""

    def __init__(self, terms: list[bytes]):
        self.found = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.found.add_word(f" {term.decode('latin-1')} ", number)  # one character for each byte
        if terms:
            self.found.make_automaton()
        self.empty = not terms

    def count(self, text: bytes) -> tuple[int, Counter]:
        """How many words a text has, and how often each term occurs, by number."""
        plain = text.translate(WORD_BYTES)
        hits = () if self.empty else self.found.iter(f" {plain.decode('latin-1')} ")
        return len(plain.split()), Counter(map(itemgetter(1), hits))


@functools.lru_cache(maxsize=2)
def _scanner(name: str) -> TermScanner:
    with open(SparkFiles.get(name), "rb") as f:
        return TermScanner(f.read().split())


def _item_groups(items: DataFrame, text: str, key: str, most_bytes: int) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Items with their terms, in groups of bounded size."""
    group, size = [], 0
    for row in items.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        terms = terms_of(row.text)
        size += sum(map(len, terms))
        if group and size > most_bytes:
            yield group
            group, size = [], sum(map(len, terms))
        group.append((row.key, terms))
    if group:
        yield group


def count_terms(texts: DataFrame, scanner: str) -> tuple[int, int, dict[int, int]]:
    """Documents with any word, their words, and the documents that each term occurs in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, seen, documents, words = _scanner(scanner), Counter(), 0, 0
        for batch in batches:
            for value in batch.column("text"):
                n, found = scan.count(value.as_py())
                documents += n > 0
                words += n
                seen.update(found.keys())
        numbers = [-2, -1, *seen]
        yield pa.RecordBatch.from_pydict({"term": pa.array(numbers, pa.int64()), "n": pa.array([documents, words, *seen.values()], pa.int64())})

    counted = texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    totals = {r.term: r.n for r in counted.collect()}  # at most one row for each term of the items
    return totals.pop(-2, 0), totals.pop(-1, 0), totals


class ItemScores:
    """Scores documents for all items, and keeps the best of each."""

    def __init__(self, weights: np.ndarray, first: np.ndarray, holders: np.ndarray, n_items: int, most: int):
        # The items that hold term t are holders[first[t]:first[t + 1]].
        self.weights, self.first, self.holders, self.most = weights, first, holders, most
        self.best: list[list[tuple[int, bool, int]]] = [[] for _ in range(n_items)]
        self.lowest = np.ones(n_items, np.int64)

    def add(self, keys: list[int | None], lengths: list[int], found: list[Counter]) -> None:
        """Score documents by key, length norm m and term counts."""
        rows = np.repeat(np.arange(len(keys)), [len(c) for c in found])
        terms = np.fromiter((t for c in found for t in c), np.int64, len(rows))
        times = np.fromiter((n for c in found for n in c.values()), np.int64, len(rows))
        parts = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.array(lengths, np.int64)[rows]))
        each = self.first[terms + 1] - self.first[terms]
        # Places in `holders` of all items of all terms found.
        places = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(self.first[terms], each)
        scores = np.zeros((len(keys), len(self.best)), np.int64)
        np.add.at(scores, (np.repeat(rows, each), self.holders[places]), np.repeat(parts, each))
        for row, item in np.argwhere(scores >= self.lowest).tolist():
            key, best = keys[row], self.best[item]
            entry = (int(scores[row, item]), key is not None, -(key or 0))  # equal scores: the smaller key is better, null last
            if len(best) < self.most:
                heapq.heappush(best, entry)
            elif entry > best[0]:
                heapq.heapreplace(best, entry)
            if len(best) == self.most:
                self.lowest[item] = best[0][0]


def rank_documents(
    docs: DataFrame, items: DataFrame, most: int = 10, text: str = "text", key: str = "doc_id",
    item_text: str = "text", item_key: str = "item_id", pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """The `most` best documents for each item: (item_id, rank, doc_id, score), scores above 0 only.

    A word is a run of letters and digits of ASCII and of any other characters
    beyond it; A-Z count as a-z. Rare terms weigh more, repeats of a term count
    less and less, and long documents are held back, all in whole numbers.

    `key` is an integer column. Equal scores rank by ascending key, null last.
    Null texts have no words. Rows are ranked as they are: a repeated document
    takes several ranks, and a repeated item is answered twice. Other columns
    are not read. Empty tables give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text")).filter("text is not null")
    ranked = None
    for group in _item_groups(items, item_text, item_key, pass_bytes):
        found = _rank_for(texts, group, most).join(
            spark.createDataFrame([(n, k) for n, (k, _) in enumerate(group)], f"item int, item_id {items.schema[item_key].dataType.simpleString()}"), "item"
        )
        found = write_and_read(found.select("item_id", "rank", F.col("key").alias("doc_id"), "score"), "ranked_documents")
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        types = f"item_id {items.schema[item_key].dataType.simpleString()}, rank int, doc_id bigint, score bigint"
        return spark.createDataFrame([], types)
    return ranked


def _rank_for(texts: DataFrame, group: list[tuple[object, set[bytes]]], most: int) -> DataFrame:
    holders: dict[bytes, list[int]] = {}
    for item, (_, terms) in enumerate(group):
        for term in terms:
            holders.setdefault(term, []).append(item)
    terms = sorted(holders)

    def save(prefix: str) -> None:
        with open(f"{prefix}.terms", "wb") as f:
            f.write(b" ".join(terms))

    scanner = share_files(texts.sparkSession, save) + ".terms"
    documents, words, seen = count_terms(texts, scanner)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * seen.get(t, 0) + 1))) for t in range(len(terms))]
    first = np.cumsum([0, *(len(holders[t]) for t in terms)])
    kept = ItemScores(np.array(weights, np.int64), first, np.array([i for t in terms for i in holders[t]], np.int64), len(group), most)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner(scanner)
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_TEXTS):
                part = batch.slice(at, SCORED_TEXTS)
                counted = [scan.count(value.as_py()) for value in part.column("text")]
                norms = [10 + 90 * n * documents // max(words, 1) for n, _ in counted]
                kept.add(part.column("key").to_pylist(), norms, [c for _, c in counted])
        # Each task has its own copy of `kept`.
        rows = [(item, -k if known else None, s) for item, best in enumerate(kept.best) for s, known, k in best]
        names = ("item", "key", "score")
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=names)

    found = texts.mapInArrow(score, "item bigint, key bigint, score bigint")
    order = (F.desc("score"), F.asc_nulls_last("key"))
    # Each task has sent its best. They are thinned in parts first, so that no task ranks those of all tasks.
    some = found.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(LAST_STEP_PARTS)))
    for by in (["item", "part"], ["item"]):
        some = some.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= most)
    return some.select("item", "rank", "key", "score")
