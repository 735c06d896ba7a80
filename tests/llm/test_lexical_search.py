"""Ranked lexical search against plain counting, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm import lexical_search

R = random.Random(11)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["Alpha", "beta", "betas", "é", "É", "漢字", "x1", "a", "b", "gamma", "delta"]


def prose(n):
    return "".join(R.choice(WORDS) + R.choice([" ", ".", "_", "\n", " - "]) for _ in range(n))


def lower(word):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


def brute_force(docs, items, most):
    counts = [(key, Counter(map(lower, WORD.findall(text or "")))) for key, text in docs]
    full = [c for _, c in counts if c]
    n_docs, n_words = len(full), sum(c.total() for c in full)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in full) + 1)))
    out = []
    for item, text in items:
        terms = {t: weight(t) for t in map(lower, WORD.findall(text or ""))}
        scored = []
        for key, c in counts:
            if c:
                m = 10 + 90 * c.total() * n_docs // n_words
                score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in terms.items())
                scored.append((-score, key is None, key or 0))
        best = [s for s in sorted(scored) if s[0] < 0][:most]
        out += [(item, rank, None if none else key, -score) for rank, (score, none, key) in enumerate(best, 1)]
    return sorted(out, key=str)


def test_ranks_equal_plain_counting(spark):
    docs = [(i, prose(R.randrange(40))) for i in range(150)] + [(200 + i, "beta x1") for i in range(30)]
    docs += [(300, None), (301, ""), (302, "..."), (None, "gamma delta"), (303, prose(20_000)), (5, "gamma"), (5, "gamma")]
    items = [(i, prose(R.randrange(1, 6))) for i in range(12)] + [(3, "beta"), (None, "delta"), (40, None), (41, "unseen")]
    docs_df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, item_id int, score int").repartition(6)
    items_df = spark.createDataFrame(items, "item_id int, text string")
    for most, pass_bytes in ((10, 1 << 20), (3, 12)):  # at once, and a few items at a time
        got = lexical_search.rank_documents(docs_df, items_df, most, pass_bytes=pass_bytes).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(docs, items, most)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
