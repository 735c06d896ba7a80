"""Phrase mining against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import collocations

R = random.Random(23)
WORDS = ["of", "the", "New", "york", "ñu", "漢", "x-1", "stock", "exchange", "a", "b\x1c", "c d"]


def prose(n):
    return "".join(R.choice(["New York stock", "the end of the", *WORDS]) + R.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(rows, longest, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= seen[q[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rows = [(R.choice(["en", "en", "es", None, "und"]), prose(R.randrange(60))) for _ in range(300)]
    rows += [("en", None), (None, ""), ("xx", " .\n"), ("es", "the New York stock " * 4000)] + [("en", "a b\x1c of the end")] * 50
    return rows


@pytest.mark.parametrize("share", [0.3, 0.01])  # the small sample misses phrases, which further passes must find
def test_phrases_equal_plain_counting(spark, rows, share):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    got = collocations.mine_collocations(df, longest=5, least=20, most=150, share=share)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 20, 150)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", "a", 1, big + 1), ("en", "b", 1, big + 3), ("en", "a b", 2, big - 1)], "lang string, phrase string, words int, n bigint")
    totals = spark.createDataFrame([("en", 7 * big + 5)], "lang string, total bigint")
    assert collocations.score_cuts(phrases, totals).first().score == 1000 * (big - 1) * (7 * big + 5) // ((big + 1) * (big + 3))


def test_no_documents_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
