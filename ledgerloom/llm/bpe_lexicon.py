"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

The corpus's most frequent words are encoded once and compiled into a minimal
acyclic automaton, in which words share prefixes and suffixes. Each step adds
to a running number, which at the end is the word's place in the list of
encodings. Tasks map the automaton's files into memory and look many words up
at once; all other words are merged exactly, pair by pair.

The vocabulary is a `tokenizers` JSON file of a BPE model with word ends: text
in NFC and lower case, white space dropped, words split into letters, single
digits and punctuation.
"""

from __future__ import annotations

import functools
import heapq
import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.expressions import words
from ledgerloom.llm.shared_files import share_files
from ledgerloom.session import write_and_read

LEXICON_WORDS = 200_000
CACHE_BYTES = 192 << 20
ENTRY_BYTES = 300  # a cache entry without its text and ids
BATCH_TEXTS = 256

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+"
WORDS = regex.compile(WORD_PATTERN)
SPACES = regex.compile(r"\p{White_Space}+")
# Characters at which str.split() splits although they are not white space in Unicode.
SPLIT_ONLY_BY_PYTHON = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others take the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Merger:
    """Encodes words exactly by the merge rules of a vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        letters = _byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + "</w>"] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, run: str) -> list[str]:
        """The words of a text without white space, in lower case; special tokens stay whole."""
        if "<" not in run or self.split_special is None:
            return self._split_plain(run)
        parts = self.split_special.split(run)
        return [w for part in parts for w in ([part] if part in self.special else self._split_plain(part))]

    def _split_plain(self, run: str) -> list[str]:
        # A capital sigma becomes the same small one everywhere, also at a word's end.
        return WORDS.findall(unicodedata.normalize("NFC", run).replace("Σ", "σ").lower())

    def encode(self, word: str) -> list[int]:
        """Ids of one word."""
        return [self.special[word]] if word in self.special else self._merge(word.encode())

    def _merge(self, piece: bytes) -> list[int]:
        """Join the pair with the lowest rank, the leftmost of equals, until none is left."""
        ids = [self.inner[b] for b in piece[:-1]] + [self.last[piece[-1]]]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*merges[p], i, p) for i in range(n - 1) if (p := (ids[i], ids[i + 1])) in merges]
        heapq.heapify(heap)
        while heap:
            _, new, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (p := (ids[a], ids[b])) in merges:
                    heapq.heappush(heap, (*merges[p], a, p))
        return [i for i in ids if i >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join([self.tokens[i] for i in ids])


class Lexicon:
    """A minimal acyclic automaton over words, with the encoding of each.

    `steps` holds state * 256 + byte in ascending order; `targets` the next
    state and what the step adds to the word's number; `final` tells the states
    that end a word; `ends` and `ids` the encodings by number.
    """

    PARTS = ("steps", "targets", "final", "ends", "ids")

    def __init__(self, steps, targets, final, ends, ids):
        self.steps, self.targets, self.final, self.ends, self.ids = steps, targets, final, ends, ids

    @classmethod
    def compile(cls, encoded: dict[bytes, list[int]]) -> Lexicon:
        known: dict[tuple, int] = {}  # equal states become one
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        counts: list[int] = []  # words that end at or after each state

        def settle(final: bool, out: list[tuple[int, int]]) -> int:
            state = (final, tuple(out))
            if state not in known:
                known[state] = len(states)
                states.append(state)
                counts.append(final + sum(counts[t] for _, t in out))
            return known[state]

        # The last word's path, still open: [ends a word, steps so far].
        path: list[list] = [[False, []]]
        last = b""
        in_order = sorted(w for w in encoded if w)
        for word in [*in_order, b""]:
            same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            while len(path) > same + 1:
                final, out = path.pop()
                path[-1][1].append((last[len(path) - 1], settle(final, out)))
            path += [[False, []] for _ in word[same:]]
            path[-1][0] = bool(word)
            last = word
        root = settle(False, path[0][1])
        steps, targets = [], []
        for state, (final, out) in enumerate(states):
            passed = int(final)
            for byte, target in out:
                steps.append((0 if state == root else state + 1) * 256 + byte)
                targets.append((target + 1, passed))
                passed += counts[target]
        order = np.argsort(np.array(steps, np.int64), kind="stable")
        return cls(
            np.array(steps, np.int64)[order],
            np.array(targets, np.int64).reshape(-1, 2)[order],
            np.array([False, *(f for f, _ in states)]),
            np.cumsum([0, *(len(encoded[w]) for w in in_order)]),
            np.array([i for w in in_order for i in encoded[w]], "<u4"),
        )

    def save(self, prefix: str) -> None:
        for part in self.PARTS:
            np.save(f"{prefix}.{part}.npy", getattr(self, part))

    @classmethod
    def open(cls, prefix: str) -> Lexicon:
        paths = (f"{prefix}.{part}.npy" for part in cls.PARTS)
        return cls(*(np.load(p, mmap_mode="r") for p in paths))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number of each word, or -1: all words take a step at a time together."""
        number, state = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        if not len(self.steps):
            return number - 1
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(keys), np.uint8)
        live = np.flatnonzero(lengths)
        number[lengths == 0] = -1
        depth = 0
        while len(live):
            step = state[live] * 256 + letters[starts[live] + depth]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            good = self.steps[at] == step
            number[live[~good]] = -1
            live, at = live[good], at[good]
            state[live] = self.targets[at, 0]
            number[live] += self.targets[at, 1]
            depth += 1
            done = lengths[live] == depth
            number[live[done & ~self.final[state[live]]]] = -1
            live = live[~done]
        return number

    def encoding(self, number: int) -> np.ndarray:
        return self.ids[self.ends[number] : self.ends[number + 1]]


def frequent_words(df: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The corpus's frequent words, at most `most`, all documents counted. They only speed encoding up.

    Runs between white space are counted first, so the pattern that splits them into words sees each run once.
    They are in lower case by then, since those that differ only in case have the same words.
    """
    runs = df.select(F.explode(words(F.lower(text))).alias("run")).filter(F.length("run") < 64).groupBy("run").count()
    found = F.explode(F.regexp_extract_all("run", F.lit(WORD_PATTERN), F.lit(0))).alias("word")
    counts = runs.select(found, "count").groupBy("word").agg(F.sum("count").alias("n"))
    counts = write_and_read(counts.filter("n > 1"), "word_counts")
    # The lowest count that leaves at most `most` words, from the number of words by count.
    by_count = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    total, lowest = 0, None
    for r in by_count.collect():
        total += r.words
        if total > most:
            break
        lowest = r.n
    return [r.word for r in counts.filter(F.col("n") >= F.lit(lowest)).select("word").collect()]


def _split(text: str) -> list[str]:
    if SPLIT_ONLY_BY_PYTHON.search(text):
        return [w for w in SPACES.split(text) if w]
    return text.split()


class Encoder:
    """Encodes texts with a lexicon, and keeps what it found up to a number of bytes.

    The bound is in bytes since a run is a whole sentence where no spaces are written.
    """

    def __init__(self, merger: Merger, lexicon: Lexicon, most_bytes: int = CACHE_BYTES):
        self.merger, self.lexicon, self.most_bytes, self.used = merger, lexicon, most_bytes, 0
        self.runs: dict[str, tuple[bytes, str]] = {}
        self.words: dict[str, tuple[bytes, str]] = {}

    def _learn(self, runs: set[str]) -> None:
        split = {run: self.merger.split(run) for run in runs}
        new = list({w for ws in split.values() for w in ws}.difference(self.words))
        for word, number in zip(new, self.lexicon.find([w.encode() for w in new]).tolist(), strict=True):
            ids = self.lexicon.encoding(number).tolist() if number >= 0 else self.merger.encode(word)
            self.words[word] = (struct.pack(f"<{len(ids)}I", *ids), self.merger.decode(ids))
        for run, ws in split.items():
            found = [self.words[w] for w in ws]
            self.runs[run] = found[0] if len(found) == 1 else (b"".join([a for a, _ in found]), " ".join([b for _, b in found]))
        kept = [(run, self.runs[run]) for run in runs] + [(word, self.words[word]) for word in new]
        # A character takes up to four bytes in memory.
        self.used += sum([ENTRY_BYTES + 4 * len(key) + len(ids) + 4 * len(decoded) for key, (ids, decoded) in kept])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """For each text, its ids as little-endian 32-bit integers, and the decoded text."""
        if self.used > self.most_bytes:
            self.runs, self.words, self.used = {}, {}, 0
        split = [_split(t or "") for t in texts]
        self._learn({run for runs in split for run in runs}.difference(self.runs))
        for runs in split:
            found = [self.runs[run] for run in runs]
            yield b"".join([a for a, _ in found]), " ".join([b for _, b in found])


@functools.lru_cache(maxsize=1)
def _encoder(name: str) -> Encoder:
    """One for each worker process, which keeps what it learned from task to task."""
    prefix = SparkFiles.get(name)
    with open(f"{prefix}.json", encoding="utf-8") as f:
        return Encoder(Merger(f.read()), Lexicon.open(prefix))


def encode_documents(df: DataFrame, vocabulary_path: str, text: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add `ids`, the token ids as little-endian unsigned 32-bit integers in a binary, and `decoded`, the text they stand for.

    `vocabulary_path` is a file that the driver can read. Null and empty texts
    have no ids. Other columns may have any names; those called `ids` and
    `decoded` are replaced, and the text column goes. Each Python worker holds
    the vocabulary and a bounded cache.
    """
    spark = df.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    merger = Merger(vocabulary)
    lexicon = Lexicon.compile({w.encode(): merger.encode(w) for w in frequent_words(df, text, lexicon_words)})

    def save(prefix: str) -> None:
        lexicon.save(prefix)
        with open(f"{prefix}.json", "w", encoding="utf-8") as f:
            f.write(vocabulary)

    name = share_files(spark, save)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                coded = list(encoder.encode(part.column("_text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array([a for a, _ in coded], pa.binary()), pa.array([b for _, b in coded], pa.string())],
                    names=["row", "ids", "decoded"],
                )

    names = [c for c in df.columns if c not in (text, "ids", "decoded")]
    row = F.struct(*(df[c] for c in names), F.lit(0).alias("_present")).alias("row")
    given = df.select(row, F.col(text).alias("_text"))
    row_type = given.schema["row"].dataType.simpleString()
    coded = given.mapInArrow(encode, f"row {row_type}, ids binary, decoded string")
    return coded.select(*(F.col("row").getField(c).alias(c) for c in names), "ids", "decoded")
