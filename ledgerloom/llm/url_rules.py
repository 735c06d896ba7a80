"""Judge URLs by a list of hosts and paths held as a sorted array of digests.

Each rule is stored under the 64-bit xxhash of its host and path. A URL asks
for each ending of its host with each length of path that the list has. All
questions of a batch are looked up by one binary search in memory-mapped
arrays, and each hit is confirmed against the stored text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shared_files import share_files

# Words that mark a host as unwanted when no rule says otherwise, as in cheap-pills.example.com.
UNWANTED_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "casinos", "cialis", "clickbait", "escort", "escorts",
    "gambling", "jackpot", "malware", "payday", "phishing", "pills", "poker", "popunder", "porn", "porno", "replica", "roulette",
    "sex", "slots", "spam", "spyware", "viagra", "warez", "xxx",
)


class RuleIndex:
    """Rules as arrays: sorted digests, verdicts, and the texts `host path` with their ends."""

    PARTS = ("digests", "blocks", "ends", "texts", "lengths")

    def __init__(self, digests, blocks, ends, texts, lengths):
        self.digests, self.blocks, self.ends, self.texts, self.lengths = digests, blocks, ends, texts, lengths

    @classmethod
    def build(cls, rules: Iterable[tuple[str, str, str]]) -> RuleIndex:
        """From rules (host, path, verdict); of rules for one host and path, the last counts."""
        verdicts = {f"{host} {path}".encode(): verdict == "block" for host, path, verdict in rules}
        keys = sorted(verdicts, key=lambda k: (xxhash.xxh64_intdigest(k), k))
        return cls(
            np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64),
            np.array([verdicts[k] for k in keys], bool),
            np.cumsum([0, *map(len, keys)]),
            np.frombuffer(b"".join(keys), np.uint8),
            np.array(sorted({len(k.split(b" ", 1)[1].decode()) for k in keys}), np.int64),
        )

    def save(self, prefix: str) -> None:
        for part in self.PARTS:
            np.save(f"{prefix}.{part}.npy", getattr(self, part))

    @classmethod
    def open(cls, prefix: str) -> RuleIndex:
        parts = (f"{prefix}.{part}.npy" for part in cls.PARTS)
        return cls(*(np.load(p, mmap_mode="r") for p in parts))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key in the list, or -1. Rules with equal digests stand together and are all compared."""
        asked = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first, last = (np.searchsorted(self.digests, asked, side) for side in ("left", "right"))
        out = np.full(len(keys), -1)
        for k in np.flatnonzero(first < last):
            for at in range(first[k], last[k]):
                if self.texts[self.ends[at] : self.ends[at + 1]].tobytes() == keys[k]:
                    out[k] = at
        return out

    def match(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, bool]]:
        """For each URL its longest rule as host and path together, or None, and whether that blocks."""
        keys, owners, best = [], [], []
        lengths = self.lengths.tolist()
        for n, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            best.append((None, False))
            labels = host.split(".") if host else []
            for k in range(len(labels)):
                ending = ".".join(labels[k:])
                for length in lengths:
                    if length <= len(path):
                        keys.append(f"{ending} {path[:length]}".encode())
                        owners.append(n)
        for key, owner, at in zip(keys, owners, self.find(keys).tolist(), strict=True):
            rule = key.decode().replace(" ", "", 1)
            if at >= 0 and (best[owner][0] is None or len(rule) > len(best[owner][0])):
                best[owner] = (rule, bool(self.blocks[at]))
        return best


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", unwanted: Iterable[str] = UNWANTED_WORDS) -> DataFrame:
    """Add host, path, rule and verdict to each row.

    `rules` are (host, path, verdict). A rule fits its host and all hosts below
    it when the URL's path starts with the rule's; the longest wins. Without a
    rule, `rule` is null, and a host with an unwanted word is blocked. Null and
    broken URLs have an empty host and are allowed. The list is a parameter
    that must fit on one executor's disk; it does not grow with the table.
    """
    rule_files = share_files(df.sparkSession, RuleIndex.build(rules).save)
    word_files = share_files(df.sparkSession, RuleIndex.build((w, "", "block") for w in unwanted).save)
    opened: list[RuleIndex] = []

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if not opened:
            opened.extend(RuleIndex.open(SparkFiles.get(name)) for name in (rule_files, word_files))
        rule_index, word_index = opened
        found = rule_index.match(hosts, paths)
        words = [sorted({w for label in h.split(".") for w in label.split("-") if w}) for h in hosts]
        hits = iter((word_index.find([f"{w} ".encode() for ws in words for w in ws]) >= 0).tolist())
        unwanted_word = [any([next(hits) for _ in ws]) for ws in words]
        blocked = [b if rule else bad for (rule, b), bad in zip(found, unwanted_word, strict=True)]
        return pd.DataFrame({"rule": [r for r, _ in found], "verdict": ["block" if b else "allow" for b in blocked]})

    given = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = given.withColumn("judged", judge("host", "path"))
    names = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*(F.col("row")[c].alias(c) for c in names), "host", "path", "judged.rule", "judged.verdict")
