"""Identify languages by fusing text with declared languages, address suffixes and host priors.

Letter trigrams give each language a likelihood of the text. How often pages
in a language declare a given language, carry a given suffix, or come from a
given host is counted over all rows by the text's own best language. Host
shares are smoothed towards the whole corpus, so that hosts with few
pages say little. Bayes' rule joins all of it.

Text in none of these languages is told by a background model, which knows
single letters but not their order: it explains foreign scripts and noise
better than any trained language does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import write_and_read

TRAINING_ROWS = 20_000
CODES = 1 << 15
EVIDENCE_LETTERS = 200
HOST_WEIGHT = 20.0
KEEP_FROM = 0.5
OTHER_SHARE = 0.01
FOREIGN_PART = 0.3


def _letter_numbers() -> np.ndarray:
    """A number below 32 for each byte: letters alike in both cases, also accented ones, and 0 for all that is no letter."""
    numbers = np.zeros(256, np.uint16)
    for b in range(256):
        if chr(b).isascii():
            numbers[b] = b & 31 if chr(b).isalpha() else 0
        else:
            numbers[b] = 28 + (b & 3) if b >= 0xC0 else b & 31  # a character's first byte, or a later one
    return numbers


LETTERS = _letter_numbers()
#: Keys and numbers with units are in no language: letters from where they follow a digit.
KEYS = re.compile(rb"[0-9][A-Za-z][0-9A-Za-z]*")


def trigram_codes(text: str | None) -> np.ndarray:
    """A number below 2^15 for each run of three bytes that has a letter, without keys."""
    n = LETTERS[np.frombuffer(KEYS.sub(b" ", f" {text or ''} ".encode()), np.uint8)]
    codes = (n[:-2] << 10) | (n[1:-1] << 5) | n[2:]
    return codes[codes > 0]


def background(counts: np.ndarray) -> np.ndarray:
    """The likelihood of each trigram in other text: half from letters as frequent as in `counts`, half from any letters."""
    cube = counts.reshape(32, 32, 32)
    letters = cube.sum(axis=(1, 2)) + cube.sum(axis=(0, 2)) + cube.sum(axis=(0, 1))
    letters = letters / letters.sum()
    free = (letters[:, None, None] * letters[:, None] * letters).ravel()
    free[0] = 0  # no trigram is without letters
    return 0.5 * free / free.sum() + 0.5 / CODES


def train(df: DataFrame, text: str, label: str, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods by trigram, from about `rows` labelled rows chosen by a hash of the text.

    The table's last column is the background's.
    Labels may be wrong at times. Tasks count; the driver gets one table of counts for each language.
    """
    labelled = df.filter(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).alias("label"), F.col(text).alias("text"))
    one_in = max(1, labelled.count() // rows)
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, body in zip(batch["label"], batch["text"], strict=True):
                counts[lang] = counts.get(lang, 0) + np.bincount(trigram_codes(body), minlength=CODES)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"label": lang, "code": seen, "n": own[seen]})

    counts = sample.mapInPandas(count, "label string, code bigint, n bigint").groupBy("label", "code").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most CODES rows for each language
    languages = sorted(found["label"].unique())
    if not languages:
        return [], np.zeros((CODES, 0), np.float32)
    total = {x: np.bincount(own["code"], weights=own["n"], minlength=CODES) for x, own in found.groupby("label")}
    table = np.stack([total[x] for x in languages], axis=1) + 0.5
    table = table / table.sum(axis=0)
    other = background(table.sum(axis=1))
    table = (1 - FOREIGN_PART) * table + FOREIGN_PART * other[:, None]  # names and quotes are in texts of any language
    return languages, np.log(np.column_stack([table, other])).astype(np.float32)


def _learned(rows: DataFrame, evidence: str, languages: int) -> DataFrame:
    """For each value of `evidence`, the log of its share among the rows of each language: (value, array)."""
    counts = rows.filter("best is not null").groupBy(F.col(evidence).alias("value"))
    shares = counts.agg(*(F.sum((F.col("best") == k).cast("double")).alias(f"n{k}") for k in range(languages)))
    totals = rows.filter("best is not null").agg(*(F.sum((F.col("best") == k).cast("double")).alias(f"t{k}") for k in range(languages)))
    return shares.crossJoin(F.broadcast(totals)).select(  # `totals` is one row
        "value", F.array(*(F.log((F.col(f"n{k}") + 0.5) / (F.col(f"t{k}") + 1.0)) for k in range(languages))).alias("log_share")
    )


def _host_priors(rows: DataFrame, languages: int) -> DataFrame:
    """For each host, the log share of each language, smoothed towards its domain, and that towards the corpus."""
    known = rows.filter("best is not null")
    count = [F.sum((F.col("best") == k).cast("double")).alias(f"n{k}") for k in range(languages)]
    host = known.groupBy("host", "domain").agg(*count)
    domain = host.groupBy("domain").agg(*(F.sum(f"n{k}").alias(f"d{k}") for k in range(languages)))
    everything = known.agg(*(F.sum((F.col("best") == k).cast("double")).alias(f"a{k}") for k in range(languages)))
    total = lambda letter: reduce(lambda a, b: a + b, (F.col(f"{letter}{k}") for k in range(languages)))

    def prior(k: int) -> Column:
        corpus = (F.col(f"a{k}") + 1) / (total("a") + languages)
        above = (F.col(f"d{k}") + HOST_WEIGHT * corpus) / (total("d") + HOST_WEIGHT)
        return F.log((F.col(f"n{k}") + HOST_WEIGHT * above) / (total("n") + HOST_WEIGHT))

    joined = host.join(domain, host["domain"].eqNullSafe(domain["domain"])).crossJoin(F.broadcast(everything))  # one row
    return joined.select(host["host"].alias("value"), F.array(*(prior(k) for k in range(languages))).alias("log_share"))


def identify_languages(
    df: DataFrame, text: str = "text", declared: str = "lang", host: str | None = None, suffix: str | None = None,
    training_rows: int = TRAINING_ROWS, keep_from: float = KEEP_FROM,
) -> DataFrame:
    """Add `language`, `confidence` and `accepted` to each row.

    `declared`, `host` and `suffix` name columns with the declared language,
    the host and the address suffix; null is a value like others. A row is
    rejected when its text has no letters or no language is at least
    `keep_from` likely, as for text in a language that no row declares. Without any declared language there is nothing to learn from,
    and all rows are rejected with a null language.
    """
    languages, table = train(df, text, declared, training_rows)
    nothing = F.lit(None).cast("string")
    if not languages:
        return df.select("*", nothing.alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    shared = df.sparkSession.sparkContext.broadcast(table)  # 128 KB for each language

    @F.pandas_udf("array<float>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        def one(body: str | None) -> np.ndarray | None:
            codes = trigram_codes(body)
            if not len(codes):
                return None
            mean = sum(shared.value.take(codes[at : at + 65536], axis=0).sum(axis=0) for at in range(0, len(codes), 65536)) / len(codes)
            return mean * min(len(codes), EVIDENCE_LETTERS)

        return texts.map(one)

    host_col = F.col(host) if host else nothing
    evidence = df.select(
        F.col(declared).alias("declared"), host_col.alias("host"), F.regexp_extract(host_col, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        (F.col(suffix) if suffix else nothing).alias("suffix"), likelihoods(text).alias("l"),
    ).withColumn("best", F.array_position("l", F.array_max("l")) - 1)
    n = len(languages)
    evidence = evidence.withColumn("best", F.when(F.col("best") < n, F.col("best")))  # other text says nothing about these languages
    evidence = write_and_read(evidence.drop("l"), "language_evidence")
    given = df.select(
        F.struct(*(df[c] for c in df.columns)).alias("row"), F.col(declared).alias("declared"), host_col.alias("host"),
        (F.col(suffix) if suffix else nothing).alias("suffix"), likelihoods(text).alias("l"),
    )
    parts = {"declared": _learned(evidence, "declared", n)}
    if host:
        parts["host"] = _host_priors(evidence, n)
    if suffix:
        parts["suffix"] = _learned(evidence, "suffix", n)
    for name, learned in parts.items():
        learned = learned.select(F.col("value").alias(f"{name}_value"), F.col("log_share").alias(f"{name}_share"))
        # Spark knows the size of a written table, and leaves the texts where they are if it can broadcast it.
        learned = write_and_read(learned, "language_shares")
        given = given.join(learned, F.col(name).eqNullSafe(F.col(f"{name}_value")), "left")
    share = lambda name, k: F.coalesce(F.get(f"{name}_share", F.lit(k)), F.lit(0.0))
    logs = F.array(*(reduce(lambda a, b: a + b, (share(p, k) for p in parts), F.get("l", F.lit(k)).cast("double")) for k in range(n)))
    given = given.withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    confidence = 1 / F.aggregate("logs", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("top")))
    lead = F.get("l", F.lit(n)).cast("double") - F.array_max(F.slice("l", 1, n))
    confidence = confidence / (1 + OTHER_SHARE / (1 - OTHER_SHARE) * F.exp(lead))
    best = F.get(F.array(*map(F.lit, languages)), (F.array_position("logs", F.col("top")) - 1).cast("int"))
    return given.select("row", best.alias("language"), F.coalesce(confidence, F.lit(0.0)).alias("confidence")).select(
        *(F.col("row")[c].alias(c) for c in df.columns if c not in ("language", "confidence", "accepted")),
        F.when(F.col("confidence") > 0, F.col("language")).alias("language"), "confidence", (F.col("confidence") >= keep_from).alias("accepted"),
    )
