"""Score documents for quality by a Bradley-Terry model of preferences.

Each good document is preferred to every bad one. The model gives documents a
worth, linear in features of their text, such that the difference of two
worths is the log-odds of the preference. A quantile of the worths of all labelled
documents is the threshold, and scores are scaled so that it lies at 0.7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ids import with_positions
from ledgerloom.session import write_and_read

THRESHOLD = 0.7
# Worths are told apart by steps of 1/4 up to 32 from the mean when a pair's probability is worked out.
RANGES_PER_UNIT = 4
LAST_RANGE = 128

GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|/\\<>=_~^", b"#$%&*+@", b"\"'()[]{}:;-"]
CLASS_OF = np.zeros(256, np.int64)
for _k, _letters in enumerate(GROUPS):
    CLASS_OF[list(_letters)] = _k + 1


def text_features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, and how varied words and lines are; a text without words has a mark of its own."""
    body = text or ""
    letters = np.frombuffer(body.encode(), np.uint8)
    words, lines = body.split(), body.split("\n")
    if not words:
        return np.concatenate((np.zeros(2 * len(GROUPS) + 6), [1.0]))
    counts = np.bincount(CLASS_OF[letters], minlength=len(GROUPS) + 1)[1:]
    distinct = len(set(words))
    repeats = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    rates = np.minimum(counts / len(words), 3.0)
    return np.concatenate((
        rates, np.sqrt(rates),
        [
            np.log1p(len(words)) / 10, np.log(distinct) / np.log(len(words) + 1), repeats, np.sqrt(repeats),
            1 - len(set(lines)) / len(lines), min(len(body) / len(words), 30) / 10, 0.0,
        ],
    ))


def sums_by_worth(known: DataFrame, weights: np.ndarray, centre: np.ndarray) -> pd.DataFrame:
    """Per label and narrow range of worths: the summed outer products of (1, features), so also counts and sums."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["x"])
            place = np.clip(np.rint(((x - centre) @ weights) * RANGES_PER_UNIT), -LAST_RANGE, LAST_RANGE).astype(int)
            rows = np.column_stack((np.ones(len(x)), x))
            for key, at in batch.groupby([batch["label"], place]).indices.items():
                sums[key] = sums.get(key, 0.0) + rows[at].T @ rows[at]
        yield pd.DataFrame([(label, place, m.ravel()) for (label, place), m in sums.items()], columns=["label", "place", "sums"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(sums=[np.sum(np.stack(group["sums"]), axis=0)])

    schema = "label int, place int, sums array<double>"
    parts = known.select("label", "x").mapInPandas(add_up, schema)
    return parts.groupBy("label", "place").applyInPandas(merge, schema).toPandas().sort_values(["label", "place"])


def fit_preferences(known: DataFrame, steps: int = 20) -> np.ndarray:
    """Weights that make good rows worth more than bad ones, by Newton steps on the logistic loss of differences.

    Every good row of `known` (x, label) is compared with every bad one. Rows of
    nearly equal worth share their probabilities, so that a step reads each row once.
    """
    size = len(text_features(""))
    weights, centre = np.zeros(size), np.zeros(size)
    for _ in range(steps):
        found = sums_by_worth(known, weights, centre)
        sides = [np.array([np.reshape(m, (size + 1, size + 1)) for m in found.loc[found["label"] == k, "sums"]]) for k in (1, 0)]
        if not len(sides[0]) or not len(sides[1]):
            return weights
        (n, x, xx), (m, y, yy) = ((s[:, 0, 0], s[:, 0, 1:], s[:, 1:, 1:]) for s in sides)
        centre = (x.sum(0) + y.sum(0)) / (n.sum() + m.sum())
        pairs = n.sum() * m.sum()
        p = 1 / (1 + np.exp(-np.clip((x @ weights / n)[:, None] - y @ weights / m, -30, 30)))
        gradient = (((1 - p) @ m) @ x - (n @ (1 - p)) @ y) / pairs - 1e-3 * weights
        q = p * (1 - p)
        mixed = x.T @ q @ y
        curvature = (np.tensordot(q @ m, xx, 1) + np.tensordot(n @ q, yy, 1) - mixed - mixed.T) / pairs + 1e-3 * np.eye(size)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step
        if np.abs(step).max() < 2e-3:  # below this, rows that change their range keep the weights moving
            break
    return np.round(weights, 9)  # the order of additions may differ between runs


def worth_at(worths: DataFrame, share: float) -> float:
    """The exact quantile `share` of the column `worth`, between neighbours in proportion."""
    ordered = with_positions(worths, [F.col("worth"), F.col("doc_id")])
    place = share * (worths.count() - 1)
    below = int(place)
    near = [r.worth for r in ordered.filter(F.col("position").isin(below + 1, below + 2)).orderBy("position").collect()]
    return near[0] + (near[-1] - near[0]) * (place - below)


def rank_documents(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each row of `df`: (doc_id, score, predicted).

    `labels` has rows (key, label), 1 for good and 0 for bad; all of them train
    the model and set the threshold. Only the text counts for a score. Null texts
    are like empty ones. Without both labels all scores are equal.
    """

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = write_and_read(df.select(F.col(key).alias("doc_id"), features(F.coalesce(F.col(text), F.lit(""))).alias("x")), "quality_features")
    labels = labels.select(F.col(key).alias("doc_id"), F.col("label").cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    known = write_and_read(labels.join(rows, "doc_id"), "quality_labelled")
    weights = fit_preferences(known)
    worth = F.aggregate(F.zip_with("x", F.array(*(F.lit(float(w)) for w in weights)), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    bad = known.agg(F.avg(1 - F.col("label"))).first()[0]
    limit = 0.0 if bad is None else worth_at(known.select("doc_id", worth.alias("worth")), bad)
    at_limit = float(np.log(THRESHOLD / (1 - THRESHOLD)))
    score = 1 / (1 + F.exp(-(worth - limit + at_limit)))
    return rows.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
