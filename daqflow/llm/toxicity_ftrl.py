"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Every hash bucket has its own learning rate, which falls with the gradients it has seen, and the L1 term keeps buckets
that carry no evidence at exactly zero. What remains is a short list of weights, small enough to travel with each task.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets, and so the most weights that a model can hold.
BUCKETS = 1 << 20
WORD = re.compile(r"\w+")
STEM = 5
#: Odd multipliers that mix two word hashes: pairs of neighbours, pairs with one word between them.
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Weights:
    """Buckets with a weight other than zero, in ascending order, and the weight of every text."""

    buckets: np.ndarray
    values: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, pairs of neighbouring words and pairs with one word between them, in any letter case.

    A word of more than STEM letters also counts by these, so that its inflections share what one of them teaches.
    """
    found = WORD.findall((text or "").lower())
    stems = [w[:STEM] for w in found if len(w) > STEM]
    one = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in found), np.uint64, len(found)) + np.uint64(1)
    stem = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in stems), np.uint64, len(stems)) + np.uint64(1)
    mixed = [one * PAIR, stem * SKIP, (one[:-1] * PAIR ^ one[1:]) * PAIR, (one[:-2] * SKIP ^ one[2:]) * SKIP]
    return (np.concatenate(mixed) >> np.uint64(44)).astype(np.int32)


def fit(texts: list[str | None], labels: list[int], passes: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1) -> Weights:
    """Train on ``texts`` in the given order; a feature counts once in a text however often it occurs."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = [np.append(np.unique(features(t)), BUCKETS) for t in texts]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            error = 1 / (1 + math.exp(-min(max(w.sum(), -35), 35))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
    final = weights(slice(None))
    kept = np.flatnonzero(final[:BUCKETS])
    return Weights(kept, final[kept], float(final[BUCKETS]))


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 10_000) -> Weights:
    """Fit on a sample of about ``rows`` labelled documents of each class, all of a class that has fewer.

    ``labels`` holds ``id`` and ``label`` (0 or 1; others and rows with null take no part). The sample is drawn by hash,
    before any text is read, and the intercept then moves from the sample's share of each class to the true one. Without
    documents of both classes, the model gives every text the share of class 1, or 0.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("_id"), F.col(label).alias("_label"))
    totals = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return Weights(np.empty(0, np.int64), np.empty(0), 35.0 if 1 in totals else -35.0)
    share = {k: min(1.0, rows / n) for k, n in totals.items()}
    draw = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = known.where(draw < F.when(F.col("_label") == 1, share[1]).otherwise(share[0])).distinct()
    sample = docs.select(F.col(id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(drawn), "_id")

    def fitted(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["order", "text"])
        model = fit(list(part["text"]), list(part["_label"]))
        return pd.DataFrame({"bucket": np.append(model.buckets, -1), "weight": np.append(model.values, model.bias)})

    ordered = sample.select("text", "_label", F.xxhash64("_id", F.lit(1)).alias("order"), F.lit(0).alias("all"))
    one = ordered.groupBy("all").applyInPandas(fitted, "bucket long, weight double")
    found = one.toPandas().sort_values("bucket")
    if found.empty:
        return Weights(np.empty(0, np.int64), np.empty(0), -35.0)
    bias = float(found["weight"].iloc[0]) + math.log(share[0] / share[1])
    return Weights(found["bucket"].to_numpy()[1:], found["weight"].to_numpy()[1:], bias)


def score(docs: DataFrame, model: Weights, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the probability (double) that a text is toxic.

    Texts are read whole. A null or empty text has no features and gets the score of the intercept alone.
    """

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(BUCKETS)
        table[model.buckets] = model.values
        for texts in parts:
            sums = np.empty(len(texts))
            for i, t in enumerate(texts):
                at = features(t)
                at = at[table[at] != 0]
                sums[i] = model.bias + table[np.unique(at)].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return docs.withColumn(name, scored(text))
