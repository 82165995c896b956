"""Languages of documents as mixtures of n-gram models, fitted by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: N-grams of this many bytes fall into this many bins.
SIZE, BINS = 4, 1 << 15


def bins(text: str) -> np.ndarray:
    """Bin of every n-gram of the lower-case text, in UTF-8."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    grams = np.zeros(max(0, len(raw) - SIZE + 1), np.uint32)
    for k in range(SIZE):
        grams = grams * np.uint32(0x01000193) + raw[k : k + len(grams)]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)


def train(labelled: DataFrame, lang: str = "lang", text: str = "text", id: str = "doc_id", sample: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of n-gram bins, from about ``sample`` labelled rows of each.

    Rows without a language or text teach nothing. A language with fewer than twice ``sample`` rows is learnt from all of
    them, a larger one from ``sample`` to twice as many, chosen by a hash of id and text. What reaches the driver is one row
    of BINS counts for each language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    shares = rows.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.count("lang") / sample)).alias("share"))
    rows = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id", "text"), "share") == 0).select("lang", "text")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for name, body in zip(part["lang"], part["text"]):
                found = np.bincount(bins(body), minlength=BINS)
                totals[name] = totals[name] + found if name in totals else found
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": name, "bin": at, "n": total[at]})

    counts = rows.mapInPandas(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), BINS), 0.1)
    for k, name in enumerate(names):
        own = counts[counts["lang"] == name]
        table[k, own["bin"]] += own["n"]
    return names, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def proportions(text: str, table: np.ndarray, rounds: int = 20, penalty: float = 1.0) -> np.ndarray:
    """Share of each language in a text.

    Starting from all languages, expectation-maximisation fits the shares. The smallest language is then left out as long
    as that lowers the likelihood by less than its penalty, ``penalty`` times half the log of the number of n-grams.
    """
    grams = np.bincount(bins(text), minlength=BINS)
    at = np.flatnonzero(grams)
    weight, logs = grams[at].astype(np.float64), table[:, at].astype(np.float64)
    top = logs.max(0)
    odds = np.exp(logs - top)

    def fit(used: np.ndarray) -> tuple[np.ndarray, float]:
        shares, own = np.full(len(used), 1 / len(used)), odds[used]
        for _ in range(rounds if len(used) > 1 else 0):
            part = shares[:, None] * own
            new = (part / part.sum(0)) @ weight / weight.sum()
            done, shares = np.abs(new - shares).max() < 1e-3, new
            if done:
                break
        return shares, float(np.log(np.maximum(shares @ own, 1e-300)) @ weight)

    used = np.arange(len(table))
    shares, fitted = fit(used)
    cost = penalty * 0.5 * np.log(weight.sum() + 1)
    while len(used) > 1:
        fewer = np.delete(used, shares.argmin())
        less, value = fit(fewer)
        if fitted - value > cost:
            break
        used, shares, fitted = fewer, less, value
    out = np.zeros(len(table))
    out[used] = shares
    return out


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang`` (the language with the largest share), ``score`` (that share) and ``mixture`` (all shares above 0).

    Null texts and texts without a letter are ``und`` with score 0. Of equal shares, the first language by name wins.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("lang string, score double, mixture map<string,double>")
    def named(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for body in texts:
                if body is None or not names or not any(map(str.isalpha, body)):
                    rows.append(("und", 0.0, {}))
                    continue
                shares = proportions(body, shared.value)
                best = int(shares.argmax())
                rows.append((names[best], float(min(1.0, shares[best])), {n: float(s) for n, s in zip(names, shares) if s > 0}))
            yield pd.DataFrame(rows, columns=["lang", "score", "mixture"])

    return docs.select(F.col(id).alias("id"), named(text).alias("found")).select("id", "found.*")
