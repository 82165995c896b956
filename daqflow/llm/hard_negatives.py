"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Vectors are rotated and reduced to one-bit codes: the signs of the coordinates, and how far the vector reaches along them.
What is left of it is coded again in the same way, ``LEVELS`` times in all. Two codes give an estimate of the inner product
by counting differing bits, and the lengths of what both codes leave out bound its error (Cauchy-Schwarz), so a pair is
discarded only if it can't matter. The others are scored with whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daqflow.llm.columns import saved

LEVELS = 5
#: Bytes of vectors that one task holds of either side, and the fewest rows worth a task of their own.
BLOCK_BYTES, BLOCK_ROWS = 64 << 20, 4096
#: Anchors and rows whose codes are compared at once.
TILE = 64, 4096


def rotated(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` turned by a fixed rotation: three rounds of random signs and a Hadamard transform."""
    size = max(64, 1 << max(x.shape[1] - 1, 0).bit_length())
    out, signs = np.zeros((len(x), size)), np.random.default_rng(7)
    out[:, : x.shape[1]] = x
    for _ in range(3):
        out *= signs.choice((-1.0, 1.0), size)
        for step in (1 << k for k in range(size.bit_length() - 1)):
            a, b = out.reshape(len(x), size // (2 * step), 2, step).transpose(2, 0, 1, 3)
            out = np.stack([a + b, a - b], 2).reshape(len(x), size)
        out /= np.sqrt(size)
    return out


class Codes:
    """One-bit codes of the rows of ``x``: ``bits`` and ``reach`` by level, lengths of the coded part and of the ``rest``."""

    def __init__(self, x: np.ndarray) -> None:
        rest = rotated(x)
        self.size, whole = rest.shape[1], rest.copy()
        self.bits, self.reach = [], []
        for _ in range(LEVELS):
            up = rest >= 0
            reach = np.abs(rest).mean(1)
            rest -= np.where(up, reach[:, None], -reach[:, None])
            self.bits.append(np.packbits(up, axis=1).view(np.uint64))
            self.reach.append(reach)
        self.rest, self.coded = np.linalg.norm(rest, axis=1), np.linalg.norm(whole - rest, axis=1)

    def interval(self, rows: slice, other: Codes, others: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each pair of vectors can have."""
        reach, far = np.stack(self.reach)[:, rows], np.stack(other.reach)[:, others].astype(np.float32)
        middle = self.size * np.einsum("ia,jr->ar", reach, far).astype(np.float32)
        for bits, near in zip(self.bits, reach):
            apart = np.zeros_like(middle)
            for theirs, weight in zip(other.bits, far):
                for w in range(bits.shape[1]):
                    apart += np.bitwise_count(bits[rows, None, w] ^ theirs[None, others, w]) * weight
            middle -= apart * (2 * near[:, None]).astype(np.float32)
        coded, rest, whole = self.coded[rows, None], self.rest[rows, None], (other.coded + other.rest)[None, others]
        # The last term covers rounding in single precision.
        error = coded * other.rest[None, others] + rest * whole + 1e-5 * (coded + rest) * whole + 1e-3
        return middle - error, middle + error


def best(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, n: int) -> tuple:
    """For each anchor and each of its ranges the ``n`` best allowed rows that score within it; ties by smaller id.

    ``low`` and ``high`` hold one row for each anchor and one column for each range. ``allowed(a, r)`` gives the allowed
    pairs of two slices as a table. Returns positions of anchors, ranges and rows, and scores.
    """
    a_codes, r_codes = Codes(anchors), Codes(rows)
    cut = low.astype(float)
    found = np.empty((0, 5), np.int64)
    for r in range(0, len(rows), TILE[1]):
        new = [found]
        for a in range(0, len(anchors), TILE[0]):
            here, there = slice(a, a + TILE[0]), slice(r, r + TILE[1])
            least, most = a_codes.interval(here, r_codes, there)
            within = (most >= cut[here].min(1)[:, None]) & (least <= high[here].max(1)[:, None])
            at, to = np.nonzero(within & allowed(here, there))
            at, to = at + a, to + r
            scores = np.einsum("ij,ij->i", anchors[at], rows[to])
            for k in range(low.shape[1]):
                fits = (scores >= cut[at, k]) & (scores <= high[at, k])
                new.append(np.stack([at[fits], np.full(fits.sum(), k), -scores[fits], ids[to[fits]], to[fits]], 1))
        found = np.concatenate(new)
        found = found[np.lexsort(found.T[3::-1])]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0] * low.shape[1] + found[:, 1], found[:, 0] * low.shape[1] + found[:, 1])
        found, last = found[place < n], found[place == n - 1]
        cut[last[:, 0], last[:, 1]] = np.maximum(cut[last[:, 0], last[:, 1]], -last[:, 2])
    return found[:, 0], found[:, 1], found[:, 4], -found[:, 2]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of integer lists as a table of ``size`` columns; shorter lists end in zeros."""
    lists = column.combine_chunks()
    lengths, out = np.diff(lists.offsets.to_numpy()), np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _blocks(df: DataFrame, key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def _top(found: DataFrame, by: list[str], n: int) -> DataFrame:
    """The ``n`` best ``other`` of every group, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(
    vectors: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of two vectors whose components became ``floor(scale * x)``. The rows for which
    ``anchors`` holds are anchors; each has the ``positives`` best other rows of its label, and for each of these the
    ``negatives`` best rows of other labels whose score lies within ``band``, in percent of the positive's. Ties go to the
    smaller id. Rows with a null id, label, vector or component, or one that is not finite, take no part. Of rows with
    one id the one with the smallest label, then vector, counts. Shorter vectors end in zeros. No rows give no rows.

    All anchors meet all rows, in blocks: each task holds one block of either side, whose size follows from the length of
    the vectors and the number of cores, so work grows with anchors times rows and memory does not.
    """
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~odd)
    rows = rows.select(F.col(id).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("v")).alias("row"), anchors.alias("leads"))
    rows = saved(rows.groupBy("id").agg(F.min("row").alias("row"), F.max("leads").alias("leads")).select("id", "row.*", "leads"))
    n, n_anchors, size = rows.agg(F.count("*"), F.count_if("leads"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    cores, room = vectors.sparkSession.sparkContext.defaultParallelism, BLOCK_BYTES // (8 * max(size, 64))
    parts = max(n // room + 1, min(cores, n // BLOCK_ROWS + 1))
    a_parts = n_anchors // room + 1
    right = rows.select("id", "label", "v", _blocks(rows, "id", parts).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(a_parts - 1))).alias("a_part"))

    def meet(leading: DataFrame, work, schema: str) -> DataFrame:
        left = leading.withColumn("a_part", _blocks(leading, "id", a_parts)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        left = left.toDF(*left.columns)  # Columns of its own, apart from those of the same table on the right.
        return left.groupBy("part", "a_part").cogroup(right.groupBy("part", "a_part")).applyInArrow(work, schema)

    def search(left: pa.Table, others: pa.Table, same: bool, low: np.ndarray, high: np.ndarray, n: int) -> tuple:
        of, ids = left["id"].to_numpy(), others["id"].to_numpy()
        labels = pd.factorize(np.concatenate([left["label"].to_numpy(), others["label"].to_numpy()]))[0]
        mine, theirs = labels[: len(of)], labels[len(of) :]
        free = lambda a, r: ((mine[a, None] == theirs[None, r]) == same) & (of[a, None] != ids[None, r])
        at, band_, to, score = best(_matrix(left["v"], size), _matrix(others["v"], size), ids, free, low, high, n)
        return at, band_, {"id": of[at], "other": ids[to], "score": score}

    def same_label(left: pa.Table, others: pa.Table) -> pa.Table:
        wide = np.full((len(left), 1), np.inf)
        return pa.table(search(left, others, True, -wide, wide, positives)[2])

    def other_label(left: pa.Table, others: pa.Table) -> pa.Table:
        near, score = _matrix(left["positive"], positives), _matrix(left["positive_score"], positives)
        used = np.arange(positives) < np.diff(left["positive"].combine_chunks().offsets.to_numpy())[:, None]
        low, high = np.where(used, -(-band[0] * score // 100), np.inf), np.where(used, band[1] * score // 100, -np.inf)
        at, k, found = search(left, others, False, low, high, negatives)
        return pa.table({**found, "positive": near[at, k], "positive_score": score[at, k]})

    leading = rows.where("leads").select("id", "label", "v")
    close = _top(meet(leading, same_label, "id long, other long, score long"), ["id"], positives)
    close = saved(close.groupBy("id").agg(F.collect_list("other").alias("positive"), F.collect_list("score").alias("positive_score")))
    found = meet(leading.join(close, "id"), other_label, "id long, other long, score long, positive long, positive_score long")
    best_ = _top(found, ["id", "positive", "positive_score"], negatives)
    named = {"id": "anchor_id", "positive": "positive_id", "rank": "rank", "other": "negative_id", "positive_score": "positive_score", "score": "negative_score"}
    return best_.select(*[F.col(k).alias(v) for k, v in named.items()])
