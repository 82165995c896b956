"""Passages that repeat anywhere in a corpus, found by fixed-block anchors and removed.

Every text is cut into blocks of words that do not overlap, and the blocks are indexed by hash. Every window of a block's
length, at every word, probes the index. A repeated passage covers a whole block at one of its places, so each place has a
hit. Hits are then extended: the longer windows around them are matched exactly, and runs of matching windows make up the
maximal repeats.

Documents travel in groups of a few hundred. Hashes travel packed, dealt out by their own value, so that no document and
no passage, however often it is copied, takes more room in a task than its own words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that travel together.
GROUP = 200
#: Documents whose hashes one part holds, on average, so that parts stay small enough for a task however large the table.
PART = 50_000
PACKED = "part int, grp long, packed binary"


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each window of ``size`` neighbours, built from windows of doubling sizes."""
    if len(hashes) < size:
        return hashes[:0]
    total, length, base, span = None, 0, hashes, 1
    factor = lambda n: np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64))
    while True:
        if size & span:
            total = base if total is None else total[: len(base) - length] + base[length:][: len(total)] * factor(length)
            length += span
        if length == size:
            break
        base = base[:-span] + base[span:] * factor(span)
        span *= 2
    total = total[: len(hashes) - size + 1]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def layout(docs: DataFrame) -> tuple[int, int]:
    """Number of document groups, and of parts that hashes are dealt to."""
    rows = docs.count()
    return max(1, rows // GROUP), max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // PART)


def at_most_twice(hashes: np.ndarray, mark_bits: int = 0) -> np.ndarray:
    """Up to two of each hash, which is enough to tell that it repeats. Its lowest ``mark_bits`` don't count; marked ones stay first."""
    ordered = np.sort(hashes)[::-1]
    plain = ordered >> np.uint64(mark_bits)
    return ordered[np.append(np.ones(min(2, len(plain)), bool), plain[2:] != plain[:-2])]


def deal(hashes: np.ndarray, group: int, parts: int, pack: Callable[[np.ndarray], bytes]) -> pa.Table:
    """Hashes of a group, one row for each part that gets some."""
    to = (hashes >> np.uint64(40)) % np.uint64(parts)
    order = np.argsort(to, kind="stable")
    hashes, to = hashes[order], to[order]
    edges = np.flatnonzero(np.diff(to, prepend=parts + 1)) if len(to) else to.astype(int)
    pieces = np.split(hashes, edges[1:]) if len(to) else []
    rows = {"part": to[edges].astype(np.int32), "grp": np.full(len(edges), group), "packed": [pack(p) for p in pieces]}
    return pa.table({"part": pa.array(rows["part"], pa.int32()), "grp": pa.array(rows["grp"], pa.int64()), "packed": pa.array(rows["packed"], pa.binary())})


def joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, and for each its row."""
    arrays = [np.frombuffer(b, kind) for b in column.to_pylist()]
    return np.concatenate(arrays) if arrays else np.zeros(0, kind), np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])


def answer(table: pa.Table, hits: np.ndarray, rows: np.ndarray, values: np.ndarray) -> pa.Table:
    """The values that are hits, packed for the groups they came from."""
    rows, values = rows[hits], values[hits]
    edges = np.flatnonzero(np.diff(rows, prepend=-1))
    groups = np.asarray(table["grp"])[rows[edges]] if len(rows) else np.zeros(0, np.int64)
    packed = [np.unique(v).tobytes() for v in np.split(values, edges[1:])] if len(rows) else []
    return pa.table({"grp": pa.array(groups, pa.int64()), "packed": pa.array(packed, pa.binary())})


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 35) -> DataFrame:
    """Remove every word inside a window of ``size`` words that starts anywhere else too, in any document.

    Returns ``id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by single spaces. Windows are
    judged on the input. Null and empty texts have no words. Repeated rows are documents of their own, so their windows
    repeat; null ids are treated like others.
    """
    block = (size + 1) // 2
    groups, parts = layout(docs)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.pmod(F.xxhash64(id), F.lit(groups)).alias("grp"))

    def hashed(table: pa.Table) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        """Words and hashes of all texts in a row, and for each word its place in its text and how many follow it."""
        words = [(t or "").encode().split() for t in table["text"].to_pylist()]
        counts = np.array([len(w) for w in words], np.int64)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return words, word_hashes([w for ws in words for w in ws]), at, np.repeat(counts, counts) - at

    def probe(table: pa.Table) -> pa.Table:
        # The lowest bit tells a block of the index from a window that only probes it.
        _, hashes, at, left = hashed(table)
        windows = rolling(hashes, block)
        whole = left[: len(windows)] >= block
        keys = (windows | np.uint64(1)) ^ (at[: len(windows)] % block != 0).astype(np.uint64)
        return deal(at_most_twice(keys[whole], 1), table["grp"][0].as_py(), parts, lambda k: k.astype(np.uint32).tobytes())

    def look_up(table: pa.Table) -> pa.Table:
        values, rows = joined(table["packed"], np.uint32)
        ordered = np.sort(values)
        starts = np.flatnonzero(np.diff(ordered >> 1, prepend=np.uint32(0xFFFFFFFF)))
        counts = np.diff(starts, append=len(ordered))
        indexed = ordered[starts + counts - 1] & 1 == 1 if len(starts) else counts > 0
        known = ordered[starts[(counts > 1) & indexed]] >> 1
        return answer(table, np.isin(values >> 1, known), rows, values >> 1)

    def extend(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        _, hashes, at, left = hashed(table)
        windows, known = rolling(hashes, block), joined(hits["packed"], np.uint32)[0]
        hit = np.isin((windows.astype(np.uint32)) >> 1, known)
        ahead = np.concatenate([[0], np.cumsum(hit)])
        long = rolling(hashes, size)
        near = ahead[size - block + 1 :][: len(long)] > ahead[: len(long)]
        return deal(at_most_twice(long[near & (left[: len(long)] >= size)]), key[0].as_py(), parts, np.ndarray.tobytes)

    def match(table: pa.Table) -> pa.Table:
        values, rows = joined(table["packed"], np.uint64)
        known, counts = np.unique(values, return_counts=True)
        return answer(table, np.isin(values, known[counts > 1]), rows, values)

    def remove(key: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        words, hashes, at, left = hashed(table)
        long, known = rolling(hashes, size), joined(repeats["packed"], np.uint64)[0]
        starts = np.flatnonzero(np.isin(long, known) & (left[: len(long)] >= size))
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + size, -1)
        stays, done, out = np.cumsum(change)[:-1] == 0, 0, []
        for own in words:
            keep = stays[done : done + len(own)]
            out.append((len(own), int(len(own) - keep.sum()), b" ".join([w for w, k in zip(own, keep.tolist()) if k]).decode()))
            done += len(own)
        n, removed, kept = zip(*out) if out else ((), (), ())
        return pa.table({"id": table["id"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    by_group = lambda df: df.groupBy("grp")
    probes = by_group(texts).applyInArrow(probe, PACKED)
    hits = probes.groupBy("part").applyInArrow(look_up, "grp long, packed binary")
    wide = by_group(texts).cogroup(by_group(hits)).applyInArrow(extend, PACKED)
    repeats = wide.groupBy("part").applyInArrow(match, "grp long, packed binary")
    kind = docs.schema[id].dataType.simpleString()
    return by_group(texts).cogroup(by_group(repeats)).applyInArrow(remove, f"id {kind}, n_words long, n_removed long, kept string")
