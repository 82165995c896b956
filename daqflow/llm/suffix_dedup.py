"""Remove byte strings that an earlier document has, by suffix sorting of the passages that may repeat.

In every window of ``size`` bytes, the short string with the smallest hash is its anchor, so equal windows have equal
anchors at equal places. Windows of one anchor that have it in the same half share most of their bytes, their core. Only
passages whose cores occur twice go on: two or three words that meet again by chance, as they do ever more often in a
growing corpus, are not enough. Passages are dealt out by anchor, so equal windows meet in one shard, where copies collapse
and induced sorting puts equal strings side by side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daqflow.llm.induced_sort import repeated_prefixes
from daqflow.llm.repeated_windows import PACKED, answer, at_most_twice, deal, joined, layout, rolling

ANCHOR = 16
PASSAGES = "part int, grp long, ids binary, starts binary, sizes binary, body binary"
RUNS = "grp long, runs binary"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def squeezed(raw: bytes) -> bytes:
    """Bytes in little room, behind their length."""
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd").compress(raw, asbytes=True)


def restored(squeezed: bytes) -> bytes:
    return pa.Codec("zstd").decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), asbytes=True)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as the steps between them, their lowest bytes first, then the next ones, which are mostly zeros."""
    return squeezed(np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, and for each its row."""
    steps = [np.frombuffer(restored(b), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for b in column.to_pylist()]
    numbers = np.concatenate([np.cumsum(s) for s in steps]) if steps else np.zeros(0, np.int64)
    return numbers, np.repeat(np.arange(len(steps)), [len(s) for s in steps])


def anchored(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """All texts in a row and where each begins; for each run of windows with one core its text, first window, length and
    core's hash, and its anchor's place and hash."""
    body = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(lengths) - lengths
    octets = body.astype(np.uint64) * np.uint64(0xFF51AFD7ED558CCD) + np.uint64(1)
    hashes = rolling(octets, ANCHOR)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, span = size - ANCHOR + 1, 1
    half = (width + 1) // 2
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    counts = np.maximum(lengths - size + 1, 0)
    windows = ranges(first, counts)
    owner, at = np.repeat(np.arange(len(texts)), counts), (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    side = (at - windows) // half
    new = np.flatnonzero(np.diff(2 * at + side, prepend=-1) != 0)
    at, side = at[new], side[new]
    cores = rolling(octets, size - half + 1)[at - side * half] ^ side.astype(np.uint64)
    return body, first, owner[new], windows[new], np.diff(new, append=len(windows)), cores, at, hashes[at]


def remove_copied_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """Remove every byte inside a string of ``size`` bytes that also starts in a row with a smaller ``id``, a whole number.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes. Texts
    are UTF-8 and judged as they came in. Null and empty texts have no bytes. Repeated rows have no smaller id than each
    other, so they get equal results. A null id counts as larger than any other.
    """
    groups, parts = layout(docs)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"), F.pmod(F.xxhash64(id), F.lit(groups)).alias("grp"))

    def read(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
        ids = table["id"].combine_chunks().fill_null((1 << 63) - 1)
        return [(t or "").encode() for t in table["text"].to_pylist()], np.asarray(ids, dtype=np.int64)

    def probe(table: pa.Table) -> pa.Table:
        cores = anchored(read(table)[0], size)[5]
        return deal(at_most_twice(cores), table["grp"][0].as_py(), parts, lambda k: k.astype(np.uint32).tobytes())

    def look_up(table: pa.Table) -> pa.Table:
        values, rows = joined(table["packed"], np.uint32)
        known, counts = np.unique(values, return_counts=True)
        return answer(table, np.isin(values, known[counts > 1]), rows, values)

    def gather(key: tuple, table: pa.Table, hits: pa.Table) -> pa.Table:
        bodies, ids = read(table)
        body, first, owner, start, count, cores, at, hashes = anchored(bodies, size)
        found = np.flatnonzero(np.isin(cores.astype(np.uint32), joined(hits["packed"], np.uint32)[0]))
        # Both halves of an anchor's windows lie side by side and make one passage.
        whole = np.flatnonzero(np.diff(at[found], prepend=-1) != 0)
        count[found[whole]] = np.add.reduceat(count[found], whole) if len(found) else 0
        found = found[whole]
        to = (hashes[found] >> np.uint64(40)) % np.uint64(parts)
        found, to = found[np.argsort(to, kind="stable")], np.sort(to)
        rows = []
        for own in np.split(found, np.flatnonzero(np.diff(to)) + 1) if len(found) else []:
            sizes = count[own] + size - 1
            columns = ids[owner[own]], start[own] - first[owner[own]], sizes
            part = int((hashes[own[0]] >> np.uint64(40)) % np.uint64(parts))
            rows.append((part, key[0].as_py(), *map(packed, columns), squeezed(body[ranges(start[own], sizes)].tobytes())))
        kinds = pa.schema([("part", pa.int32()), ("grp", pa.int64()), *[(c, pa.binary()) for c in ("ids", "starts", "sizes", "body")]])
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 6, kinds)], schema=kinds)

    def sort(table: pa.Table) -> pa.Table:
        ids, row = unpacked(table["ids"])
        starts, sizes = unpacked(table["starts"])[0], unpacked(table["sizes"])[0]
        edges = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
        every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, edges, pa.py_buffer(b"".join(map(restored, table["body"].to_pylist())))])
        coded = every.dictionary_encode()
        code, passages = np.asarray(coded.indices), coded.dictionary.to_pylist()
        least = np.full(len(passages), np.iinfo(np.int64).max)
        np.minimum.at(least, code, ids)
        lengths = np.array([len(p) for p in passages], np.int64)
        first = np.cumsum(lengths) - lengths
        counts = lengths - size + 1
        windows = ranges(first, counts)
        is_start = np.zeros(lengths.sum(), bool)
        is_start[windows] = True
        order, same = repeated_prefixes(np.frombuffer(b"".join(passages), np.uint8), is_start, size)
        owner = np.zeros(len(is_start), np.int64)
        owner[windows] = np.repeat(least, counts)
        smallest = np.full(same[-1] + 1 if len(same) else 0, np.iinfo(np.int64).max)
        np.minimum.at(smallest, same, owner[order])
        owner[order] = smallest[same]
        # Every copy of a passage: the windows that a smaller id has too, as runs.
        own = counts[code]
        copied = owner[ranges(first[code], own)] < np.repeat(ids, own)
        place, copy = ranges(starts, own), np.repeat(np.arange(len(own)), own)
        place, copy = place[copied], copy[copied]
        new = np.flatnonzero((np.diff(copy, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        runs = np.stack([ids[copy[new]], place[new], np.diff(new, append=len(place))], 1)
        groups_of, row = np.asarray(table["grp"]), row[copy[new]]
        pieces = np.split(runs, np.flatnonzero(np.diff(row)) + 1) if len(row) else []
        names = groups_of[row[np.flatnonzero(np.diff(row, prepend=-1))]] if len(row) else np.zeros(0, np.int64)
        return pa.table({"grp": pa.array(names, pa.int64()), "runs": pa.array([packed(p.T.ravel()) for p in pieces], pa.binary())})

    def remove(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        bodies, ids = read(table)
        runs = [unpacked(found["runs"].slice(k, 1))[0].reshape(3, -1).T for k in range(len(found))]
        runs = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        out = []
        for own, body in zip(ids, bodies):
            a, b = np.searchsorted(runs[:, 0], [own, own + 1] if own < (1 << 63) - 1 else [own, own], "left")
            b = b if own < (1 << 63) - 1 else len(runs)
            change = np.zeros(len(body) + 1, np.int32)
            np.add.at(change, np.minimum(runs[a:b, 1], len(body)), 1)
            np.add.at(change, np.minimum(runs[a:b, 1] + runs[a:b, 2] + size - 1, len(body)), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
            out.append((len(body), len(body) - len(kept), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), kept))
        n, removed, spans, kept = zip(*out) if out else ((), (), (), ())
        numbers = {k: pa.array(v, pa.int64()) for k, v in (("n_bytes", n), ("n_removed", removed), ("n_spans", spans))}
        return pa.table({"id": table["id"], **numbers, "kept": pa.array(kept, pa.binary())})

    by_group = lambda df: df.groupBy("grp")
    hits = by_group(texts).applyInArrow(probe, PACKED).groupBy("part").applyInArrow(look_up, "grp long, packed binary")
    passages = by_group(texts).cogroup(by_group(hits)).applyInArrow(gather, PASSAGES)
    runs = passages.groupBy("part").applyInArrow(sort, RUNS)
    return by_group(texts).cogroup(by_group(runs)).applyInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
