"""Suffix order of a byte string by induced sorting, with queues that move to disk when they grow.

Each suffix travels with the length of the prefix it shares with the one before it. Where one suffix places another, that
length is one more than the smallest between the two that did the placing, so no bytes are compared after the seeds.
"""

from __future__ import annotations

import tempfile

import numpy as np


class Queue:
    """Pairs (position, shared prefix) in order of arrival. Beyond ``memory`` pairs they wait in an unnamed file, gone when it is closed."""

    def __init__(self, memory: int) -> None:
        self.memory, self.held, self.size, self.file = memory, [], 0, None

    def push(self, pairs: np.ndarray) -> None:
        self.held.append(pairs)
        self.size += len(pairs)
        if self.size > self.memory:
            self.file = self.file or tempfile.TemporaryFile()
            np.concatenate(self.held).tofile(self.file)
            self.held, self.size = [], 0

    def take(self) -> np.ndarray:
        """Everything that waits; the queue is empty then."""
        parts, self.held, self.size = self.held, [], 0
        if self.file:
            self.file.seek(0)
            parts = [np.fromfile(self.file, np.int64).reshape(-1, 2), *parts]
            self.file.close()
            self.file = None
        return joined_pairs(parts)


def joined_pairs(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)


def reversed_pairs(pairs: np.ndarray) -> np.ndarray:
    """The same suffixes the other way round; what the first shares with the one before it is left at 0."""
    return np.stack([pairs[::-1, 0], np.append(0, pairs[:0:-1, 1])[: len(pairs)]], 1)


def octets(text: np.ndarray, depth: int) -> np.ndarray:
    """Eight bytes from every position on as one number that sorts as they do; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    return np.ndarray(len(text) + depth + 8, ">u8", padded.tobytes(), strides=(1,))


def order_seeds(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` by the ``depth`` bytes that follow, eight at a time; only ties go on."""
    at = at[np.argsort(words[at], kind="stable")]
    first = words[at]
    group = np.cumsum(np.diff(first, prepend=first[:1]) != 0)
    for k in range(8, depth, 8):
        tied = np.zeros(len(at), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        open_ = np.flatnonzero(tied)
        if not len(open_):
            break
        key = words[at[open_] + k].astype(np.uint64)
        ranked = np.lexsort((key, group[open_]))
        at[open_], key, own = at[open_][ranked], key[ranked], group[open_][ranked]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (key[1:] != key[:-1])])
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + len(at)
    return at


def shared_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many of the ``depth`` bytes from ``a`` and ``b`` on are equal before the first that differs."""
    length, on = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(0, depth, 8):
        apart = words[a[on] + k].astype(np.uint64) ^ words[b[on] + k].astype(np.uint64)
        length[on] += sum((apart >> np.uint64(s) == 0).astype(np.int64) for s in range(56, -1, -8))
        on = on[apart == 0]
    return np.minimum(length, depth)


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values`` from each ``first`` to its ``last``, from two overlapping spans of a power of two."""
    level, least = (np.frexp(last - first + 1)[1] - 1).astype(np.int8), np.zeros(len(first), np.int64)
    for k in range(level.max(initial=-1) + 1):
        at = np.flatnonzero(level == k)
        least[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        values = np.minimum(values[: -1 << k], values[1 << k :])
    return least


def suffix_order(text: np.ndarray, depth: int, memory: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` in the order of the ``depth`` bytes that follow each, and what each shares with the one before.

    Shared lengths are exact below ``depth``; any other number means at least ``depth``.

    Suffixes that are smaller than their successor and follow a larger one are the seeds. They are sorted by their bytes.
    A scan upwards through the seeds and what it has placed itself induces all suffixes larger than their successor; a
    scan downwards induces the rest. Each scan takes one first byte after the other from its queue.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    small = np.repeat(rising, np.diff(ends, prepend=-1))
    words = octets(text, depth)
    at = order_seeds(np.flatnonzero(small[1:] & ~small[:-1]) + 1, words, depth)
    seeds = np.stack([at, np.append(np.zeros(min(1, len(at)), np.int64), shared_prefix(words, at[:-1], at[1:], depth))], 1)
    bounds = np.searchsorted(text[at], np.arange(257))

    def scan(first_bytes: range, wanted: np.ndarray, then: list[np.ndarray]) -> list[np.ndarray]:
        """Suffixes placed in each queue, given those that follow once a queue is empty."""
        queues, placed = [Queue(memory) for _ in range(256)], [[] for _ in range(256)]
        # Smallest shared prefix since the last suffix that went to each queue; -1 before the first.
        since = np.full(256, -1, np.int64)
        if wanted[-1]:
            queues[text[-1]].push(np.array([[n - 1, 0]]))  # the end of the text is smaller than anything
            since[text[-1]] = 0

        def induce(found: np.ndarray) -> None:
            lengths, earlier = found[:, 1], since.copy()
            since[:] = np.minimum(since, lengths.min())
            by = np.flatnonzero(found[:, 0] > 0)
            by = by[wanted[found[by, 0] - 1]]
            if not len(by):
                return
            by = by[np.argsort(text[found[by, 0] - 1], kind="stable")]
            own = text[found[by, 0] - 1]
            first = np.flatnonzero(np.diff(own.astype(np.int16), prepend=-1))
            last = np.append(first[1:], len(by)) - 1
            # Between neighbours in one queue: the least of the lengths after the earlier one, up to the later one.
            after_last = np.roll(by, 1) + 1
            after_last[first] = 0
            least = range_minima(lengths, after_last, by)
            least[first] = np.minimum(least[first], earlier[own[first]])
            pairs = np.stack([found[by, 0] - 1, least + 1], 1)
            for a, b in zip(first, last + 1):
                queues[own[a]].push(pairs[a:b])
            after = np.append(np.minimum.accumulate(lengths[::-1])[::-1], depth)
            since[own[first]] = after[by[last] + 1]

        for c in first_bytes:
            end = None
            while len(found := queues[c].take()):
                placed[c].append(found)
                end = found[-1:, 0]
                induce(found)
            if len(follow := then[c]):
                follow = follow.copy()
                follow[0, 1] = 0 if end is None else shared_prefix(words, end, follow[:1, 0], depth)[0]
                induce(follow)
        return [joined_pairs(parts) for parts in placed]

    large = scan(range(256), ~small, [seeds[a:b] for a, b in zip(bounds, bounds[1:])])
    rest = scan(range(255, -1, -1), small, [reversed_pairs(pairs) for pairs in large])
    pieces = [piece for c in range(256) for piece in (large[c], reversed_pairs(rest[c])) if len(piece)]
    order, shared = np.concatenate(pieces).T
    joints = np.cumsum([len(piece) for piece in pieces])[:-1]
    shared[joints] = shared_prefix(words, order[joints - 1], order[joints], depth)
    return order, shared


def repeated_prefixes(text: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``starts`` holds, in suffix order, and a number that positions with equal ``size`` bytes share."""
    order, shared = suffix_order(text, size)
    wanted = starts[order]
    group = np.cumsum(shared < size)[wanted]
    return order[wanted], np.cumsum(np.diff(group, prepend=group[:1]) != 0)
