"""Prefix tree of conversations: what they share from their first turn on, and what storing it once would save.

Turns become fixed-length records, so that conversations sort by their sequence of turns. Each range of that order is one
task's shard: it numbers its turns and puts its sequences into a ternary search tree, middle ones first, which keeps the
tree balanced. A node that reaches past its shard lies on the shard's first or last sequence; those nodes are merged in one
pass over the edges of all shards.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daqflow.llm.columns import saved, small

#: Bytes of one turn in a path: 16 that stand for its role and text, 4 with the size of the text.
TURN = 20
#: Turns of one shard, and member ids that travel as one row.
SHARD_TURNS, PACK = 250_000, 4096
NONE = sha256(b"").hexdigest()

NODES = pa.schema(
    [("conv_id", "int64"), ("depth", "int64"), ("n_convs", "int64"), ("n_children", "int64"), ("n_leaves", "int64"), ("saved_tokens", "int64")]
    + [("ends_sha256", "string"), ("parent_conv_id", "int64"), ("parent_key", "binary"), ("key", "binary"), ("place", "int64"), ("size", "int64")]
)


def paths(turns: Column) -> Column:
    """The records of an array of turns (structs ``role`` and ``text``) in one binary value."""

    def record(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    return F.coalesce(F.unhex(F.array_join(F.transform(turns, record), "")), F.lit(b""))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by path and id, with up to PACK ids of one path joined into one row."""
    last, ids = None, []
    done: list[tuple] = []

    def close() -> None:
        if ids:
            done.append((last, ids[0], len(ids), ",".join(map(str, ids))))
            ids.clear()

    def out() -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * 4
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.binary(), pa.int64(), pa.int64(), pa.string()])], ["path", "first", "n", "ids"])
        done.clear()
        return batch

    for batch in batches:
        for path, id in zip(batch["path"].to_pylist(), batch["id"].to_pylist()):
            if path != last or len(ids) == PACK:
                close()
                last = path
            ids.append(id)
        yield out()
    close()
    yield out()


class Tree:
    """Ternary search tree over numbered turns. Every node stands for one prefix; node 0 is the empty one."""

    def __init__(self) -> None:
        self.turn, self.depth, self.parent = array("q", [-1]), array("q", [0]), array("q", [-1])
        self.lower, self.higher, self.below = array("q", [0]), array("q", [0]), array("q", [0])
        self.n, self.least = array("q", [0]), array("q", [2**63 - 1])
        self.ends: dict[int, str] = {}

    def insert(self, turns: list[int], n: int, least: int, ends: str) -> None:
        at = 0
        self._join(0, n, least)
        for turn in turns:
            links, owner = self.below, at
            spot = at
            while (node := links[spot]) and self.turn[node] != turn:
                links, spot = (self.lower if turn < self.turn[node] else self.higher), node
            if not node:
                node = links[spot] = len(self.turn)
                for column, value in zip(self._columns(), (turn, self.depth[owner] + 1, owner, 0, 0, 0, 0, 2**63 - 1)):
                    column.append(value)
            self._join(node, n, least)
            at = node
        self.ends[at] = ends

    def _columns(self) -> tuple[array, ...]:
        return self.turn, self.depth, self.parent, self.lower, self.higher, self.below, self.n, self.least

    def _join(self, node: int, n: int, least: int) -> None:
        self.n[node] += n
        self.least[node] = min(self.least[node], least)

    def walk(self, turns: list[int]) -> list[int]:
        """The nodes of a sequence that the tree holds, the empty prefix first."""
        found = [0]
        for turn in turns:
            node = self.below[found[-1]]
            while self.turn[node] != turn:
                node = self.lower[node] if turn < self.turn[node] else self.higher[node]
            found.append(node)
        return found


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every range before its halves."""
    ranges = [(0, n)] if n else []
    for low, high in ranges:
        middle = (low + high) // 2
        yield middle
        ranges += [(a, b) for a, b in ((low, middle), (middle + 1, high)) if a < b]


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    state = md5()
    keys = [state.digest()]
    for at in range(0, len(path), TURN):
        state.update(path[at : at + TURN])
        keys.append(state.digest())
    return keys


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(NODES), NODES)], schema=NODES)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard from its packed rows in order. Those on its first and last path are partial and have a ``place``."""
    found: list[tuple] = []
    last, n, least, digest = None, 0, 0, None
    for batch in batches:
        for path, first, size, ids in zip(*[batch[c].to_pylist() for c in ("path", "first", "n", "ids")]):
            if path != last:
                if last is not None:
                    found.append((last, n, least, digest.hexdigest()))
                last, n, least, digest = path, 0, first, sha256()
            digest.update((("," if n else "") + ids).encode())
            n += size
    if last is None:
        return
    found.append((last, n, least, digest.hexdigest()))
    records = np.frombuffer(b"".join(f[0] for f in found), f"V{TURN}")
    words, codes = np.unique(records, return_inverse=True)
    ends = np.cumsum([len(f[0]) // TURN for f in found])
    turns = lambda i: codes[ends[i] - len(found[i][0]) // TURN : ends[i]].tolist()
    tree = Tree()
    for i in _middle_first(len(found)):
        tree.insert(turns(i), *found[i][1:])

    edges: dict[int, tuple[bytes, int]] = {}
    shard = TaskContext.get().partitionId() << 40
    for i in (0, len(found) - 1):
        for node, key in zip(tree.walk(turns(i)), _prefix_keys(found[i][0])):
            edges.setdefault(node, (key, shard + len(edges)))
    size = [0] + [int.from_bytes(w.tobytes()[16:], "big") for w in words]
    children, leaves, gain = (np.zeros(len(tree.turn), np.int64) for _ in range(3))
    rows = []
    for node in range(len(tree.turn) - 1, -1, -1):
        up, shared = tree.parent[node], node in edges
        if not shared:
            leaves[node] += children[node] == 0
            gain[node] += (tree.n[node] - 1) * size[tree.turn[node] + 1]
            children[up] += 1
            leaves[up] += leaves[node]
            gain[up] += gain[node]
        over = None if shared or up in edges else tree.least[up]
        above = edges[up][0] if up in edges else None
        key, place = edges.get(node, (None, None))
        row = (tree.least[node], tree.depth[node], tree.n[node], int(children[node]), int(leaves[node]), int(gain[node]))
        rows.append((*row, tree.ends.get(node, None if shared else NONE), over, above, key, place, size[tree.turn[node] + 1]))
        if len(rows) == 10_000:
            yield _table(rows)
            rows = []
    yield _table(rows)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes that shards share, from their partial rows: along each shard's first path, then along the rest of its last."""
    open_: list[dict] = []
    rows: list[tuple] = []

    def close() -> None:
        node = open_.pop()
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if open_:
            open_[-1]["n_children"] += 1
            for column in ("n_leaves", "saved_tokens"):
                open_[-1][column] += node[column]
        rows.append(tuple((node | {"ends_sha256": node["ends_sha256"] or NONE}).values()))

    for batch in batches:
        for node in batch.to_pylist():
            while len(open_) > node["depth"] and open_[node["depth"]]["key"] != node["key"]:
                close()
            if len(open_) == node["depth"]:
                open_.append(node)
                continue
            same = open_[node["depth"]]
            same["conv_id"] = min(same["conv_id"], node["conv_id"])
            same["ends_sha256"] = same["ends_sha256"] or node["ends_sha256"]
            for column in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                same[column] += node[column]
        yield _table(rows)
        rows = []
    while open_:
        close()
    yield _table(rows)


def prefix_tree(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` is an array of structs with ``role`` and ``text``; null ones count as empty, and so does a null array. A node
    is named by ``conv_id``, its smallest member, and ``depth``. ``n_convs`` counts the conversations that start with it,
    ``n_children`` and ``n_leaves`` its direct extensions and the ends of its subtree. ``saved_tokens`` sums over the subtree
    how many bytes of text all members but one repeat. ``ends_sha256`` digests the ids of conversations that end here, in
    ascending order. Repeated ids count as often as they occur; rows with a null id take no part. No rows give no nodes.

    A conversation travels as 20 bytes for each turn. Equal conversations of any number meet as packs of ids, so the one
    task that digests them reads little more than the ids themselves.
    """
    spark = conversations.sparkSession
    members = saved(conversations.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), paths(F.col(turns)).alias("path")))
    total = members.agg(F.sum(F.length("path") / TURN + 1)).first()[0] or 0
    shards = int(max(total // SHARD_TURNS + 1, min(spark.sparkContext.defaultParallelism, total // 1000 + 1)))
    packs = members.repartitionByRange(shards, "path", "id").sortWithinPartitions("path", "id")
    packs = saved(packs.mapInArrow(_packed, "path binary, first long, n long, ids string"))
    ranges = packs.repartitionByRange(shards, "path").sortWithinPartitions("path", "first")
    schema = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, parent_conv_id long, parent_key binary, key binary, place long, size long"
    nodes = saved(ranges.mapInArrow(_shard, schema))
    shared = nodes.where(F.col("key").isNotNull()).repartition(1).sortWithinPartitions("place")
    shared = saved(shared.mapInArrow(_merged, schema))
    owners = small(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("over")), 1_000_000)
    every = nodes.where(F.col("key").isNull()).unionByName(shared).join(owners, "parent_key", "left")
    named = every.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "over"))
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
