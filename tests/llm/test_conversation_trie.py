"""The prefix tree of conversations against counts over all prefixes."""

import random
from hashlib import sha256

import pytest

from daqflow.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows):
    nodes = {}
    for id, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append((id, depth == len(turns)))
    leaves, gain, out = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0), []
    children = {p: len({q for q in nodes if len(q) == len(p) + 1 and q[: len(p)] == p}) for p in nodes}
    for p in nodes:
        own = (len(nodes[p]) - 1) * len(p[-1][1].encode()) if p else 0
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            gain[p[:depth]] += own
    for p, members in nodes.items():
        ends = ",".join(map(str, sorted(i for i, end in members if end)))
        parent = min(i for i, _ in nodes[p[:-1]]) if p else None
        out.append((min(i for i, _ in members), len(p), parent, len(members), children[p], leaves[p], gain[p], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(n, seed):
    """Made-up chats over few turns, so that many share their start, and many are equal."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hi", "größe", "", None, "1:a"]))
    rows = [(i, [turn() for _ in range(rng.randint(0, 4))]) for i in range(n)]
    return rows + [(n + i, [("user", "hi"), ("user", "same")]) for i in range(n)] + [(3 * n, None), (-5, [("user", "long")] * 300)]


@pytest.mark.parametrize("shard, pack", [(250_000, 4096), (40, 3)])
def test_equals_counts_over_all_prefixes(spark, monkeypatch, shard, pack):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard)
    monkeypatch.setattr(conversation_trie, "PACK", pack)
    rows = made_up(120, shard)
    df = spark.createDataFrame([(i, t, "") for i, t in rows] + [(None, [("user", "hi")], "")], SCHEMA).repartition(5)
    got = conversation_trie.prefix_tree(df).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_empty_table_and_one_conversation_without_turns(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    one = conversation_trie.prefix_tree(spark.createDataFrame([(4, [], "")], SCHEMA)).select(COLUMNS).collect()
    assert list(map(tuple, one)) == expected([(4, [])])
