"""Conversation trie: equal to counting every beginning of every conversation in plain Python."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ledgerlens.llm import trie


def plain(conversations):
    """Expected rows for {id: [(role, text), ...]}."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
                    sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items())


@pytest.fixture(scope="module")
def made():
    # Made-up chats: few distinct turns, so that many beginnings are shared.
    pick = random.Random(2)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("hi", "é?", "", "go on")]
    rows = {c: pick.choices(turns[:pick.choice([3, 12])], k=pick.choice([0, 1, 2, 4, 9])) for c in range(300)}
    rows |= {c: rows[7] for c in range(1000, 1100)} | {2000: turns * 60, 2001: turns * 60 + turns[:1], 5: [("a", "b|c")], 6: [("a|b", "c")]}
    return rows


@pytest.mark.parametrize("sizes", [(200_000, 64, 50_000), (40, 3, 7)])
def test_nodes_equal_plain_counting(spark, made, monkeypatch, sizes):
    for name, value in zip(["SHARD", "MERGED", "CHUNK"], sizes, strict=True):
        monkeypatch.setattr(trie, name, value)
    rows = [(c, k or None, r or None, t or None, 1) for c, own in made.items() for k, (r, t) in enumerate(own)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*made, None, 7]], "conv_id long")
    found = trie.prefix_nodes(turns, ids)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert Counter(map(tuple, found.collect())) == plain(made)


def test_search_tree_walks_in_order():
    sequences = sorted({tuple(random.Random(k).choices(range(6), k=k % 5)) for k in range(200)})
    tree = trie.TernaryTree([*map(list, sequences)])
    path, found = [], []
    for depth, code, row in tree.walk():
        path[depth:] = [code]
        if row >= 0:
            found.append((tuple(path[1:]), row))
    assert found == [(s, k) for k, s in enumerate(sequences)]


def test_no_conversation(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_nodes(none, none.select("conv_id")).count() == 0
