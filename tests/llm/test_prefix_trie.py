from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tripseq.llm import jobs
from tripseq.llm.prefix_trie import prefix_trie
from tripseq.llm.tree_sums import subtree_sums

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(conversations):
    """Nodes by nested loops, for conversations as {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                  saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations: common starts, copies, a long one, one without turns and numbers far apart."""
    rng = np.random.default_rng(3)
    made = {}
    for conv_id in range(80):
        turns = [(("user", "assistant")[i % 2], " ".join("ab"[x] for x in rng.integers(0, 2, rng.integers(0, 3)))) for i in range(rng.integers(0, 6))]
        made[conv_id * 700 - 900] = turns
    made |= {5: [("user", "same words"), ("assistant", "")], 6: [("user", "same words"), ("assistant", "")], 7: []}
    return made | {8: [("user", f"turn {i // 2}") for i in range(60)], 9: [("user", f"turn {i // 2}") for i in range(45)]}


@pytest.mark.parametrize("block_weight", [1, 20_000])
def test_trie_equals_plain_one(spark, conversations, block_weight):
    rows = [(c, i, r, t, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = jobs.shared_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, block_weight)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_odd_turns(spark):
    """Nulls count as empty, a null turn comes first, repeated rows are repeated turns, rows without an id are left out."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 1, "user", "b")]
    frame = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = jobs.shared_prefixes(frame, frame.select("conv_id"))
    turns = [("", ""), ("user", "b")]
    assert set(map(tuple, found.collect())) == plain_trie({1: turns, 2: [*turns, turns[1]]})
    nodes, ends = prefix_trie(frame.where("false"))
    assert nodes.count() == 0 and ends.count() == 0


def test_subtree_sums():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 50, 2000):
        for nearest in (1, 5, n):  # chains, narrow trees and wide ones
            parent = np.array([i - rng.integers(1, min(i, nearest) + 1) if i and rng.random() > 0.02 else -1 for i in range(n)], int)
            values, size = rng.integers(0, 9, (2, n)), np.ones(n, int)
            sums = values.copy()
            for i in range(n - 1, -1, -1):
                if parent[i] >= 0:
                    sums[:, parent[i]] += sums[:, i]
                    size[parent[i]] += size[i]
            assert (subtree_sums(parent, size, values) == sums).all()
