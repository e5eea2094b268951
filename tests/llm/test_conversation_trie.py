"""The prefix tree of conversations against a tree built conversation by conversation, on made-up turns."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from rinse.llm.conversation_trie import conversation_trie, member_digests, turn_sequences

COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def tree(conversations):
    """conv_id, depth, parent, members, children, leaves, saved words and ended ids of every node."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        ended = ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], ended))
    return rows


def found(sequences, limit):
    nodes, ended = conversation_trie(sequences, limit)
    digests = {bytes(r["ends"]): r["sha256"] for r in member_digests(ended).collect()}
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return [(*(r[c] for c in columns), digests.get(r["key"] and bytes(r["key"]), hashlib.sha256(b"").hexdigest())) for r in nodes.collect()]


@pytest.mark.parametrize("limit", [1, 7, 10_000])
def test_nodes_equal_a_tree_built_one_by_one(spark, limit):
    rng = np.random.default_rng(4)
    conversations = {k: tuple(("user", f"turn {t} of it") for t in rng.integers(0, 3, rng.integers(1, 7))) for k in range(300)}
    conversations |= {k: conversations[5] for k in range(1000, 1400)}  # many copies
    chain = tuple(("assistant", f"step {k}") for k in range(60))
    conversations |= {2000 + k: chain[: k + 1] for k in range(60)}  # each goes on where the last one ended
    conversations[3000] = (("user", "word " * 50_000), ("user", ""))
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, COLUMNS).repartition(6).selectExpr("*", "1 AS depth", "2 AS key")
    got = found(turn_sequences(table), limit)
    expected = {(*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest()) for row in tree(conversations)}
    assert len(got) == len(expected)
    assert set(got) == expected


def test_odd_turns_have_a_place(spark):
    rows = [(1, 1, "a", "y"), (1, None, None, "x"), (2, 0, "", "x"), (2, 1, "a", "y"), (2, 1, "a", "y"), (3, 5, None, None), (None, 0, "a", "b")]
    expected = tree({1: (("", "x"), ("a", "y")), 2: (("", "x"), ("a", "y"), ("a", "y")), 3: (("", ""),)})
    got = found(turn_sequences(spark.createDataFrame(rows, COLUMNS)), 10)
    assert {r[:-1] for r in got} == {r[:-1] for r in expected}
    nothing = turn_sequences(spark.createDataFrame([], COLUMNS))
    assert found(nothing, 10) == []


def test_conversations_without_turns_end_at_the_root(spark):
    sequences = spark.createDataFrame([(4, []), (3, [])], "conv_id bigint, turns array<struct<id: binary, words: int>>")
    assert found(sequences, 1) == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
