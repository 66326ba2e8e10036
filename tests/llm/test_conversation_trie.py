"""The trie against one built turn by turn. All chat turns here are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from ledgerforge.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def expected(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def rows_of(conversations):
    return [(c, n, role, text, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("task_turns", [10_000, 40])
def test_random_conversations(spark, task_turns):
    draw = random.Random(7)
    turns = [("user", "a"), ("user", "bb"), ("bot", "a"), ("", "é𝄞")]
    conversations = {c: draw.choices(turns, (8, 2, 1, 1), k=draw.randrange(1, 9)) for c in range(-5, 150)}
    conversations |= {c: [("user", "same")] * 6 for c in range(200, 260)}
    conversations[300] = [("user", "long")] * 120
    df = spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(3)
    got = trie.conversation_trie(df, task_turns=task_turns).collect()
    assert sorted(map(tuple, got), key=repr) == expected(conversations)


def test_nulls_ties_and_no_turns(spark):
    rows = [(1, None, "user", None, 1), (1, 0, None, "x", 1), (None, 0, "user", "x", 1), (2, 0, "user", "", 1),
            (3, 5, "b", "same", 1), (3, 5, "a", "turn", 1), (4, 7, "a", "turn", 1), (4, 7, "b", "same", 1),
            (5, 1, "u", "r", 1), (5, 1, "u", "r", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(5,), (9,), (None,)], "conv_id bigint")
    got = sorted(map(tuple, trie.conversation_trie(df, more).collect()), key=repr)
    tied = [("b", "same"), ("a", "turn")]
    options = [expected({1: [("user", ""), ("", "x")], 2: [("user", "")], 3: t, 4: t, 5: [("u", "r")] * 2, 9: []})
               for t in (tied, tied[::-1])]
    assert got in options
    assert trie.conversation_trie(df.limit(0)).count() == 0
    assert [r.depth for r in trie.conversation_trie(df.limit(0), more).collect()] == [0]


def test_components_of_a_chain_and_a_star():
    for parent in ([-1, *range(999)], [-1] + [0] * 999, [-1, -1, 0, 1, 1, 2, 5, 5]):
        parent, size = np.array(parent), len(parent)
        depth, below = np.zeros(size, int), np.ones(size, int)
        for v in range(1, size):
            depth[v] = depth[parent[v]] + 1 if parent[v] >= 0 else 0
        values = np.arange(size)[:, None]
        want = values.copy()
        for v in range(size - 1, 0, -1):
            if parent[v] >= 0:
                below[parent[v]] += below[v]
                want[parent[v]] += want[v]
        assert (trie.split_component(parent, depth, below, values) == want).all()
