"""The trie of conversations against one built in Python. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from larder.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    for node in members:
        children[node[:-1]] += len(node) > 0
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return {(ids[0], len(n), members[n[:-1]][0] if n else None, len(ids), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, ids in members.items()}


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    found = {i: tuple((rng.choice(["user", ""]), rng.choice(["yes", "é", ""])) for _ in range(rng.randint(0, 7))) for i in range(-5, 120)}
    found |= {5000 + i: found[7] for i in range(50)}  # copies
    return found | {9000: tuple(("user", str(i)) for i in range(300)), 9001: tuple(("user", str(i)) for i in range(250)) + (("user", "no"),)}


@pytest.mark.parametrize("piece_nodes", [50_000, 40])
def test_trie(spark, conversations, piece_nodes):
    rows = [(c, i or None, role or None, text or None, "clashing") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", None)], TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefixes.prefix_trie(turns, ids, piece_nodes).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(conversations)


def test_no_conversations(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_repeated_turns_have_a_fixed_order(spark):
    turns = spark.createDataFrame([(1, 1, "b", "x", None), (1, 1, "a", "y", None), (2, 5, "a", "y", None), (2, 6, "b", "x", None)], TURNS)
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefixes.prefix_trie(turns).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 2)}
