"""The trie of shared beginnings equals one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from lifeboat.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, n_leaves int"


def brute_force(conversations):
    """The same rows, from a dictionary of conversation id to its (role, text) turns."""
    members, ends, children, leaves, saved = (defaultdict(list) for _ in range(5))
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(saved[c] for c in below)
        if node:
            children[node[:-1]].append(node)
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def found(frame):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in frame.collect())


@pytest.mark.parametrize("band,stretch", [(2, 3), (16, 4096)])
def test_equals_brute_force(spark, monkeypatch, band, stretch):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "STRETCH", stretch)
    rng = random.Random(3)
    # Made-up chats: few different turns, one conversation much longer than the rest, many equal ones.
    talks = {c: [("user", rng.choice(["a", "b c"])) for _ in range(rng.randrange(6))] for c in range(-5, 60)}
    talks |= {100: [("user", "a")] * 70, 101: [("user", "a")] * 68 + [("user", "")]} | {c: [("bot", "x y z")] for c in range(200, 230)}
    rows = [(c, i, role, text, 0) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(trie.shared_prefixes(turns, everyone)) == brute_force(talks)


def test_odd_turns(spark):
    # Made-up turns: null numbers come first, null role and text are empty, repeated turns count.
    rows = [(1, None, None, None, 0), (1, 5, "user", "hi", 0), (1, 5, "user", "hi", 0), (2, 0, "", "", 0), (None, 0, "user", "lost", 0)]
    talks = {1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", "")]}
    assert found(trie.shared_prefixes(spark.createDataFrame(rows, SCHEMA))) == brute_force(talks)
    assert trie.shared_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
