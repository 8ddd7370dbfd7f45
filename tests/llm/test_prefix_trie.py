"""The trie of conversation prefixes against one built from whole texts in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pulsekit.llm import prefix_trie as module
from pulsekit.llm.prefix_trie import digest_ends, prefix_trie

DDL = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def subtree(node):
        yield node
        for child in children.get(node, []):
            yield from subtree(child)

    rows = set()
    for node, ids in members.items():
        below = list(subtree(node))
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])),
                  sum(n not in children for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found_trie(turns, conversations=None):
    trie = prefix_trie(turns, conversations)
    rows = trie.nodes.join(digest_ends(trie.ends), "key", "left").drop("key").fillna(
        hashlib.sha256(b"").hexdigest(), ["ends_sha256"]).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_matches_the_plain_version(spark, monkeypatch, seed):
    # Made-up turns with few different texts, so that prefixes are shared at every depth.
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", 7)
    monkeypatch.setattr(module, "SHARD_TURNS", 20)
    rng = random.Random(seed)
    texts = ["", "a", "a b", " a\tb c\n", "é 😀 x"]
    conversations = {rng.randrange(-500, 5000): [(rng.choice(["user", "assistant"]), rng.choice(texts))
                                                 for _ in range(rng.randrange(7))] for _ in range(150)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), DDL).selectExpr("*", "'x' key", "1 depth", "2 ends")
    assert found_trie(turns, ids) == plain_trie(conversations)


def test_missing_values_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 3, "", ""), (None, 0, "user", "a")]
    expected = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")]}
    assert found_trie(spark.createDataFrame(rows, DDL)) == plain_trie(expected)
    assert found_trie(spark.createDataFrame([], DDL)) == set()


def test_long_conversations_and_texts(spark):
    turns = spark.range(40_000).selectExpr("id % 2 conv_id", "id turn", "'user' role", "concat('t ', id div 2) text")
    long = spark.range(2, 4).selectExpr("id conv_id", "0L turn", "'user' role", "repeat('word ', 1000000) text")
    nodes = prefix_trie(turns.unionAll(long)).nodes
    root, = nodes.where("depth = 0").collect()
    assert tuple(root)[1:] == (0, 0, None, 4, 2, 2, 40_000 + 1_000_000)
    assert nodes.count() == 20_002
