"""The tree of shared beginnings against a plain one. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """The nodes of {conv_id: [(role, text)]} as tuples in the operator's column order."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, own in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), above, len(own), children[node], leaves[node], saved[node], digest))
    return Counter(rows)


def rows_of(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def random_conversations(seed, n=150):
    rng, out = random.Random(seed), {}
    for c in rng.sample(range(-1000, 200_000), n):
        before = rng.choice([[], *out.values()])
        turns = before[: rng.randint(0, 9)] + [(rng.choice("ua"), rng.choice(["", "é", "yes", f"text {rng.random()}"])) for _ in range(rng.randint(1, 6))]
        out[c] = turns
        if rng.random() < 0.2:
            out[c + 1_000_000] = turns
    return out


@pytest.mark.parametrize("shard_turns", [1, 40, 1_000_000])
def test_nodes_match_a_plain_tree(spark, shard_turns):
    conversations = random_conversations(shard_turns)
    rows = spark.createDataFrame(rows_of(conversations), SCHEMA).withColumns({"path": F.lit(1), "n": F.lit("x"), "a": F.lit(0)})
    got = tree.prefix_tree(tree.turn_sequences(rows), shard_turns)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert Counter(map(tuple, got.collect())) == expected(conversations)


def test_one_long_beginning_shared_by_all(spark):
    start = [("user", f"turn {i}") for i in range(70)]
    conversations = {c: start + [("user", str(c % 30)), ("user", "end")] for c in range(60)} | {99: start[:40]}
    got = tree.prefix_tree(tree.turn_sequences(spark.createDataFrame(rows_of(conversations), SCHEMA)), 200)
    assert Counter(map(tuple, got.collect())) == expected(conversations)


def test_odd_rows_and_empty_table(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (None, 0, "user", "no id"), (2, 0, "", ""), (2, 1, "b", "x"), (2, 1, "b", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    want = {1: [("", ""), ("b", "x")], 2: [("", ""), ("b", "x"), ("b", "x")]}
    assert Counter(map(tuple, tree.conversation_tree(table).collect())) == expected(want)
    assert tree.conversation_tree(table.limit(0)).collect() == []


def test_conversations_without_turns_end_at_the_root(spark):
    sequences = tree.turn_sequences(spark.createDataFrame([(5, 0, "u", "a"), (3, 0, "u", "b"), (4, 0, "u", "b")], SCHEMA))
    sequences = sequences.withColumn("turns", F.when(F.col("conv_id") == 5, F.slice("turns", 1, 0)).otherwise(F.col("turns")))
    assert Counter(map(tuple, tree.prefix_tree(sequences).collect())) == expected({5: [], 3: [("u", "b")], 4: [("u", "b")]})


def test_many_equal_conversations_have_one_digest(spark, monkeypatch):
    monkeypatch.setattr(tree, "PIECE_BITS", 2)
    conversations = {c: [("u", "same")] for c in range(-7, 95)}
    rows = spark.createDataFrame(rows_of(conversations), SCHEMA)
    assert Counter(map(tuple, tree.conversation_tree(rows).collect())) == expected(conversations)


def test_trie_finds_its_sequences_only():
    rng = random.Random(4)
    sequences = sorted({tuple(rng.randrange(30) for _ in range(rng.randint(0, 6))) for _ in range(400)}, key=lambda s: -len(s))
    flat, number = np.unique([t for s in sequences for t in s], return_inverse=True)
    length = np.array([len(s) for s in sequences])
    trie, code = tree.packed_trie(number, np.cumsum(length) - length, length)
    prefixes = {s[:d] for s in sequences for d in range(len(s) + 1)}
    nodes = {(): 0}
    for prefix in sorted(prefixes, key=len):
        for t in range(len(flat)):
            node = int(trie.step(np.array([nodes[prefix]]), code[[t]])[0])
            longer = (*prefix, int(flat[t]))
            assert (node >= 0) == (longer in prefixes)
            if node >= 0:
                nodes[longer] = node
    assert len(set(nodes.values())) == len(prefixes) == (trie.check >= 0).sum()
