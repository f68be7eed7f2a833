"""The prefix trie of conversations against one built node by node. All turns are made up."""

import hashlib
import random

import pytest

from telemask.llm import conversation_trie


def plain_trie(conversations):
    """conversations: id -> list of (role, text)"""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, savings = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = children.get(path, [])
        leaves[path] = sum(leaves[c] for c in own) or 1
        savings[path] = sum(savings[c] for c in own) + ((len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children.get(path, [])), leaves[path], savings[path],
                   hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path)).encode()).hexdigest())
                  for path, ids in members.items())


def found(spark, conversations):
    rows = [(c, i, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    trie = conversation_trie.prefix_trie(conversation_trie.turn_sequences(turns))
    return sorted(tuple(r) for r in trie.collect())


def conversations(seed, n, copies):
    pick, out = random.Random(seed), {}
    for i in range(n):
        out[pick.randrange(10**6) * 1000 + i] = [(pick.choice(["user", "bot", ""]), pick.choice(["", "hi", "é", "go on"])) for _ in range(pick.choice([1, 2, 3, 9, 17]))]
    out |= {5 * i: [("user", "hi"), ("bot", "é")] for i in range(copies)}
    return out


@pytest.mark.parametrize("shards", [1, 4, 40])
@pytest.mark.parametrize("seed,n,copies", [(1, 60, 0), (2, 150, 70), (3, 1, 90)])
def test_trie_matches_a_plain_one(spark, monkeypatch, shards, seed, n, copies):
    made = conversations(seed, n, copies)
    made[-7] = [("user", "hi")] * 40
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", max(1, sum(map(len, made.values())) // shards))
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert found(spark, made) == plain_trie(made)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_turnless_and_empty(spark):
    kind = "conv_id long, turns array<struct<a: long, b: long, cost: long>>"
    empty = hashlib.sha256(b"3,20").hexdigest()
    assert [tuple(r) for r in conversation_trie.prefix_trie(spark.createDataFrame([(20, []), (3, [])], kind)).collect()] == [(3, 0, None, 2, 0, 1, 0, empty)]
    assert conversation_trie.prefix_trie(spark.createDataFrame([], kind)).count() == 0


def test_equal_turn_numbers_and_null_turns(spark):
    rows = [(1, None, "user", "a"), (1, 0, "bot", "b"), (2, 0, "bot", "b"), (2, None, "user", "a")]
    trie = conversation_trie.prefix_trie(conversation_trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert sorted((r.depth, r.n_convs) for r in trie.collect()) == [(0, 2), (1, 2), (2, 2)]
