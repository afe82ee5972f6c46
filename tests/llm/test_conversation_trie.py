"""The trie of conversations against a plain computation, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from partnerkit.llm.conversation_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn int, role string, text string, range int, key string"


def chats() -> list[tuple]:
    """Conversations that share beginnings, many equal ones, two long ones, repeated rows, nulls."""
    rng, rows = random.Random(4), []
    for conv in range(300):
        rows += [(conv, turn, rng.choice(["user", None]), rng.choice(["é", "hello", "", None]), 1, "x") for turn in range(rng.randint(1, 5))]
    rows += [(conv, turn, "user", f"same {turn}", None, None) for conv in range(400, 460) for turn in range(3)]
    rows += [(conv, turn, "user", f"long {turn}", 1, "x") for conv in (900, 901) for turn in range(70)]
    return [*rows, rows[3], (901, None, "user", "first of all", 1, "x"), (None, 1, "user", "no id", 1, "x"), (-7, 2, None, "é", 1, "x")]


def plain_trie(rows: list[tuple]) -> Counter:
    turns, nodes, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv, said in turns.items():
        path = tuple(t[2:] for t in sorted(said))
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append((conv, depth == len(path)))
    leaves, saved = {}, {}
    for path in sorted(nodes, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(nodes[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        if path:
            below[path[:-1]].append(path)
    return Counter((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members), len(below[path]), leaves[path],
                    saved[path], hashlib.sha256(",".join(str(c) for c, end in sorted(members) if end).encode()).hexdigest())
                   for path, members in nodes.items())


@pytest.mark.parametrize("turns_per_range", [25, 400, 1 << 20])  # many nodes in several ranges, some, none
def test_trie_matches_a_plain_one(spark, turns_per_range):
    rows = chats()
    got = prefix_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA)), turns_per_range)
    assert Counter(map(tuple, got.collect())) == plain_trie(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    some = turn_sequences(spark.createDataFrame(chats()[:1], SCHEMA))
    silent = some.select(F.explode(F.array(F.lit(3).cast("long"), F.lit(10).cast("long"))).alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    assert [tuple(r) for r in prefix_trie(silent).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,10").hexdigest())]
    assert prefix_trie(some.limit(0)).collect() == []
