"""Prefix nodes against a trie built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candor.llm import conversation_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
    for prefix in members:
        if prefix:
            children[prefix[:-1]].add(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
    return Counter(
        (min(members[p])[0], len(p), min(members[p[:-1]])[0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c, ends in sorted(members[p]) if ends).encode()).hexdigest()) for p in members)


@pytest.mark.parametrize("shard_turns", [1 << 20, 40])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    # Invented turns: few different ones, so that many conversations share their beginnings.
    rng = random.Random(shard_turns)
    turn = [(role, text) for role in ("user", "assistant", None) for text in ("a", "bé", "", None)]
    conversations = [(i, [rng.choice(turn[:rng.choice([2, 12])]) for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for i in range(300)]
    conversations += [(i, [("user", "the same question"), ("assistant", "the same answer")]) for i in range(1000, 1300)]
    conversations += [(5, []), (5, [("user", "a")]), (7000, [("user", "x" * 100_000)] * 300)]
    frame = spark.createDataFrame([*conversations, (None, [("user", "a")])], TURNS)
    found = conversation_trie.prefix_nodes(frame, shard_turns)
    assert Counter(tuple(r) for r in found.collect()) == plain_nodes(conversations)


def test_turns_come_in_order_with_nulls_first(spark):
    # Invented turns.
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (None, 1, "user", "z")]
    out = conversation_trie.in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in out] == [(1, [("", "a"), ("user", ""), ("user", "b"), ("user", "c")])]


def test_no_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []


def test_middle_comes_before_its_halves():
    order = list(conversation_trie.middle_first(7))
    assert order[0] == 3 and sorted(order) == list(range(7))


def test_extra_columns_are_ignored(spark):
    frame = spark.createDataFrame([(1, [("user", "a")])], TURNS).withColumns({"shard": F.lit("x"), "codes": F.lit(1)})
    assert conversation_trie.prefix_nodes(frame).count() == 2
