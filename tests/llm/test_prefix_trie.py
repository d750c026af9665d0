"""The prefix trie against one built from every beginning of every conversation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from txnrisk.llm import prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
    return Counter(
        (
            min(ids),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(ids),
            len(children[path]),
            leaves[path],
            saved[path],
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
        for path, ids in members.items()
    )


@pytest.mark.parametrize("part_bytes", [prefix_trie.PART_BYTES, 2000])
def test_trie_has_every_beginning(spark, monkeypatch, part_bytes):
    """Made-up conversations of few different turns, a third of them alike, in one partition and in many."""
    monkeypatch.setattr(prefix_trie, "PART_BYTES", part_bytes)
    rng = random.Random(5)
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), (None, None), ("user", "long " * 9)]
    rows = [(i, rng.choices(turns, k=rng.randint(0, 7))) for i in range(150)]
    rows += [(i, turns[:4]) for i in range(1000, 1075)] + [(7, None), (7, []), (9, turns * 30), (-3, turns * 30 + turns[:1])]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert Counter(map(tuple, found.collect())) == plain_trie(rows)


def test_conversations_without_ids_and_none_at_all(spark):
    rows = spark.createDataFrame([(None, [("user", "lost")]), (4, [])], TURNS)
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in prefix_trie.prefix_trie(rows).collect()] == [(4, 0, 1, 1)]
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, None, "first", 0), (1, 1, "user", None, 0), (1, 2, "user", "a", 0), (1, 2, "user", "a", 0), (None, 0, "user", "no id", 0)]
    gathered = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns int")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in gathered] == [(1, [("", "first"), ("user", ""), ("user", "a"), ("user", "a"), ("user", "b")])]
