"""The prefix trie against one built turn by turn, on conversations invented for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from roadrisk.llm.conversation_trie import TrieSpec, conversation_trie, gather_turns

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, depth string"


def by_hand(rows: list) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv, turns, _ in rows:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
        ends.setdefault(path, []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        text = ",".join(map(str, sorted(ends.get(node, []))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        out.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, rows: list, **spec) -> list[tuple]:
    return sorted((tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), TrieSpec(**spec)).collect()), key=str)


def test_equals_a_trie_built_turn_by_turn(spark):
    rng = random.Random(4)
    said = [("user", "hello there"), ("assistant", "hi\tyou two"), ("user", None), (None, "x"), ("user", "a\x0bb c")]
    rows = [(i, rng.choices(said, weights=[9, 3, 1, 1, 1], k=rng.randint(0, 5)), "x") for i in rng.sample(range(5000), 300)]
    # A hot conversation and one that continues it, more than a shard can hold, and one long conversation.
    rows += [(6000 + i, said[:2], "") for i in range(200)] + [(7000, said[:3], ""), (7001, said * 12, ""), (7002, None, "")]
    expected = by_hand(rows)
    assert built(spark, rows) == expected
    assert built(spark, rows, shard_turns=60, block_cells=30) == expected
    assert built(spark, rows, shard_turns=7, block_cells=1) == expected


def test_repeated_rows_and_empty_tables(spark):
    rows = [(3, [("user", "one two")], "")] * 2
    assert built(spark, rows) == by_hand(rows)
    assert built(spark, []) == []
    assert built(spark, [(1, [], "")]) == by_hand([(1, [], "")])


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, None, None), (1, 1, "a", "1"), (1, 1, "a", "0"), (2, 5, "c", None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got == {1: [("", ""), ("a", "0"), ("a", "1"), ("b", "2")], 2: [("c", "")]}
