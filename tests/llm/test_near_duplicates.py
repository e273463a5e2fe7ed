"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from roadrisk.llm.components import connected_components
from roadrisk.llm.near_duplicates import near_duplicate_groups

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def made_up_texts():
    """Random word texts with exact copies, small and larger edits, and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "straße", "日本"]
    texts = [None, "", " \n\t ", "one", "One", "one two three", "a b c"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([6, 60, 200]))
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 3, 5, 8):
            other = list(words)
            for _ in range(edits):
                other[rng.randrange(len(other))] = rng.choice(vocabulary)
            texts.append("\n".join(other).upper() if edits == 1 else "  ".join(other))
    chain = rng.choices(vocabulary, k=200)
    for i in range(30):
        chain[i * 6] = f"changed{i}"
        texts.append(" ".join(chain))
    rng.shuffle(texts)
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, bands string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    sets = [shingles(t) for t in texts]
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    expected = reachable(range(len(texts)), links)
    assert {k: r.n_shingles for k, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {k: r.component_id for k, r in got.items()} == expected
    assert all(r.kept == (r.component_id == k) for k, r in got.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "u bigint, v bigint"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}
    assert found.count() == len(got)
