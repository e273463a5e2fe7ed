"""Language-model scores: exact base scores, a proper distribution, and gains on unseen texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from roadrisk.llm.language_model import InterpolationSpec, score_texts

SCHEMA = "doc_id bigint, text string, training boolean, score int"


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_counts_equal_plain_ones_and_pairs_help(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["É", "Straße"]
    follows = {w: rng.choices(words, k=3) for w in words}
    rows = []
    for i in range(400):
        text = [rng.choice(words)]
        for _ in range(rng.choice([0, 5, 80])):
            text.append(rng.choice(follows[text[-1]]) if rng.random() < 0.9 else f"new{rng.randrange(10**6)}")
            follows.setdefault(text[-1], words)
        rows.append((i, rng.choice([" ", "\n\t"]).join(text).upper() if i % 7 == 0 else " ".join(text), i % 10 != 0, 0))
    rows += [(900, None, True, 0), (901, "", False, 0), (902, rows[1][1], False, 0)]
    spec = InterpolationSpec(block_bytes=2000)
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), spec).collect()}
    counts = Counter(t for _, text, training, _ in rows if training for t in tokens(text))
    total = sum(counts.values())
    for i, text, _, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    unseen = [got[i] for i, text, training, _ in rows if not training and len(tokens(text)) > 20]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_small_tables(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = score_texts(spark.createDataFrame([(1, "a b", False, 0)], SCHEMA)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_repeated_rows_are_scored_each_time(spark):
    rows = [(5, "one two three", True, 0)] * 9 + [(5, "one two", False, 0)]
    got = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), InterpolationSpec(block_bytes=1)).collect()
    assert sorted(r.n_tokens for r in got) == [3] + [4] * 9
    assert {r.train_tokens for r in got} == {36} and {r.n_known for r in got} == {3, 4}
