"""Toxicity scores: accuracy on unseen texts, disguised insults, and odd rows."""

from __future__ import annotations

import random

import pytest

from roadrisk.llm.toxicity import KernelSpec, score_texts

# Invented insults and filler words, made up for the test.
INSULTS = ["grobnik", "flarpoid", "zugwump"]


def made_up_corpus():
    rng = random.Random(4)
    syllables = ["ta", "mi", "ron", "sel", "dur", "pa", "ken", "lo", "vi", "est"]
    filler = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 3]))) for _ in range(400)]
    rows = []
    for i in range(600):
        words = rng.choices(filler, k=rng.choice([20, 80]))
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows, filler


def test_finds_insults_in_unseen_and_disguised_texts(spark):
    rows, filler = made_up_corpus()
    extra = [None, "", "\n \t", " ".join(filler * 40), "you G.r.o.b.n.i.k!", "such flarpoids", "a zugg-wump here", " ".join(filler[:30]), "you g r o b n i k", "x"]
    docs = spark.createDataFrame(
        [(i, t, "old") for i, t, _ in rows] + [(1000 + i, t, None) for i, t in enumerate(extra)],
        "doc_id bigint, text string, score string",
    )
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(1, None), (5000, 1)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score_texts(docs, labels).collect()}
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got.values())
    assert [got[i].predicted for i, _, _ in rows] == [y for _, _, y in rows]
    assert [got[1000 + i].predicted for i in range(len(extra))] == [0, 0, 0, 0, 1, 1, 1, 0, 1, 0]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_without_both_classes_nothing_is_toxic(spark, labels):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    scored = score_texts(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), KernelSpec())
    assert [r.predicted for r in scored.collect()] == [0, 0]
