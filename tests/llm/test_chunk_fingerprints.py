"""Chunk fingerprints: the same at any place, robust to edits, and right about containment."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from roadrisk.llm.chunk_fingerprints import ChunkSpec, chunk_ends, compare_texts, containment, text_fingerprints
from roadrisk.llm.textarrays import text_buffers


def random_text(rng, size):
    return "".join(rng.choices("abcdefgh éß日\n", k=size))


def test_chunks_cover_each_text_within_the_sizes():
    rng, spec = random.Random(0), ChunkSpec()
    texts = [random_text(rng, n) for n in (0, 1, 7, 100, 5000)] + ["a" * 2000, ""]
    data, offsets = text_buffers(pa.array(texts))
    ends, firsts = chunk_ends(data, offsets, spec)
    assert set(offsets[1:]) - {0} <= set(ends.tolist())
    assert np.diff(np.r_[0, ends]).max() <= spec.largest and (np.diff(ends) > 0).all()
    assert firsts[-1] == len(ends) and [b - a for a, b in zip(firsts, firsts[1:])][0] == 0


def test_containment_follows_the_shared_part():
    rng = random.Random(1)
    a, b, c = (random_text(rng, 20_000) for _ in range(3))
    texts = [a, a, b, a[:10_000] + b[:10_000], "inserted " + a, a[:5000] + "x" + a[5000:], c, "", None]
    found = list(text_fingerprints(pa.array(texts)))
    near = [containment(found[0], x) for x in found]
    assert near[1] == 1 and near[2] < 0.01 and abs(near[3] - 0.5) < 0.02
    assert near[4] > 0.99 and near[5] > 0.99 and near[6] < 0.01 and near[7] == 0
    assert containment(found[7], found[8]) == 1 and containment(found[7], found[0]) == 0


def test_equal_texts_have_equal_fingerprints_in_a_table(spark):
    rng = random.Random(2)
    texts = [random_text(rng, n) for n in (3, 30, 300, 3000)] * 2 + [None, ""]
    rows = [(i, t, texts[i - 1], "old") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, other string, fingerprint string").repartition(3)
    got = {r.doc_id: r for r in compare_texts(table, "text", {"other": "other"}).collect()}
    assert [got[i].fingerprint for i in range(4)] == [got[i].fingerprint for i in range(4, 8)]
    assert len({r.fingerprint for r in got.values()}) == 5 and got[8].fingerprint == got[9].fingerprint == ""
    assert all(got[i].other_fingerprint == got[i - 1].fingerprint for i in range(1, 10))
