"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import math

import numpy as np

from roadrisk.llm.near_vectors import PolytopeSpec, hadamard, near_vector_groups
from test_near_duplicates import reachable

SCHEMA = "vec_id bigint, embedding array<float>, label int, unit string"


def test_hadamard_keeps_lengths():
    x = np.random.default_rng(0).normal(size=(5, 32))
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))
    assert np.allclose(hadamard(hadamard(x)), x)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 64))
    sizes = [60, 1, 2, 3, 1, 1, 5, 1, 9, 1, 1, 2]
    x = np.concatenate([c + rng.normal(size=(n, 64)) * 0.17 for c, n in zip(centres, sizes)]).astype(np.float32)
    x[3] = x[2] * 7
    x[4] = x[2]
    labels = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(x, labels))]
    n = len(rows)
    odd = [None, [], [0.0] * 64, [math.nan] * 64, [None] + [1.0] * 63, [math.inf] + [1.0] * 63, [1.0, 1.0]]
    rows += [(n + i, v, 0, None) for i, v in enumerate(odd)] + [(n + 90, x[0].tolist(), None, None)]
    got = {
        r.vec_id: r
        for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA), PolytopeSpec(tile_rows=16)).collect()
    }
    units = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    expected = reachable([r[0] for r in rows], np.argwhere(near).tolist())
    assert {k: r.component_id for k, r in got.items()} == expected
    assert {k: r.n_links for k, r in got.items()} == {r[0]: int(near[r[0]].sum()) if r[0] < n else 0 for r in rows}
    assert all(r.kept == (r.component_id == k) for k, r in got.items())


def test_no_vectors(spark):
    assert near_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []
