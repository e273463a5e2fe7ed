"""Hard negatives against a search over all pairs, on vectors invented for the tests."""

from __future__ import annotations

import numpy as np

from roadrisk.llm.hard_negatives import MiningSpec, mine_hard_negatives, spanning_tree

SCHEMA = "vec_id bigint, label int, vector array<bigint>, score string"


def by_brute_force(rows: list, anchors: list) -> set:
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    anchors = {r[0]: r for r in anchors if r in rows}.values()
    out = set()
    for i, label, v, _ in anchors:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w, _ in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fits, 1)}
    return out


def mined(spark, rows: list, anchors: list, **spec) -> list[tuple]:
    frames = [spark.createDataFrame(x, SCHEMA) for x in (rows, anchors)]
    return [tuple(r) for r in mine_hard_negatives(*frames, MiningSpec(**spec)).collect()]


def test_equals_a_search_over_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.integers(-90, 90, (6, 8))
    # Close groups, so that the bounds rule vectors out, with ties and copies under other ids.
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.integers(-4, 5, 8)).tolist(), "x") for i in range(600)]
    rows += [(1000 + i, i % 4, rows[0][2], None) for i in range(200)]
    rows += [(2000, None, rows[0][2], ""), (2001, 1, None, ""), (2002, 1, [1, None], ""), (2003, 1, [5, 5], ""), (2004, 2, [5, 4], "")]
    rows += [(3000 + i, i % 2, [(1 << 26) + i] * 8, "") for i in range(8)]
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] > 1990]
    got = mined(spark, rows, [*anchors, anchors[0]], tree_anchors=16, block_rows=64)
    assert set(got) == by_brute_force(rows, anchors)
    assert len(got) == len(set(got)) > 500


def test_empty_tables_and_lonely_anchors(spark):
    assert mined(spark, [], []) == []
    assert mined(spark, [(1, 1, [3], ""), (2, 2, [3], "")], [(1, 1, [3], "")]) == []


def test_spanning_tree_is_minimal():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [5.0]])
    order, parents, edges = spanning_tree(points)
    assert sorted(order) == [0, 1, 2, 3, 4]
    assert (parents[1:] < np.arange(1, 5)).all()
    assert np.allclose(np.abs(points[order[1:], 0] - points[order[parents[1:]], 0]), edges[1:])
    assert edges.sum() == 11
