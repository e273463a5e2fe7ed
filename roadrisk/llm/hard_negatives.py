"""Hard negatives for contrastive training, found with the bounds of spanning trees over the anchors.

An anchor's positives are the vectors of its own label that score highest against it; a hard
negative has another label and scores almost as high as a positive, so both are searches for
the best scores within a window.

Anchors are dealt into trees whose edges join near neighbours.  If an edge from parent to child
is ``d`` long, the child's score with a vector ``x`` lies within ``d * |x|`` of the parent's.
Only vectors whose bounds overlap a window of the child, and could still enter its best, are
scored again.  Bounds widen from edge to edge until a score is known exactly.

Vectors are packed in blocks, and every block meets every tree once.  A task keeps the best of
each window over all its blocks and passes on nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.tables import staged

NONE = -(1 << 62)


@dataclass(frozen=True)
class MiningSpec:
    """Positives per anchor, negatives per positive, and the window of negatives in hundredths of the positive's score.

    ``tree_anchors`` and ``block_rows`` bound what a task holds at a time.
    """

    positives: int = 5
    negatives: int = 5
    lowest: int = 80
    highest: int = 100
    tree_anchors: int = 512
    block_rows: int = 2048


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: rows in an order that puts parents first, their parents' places in it, and edge lengths."""
    order, parents, edges = np.zeros(len(points), np.int64), np.full(len(points), -1), np.zeros(len(points))
    nearest, distance = np.zeros(len(points), np.int64), np.linalg.norm(points - points[0], axis=1)
    distance[0] = np.inf
    for place in range(1, len(points)):
        row = int(distance.argmin())
        order[place], parents[place], edges[place] = row, nearest[row], distance[row]
        fresh = np.linalg.norm(points - points[row], axis=1)
        closer = (fresh < distance) & np.isfinite(distance)
        nearest[closer], distance[closer] = place, fresh[closer]
        distance[row] = np.inf
    return order, parents, edges


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that can be scored."""
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).where(whole)


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal length packed by the thousands."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(same), rows):
                    part = same.iloc[at : at + rows]
                    packed = [part[c].to_numpy(np.int64).tobytes() for c in ("vec_id", "label")]
                    yield pd.DataFrame([[size, *packed, np.concatenate(part["vector"].to_numpy()).astype("<i8").tobytes()]],
                                       columns=["size", "ids", "labels", "vectors"])

    return vectors.mapInPandas(pack, "size int, ids binary, labels binary, vectors binary")


def _trees(anchors: DataFrame, per_tree: int) -> DataFrame:
    """Anchors with ``lows`` and ``highs`` (the ends of their windows) packed as spanning trees of bounded size."""
    trees = 1 + anchors.count() // per_tree

    def span(frame: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(frame["vector"].to_numpy()).astype(np.float64)
        order, parents, edges = spanning_tree(points)
        frame = frame.iloc[order]
        windows = frame["lows"].map(len).max()
        # Anchors with fewer windows get some that nothing can enter.
        ends = [
            np.stack([np.append(x, [empty] * (windows - len(x))) for x in frame[name]]).astype("<i8").tobytes()
            for name, empty in (("lows", 1), ("highs", 0))
        ]
        return pd.DataFrame(
            {
                "tree": [f"{points.shape[1]}-{frame['tree'].iloc[0]}"],
                "tree_size": [points.shape[1]],
                **{f"tree_{c}": [frame[n].to_numpy(np.int64).tobytes()] for c, n in (("ids", "vec_id"), ("labels", "label"))},
                "tree_vectors": [np.concatenate(frame["vector"].to_numpy()).astype("<i8").tobytes()],
                "parents": [parents.astype("<i8").tobytes()],
                "edges": [edges.tobytes()],
                "lows": [ends[0]],
                "highs": [ends[1]],
            }
        )

    return (
        anchors.withColumns({"tree": F.pmod(F.xxhash64("vec_id"), F.lit(trees)), "size": F.size("vector")})
        .groupBy("size", "tree")
        .applyInPandas(
            span,
            "tree string, tree_size int, tree_ids binary, tree_labels binary, tree_vectors binary, "
            "parents binary, edges binary, lows binary, highs binary",
        )
    )


class _Best:
    """The best scores met so far in every window of a tree's anchors."""

    def __init__(self, row: dict, keep: int, same_label: bool):
        self.ids, self.labels, self.parents = (np.frombuffer(row[c], "<i8") for c in ("tree_ids", "tree_labels", "parents"))
        anchors = len(self.ids)
        self.vectors = np.frombuffer(row["tree_vectors"], "<i8").reshape(anchors, row["tree_size"])
        self.edges = np.frombuffer(row["edges"])
        self.lows, self.highs = (np.frombuffer(row[c], "<i8").reshape(anchors, -1).copy() for c in ("lows", "highs"))
        self.keep, self.same_label = keep, same_label
        self.scores = np.full((*self.lows.shape, keep), NONE)
        self.found = np.full((*self.lows.shape, keep), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search one block of vectors for all anchors, parents first."""
        largest = [float(np.abs(x).max(initial=0)) for x in (vectors, self.vectors)]
        reach = largest[0] * largest[1] * vectors.shape[1]
        # Floating-point products of whole numbers are exact up to these bounds.
        kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        vectors, anchors = vectors.astype(kind), self.vectors.astype(kind)
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        centres = np.zeros((len(self.ids), len(ids)))
        widths = np.zeros((len(self.ids), len(ids)))
        for a, parent in enumerate(self.parents.tolist()):
            if parent < 0 or kind is np.int64:
                rows = np.arange(len(ids))
            else:
                centres[a] = centres[parent]
                widths[a] = widths[parent] + self.edges[a] * norms * (1 + 1e-9)
                fits = (labels == self.labels[a]) == self.same_label
                fits &= centres[a] + widths[a] + 0.5 >= self.lows[a].min()
                fits &= centres[a] - widths[a] - 0.5 <= self.highs[a].max()
                rows = np.flatnonzero(fits)
            scores = (vectors @ anchors[a])[rows] if 4 * len(rows) > len(ids) else vectors[rows] @ anchors[a]
            centres[a, rows], widths[a, rows] = scores, 0
            wanted = ((labels[rows] == self.labels[a]) == self.same_label) & (ids[rows] != self.ids[a])
            self._enter(a, scores[wanted].astype(np.int64), ids[rows[wanted]])

    def _enter(self, a: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for w in range(self.lows.shape[1]):
            inside = np.flatnonzero((scores >= self.lows[a, w]) & (scores <= self.highs[a, w]))
            if not len(inside):
                continue
            if len(inside) > self.keep:
                least = np.partition(scores[inside], -self.keep)[-self.keep]
                inside = inside[scores[inside] >= least]
            both = np.append(self.scores[a, w], scores[inside]), np.append(self.found[a, w], ids[inside])
            best = np.lexsort((both[1], -both[0]))[: self.keep]
            self.scores[a, w], self.found[a, w] = both[0][best], both[1][best]
            # A full window takes nothing below its last score any more.
            self.lows[a, w] = max(self.lows[a, w], self.scores[a, w, -1])

    def rows(self) -> pa.RecordBatch:
        a, w, k = np.nonzero(self.scores > NONE)
        columns = [self.ids[a], w.astype(np.int32), self.found[a, w, k], self.scores[a, w, k]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "window", "vec_id", "score"])


def best_in_windows(blocks: DataFrame, trees: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """``(anchor_id, window, vec_id, score, rank)``: the best ``keep`` vectors of every anchor's windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[str, _Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                best = state.get(row["tree"]) or state.setdefault(row["tree"], _Best(row, keep, same_label))
                ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
                best.add(ids, labels, np.frombuffer(row["vectors"], "<i8").reshape(len(ids), row["size"]))
        for best in state.values():
            yield best.rows()

    # Packed blocks of all vectors against packed blocks of the anchors, which are the stated query set.
    pairs = blocks.crossJoin(trees).where("size = tree_size")
    found = pairs.mapInArrow(search, "anchor_id bigint, window int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, spec: MiningSpec = MiningSpec()) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor and positive.

    Both tables need ``vec_id``, a whole-number ``label`` and ``vector``, an array of whole
    numbers; other columns are ignored.  Scores are inner products.  Higher scores come
    first, equal ones by the smaller id.  Rows with a null id, label, vector or component
    take no part, and vectors of different lengths are not compared.  A repeated row of
    ``vectors`` may be found twice; a repeated anchor counts once.  An anchor without
    positives, or a positive without negatives in its window, gives no row.
    """
    blocks = staged(_blocks(_usable(vectors), spec.block_rows), "vector-blocks")
    asked = staged(_usable(anchors).dropDuplicates(["vec_id"]), "anchors")
    anywhere = asked.withColumns(
        {"lows": F.array(F.lit(NONE + 1).cast("bigint")), "highs": F.array(F.lit(-NONE).cast("bigint"))}
    )
    near = best_in_windows(blocks, _trees(anywhere, spec.tree_anchors), spec.positives, same_label=True)
    positives = staged(near.select("anchor_id", "rank", "vec_id", "score"), "positives")
    # Windows in hundredths: the low end is rounded up, the high end down.
    listed = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    windows = listed.select(
        F.col("anchor_id").alias("vec_id"),
        F.transform("found", lambda p: F.ceil(p["score"] * spec.lowest / F.lit(100).cast("decimal(3,0)"))).cast("array<bigint>").alias("lows"),
        F.transform("found", lambda p: F.floor(p["score"] * spec.highest / F.lit(100).cast("decimal(3,0)"))).cast("array<bigint>").alias("highs"),
    )
    negatives = best_in_windows(
        blocks, _trees(asked.join(windows, "vec_id"), spec.tree_anchors), spec.negatives, same_label=False
    )
    own = positives.select(
        "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return negatives.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
