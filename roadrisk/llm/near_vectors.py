"""Near-duplicate embeddings: cross-polytope hashing with multiprobe buckets and exact checks.

A vector is rotated by sign flips and fast Hadamard transforms; the axis it lies
closest to, with its sign, is its hash.  A bucket joins two such hashes.  Every
vector enters its own bucket and the two next likely ones of each table.  Pairs
that share a bucket are compared by cosine in double precision.

A bucket of any size is dealt out in tiles: blocks of its members against each
other.  A tile sends on link counts and one spanning edge per linked vector,
never its pairs, and a pair that meets in several buckets counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.tables import read_table, staged


@dataclass(frozen=True)
class PolytopeSpec:
    """Cosine that links, number of hash tables, members per tile side, and the seed of the rotations.

    In 64 dimensions ten tables find more than 99.9 % of the pairs at a cosine of 0.93.
    """

    cosine: float = 0.93
    tables: int = 10
    tile_rows: int = 512
    seed: int = 5


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, size) / np.sqrt(size)


def _nearest_axes(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the two closest signed axes after a random rotation, and how much worse the second is."""
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    size = np.abs(x)
    rows = np.arange(len(x))
    first = size.argmax(axis=1)
    best = size[rows, first]
    size[rows, first] = -1
    second = size.argmax(axis=1)
    codes = np.stack([2 * a + (x[rows, a] < 0) for a in (first, second)], axis=1)
    return codes, best - size[rows, second]


def bucket_codes(units: np.ndarray, spec: PolytopeSpec) -> np.ndarray:
    """``(rows, tables * 3)`` bucket numbers of unit vectors: per table their own and the two next likely."""
    width = max(2, 1 << int(units.shape[1] - 1).bit_length())
    padded = np.zeros((len(units), width))
    padded[:, : units.shape[1]] = units
    out = []
    for table in range(spec.tables):
        rng = np.random.default_rng([spec.seed, table])
        (a, _), (b, _) = _nearest_axes(padded, rng), _nearest_axes(padded, rng)
        for i, j in ((0, 0), (0, 1), (1, 0)):
            out.append((table * 2 * width + a[:, i]) * 2 * width + b[:, j])
    return np.stack(out, axis=1).astype(np.int64)


def _unit_vectors(vectors: DataFrame, spec: PolytopeSpec) -> DataFrame:
    """``(vec_id, label, unit, codes)`` of the vectors that can link with others."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["embedding"].map(len)):
                x = np.stack(same["embedding"].to_numpy()).astype(np.float64)
                scale = np.abs(x).max(axis=1, keepdims=True)
                x = x / scale
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                yield pd.DataFrame(
                    {"vec_id": same["vec_id"], "label": same["label"], "unit": list(x), "codes": list(bucket_codes(x, spec))}
                )

    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", F.col("label").cast("string"), F.col("embedding").cast("array<double>")).where(
        F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )
    return usable.mapInPandas(hashed, "vec_id bigint, label string, unit array<double>, codes array<bigint>")


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lowest row reachable from each of ``size`` rows over the links ``a - b``."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, a, lowest[b])
        np.minimum.at(lowest, b, lowest[a])
        lowest = lowest[lowest]
        if np.array_equal(before, lowest):
            return lowest


def _compared(frame: pd.DataFrame, spec: PolytopeSpec) -> pd.DataFrame:
    """Link counts and spanning edges within the tiles of ``frame``, which is sorted by tile."""
    keys = frame[["bucket", "tile_a", "tile_b", "label", "size"]]
    tile = (keys != keys.shift()).any(axis=1).cumsum().to_numpy()
    units, codes = np.stack(frame["unit"].to_numpy()), np.stack(frame["codes"].to_numpy())
    block, crossed = frame["block"].to_numpy(), (frame["tile_a"] != frame["tile_b"]).to_numpy()
    bucket, ids = frame["bucket"].to_numpy(), frame["vec_id"].to_numpy()
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(1, len(frame)):
        a = np.flatnonzero(tile[:-step] == tile[step:])
        if not len(a):
            break
        b = a + step
        fits = ~crossed[a] | (block[a] != block[b])
        a, b = a[fits], b[fits]
        near = np.einsum("ij,ij->i", units[a], units[b]) >= spec.cosine
        a, b = a[near], b[near]
        first = np.ones(len(a), bool)
        for at in range(0, codes.shape[1], 3):
            mine, other = codes[a, at : at + 3], codes[b, at : at + 3]
            shared = np.where((mine[:, :, None] == other[:, None, :]).any(axis=2), mine, np.iinfo(np.int64).max)
            first &= shared.min(axis=1) >= bucket[a]
        links.append((a[first], b[first]))
    a, b = (np.concatenate(x) if links else np.zeros(0, np.int64) for x in (zip(*links) if links else ((), ())))
    counts = np.bincount(np.concatenate([a, b]), minlength=len(frame))
    linked = np.flatnonzero(counts)
    root = _components(len(frame), a, b)
    return pd.DataFrame({"vec_id": ids[linked], "n_links": counts[linked], "neighbour": ids[root[linked]]})


def _links(hashed: DataFrame, spec: PolytopeSpec) -> DataFrame:
    """``(vec_id, n_links, neighbour)``: partial link counts of vectors and edges that span their components."""
    keys = ["label", "size", "bucket"]
    entries = hashed.select("vec_id", "label", F.size("unit").alias("size"), F.explode("codes").alias("bucket"))
    tiles = F.ceil(F.col("members") / spec.tile_rows).cast("int")
    shared = entries.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1").withColumn("tiles", tiles)
    block = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = (
        entries.join(shared, keys)
        .select("vec_id", *keys, block.alias("block"), partner.alias("partner"))
        .withColumns({"tile_a": F.least("block", "partner"), "tile_b": F.greatest("block", "partner")})
        .join(hashed.select("vec_id", "unit", "codes"), "vec_id")
    )
    tile = [*keys, "tile_a", "tile_b"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A tile may run over the end of a frame; it is held back until it is whole."""
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (frame[tile] == frame[tile].iloc[-1]).all(axis=1).to_numpy()
            rest, whole = frame[last].reset_index(drop=True), frame[~last].reset_index(drop=True)
            if len(whole):
                yield _compared(whole, spec)
        if rest is not None:
            yield _compared(rest, spec)

    return (
        dealt.repartition(*tile)
        .sortWithinPartitions(*tile, "vec_id")
        .mapInPandas(compare, "vec_id bigint, n_links bigint, neighbour bigint")
    )


def near_vector_groups(vectors: DataFrame, spec: PolytopeSpec = PolytopeSpec()) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per vector.

    ``vectors`` needs ``vec_id`` (unique, not null), ``embedding`` and ``label``;
    other columns are ignored.  Only vectors with equal labels are compared.  A
    vector without a label, or one that is null, empty, all zero or holds a null
    or non-finite number, links with nothing, as do vectors of different lengths.
    ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks that vector.
    """
    hashed = staged(_unit_vectors(vectors, spec), "unit-vectors")
    links = staged(_links(hashed, spec), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    found = connected_components(links, "vec_id", "neighbour").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("bigint"))
        .join(counts, "vec_id", "left")
        .join(found, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole ``embeddings`` table."""
    return near_vector_groups(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
