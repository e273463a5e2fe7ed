"""Document fingerprints from content-defined chunks.

A gear hash rolls over a text, and a chunk ends where its upper bits are zero, so
boundaries depend on nearby bytes only and survive insertions elsewhere.  Below the
normal chunk size more bits must be zero than above it, which evens out the sizes.
The fingerprint is the set of chunk digests, each with its chunk's length; the share
of a text's length that another fingerprint also holds measures containment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.textarrays import byte_hashes, text_blocks

# Bytes that the rolling hash looks back.
WINDOW = 16
_GEAR = np.random.default_rng(31).integers(0, 1 << 32, 256, dtype=np.uint32)


@dataclass(frozen=True)
class ChunkSpec:
    """Smallest, normal and largest chunk in bytes, and the zero bits asked for below and above the normal size."""

    smallest: int = 8
    normal: int = 24
    largest: int = 256
    strict_bits: int = 5
    loose_bits: int = 3


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash over the last 16 bytes: each byte's random value, doubled once per step since."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    return rolled


def chunk_ends(data: np.ndarray, offsets: np.ndarray, spec: ChunkSpec) -> tuple[np.ndarray, np.ndarray]:
    """End of every chunk in order, and for each row the index of its first chunk (plus the total).

    The hash ahead of a row's start still covers bytes of the row before it, so the
    first 15 bytes of a row never end a chunk.
    """
    rolled = gear_hashes(data)
    places = np.flatnonzero(rolled < np.uint32(1 << (32 - spec.loose_bits)))
    strict = (rolled[places] < np.uint32(1 << (32 - spec.strict_bits))).tolist()
    row_places = np.searchsorted(places, offsets)
    places = (places + 1).tolist()
    ends: list[int] = []
    firsts = [0]
    for row, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        at, begin = start, start + WINDOW
        for k in range(row_places[row], row_places[row + 1]):
            place = places[k]
            while place - at > spec.largest:
                at += spec.largest
                ends.append(at)
            size = place - at
            if place >= begin and size >= spec.smallest and (size >= spec.normal or strict[k]):
                ends.append(place)
                at = place
        while stop - at > spec.largest:
            at += spec.largest
            ends.append(at)
        if stop > at:
            ends.append(stop)
        firsts.append(len(ends))
    return np.array(ends, np.int64), np.array(firsts)


def text_fingerprints(column: pa.Array, spec: ChunkSpec = ChunkSpec()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct chunk digests of each text and the total length in bytes behind each digest."""
    for _, _, data, offsets in text_blocks(column):
        ends, firsts = chunk_ends(data, offsets, spec)
        starts = np.concatenate([[0], ends[:-1]])
        digests, sizes = byte_hashes(data, starts, ends), ends - starts
        for a, b in zip(firsts[:-1], firsts[1:]):
            found, place = np.unique(digests[a:b], return_inverse=True)
            yield found, np.bincount(place, sizes[a:b], minlength=len(found)).astype(np.int64)


def containment(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Share of the first text's length whose chunks the second has too; an empty text is only in an empty one."""
    if not len(a[0]):
        return float(not len(b[0]))
    _, mine, other = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    return float(np.minimum(a[1][mine], b[1][other]).sum() / a[1].sum())


def written(fingerprint: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint as text: 16 hexadecimal digits per digest, ``:`` and its length, joined by commas."""
    return ",".join([f"{d:016x}:{n}" for d, n in zip(fingerprint[0].tolist(), fingerprint[1].tolist())])


def compare_texts(rows: DataFrame, text: str, others: dict[str, str], spec: ChunkSpec = ChunkSpec()) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    Adds ``fingerprint`` and, for each ``name: column`` of ``others``, ``<name>_fingerprint``
    and ``in_<name>``: how much of the text the other one contains, from 0 to 1.  The
    compared columns are left out of the result.  A null text counts as empty, and an
    empty one has an empty fingerprint.
    """
    columns = [text, *others.values()]
    added = ["fingerprint", *[x for name in others for x in (f"{name}_fingerprint", f"in_{name}")]]
    kept = [c for c in rows.columns if c not in columns and c not in added]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_fingerprints(batch.column(len(kept) + i), spec) for i in range(len(columns))]
            out: list[list] = [[] for _ in added]
            for own, *rest in zip(*texts):
                out[0].append(written(own))
                for i, other in enumerate(rest):
                    out[1 + 2 * i].append(written(other))
                    out[2 + 2 * i].append(containment(own, other))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, out)], names=[*kept, *added])

    types = {x: F.lit(0.0) if x.startswith("in_") else F.lit("") for x in added}
    schema = rows.select(*kept).withColumns(types).schema
    for field in schema:
        field.nullable = True
    return rows.select(*kept, *columns).mapInArrow(compare, schema)
