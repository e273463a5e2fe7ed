"""Near-duplicate documents: MinHash signatures, banding, verification on full sets, components.

A document is the set of its distinct word shingles.  Documents with equal sets
form one class and are handled once.  Classes that agree on all rows of at least
one band of their MinHash signature are candidates.  A candidate pair whose
signatures agree well enough is linked if the similarity of the two full sets
reaches the threshold.

Candidates within a band's bucket are not expanded into all pairs.  Every class
is first compared with the smallest class that it meets in any bucket.  Then, in
each bucket, the members outside the largest component so far are compared with
all members of other components.  Any link that is not tested joins two documents that are
connected already, so the components are those of all candidate pairs, while
the work for a bucket of copies stays in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.components import connected_components
from roadrisk.llm.tables import read_table, staged
from roadrisk.llm.textarrays import mix, text_blocks, word_hashes

# Length of the set bitmap in a sketch, in 64-bit words.
BITMAP_WORDS = 32


@dataclass(frozen=True)
class MinHashSpec:
    """Shingle length in words, similarity in percent that links, and the banding.

    With 32 bands of 6 rows a pair at 85 % similarity shares no band with a
    probability of 3e-7; at 80 % it is 6e-5.
    """

    shingle_words: int = 5
    percent: int = 85
    bands: int = 32
    rows: int = 6
    seed: int = 11

    @property
    def words(self) -> int:
        """64-bit words that hold one bit of every signature row."""
        return -(-self.bands * self.rows // 64)

    @property
    def most_mismatches(self) -> int:
        """Signature rows that may differ in a pair worth verifying.

        Four bits of each row are compared.  The bound lies 5.5 standard deviations
        beyond what a pair at the threshold shows, so one in ten million such pairs
        exceeds it.
        """
        size, differ = self.bands * self.rows, (1 - self.percent / 100) * 15 / 16
        return min(size, int(size * differ + 5.5 * (size * differ * (1 - differ)) ** 0.5) + 1)


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter text is one shingle, no words are none."""
    for first, end, data, offsets in text_blocks(column):
        words, rows = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width if len(rolled) else 0):
            rolled = mix(rolled + words[k : k + len(rolled)])
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    whole = mix(whole + words[k : k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    """An Arrow list column with one entry per array."""
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def _signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minimum of every universal hash ``factor * x + shift`` over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        part = factors[:, None] * values[None, at : at + 2048] + shifts[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def shingle_profiles(docs: DataFrame, spec: MinHashSpec) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, bands, sketch)`` of each document's set.

    These are its size, 128-bit identity, band keys, and a sketch for comparing
    candidates: the size, four bits of every signature row, and a bitmap of the set.
    """
    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>"

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(spec.seed)
        size = spec.bands * spec.rows
        factors = rng.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        tags = np.arange(1, spec.bands + 1, dtype=np.uint64)
        for batch in batches:
            counts, sums, others, keys, sketches = [], [], [], [], []
            for shingles in _shingle_sets(batch.column(1), spec.shingle_words):
                counts.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                others.append(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                band = tags
                lowest = _signature(shingles, factors, shifts)
                planes = np.zeros((4, spec.words * 64), np.uint8)
                planes[:, :size] = (lowest >> np.arange(4, dtype=np.uint32)[:, None]) & np.uint32(1)
                bitmap = np.zeros(BITMAP_WORDS * 64, np.uint8)
                bitmap[shingles % np.uint64(len(bitmap))] = 1
                packed = [np.packbits(x, axis=-1).view(np.int64).ravel() for x in (planes, bitmap)]
                sketches.append(np.concatenate([[len(shingles)], *packed]).astype(np.int64))
                rows = lowest.astype(np.uint64).reshape(spec.bands, spec.rows)
                for k in range(spec.rows):
                    band = mix(band + rows[:, k])
                keys.append(band)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(others, np.uint64).view(np.int64)),
                    _lists([x.view(np.int64) for x in keys]),
                    _lists(sketches),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(profile, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(id, shingles)`` with the full shingle sets of the wanted documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.view(np.int64) for x in _shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found)], names=["id", "shingles"])

    # The wanted ids grow with the corpus, so they are never broadcast.
    chosen = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(wanted.hint("merge"), "id", "left_semi")
    return chosen.mapInArrow(sets, "id bigint, shingles array<bigint>")


def _worth_verifying(a: str, b: str, spec: MinHashSpec) -> Column:
    """Whether two sketches leave it open that the sets are similar enough.

    The signatures must agree well enough.  And every bit in which the bitmaps
    differ stands for at least one shingle that only one set has, of which a
    similar pair has few; this second test never rejects a similar pair.
    """
    differing = F.lit(0)
    for w in range(1, spec.words + 1):
        rows = F.col(a)[w].bitwiseXOR(F.col(b)[w])
        for plane in range(1, 4):
            at = plane * spec.words + w
            rows = rows.bitwiseOR(F.col(a)[at].bitwiseXOR(F.col(b)[at]))
        differing = differing + F.bit_count(rows)
    unshared = F.lit(0)
    for at in range(4 * spec.words + 1, 4 * spec.words + 1 + BITMAP_WORDS):
        unshared = unshared + F.bit_count(F.col(a)[at].bitwiseXOR(F.col(b)[at]))
    most = (F.col(a)[0] + F.col(b)[0]) * (100 - spec.percent)
    return (differing <= spec.most_mismatches) & (unshared * (100 + spec.percent) <= most)


def _verified(pairs: DataFrame, sets: DataFrame, spec: MinHashSpec) -> DataFrame:
    """The pairs ``(u, v)`` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    return pairs.join(right, "v").join(left, "u").where(100 * common >= spec.percent * union).select("u", "v")


def _star_pairs(members: DataFrame, sketches: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Every class with the smallest class that it meets in a bucket, where their signatures agree."""
    pairs = members.where("id <> pivot").groupBy(F.col("id").alias("u")).agg(F.min("pivot").alias("v"))
    return (
        pairs.join(sketches.select(F.col("id").alias("u"), F.col("sketch").alias("a")), "u")
        .join(sketches.select(F.col("id").alias("v"), F.col("sketch").alias("b")), "v")
        .where(_worth_verifying("a", "b", spec))
        .select("u", "v")
    )


def _outsider_pairs(members: DataFrame, sketches: DataFrame, found: DataFrame, spec: MinHashSpec) -> DataFrame:
    """Pairs between the components ``found`` that still meet in a bucket, where their signatures agree."""
    placed = members.join(found.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")
    )
    sizes = placed.groupBy("band", "component").count()
    largest = (
        sizes.groupBy("band")
        .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("band", F.col("top.component").alias("main"))
    )
    inside = staged(placed.join(largest, "band").join(sketches, "id"), "open-buckets")
    outside = inside.where("component <> main").select(
        "band", F.col("id").alias("u"), F.col("component").alias("c"), F.col("sketch").alias("a")
    )
    apart = (F.col("component") != F.col("c")) & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("u")))
    alike = _worth_verifying("a", "sketch", spec)
    return (
        inside.join(outside.withColumnRenamed("band", "b"), (F.col("band") == F.col("b")) & apart & alike)
        .select(F.greatest("u", "id").alias("u"), F.least("u", "id").alias("v"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, spec: MinHashSpec = MinHashSpec()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  ``component_id`` is the smallest document id reachable over links,
    and ``kept`` marks that document.  A null or blank text has no shingles and
    links with nothing; equal texts share a component; an empty table gives no rows.
    """
    profiles = staged(shingle_profiles(docs, spec), "minhash")
    classes = staged(
        profiles.where("n_shingles > 0")
        .groupBy("n_shingles", "set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first"))
        .select("n_shingles", "set_a", "set_b", F.col("first.doc_id").alias("id"), "first.bands", "first.sketch"),
        "minhash-classes",
    )
    sketches = classes.select("id", "sketch")
    entries = classes.select("id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    members = staged(entries.join(buckets, "band"), "minhash-buckets")
    sets = staged(_full_sets(docs, members.select("id").distinct(), spec.shingle_words), "shingle-sets")
    stars = staged(_star_pairs(members, sketches, spec), "minhash-pairs")
    links = staged(_verified(stars, sets, spec), "minhash-links")
    found = connected_components(links)
    others = _outsider_pairs(members.select("band", "id"), sketches, found, spec)
    more = staged(_verified(others.join(stars, ["u", "v"], "left_anti"), sets, spec), "minhash-links")
    if not more.isEmpty():
        found = connected_components(links.union(more))
    roots = staged(
        classes.join(found, F.col("id") == F.col("node"), "left").select(
            "n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("root")
        ),
        "minhash-roots",
    )
    return profiles.join(roots, ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        (F.coalesce("root", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
