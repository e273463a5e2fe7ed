"""Language-model scores by deleted interpolation of n-gram estimates.

The chance of a word mixes its share after the previous word, its share in the corpus
and an even share of the vocabulary.  The weights of the mix depend on how often the
previous word occurs.  Expectation-maximisation learns them on deleted counts: every
training word is predicted from the counts without itself.

Counts over all texts are too many for one machine, and words repeat in most texts.
Texts are therefore packed into blocks, in which words are numbers.  Each block sends
its distinct n-grams with their counts to be summed, and gets back how
often the other blocks have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.tables import id_remainder, read_table, staged
from roadrisk.llm.textarrays import mix, text_blocks, word_hashes

# Hash of the end of a text, which is also what stands before its first word.
END = np.uint64(0x1F83D9ABFB41BD6B)
# Length of a word pair's key.
PAIR_BITS = 56
_PAIR = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class InterpolationSpec:
    """Bytes of text per block, shares per key range, smoothing of the base score, and rounds of estimation.

    Contexts are grouped by the power of two of their frequency.
    """

    block_bytes: int = 12_000_000
    smoothing: float = 0.1
    rounds: int = 60
    steps_per_factor: int = 4


def _packed(values: np.ndarray) -> bytes:
    """An unsigned array as compressed bytes: all lowest bytes first, then the next, so that small numbers shrink."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    """The array behind :func:`_packed`."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size * width, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys by their gaps."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _pairs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Key of each word together with the word before it; ``firsts`` marks the first words of texts."""
    before = np.roll(words, 1)
    before[firsts] = END
    return mix(before * _PAIR + words) >> np.uint64(64 - PAIR_BITS)


def pack_texts(docs: DataFrame, spec: InterpolationSpec) -> DataFrame:
    """``(block, ids, training, sizes, words, uses, places)``, one row per block of texts.

    ``words`` holds the distinct word hashes of the block, ``uses`` how often each occurs, and
    ``places`` the texts as ranks of their words by frequency, each text closed by the end
    mark.  Blocks are numbered as they are made, so documents may repeat.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, training, sizes, parts, held = [], [], [], [], 0

        def packed() -> pa.RecordBatch:
            words, places, uses = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
            ranks = np.empty(len(words), np.uint32)
            ranks[np.argsort(-uses, kind="stable")] = np.arange(len(words))
            columns = [
                np.array(ids, np.int64).tobytes(),
                np.array(training, bool).tobytes(),
                np.array(sizes, np.int64).tobytes(),
                _packed_keys(words),
                _packed(uses.astype(np.uint32)),
                _packed(ranks[places]),
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array([c], pa.binary()) for c in columns],
                names=["ids", "training", "sizes", "words", "uses", "places"],
            )

        for batch in batches:
            names, learns = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column(2)):
                words, rows = word_hashes(data, offsets)
                parts.append(np.insert(words, rows[1:], END))
                sizes += (np.diff(rows) + 1).tolist()
                ids += names[first:end].tolist()
                training += learns[first:end].tolist()
                held += len(data)
                if held >= spec.block_bytes:
                    yield packed()
                    ids, training, sizes, parts, held = [], [], [], [], 0
        if ids:
            yield packed()

    schema = "ids binary, training binary, sizes binary, words binary, uses binary, places binary"
    blocks = docs.select("doc_id", "training", "text").mapInArrow(pack, schema)
    return blocks.select(F.monotonically_increasing_id().alias("block"), "*")


@dataclass
class _Block:
    """A block read back: texts, words and the n-gram keys at each place."""

    ids: np.ndarray
    training: np.ndarray
    firsts: np.ndarray
    places: np.ndarray
    learns: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    pair_places: np.ndarray

    @classmethod
    def read(cls, row: tuple) -> _Block:
        length, learns = np.frombuffer(row.sizes, np.int64), np.frombuffer(row.training, bool)
        distinct, uses = _unpacked_keys(row.words), _unpacked(row.uses, np.uint32).astype(np.int64)
        at = np.argsort(-uses, kind="stable")[_unpacked(row.places, np.uint32)]
        firsts = np.concatenate([[0], np.cumsum(length)[:-1]])
        pairs, pair_at = np.unique(_pairs(distinct[at], firsts), return_inverse=True)
        return cls(np.frombuffer(row.ids, np.int64), learns, firsts, at, np.repeat(learns, length), distinct, pairs, pair_at)

    def word_counts(self) -> np.ndarray:
        """How often each word occurs in the block's training texts."""
        return np.bincount(self.places[self.learns], minlength=len(self.words)).astype(np.int64)

    def pair_counts(self) -> np.ndarray:
        """How often each word pair occurs in the block's training texts."""
        return np.bincount(self.pair_places[self.learns], minlength=len(self.pairs)).astype(np.int64)


def _range_cuts(keys: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Where each of the equal key ranges starts among ascending keys of a length in bits (plus the total)."""
    bounds = np.array([(k << bits) // ranges for k in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def _shares(blocks: DataFrame, ranges: int) -> DataFrame:
    """``(pair, range, block, keys, counts)``: each block's words and word pairs with counts, cut into equal key ranges."""

    def share(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                block = _Block.read(row)
                found = (False, 64, block.words, block.word_counts()), (True, PAIR_BITS, block.pairs, block.pair_counts())
                for pair, bits, keys, counts in found:
                    cuts = _range_cuts(keys, bits, ranges)
                    some = np.flatnonzero(np.diff(cuts))
                    yield pd.DataFrame(
                        {
                            "pair": pair,
                            "range": some,
                            "block": row.block,
                            "keys": [_packed_keys(keys[cuts[k] : cuts[k + 1]]) for k in some],
                            "counts": [_packed(counts[cuts[k] : cuts[k + 1]].astype(np.uint32)) for k in some],
                        }
                    )

    return blocks.mapInPandas(share, "pair boolean, range int, block bigint, keys binary, counts binary")


def _totals(shares: DataFrame) -> DataFrame:
    """``(block, pair, range, elsewhere, owned)``: how often other blocks have each key of a block's range.

    The counts stand in the order of the keys, which the block still has.  ``owned`` counts 
    the range's distinct keys once, at one of its blocks.
    """

    def total(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("block", ignore_index=True)
        keys = [_unpacked_keys(k) for k in frame["keys"]]
        own = np.concatenate([_unpacked(c, np.uint32) for c in frame["counts"]]).astype(np.int64)
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, own, minlength=len(distinct)).astype(np.int64)
        elsewhere = (sums[place] - own).astype(np.uint32)
        ends = np.cumsum([len(k) for k in keys])
        out = []
        for i, (block, pair, part, a, b) in enumerate(zip(frame["block"], frame["pair"], frame["range"], np.r_[0, ends[:-1]], ends)):
            out.append((block, pair, part, _packed(elsewhere[a:b]), int((sums > 0).sum()) if i == 0 else 0))
        return pd.DataFrame(out, columns=["block", "pair", "range", "elsewhere", "owned"])

    schema = "block bigint, pair boolean, range int, elsewhere binary, owned bigint"
    return shares.groupBy("pair", "range").applyInPandas(total, schema)


def _counted(blocks: DataFrame, totals: DataFrame, ranges: int) -> DataFrame:
    """``(ids, sizes, training, counts, pair_counts, vocabulary)``, one row per block.

    The counts are those of the whole corpus for every word, and word pair, of the texts in order.
    """

    def look_up(_: tuple, block_rows: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in block_rows.itertuples(index=False):
            block = _Block.read(row)
            words, pairs = block.word_counts(), block.pair_counts()
            cuts = _range_cuts(block.words, 64, ranges), _range_cuts(block.pairs, PAIR_BITS, ranges)
            for change in changes.itertuples(index=False):
                first, end = cuts[int(change.pair)][change.range : change.range + 2]
                (pairs if change.pair else words)[first:end] += _unpacked(change.elsewhere, np.uint32)
            owned = int(changes["owned"][~changes["pair"].astype(bool)].sum())
            counts = [_packed(x.astype(np.uint32)) for x in (words[block.places], pairs[block.pair_places])]
            out.append((row.ids, row.sizes, row.training, *counts, owned))
        return pd.DataFrame(out, columns=["ids", "sizes", "training", "counts", "pair_counts", "vocabulary"])

    schema = "ids binary, sizes binary, training binary, counts binary, pair_counts binary, vocabulary bigint"
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(look_up, schema)


def _texts(frame: pd.DataFrame) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Id, training flag, word counts and pair counts of every text in rows of :func:`_counted`."""
    for row in frame.itertuples(index=False):
        ends = np.cumsum(np.frombuffer(row.sizes, np.int64))
        words, pairs = _unpacked(row.counts, np.uint32), _unpacked(row.pair_counts, np.uint32)
        ids, training = np.frombuffer(row.ids, np.int64).tolist(), np.frombuffer(row.training, bool).tolist()
        for doc_id, learns, a, b in zip(ids, training, np.r_[0, ends[:-1]], ends):
            yield doc_id, learns, words[a:b], pairs[a:b]


@dataclass(frozen=True)
class Interpolation:
    """Corpus size, vocabulary size, count of texts, and the weights (pair, word, even) per context group."""

    tokens: int
    vocabulary: int
    texts: int
    weights: np.ndarray

    def estimates(self, words: np.ndarray, pairs: np.ndarray, deleted: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Context group and the three estimates of each word of a text; ``deleted`` is taken off every count."""
        before = np.concatenate([[self.texts], words[:-1]]).astype(np.int64)
        group = np.frexp(before.astype(np.float64))[1]
        parts = np.stack(
            [
                np.maximum(0, pairs.astype(np.int64) - deleted) / np.maximum(1, before - deleted),
                np.maximum(0, words.astype(np.int64) - deleted) / max(1, self.tokens - deleted),
                np.full(len(words), 1 / (self.vocabulary + 1)),
            ],
            axis=1,
        )
        return group, parts

    def log_chance(self, words: np.ndarray, pairs: np.ndarray) -> float:
        """Base-10 logarithm of a text's probability."""
        group, parts = self.estimates(words, pairs)
        return float(np.log10((parts * self.weights[group]).sum(axis=1)).sum())


def _deleted_histogram(counted: DataFrame, model: Interpolation, spec: InterpolationSpec) -> pd.DataFrame:
    """How often each context group meets each ratio between the estimates, over all training words.

    Ratios are rounded to ``steps_per_factor`` steps per factor of two, which bounds the table.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = [np.zeros(0, np.int64)]
            for _, learns, words, pairs in _texts(frame):
                if not learns:
                    continue
                group, parts = model.estimates(words, pairs, 1)
                with np.errstate(divide="ignore"):
                    steps = np.round(np.log2(parts[:, :2] / parts[:, 2:]) * spec.steps_per_factor)
                steps = np.maximum(steps, -400).astype(np.int64) + 400
                keys.append((group * 4096 + steps[:, 0]) * 4096 + steps[:, 1])
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pd.DataFrame({"key": found, "n": n})

    counts = counted.mapInPandas(count, "key bigint, n bigint")
    return counts.groupBy("key").agg(F.sum("n").alias("n")).toPandas()


def _mixture_weights(histogram: pd.DataFrame, spec: InterpolationSpec) -> np.ndarray:
    """Weights per context group by expectation-maximisation; groups without words take the average ones."""
    key, n = histogram["key"].to_numpy(np.int64), histogram["n"].to_numpy(np.float64)
    steps = np.stack([key // 4096 % 4096, key % 4096], axis=1) - 400
    ratios = np.hstack([np.where(steps > -400, 2.0 ** (steps / spec.steps_per_factor), 0), np.ones((len(key), 1))])
    group = key // 4096**2
    weights = np.full((65, 3), 1 / 3)
    for _ in range(spec.rounds):
        part = ratios * weights[group]
        part *= (n / part.sum(axis=1))[:, None]
        # A few pseudo-words keep every weight above zero, so that no text is impossible.
        sums = np.stack([np.bincount(group, part[:, k], minlength=65) for k in range(3)], axis=1)
        average = (sums.sum(axis=0) + 1) / (sums.sum() + 3)
        weights = (sums + average) / (sums.sum(axis=1, keepdims=True) + 1)
    return weights


def _corpus_size(counted: DataFrame) -> tuple[int, int, int]:
    """Number of training words, of training texts and of distinct training words."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            learns = [np.frombuffer(t, bool) for t in frame["training"]]
            words = [np.frombuffer(n, np.int64)[t].sum() for n, t in zip(frame["sizes"], learns)]
            yield pd.DataFrame({"words": words, "texts": [t.sum() for t in learns], "vocabulary": frame["vocabulary"]})

    sums = counted.select("sizes", "training", "vocabulary").mapInPandas(add, "words bigint, texts bigint, vocabulary bigint")
    return tuple(int(x or 0) for x in sums.agg(F.sum("words"), F.sum("texts"), F.sum("vocabulary")).first())


def score_texts(docs: DataFrame, spec: InterpolationSpec = InterpolationSpec()) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``, one row per text.

    ``docs`` needs ``doc_id``, ``text`` and ``training`` (whether to learn from it); other
    columns are ignored.  A null or blank text consists of the end mark alone.  ``base_score``
    is the smoothed word model's logarithm of the probability, ``score`` that of the interpolated
    model.  Repeated rows are scored and learnt from each time.  Nothing to learn from leaves
    an even chance for every word.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    blocks = staged(pack_texts(docs, spec), "packed-texts")
    counted = staged(_counted(blocks, _totals(_shares(blocks, ranges)), ranges), "text-counts")
    tokens, texts, vocabulary = _corpus_size(counted)
    model = Interpolation(tokens, vocabulary, texts, np.zeros((65, 3)))
    weights = _mixture_weights(_deleted_histogram(counted, model, spec), spec) if tokens else np.tile([0.0, 0.0, 1.0], (65, 1))
    model = Interpolation(tokens, vocabulary, texts, weights)
    base = np.log10(tokens + spec.smoothing * (vocabulary + 1))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, _, words, pairs in _texts(frame):
                smoothed = np.log10(words + spec.smoothing).sum() - len(words) * base
                out.append((doc_id, len(words), int((words > 0).sum()), tokens, float(smoothed), model.log_chance(words, pairs)))
            yield pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return counted.mapInPandas(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learnt from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = id_remainder("doc_id", 10) == 0
    return score_texts(docs.withColumn("training", ~held_out)).withColumn("held_out", held_out)
