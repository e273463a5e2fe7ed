"""Toxicity by a subsequence string kernel and a support vector machine on Nyström landmarks.

Two words are alike if they share subsequences of letters, close together but
not necessarily adjacent, so an insult is recognised with endings attached,
letters swapped for symbols or characters inserted.  Letters that stand alone one
after another count as one word, so spacing out an insult does not hide it.  The kernel is evaluated
against a few hundred landmark words only.

Labels belong to whole texts, while an insult is a word in them.  Training
therefore alternates: fit the machine, then take the most suspicious word of
every toxic text as its witness.  A text scores as its most suspicious word.

A trained model is a table of subsequence weights.  Scoring reads every byte of
a text once per gap pattern, in whole-column arithmetic.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.tables import LABEL_FOLDS, LABEL_HELD_OUT, id_remainder, read_table
from roadrisk.llm.textarrays import text_blocks, word_spans

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# Bytes that are no letter, digit or part of one are dropped from words.
_MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
_IS_LETTER = np.array([b not in _MARKS for b in range(256)])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@dataclass(frozen=True)
class KernelSpec:
    """Letters per subsequence, the longest stretch it may span, and the discount per skipped letter.

    ``toxic_texts`` and ``clean_texts`` bound the labelled texts that a model is trained
    on and ``landmarks`` the words that the kernel is evaluated against.
    """

    letters: int = 4
    span: int = 6
    decay: float = 0.6
    table_bits: int = 20
    landmarks: int = 300
    toxic_texts: int = 1500
    clean_texts: int = 4500
    threshold: float = 0.3

    def patterns(self) -> list[tuple[tuple[int, ...], float]]:
        """Offsets of every subsequence shape from its first letter, with its weight."""
        return [
            ((0, *rest), self.decay ** (rest[-1] + 1 - self.letters))
            for rest in combinations(range(1, self.span), self.letters - 1)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed subsequence, bias, and the logistic curve that turns a margin into a score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def _joined_letters(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word spans with every run of single-letter words of a text joined into one word."""
    if not len(starts):
        return starts, ends, rows
    before = np.concatenate([[0], np.cumsum(_IS_LETTER[data] & (data & 0xC0 != 0x80), dtype=np.int32)])
    single = before[ends] - before[starts] == 1
    joins = np.r_[False, single[1:] & single[:-1]]
    joins[rows[rows < len(joins)]] = False
    first = np.flatnonzero(~joins)
    return starts[first], ends[np.r_[first[1:], len(joins)] - 1], np.searchsorted(first, rows)


def _distinct_words(text: str | None) -> list[bytes]:
    """The sorted distinct words of a text, cut like those that are scored, lower-cased and without marks."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends, _ = _joined_letters(data, *word_spans(data, np.array([0, len(data)])))
    whole = data.tobytes()
    return sorted({whole[a:b].lower().translate(None, _MARKS) for a, b in zip(starts.tolist(), ends.tolist())} - {b""})


def _padded_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each word, between blanks, one word after another, and the offset of each (plus the total)."""
    used = np.zeros(len(data) + 1, np.int8)
    used[starts] = 1
    used[ends] -= 1
    letter = np.cumsum(used[:-1], dtype=np.int8).astype(bool) & _IS_LETTER[data]
    before = np.concatenate([[0], np.cumsum(letter)])
    bounds = np.concatenate([[0], np.cumsum(before[ends] - before[starts] + 2)])
    letters = np.full(bounds[-1], 32, np.uint8)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[:-1]] = False
    inner[bounds[1:] - 1] = False
    letters[inner] = _FOLD[data[letter]]
    return letters, bounds


def _subsequences(letters: np.ndarray, bounds: np.ndarray, spec: KernelSpec) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every shape the hashed subsequence at each place, whether it stays in its word, and its weight."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(letters))
    parts = [letters.astype(np.uint32) * f for f in _FACTORS[: spec.letters]]
    for offsets, weight in spec.patterns():
        reach = offsets[-1]
        if reach >= len(letters):
            continue
        code = parts[0][: len(letters) - reach].copy()
        for part, at in zip(parts[1:], offsets[1:]):
            code += part[at : at + len(code)]
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x2C1B3C6D)
        yield code >> np.uint32(32 - spec.table_bits), room[: len(code)] > reach, weight


def _norms(sizes: np.ndarray, spec: KernelSpec) -> np.ndarray:
    """Length of a padded word's feature vector, from its number of letters."""
    longest = int(sizes.max(initial=1)) + 1
    squares = np.zeros(longest)
    for offsets, weight in spec.patterns():
        squares += weight**2 * np.maximum(0, np.arange(longest) - offsets[-1])
    return np.sqrt(np.maximum(squares, 1e-9))[sizes]


def word_margins(model: ToxicityModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spec: KernelSpec) -> np.ndarray:
    """Signed distance of each word from the machine's boundary; above 0 is suspicious."""
    if not len(starts):
        return np.zeros(0)
    letters, bounds = _padded_words(data, starts, ends)
    total = np.zeros(len(letters), np.float32)
    for code, fits, weight in _subsequences(letters, bounds, spec):
        total[: len(code)] += model.weights[code] * (fits * np.float32(weight))
    return np.add.reduceat(total, bounds[:-1]) / _norms(np.diff(bounds), spec) + model.bias


def _text_scores(model: ToxicityModel, column: pa.Array, spec: KernelSpec) -> np.ndarray:
    """Score of each text; one without words has the margin of a clean word."""
    margins = []
    for first, end, data, offsets in text_blocks(column, 1_000_000):
        starts, ends, rows = _joined_letters(data, *word_spans(data, offsets))
        found = word_margins(model, data, starts, ends, spec)
        most = np.full(end - first, -1.0)
        some = rows[1:] > rows[:-1]
        if len(found):
            most[some] = np.maximum.reduceat(found, rows[:-1][some])
        margins.append(most)
    margin = np.concatenate(margins) if margins else np.zeros(0)
    return 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -50, 50)))


def _features(words: list[bytes], spec: KernelSpec) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse normalised feature vectors of words: word number, hashed subsequence, value."""
    ends = np.cumsum([len(w) for w in words])
    letters, bounds = _padded_words(np.frombuffer(b"".join(words), np.uint8), np.r_[0, ends[:-1]], ends)
    sizes = np.diff(bounds)
    owner, norms = np.repeat(np.arange(len(words)), sizes), _norms(sizes, spec)
    rows, codes, values = [], [], []
    for code, fits, weight in _subsequences(letters, bounds, spec):
        at = np.flatnonzero(fits)
        rows.append(owner[at])
        codes.append(code[at])
        values.append(weight / norms[owner[at]])
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(values)


def _kernel(words: list[bytes], landmarks: list[bytes], spec: KernelSpec) -> np.ndarray:
    """Kernel between every word and every landmark."""
    rows, codes, values = _features(landmarks, spec)
    known, slot = np.unique(codes, return_inverse=True)
    table = np.zeros((len(known), len(landmarks)), np.float32)
    np.add.at(table, (slot, rows), values)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), 1000):
        rows, codes, values = _features(words[at : at + 1000], spec)
        slot = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hit = known[slot] == codes
        order = np.argsort(rows[hit], kind="stable")
        owner = rows[hit][order]
        if len(owner):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            out[at + owner[first]] = np.add.reduceat(table[slot[hit][order]] * values[hit][order][:, None], first)
    return out


def _support_vector_machine(z: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss and balanced classes, by Newton steps."""
    z = np.hstack([z, np.ones((len(z), 1))])
    cost = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    ridge = penalty * np.eye(z.shape[1])
    ridge[-1, -1] = 1e-9
    w, active = np.zeros(z.shape[1]), np.ones(len(z), bool)
    for _ in range(30):
        part = z[active] * cost[active, None]
        w = np.linalg.solve(ridge + part.T @ z[active], part.T @ y[active])
        before, active = active, y * (z @ w) < 1
        if np.array_equal(before, active):
            break
    return w


def _fit(positive: list[bytes], negative: list[bytes], landmarks: list[bytes], spec: KernelSpec) -> ToxicityModel:
    """Train on labelled words and fold landmarks and machine into one table of subsequence weights."""
    among = _kernel(landmarks, landmarks, spec).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    keep = values > 1e-3 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    z = _kernel(positive + negative, landmarks, spec) @ root
    w = _support_vector_machine(z, np.r_[np.ones(len(positive)), -np.ones(len(negative))])
    rows, codes, parts = _features(landmarks, spec)
    weights = np.bincount(codes, parts * (root @ w[:-1])[rows], minlength=1 << spec.table_bits)
    return ToxicityModel(weights.astype(np.float32), float(w[-1]), 1.0, 0.0)


def _logistic_curve(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins, kept finite by smoothed labels."""
    n = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(slope, x.T @ (p - target) + 1e-3 * w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def _distinct_texts(words: list[list[bytes]]) -> list[int]:
    """Positions of texts that are not near copies of an earlier one.

    Copies are told by 16 keys of six minimal word hashes each, so that a copied
    text does not make its own words look common.
    """
    factors = np.random.default_rng(7).integers(0, 1 << 31, 96, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    seen: set[bytes] = set()
    kept = []
    for i, own in enumerate(words):
        if not own:
            continue
        values = np.array([zlib.crc32(w) for w in own], np.uint32)
        lowest = (factors[:, None] * values).min(axis=1).reshape(16, 6)
        keys = {bytes([k]) + row.tobytes() for k, row in enumerate(lowest)}
        if not keys & seen:
            kept.append(i)
        seen |= keys
    return kept


def _telling_words(counts: dict[bytes, list[int]], clean_texts: int, toxic_texts: int) -> list[bytes]:
    """Words that nearly only toxic texts hold, and too often for chance among so many words; most telling first."""
    share = toxic_texts / (clean_texts + toxic_texts)
    found = []
    for word, (clean, toxic) in counts.items():
        if toxic > 9 * clean:
            part = toxic / (clean + toxic)
            evidence = toxic * np.log(part / share) + (clean * np.log((1 - part) / (1 - share)) if clean else 0)
            if evidence > np.log(20 * len(counts)):
                found.append((-evidence, word))
    return [word for _, word in sorted(found)]


def train_model(texts: list[str], toxic: list[int], spec: KernelSpec = KernelSpec()) -> ToxicityModel:
    """Train on labelled texts.  Without both classes, or without words, every text scores close to 0."""
    words = [_distinct_words(t) for t in texts]
    label = np.array(toxic, int)
    distinct = _distinct_texts(words)
    counts: dict[bytes, list[int]] = {w: [0, 0] for own in words for w in own}
    for i in distinct:
        for w in words[i]:
            counts[w][label[i]] += 1
    toxic_texts = int(label[distinct].sum()) if distinct else 0
    positive = _telling_words(counts, max(1, len(distinct) - toxic_texts), max(1, toxic_texts))
    clean_words = sorted((w for w in counts if counts[w][0]), key=lambda w: (-counts[w][0], w))
    if not positive or not clean_words:
        return ToxicityModel(np.zeros(1 << spec.table_bits, np.float32), -1.0, 1.0, -20.0)
    spread = clean_words[:: max(1, len(clean_words) // 6000)]
    third = spec.landmarks // 3
    landmarks = positive[: 2 * third] + clean_words[: third // 2] + spread[:: max(1, 2 * len(spread) // third)]
    landmarks = list(dict.fromkeys(landmarks))[: spec.landmarks]
    vocabulary = sorted(counts)
    place = {w: i for i, w in enumerate(vocabulary)}
    ends = np.cumsum([len(w) for w in vocabulary])
    starts = np.r_[0, ends[:-1]]
    data = np.frombuffer(b"".join(vocabulary), np.uint8)
    rows = [np.array([place[w] for w in own], int) for own in words]
    negative = spread
    for _ in range(3):
        model = _fit(positive, negative, landmarks, spec)
        margin = np.concatenate(
            [word_margins(model, data, starts[i : i + 50_000], ends[i : i + 50_000], spec) for i in range(0, len(ends), 50_000)]
        )
        witnesses = {vocabulary[own[margin[own].argmax()]] for own, y in zip(rows, label) if y == 1 and len(own)}
        hardest = sorted(clean_words, key=lambda w: (-margin[place[w]], w))[:3000]
        positive = sorted({*positive, *(w for w in witnesses if counts[w][0] == 0 and counts[w][1] > 1 and margin[place[w]] > 0)})
        negative = sorted({*spread, *hardest} - set(positive))
    most = np.array([margin[own].max() if len(own) else -1.0 for own in rows])
    return ToxicityModel(model.weights, model.bias, *_logistic_curve(most, label))


def labelled_sample(docs: DataFrame, labels: DataFrame, spec: KernelSpec = KernelSpec()) -> DataFrame:
    """``(text, toxic)`` of a bounded number of documents of each class, drawn by a hash of their id."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    toxic = known.where("toxic = 1").orderBy(order).limit(spec.toxic_texts)
    chosen = toxic.union(known.where("toxic = 0").orderBy(order).limit(spec.clean_texts))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_texts(docs: DataFrame, labels: DataFrame, spec: KernelSpec = KernelSpec()) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) added.

    The model is trained on texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``)
    covers.  A null or blank text scores like a clean one.  Columns of ``docs`` named
    ``score`` or ``predicted`` are replaced.
    """
    rows = labelled_sample(docs, labels, spec).collect()
    return apply_model(docs, train_model([r.text for r in rows], [r.toxic for r in rows], spec), spec)


def apply_model(docs: DataFrame, model: ToxicityModel, spec: KernelSpec = KernelSpec()) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` of a trained model."""
    kept = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, names = kept.columns.index("text"), [*kept.columns, "score", "predicted"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _text_scores(shared.value, batch.column(at), spec)
            predicted = pa.array((score >= spec.threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), predicted], names=names)

    schema = kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the labels is held out from training."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    rows = labelled_sample(docs, labels.where(id_remainder("doc_id", LABEL_FOLDS) != LABEL_HELD_OUT)).collect()
    scored = apply_model(docs, train_model([r.text for r in rows], [r.toxic for r in rows]))
    held_out = id_remainder("doc_id", LABEL_FOLDS) == LABEL_HELD_OUT
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
