"""Languages of a text as a mixture, inferred by expectation-maximisation.

Each language is a distribution over short byte sequences, counted over all
labelled texts.  A text is a mixture of languages; expectation-maximisation finds
the proportions that make its sequences most likely.  A further language is only
accepted if it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.tables import LABEL_FOLDS, LABEL_HELD_OUT, id_remainder, read_table
from roadrisk.llm.textarrays import text_blocks

UNDETERMINED = "und"

_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class MixtureSpec:
    """Bytes per sequence, size of the hash table, smoothing, and the cost of a further language.

    ``penalty`` is in units of the logarithm of the number of sequences; neighbouring
    sequences overlap, so it exceeds the half of the usual information criterion.
    """

    width: int = 4
    table_bits: int = 16
    smoothing: float = 0.5
    penalty: float = 4.0
    rounds: int = 12


def _codes(data: np.ndarray, spec: MixtureSpec) -> np.ndarray:
    """Hashed byte sequence starting at each place; marks and digits count as blanks."""
    letters = _FOLD[data]
    code = np.zeros(max(0, len(letters) - spec.width + 1), np.uint32)
    for k in range(spec.width if len(code) else 0):
        code = (code + letters[k : k + len(code)]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    return code >> np.uint32(32 - spec.table_bits) if spec.table_bits < 32 else code


def _text_counts(column: pa.Array, spec: MixtureSpec) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct sequences of each text with their counts; short texts get blanks around them."""
    blanks = np.full(spec.width, 32, np.uint8)
    for _, _, data, offsets in text_blocks(column):
        codes = _codes(data, spec)
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a > 50:
                own = codes[a : b - spec.width + 1]
            else:
                own = _codes(np.concatenate([blanks[:1], data[a:b], blanks[1:]]), spec)[: b - a]
            if len(own) > 4000:
                counts = np.bincount(own, minlength=1 << spec.table_bits)
                found = np.flatnonzero(counts)
                yield found, counts[found]
            else:
                yield np.unique(own, return_counts=True)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and the probability of each sequence (rows) in each of them (columns)."""

    names: list[str]
    chances: np.ndarray


def learn_languages(docs: DataFrame, spec: MixtureSpec = MixtureSpec()) -> LanguageModel:
    """Count byte sequences per ``lang`` over all ``docs`` that have a text and a language.

    The counts that reach the driver number at most languages times table size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, (codes, counts) in zip(batch.column(1).to_pylist(), _text_counts(batch.column(0), spec)):
                own = totals.setdefault(lang, np.zeros(1 << spec.table_bits, np.int64))
                own[codes] += counts
        for lang, own in totals.items():
            codes = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(own[codes])], names=["lang", "code", "n"]
            )

    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counted = labelled.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    table = np.full((1 << spec.table_bits, max(1, len(names))), spec.smoothing)
    place = {name: i for i, name in enumerate(names)}
    table[found["code"].to_numpy(), [place[x] for x in found["lang"].to_pylist()]] += found["n"].to_numpy()
    return LanguageModel(names, table / table.sum(axis=0))


def _proportions(chances: np.ndarray, counts: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Most likely mixture of the languages (columns) and its log-likelihood, by expectation-maximisation."""
    share = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds if len(share) > 1 else 0):
        share = share * ((counts / (chances @ share)) @ chances) / counts.sum()
    return share, float(counts @ np.log(chances @ share))


def infer_mixture(model: LanguageModel, codes: np.ndarray, counts: np.ndarray, spec: MixtureSpec) -> np.ndarray:
    """Proportion of every language in a text; those that do not pay for themselves get zero."""
    chances = model.chances[codes]
    share, likelihood = _proportions(chances, counts, spec.rounds)
    order = np.argsort(-share, kind="stable")
    cost = spec.penalty * np.log(counts.sum() + 1)
    alone = counts @ np.log(chances)
    best = int(alone.argmax())
    result, value = {best: 1.0}, float(alone[best])
    for size in range(2, len(order) + 1):
        if likelihood - cost * (size - 1) <= value:
            break
        some = order[:size]
        part, found = _proportions(chances[:, some], counts, spec.rounds)
        if found - cost * (size - 1) > value:
            result, value = dict(zip(some.tolist(), part.tolist())), found - cost * (size - 1)
    out = np.zeros(len(order))
    out[list(result)] = list(result.values())
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, spec: MixtureSpec = MixtureSpec()) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages`` added, or replaced if there.

    ``lang_pred`` is the language with the largest proportion, ``score`` that
    proportion, and ``languages`` maps each language of the text to its own.  A text that
    is null or has no letter, or any text if no language was learnt, is ``und`` with score 0.
    """
    kept = docs.drop("lang_pred", "score", "languages", "has_letter")
    at, names = kept.columns.index("text"), [*kept.columns, "lang_pred", "score", "languages"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            predicted, scores, mixtures = [], [], []
            for lettered, (codes, counts) in zip(batch.column(len(names) - 3).to_pylist(), _text_counts(batch.column(at), spec)):
                if not lettered or not known.names or not len(codes):
                    predicted.append(UNDETERMINED)
                    scores.append(0.0)
                    mixtures.append([])
                    continue
                share = infer_mixture(known, codes, counts, spec)
                best = int(share.argmax())
                predicted.append(known.names[best])
                scores.append(min(1.0, float(share[best])))
                mixtures.append([(known.names[i], float(share[i])) for i in np.flatnonzero(share)])
            added = [pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(mixtures, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=names)

    schema = kept.withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "languages": F.create_map(F.lit(""), F.lit(0.0))}
    ).schema
    for field in schema:
        field.nullable = True
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return kept.withColumn("has_letter", lettered).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = id_remainder("doc_id", LABEL_FOLDS) == LABEL_HELD_OUT
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
