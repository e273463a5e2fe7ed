"""Exact token counts of texts of any length.

A text up to a few ten thousand characters is counted word by word: the tokenizer drops
white space, so no token crosses a blank, and the count of a word is remembered.

Encoding a huge text at once takes many times its size in memory.  It is encoded in
overlapping chunks instead, with the offset of every token.  A chunk that starts in the
middle of a word begins with wrong tokens, but soon falls into step with the chunk before.
The two are spliced where both start a word and nothing before that place can change what
follows:

* words are found from left to right, so equal starts mean equal words from there on;
* the place is further from the cut ends than any special string is long;
* Unicode composition does not reach over it, because the character there never joins the
  one before, or a white space precedes it.

If an overlap holds no such place (a word may be longer than a chunk), the earlier chunk is
encoded again at twice its length until one is found or the text ends.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadrisk.llm.tables import read_table

# Characters below this one never compose with the character before them.
FIRST_COMBINING = "\u0300"

# Words remembered per Python worker; the memory is emptied when full, which changes no result.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 100


@dataclass(frozen=True)
class ChunkSpec:
    """Characters per chunk and per overlap, and the token count above which a text is too long for training."""

    chunk: int = 40_000
    overlap: int = 400
    limit: int = 2048


@dataclass(frozen=True)
class Chunk:
    """Where a chunk lies in its text, where its words start, and how many tokens come before each of them."""

    start: int
    end: int
    words: np.ndarray
    before: np.ndarray
    tokens: int

    def tokens_before(self, place: int) -> int:
        """Tokens before a word start of this chunk."""
        return int(self.before[np.searchsorted(self.words, place)]) if place > self.start else 0


class TokenCounter:
    """Counts what a tokenizer's JSON file makes of a text, without added tokens, truncation or padding."""

    def __init__(self, content: str, spec: ChunkSpec = ChunkSpec()):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spec = spec
        special = [t["content"] for t in json.loads(content).get("added_tokens", [])]
        self.margin = 8 + max(map(len, special), default=0)
        if spec.overlap <= 2 * self.margin or spec.chunk <= 2 * spec.overlap:
            raise ValueError(f"chunks of {spec.chunk} with overlaps of {spec.overlap} characters are too short")
        if any(" " in s or "\n" in s for s in special) or len(self._encode("a  b\n c")) != len(self._encode("a")) * 3:
            raise ValueError("this tokenizer has tokens with white space; its words can't be counted one by one")
        self.words = _Words(self)

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        """Encode a part of the text, with offsets."""
        found = self._encode(text[start:end])
        word = np.array(found.word_ids, np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        offsets = found.offsets
        places = start + np.array([offsets[i][0] for i in first.tolist()], np.int64)
        return Chunk(start, min(end, len(text)), places, first, len(word))

    def seam(self, text: str, left: Chunk, right: Chunk) -> int | None:
        """The last place where both chunks start a word and the words from there on are proven to be the text's own."""
        common = np.intersect1d(left.words, right.words)
        common = common[(common >= right.start + self.margin) & (common <= left.end - self.margin)]
        return next((p for p in common[::-1].tolist() if text[p] < FIRST_COMBINING or text[p - 1].isspace()), None)

    def count_in_chunks(self, text: str) -> int:
        """Tokens of a text of any length."""
        total, begin = 0, 0
        left = self.chunk(text, 0, self.spec.chunk)
        while left.end < len(text):
            start = left.end - self.spec.overlap
            right = self.chunk(text, start, start + self.spec.chunk)
            place = self.seam(text, left, right)
            if place is None or place <= begin:
                left = self.chunk(text, left.start, 2 * left.end - left.start)
                continue
            total += left.tokens_before(place) - left.tokens_before(begin)
            begin, left = place, right
        return total + left.tokens - left.tokens_before(begin)

    def count(self, text: str | None) -> int:
        """Tokens of a text; none for null."""
        if not text:
            return 0
        if len(text) > self.spec.chunk:
            return self.count_in_chunks(text)
        return sum(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class _Words(dict):
    """Token counts of the words met so far; a new word is encoded when it is looked up."""

    def __init__(self, counter: TokenCounter):
        super().__init__({"": 0})
        self.counter = counter

    def __missing__(self, word: str) -> int:
        count = len(self.counter._encode(word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
                self[""] = 0
            self[word] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_file: str, spec: ChunkSpec = ChunkSpec()) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` added, or replaced if there.

    ``docs`` needs ``text``; all other columns and all rows are kept, repeated ones too.  A
    null or empty text has no bytes and no tokens.  The tokenizer's JSON file is read by the
    driver; the executors get its content.
    """
    kept = docs.drop("n_tokens")
    at, names = kept.columns.index("text"), [*kept.columns, "n_tokens"]
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value, spec)
        for batch in batches:
            counts = pa.array([counter.count(text.as_py()) for text in batch.column(at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=names)

    schema = kept.withColumn("n_tokens", F.lit(0).cast("bigint")).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(count, schema).withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"),
            "over_limit": F.col("n_tokens") > spec.limit,
        }
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every document with the word vocabulary in ``tokenizer_dir``, by default ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
