"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The automaton reads a word as a sequence of tokens and accepts exactly the sequence that
applying the merges in order would give.  It is compiled before the first text, merge by
merge.  Its states say which tokens may not come next.  The gadget of a merge ``(left, right)``

* gives the joined token the state that ``right`` leads to at that time, because it ends alike;
* leads ``left`` to a new state, which also shuts out ``right``: that path is now the joined token.

A state that shuts out a token also shuts out all tokens later made from it as their left part.
Tokens are numbered so that these lie side by side, hence a state is a short sorted list of
ranges.  A vocabulary of 50,000 tokens has about 15,000 states.

Every prefix of a word has exactly one accepted path, so encoding follows the table through a
word from left to right and rarely has to turn back.
"""

from __future__ import annotations

import json
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.tables import read_table

# The byte-level pre-tokenizer's pattern: contractions, words, numbers, marks and blanks.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Words remembered per Python worker; the memory is emptied when full, which changes no result.
REMEMBERED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, mapped to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def compile_states(tokens: Iterable[int], merges: list[tuple[int, int, int]]) -> tuple[dict[int, int], dict[int, list[int]]]:
    """The place of every token in a fixed order, and the state each token leads to.

    A state is a sorted list of places: from the first to the second, from the third to the
    fourth and so on, no token may come next.  ``merges`` holds left part, right part and joined
    token, in order.
    """
    made: dict[int, int] = {}
    children: dict[int, list[int]] = {}
    for step, (left, _, joined) in enumerate(merges):
        if joined not in made:
            made[joined] = step
            children.setdefault(left, []).append(joined)
    # Depth first, the latest child first: a token is followed by all that were made from it since any step.
    places: dict[int, int] = {}
    ends: dict[int, int] = {}
    open_tokens = [(t, False) for t in tokens if t not in made]
    while open_tokens:
        token, done = open_tokens.pop()
        if done:
            ends[token] = len(places)
            continue
        places[token] = len(places)
        open_tokens.append((token, True))
        open_tokens += [(child, False) for child in children.get(token, [])]

    states: dict[int, tuple] = {}
    for step, (left, right, joined) in enumerate(merges):
        if made[joined] == step:
            states[joined] = states.get(right, ())
        later = children.get(right, [])
        since = bisect_left(later, step, key=made.__getitem__)
        end = ends[later[since]] if since < len(later) else places[right] + 1
        states[left] = (*states.get(left, ()), (places[right], end))
    lists = {state: _joined_ranges(state) for state in set(states.values())}
    return places, {token: lists[states[token]] if token in states else [] for token in places}


def _joined_ranges(ranges: tuple) -> list[int]:
    """Sorted ends of the union of ranges."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


class TokenAutomaton:
    """Arcs between tokens of a byte-level vocabulary, compiled from its merges.

    ``vocabulary`` maps token texts to ids and ``merges`` lists joined pairs in order.
    ``special`` maps strings that are one token wherever they stand in a text.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int] | None = None):
        letters = byte_letters()
        self.special = special or {}
        self.labels: dict[int, bytes] = {i: t.encode() for t, i in self.special.items()}
        for token, i in vocabulary.items():
            if i not in self.labels:
                self.labels[i] = bytes(letters[c] for c in token)
        self.tokens = {label: i for i, label in self.labels.items() if i not in self.special.values()}
        self.longest = max(map(len, self.tokens), default=1)
        self.places, self.shut = compile_states(
            self.tokens.values(), [(vocabulary[left], vocabulary[right], vocabulary[left + right]) for left, right in merges]
        )
        self.words = _Words(self)
        marks = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({marks})") if marks else None

    @classmethod
    def from_json(cls, text: str | bytes) -> TokenAutomaton:
        """Take the vocabulary, merges and added tokens from a tokenizer's JSON file."""
        content = json.loads(text)
        model = content["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in content.get("added_tokens", [])})

    def has_arc(self, before: int, token: int) -> bool:
        """Whether the state that ``before`` leads to has an arc for ``token``."""
        return not bisect_right(self.shut[before], self.places[token]) % 2

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The accepted token sequence of one pre-split word.

        Takes the longest arc that leads on.  A place has only one accepted path from
        the start, so a place from which the end is out of reach is never tried again.
        """
        tokens, size = self.tokens, len(word)
        path: list[int] = []
        places = [0]
        closed: set[int] = set()
        furthest = size
        while places[-1] < size:
            start = places[-1]
            for end in range(min(furthest, start + self.longest), start, -1):
                token = tokens.get(word[start:end])
                if token is not None and end not in closed and (not path or self.has_arc(path[-1], token)):
                    path.append(token)
                    places.append(end)
                    furthest = size
                    break
            else:
                closed.add(start)
                path.pop()
                furthest = places.pop() - 1
        return tuple(path)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if not self.special_pattern:
            return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))
        found = []
        for i, part in enumerate(self.special_pattern.split(text)):
            found += [struct.pack("<I", self.special[part])] if i % 2 else map(self.words.__getitem__, SPLIT.findall(part))
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The text that the labels of the tokens' arcs spell; broken UTF-8 becomes the replacement character."""
        labels = self.labels
        return b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


class _Words(dict):
    """Packed token ids of the words met so far; a new word is encoded when it is looked up."""

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        path = self.automaton.encode_word(word.encode())
        self[word] = packed = struct.pack(f"<{len(path)}I", *path)
        return packed


@lru_cache(maxsize=1)
def worker_automaton(content: bytes) -> TokenAutomaton:
    """One automaton per Python worker, compiled for its first task."""
    return TokenAutomaton.from_json(content)


def tokenize_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` added, or replaced if there.

    ``ids`` is binary, four little-endian bytes per token, and ``decoded`` the text
    read back from it.  A null or empty text has no tokens and decodes to an empty text.
    The tokenizer's JSON file is read by the driver; the executors get its content.
    """
    kept = docs.drop("ids", "decoded")
    at, names = kept.columns.index("text"), [*kept.columns, "ids", "decoded"]
    with open(tokenizer_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = worker_automaton(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [automaton.encode(text or "") for text in part.column(at).to_pylist()]
                decoded = pa.array([automaton.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary()), decoded], names=names)

    schema = kept.withColumns({"ids": F.lit(b""), "decoded": F.lit("")}).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(tokenize, schema)


def with_token_digests(tokenized: DataFrame) -> DataFrame:
    """``n_tokens`` and SHA-256 digests of the packed ids and of the decoded text, in place of both."""
    return tokenized.withColumns(
        {
            "n_tokens": (F.octet_length("ids") / 4).cast("bigint"),
            "ids_sha256": F.sha2("ids", 256),
            "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256),
        }
    ).drop("ids", "decoded")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary in ``tokenizer_dir``, by default ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_digests(tokenize_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), path))
