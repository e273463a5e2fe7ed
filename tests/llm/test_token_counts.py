"""Token counts against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from roadrisk.llm.token_counts import ChunkSpec, TokenCounter, count_tokens

PIECES = ["don't", " ", "\n", "\t", " ", "\x1c", "<|endoftext|>", "<|startoftext|>", "<|end", "oftext|>", "Éạ́", "́", "ΑΣ",
          "한국어", "각", "クー", "2024", "--", "...", "İstanbul", "ß", "😀", "l'été", "x" * 70, "सि", "ab,cd;12"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def content(vocabulary) -> str:
    with open(vocabulary, encoding="utf-8") as file:
        return file.read()


def whole(content: str, text: str) -> int:
    return len(Tokenizer.from_str(content).encode(text, add_special_tokens=False))


def test_words_and_chunks_equal_the_whole_text(content):
    counter = TokenCounter(content, ChunkSpec(chunk=150, overlap=60))
    tokenizer, rng = Tokenizer.from_str(content), random.Random(3)
    for _ in range(1500):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 120)))
        expected = len(tokenizer.encode(text, add_special_tokens=False))
        assert counter.count_in_chunks(text) == expected, text
        assert sum(map(counter.words.__getitem__, text.replace("\n", " ").split(" "))) == expected, text


def test_a_word_longer_than_a_chunk_widens_it(content):
    counter = TokenCounter(content, ChunkSpec(chunk=150, overlap=60))
    for text in ("ab" * 2000, "start " + "qz" * 900 + " end" * 50, "漢字" * 700 + " done", "7" * 1000):
        assert counter.count(text) == whole(content, text)


def test_rows_and_columns_are_kept(spark, vocabulary, content):
    long = "One sentence, repeated. " * 4000
    rows = [(1, None, 5), (2, "", 6), (3, " \n ", 7), (4, "Hello World", 8), (4, "Hello World", 8), (5, long, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    got = sorted(count_tokens(docs, vocabulary).collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.n_tokens) for r in got] == [(1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, whole(content, long))]
    assert [r.n_bytes for r in got] == [0, 0, 3, 11, 11, len(long)]
    assert [r.over_limit for r in got] == [False] * 5 + [True]
    assert count_tokens(docs.limit(0), vocabulary).count() == 0
