"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadrisk.llm.bpe import TokenAutomaton, tokenize_texts, with_token_digests

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    ranges = [(32, 127), (0, 32), (160, 1000), (0x3040, 0x3100), (0x4E00, 0x4F00), (0x1F300, 0x1F400), (0x2000, 0x2070)]
    pool = [chr(c) for a, b in ranges for c in range(a, b)] + ["aaaa", "   ", "\n\n", "<|endoftext|>", "'ll", " the"]
    found = ["", "a", "=" * 3000, "ab" * 2000, "the quick brown fox, they'll say"]
    return found + ["".join(rng.choices(pool if i % 2 else "abehinorst ", k=rng.choice([3, 20, 200]))) for i in range(1500)]


def test_ids_and_text_equal_the_library(texts):
    with open(FILE, "rb") as file:
        automaton = TokenAutomaton.from_json(file.read())
    library = Tokenizer.from_file(FILE)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = automaton.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert automaton.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_merges_of_equal_letters_go_from_the_left():
    vocabulary = {"a": 0, "b": 1, "aa": 2, "aab": 3, "aaa": 4}
    automaton = TokenAutomaton(vocabulary, [("a", "a"), ("aa", "b"), ("aa", "a")])
    assert automaton.encode_word(b"aaab") == (4, 1)
    assert automaton.encode_word(b"aaaaab") == (2, 4, 1)


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """A word after applying every merge in turn."""
    parts = list(word)
    for left, right in merges:
        i = 0
        while i + 1 < len(parts):
            if (parts[i], parts[i + 1]) == (left, right):
                parts[i : i + 2] = [left + right]
            i += 1
    return parts


def test_arcs_are_the_pairs_that_merging_leaves():
    merges = [("a", "b"), ("b", "c"), ("c", "ab"), ("a", "a"), ("aa", "a"), ("c", "c")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", "c", *(x + y for x, y in merges)])}
    automaton = TokenAutomaton(vocabulary, merges)
    for x in vocabulary:
        for y in vocabulary:
            assert automaton.has_arc(vocabulary[x], vocabulary[y]) == (merged(x + y, merges) == [x, y]), (x, y)


def test_table_round_trip(spark):
    rows = [(1, "some text\n", b"x"), (2, None, None), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids binary")
    assert {r.doc_id: r.decoded for r in tokenize_texts(docs, FILE).collect()} == {1: "some text\n", 2: "", 3: ""}
    assert {r.doc_id: r.n_tokens for r in with_token_digests(tokenize_texts(docs, FILE)).collect()} == {1: 3, 2: 0, 3: 0}
