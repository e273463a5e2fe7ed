"""Stages of the corpus pipeline: what each of them keeps and drops."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"w{i}" for i in range(200)]
    # Texts of 196 shingles; replacing the last 19 words leaves 177 of 215 in common (82 %), 30 words 166 of 226 (73 %).
    texts = [words, words[:-19] + [f"x{i}" for i in range(19)], words[:-30] + [f"y{i}" for i in range(30)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_letters_are_dropped(spark, lang):
    texts = ["A plain sentence.", "12 345", None, "", "日本"]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4]
