"""Language mixtures: accuracy on unseen texts, mixed texts and odd rows."""

from __future__ import annotations

import random

from roadrisk.llm.languages import identify_languages, learn_languages

# Invented languages, each with its own syllables.
SYLLABLES = {"aa": ["the", "ing", "an", "er", "wh"], "bb": ["sch", "ung", "ein", "er", "ß"], "cc": ["ción", "os", "ñ", "an", "la"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(words))


def test_single_mixed_and_odd_texts(spark):
    rng = random.Random(2)
    known = [(sentence(rng, lang, rng.choice([10, 100])), lang) for lang in SYLLABLES for _ in range(60)]
    known += [(None, "aa"), ("the ing", None), ("", "bb")]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    assert model.names == ["aa", "bb", "cc"]
    texts = [(sentence(rng, lang, n).upper() if n == 30 else sentence(rng, lang, n), lang) for lang in SYLLABLES for n in (1, 8, 30, 5000)]
    mixed = sentence(rng, "aa", 300) + "\n" + sentence(rng, "cc", 150)
    texts += [(None, "und"), ("", "und"), ("12 -- !? 3\t", "und"), (mixed, "aa")]
    docs = spark.createDataFrame([(i, t, 7.0) for i, (t, _) in enumerate(texts)], "doc_id bigint, text string, score double")
    got = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [lang for _, lang in texts]
    assert all(0 <= r.score <= 1 for r in got)
    assert set(got[-1].languages) == {"aa", "cc"} and 0.5 < got[-1].score < 0.8
    assert set(got[3].languages) == {"aa"} and got[3].score == 1


def test_nothing_learnt(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    assert [(r.lang_pred, r.score) for r in identify_languages(docs, model).collect()] == [("und", 0.0)]
