"""The source mix: exact targets, shares near them, repeatable draws and balanced shards."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roadrisk.llm.source_mixing import MixSpec, _hypergeometric, mix_documents, taken_words


def made_up_docs(spark):
    rng = random.Random(9)
    sources = ["a", "b", "B", "é", None, "", "z"]
    rows = [(i, rng.choice(sources[:3] * 5 + sources), " \t\n".join(["w"] * rng.choice([0, 1, 30, 200])) or None, i) for i in range(3000)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int").repartition(7)


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    rest, open_sources, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_sources:
        level = rest / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if level * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_sources}
        for s in over:
            target[s] = 2.0 * sizes[s]
            rest -= target[s]
        open_sources -= over
    return target


def test_mix_meets_its_targets(spark):
    rows, docs = made_up_docs(spark)
    got = {r.doc_id: r for r in taken_words(docs).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t, _ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, source, _, _ in rows:
        assert got[i].size == size[i] and got[i].taken in (0, size[i], 2 * size[i])
        sizes[source] += size[i]
        taken[source] += got[i].taken
    targets = plain_targets(sizes)
    for i, source, _, _ in rows:
        assert got[i].source_size == sizes[source] and math.isclose(got[i].target, targets[source])
    assert all(abs(taken[s] - targets[s]) <= 101 for s in sizes)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    shards = mixed.withColumn("at", F.spark_partition_id()).collect()
    copies = Counter(r.doc_id for r in shards)
    assert copies == Counter({i: r.copies for i, r in got.items() if r.copies})
    assert len({r.at for r in shards}) == MixSpec().shards


def test_shards_grow_with_the_corpus_and_keep_the_targets(spark):
    rows, docs = made_up_docs(spark)
    words = sum(len((text or "").split()) for _, _, text, _ in rows)
    spec = MixSpec(shards=2, blocks=64, shard_words=words // 20)
    assert spec.grown_for(words).shards == 32 and spec.grown_for(words).blocks == 1024
    got = taken_words(docs, spec)
    assert abs(got.agg(F.sum("taken")).first()[0] - 1.5 * words) <= 7 * 101


def test_repeated_rows_are_taken_equally_often(spark):
    rows = [(i % 50, "s", "a b c") for i in range(150)] + [(None, "s", "a b c")]
    got = taken_words(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    copies = {r.doc_id: r.copies for r in got}
    assert len(got) == 151 and all(r.taken == 3 * copies[r.doc_id] and r.copies in (1, 2) for r in got)


def test_hypergeometric_draws_follow_the_distribution(spark):
    draws = spark.range(4000).select(
        _hypergeometric((F.col("id") + 0.5) / 4000, F.lit(30).cast("bigint"), F.lit(70).cast("bigint"), F.lit(40).cast("bigint")).alias("k")
    )
    got = {r.k: r["count"] / 4000 for r in draws.groupBy("k").count().collect()}
    for k in range(31):
        chance = math.comb(30, k) * math.comb(70, 40 - k) / math.comb(100, 40)
        assert abs(got.get(k, 0) - chance) < 0.001


def test_small_tables(spark):
    schema = "doc_id bigint, source string, text string"
    assert taken_words(spark.createDataFrame([], schema)).collect() == []
    one = taken_words(spark.createDataFrame([(1, None, "a b")], schema), MixSpec(shards=4)).collect()
    assert [(r.size, r.target, r.taken) for r in one] == [(2, 3.0, 4)]
    assert [r.taken for r in taken_words(spark.createDataFrame([(1, "s", None)], schema)).collect()] == [0]
