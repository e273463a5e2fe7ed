"""Mixing sources to target weights by a hypergeometric splitting tree.

Every source gets a target number of words.  Its documents are permuted by a hash
and cut into blocks; whole passes over the source and a leading run of the
permutation make up the target, so no document is taken more often than another by
more than one.

The blocks are then dealt to output shards.  A tree halves the shards again and
again; at each node a multivariate hypergeometric draw splits the exact number of
blocks of every source between the halves, as if all blocks were shuffled, without
ever shuffling them together.  Each shard draws its quota from the permuted blocks of
each source, disjoint from all others, and shuffles its documents locally.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.llm.tables import read_table, staged
from roadrisk.sources.layers import checkpoint_root, write_layer

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSpec:
    """Weights that repeat over the sources in order, the mix's size, and how it is dealt out.

    ``total`` is the size of the mix as a share of all words, and ``most`` how often
    a source may be repeated.  ``shards``, a power of two, is doubled until a shard holds at
    most ``shard_words`` on average; the ``blocks`` of a source grow with it.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    total: float = 1.5
    most: int = 2
    blocks: int = 1024
    shards: int = 64
    shard_words: int = 8_000_000
    seed: int = 17

    def grown_for(self, words: int) -> MixSpec:
        """The same mix with enough shards and blocks for a corpus of so many words."""
        doublings = max(0, math.ceil(math.log2(max(1, words) * self.total / self.shard_words / self.shards)))
        return replace(self, shards=self.shards << doublings, blocks=self.blocks << doublings)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def _source_key(source: Column | str) -> Column:
    """A key that keeps a null source apart from every other."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _place(doc_id: Column | str, spec: MixSpec) -> Column:
    """Place of a document in its source's permutation, a whole number below 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(spec.seed), doc_id), 2)


def _block(place: Column, spec: MixSpec) -> Column:
    return F.floor(place / (2.0**62 / spec.blocks)).cast("int")


def source_targets(sizes: DataFrame, spec: MixSpec) -> DataFrame:
    """``(source_key, source_size, target)``, one row per source.

    Weights follow the code-point order of the sources, a null last.  What a source
    cannot take, because it may only repeat ``most`` times, is shared by the others by weight.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    weights = F.array(*[F.lit(float(w)) for w in spec.weights])
    weighted = sources.withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(spec.weights)])
    # Sources reach their limit in the order of limit per weight; the level is the
    # words per weight that remain for the first source that stays below its limit.
    limit = F.col("source_size") * float(spec.most)
    filling = Window.orderBy(limit / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighted.withColumn("level", (F.sum("source_size").over(everything) * spec.total - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.first(fits, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levelled.withColumn("level", level).select(
        "source_key", "source_size", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).alias("target")
    )


def _cuts(sizes: DataFrame, targets: DataFrame, spec: MixSpec) -> DataFrame:
    """``targets`` with the number of whole ``passes`` and the last ``cut`` place of the part pass.

    Running totals are taken over a source's blocks, and over single documents only
    within the block where the target is reached.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int")
    goals = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    blocks = sizes.groupBy("source_key", "block").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source_key").orderBy("block")) - F.col("words")
    reached = (
        blocks.withColumn("before", before)
        .join(goals.select("source_key", "rest"), "source_key")
        .where("before < rest and before + words >= rest")
        .select("source_key", "block", (F.col("rest") - F.col("before")).alias("left"))
    )
    so_far = F.sum("size").over(Window.partitionBy("source_key").orderBy("place", "doc_id"))
    last = (
        sizes.join(reached, ["source_key", "block"])
        .withColumn("middle", so_far - F.col("size") / 2)
        .groupBy("source_key")
        .agg(F.max(F.when(F.col("middle") <= F.col("left"), F.col("place"))).alias("last"), F.first("block").alias("end"))
    )
    # Without a fitting document the part pass ends where the block begins.
    begin = F.floor(F.col("end") * (2.0**62 / spec.blocks)).cast("bigint") - 1
    return goals.join(last, "source_key", "left").withColumn("cut", F.coalesce("last", begin, F.lit(-1)))


def _log_factorial(n: Column) -> Column:
    """Logarithm of ``n!`` by Stirling's series, moved up by eight for accuracy near 0."""
    x = n + 8.0
    rise = F.lit(0.0)
    for k in range(1, 9):
        rise = rise + F.log(n + float(k))
    return x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) - rise


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hypergeometric(uniform: Column, good: Column, rest: Column, draws: Column) -> Column:
    """How many of ``draws`` from ``good + rest`` blocks are good ones, by the inverse distribution function.

    Counts over 40 standard deviations from the likeliest one are left out: their chances
    are lost in the rounding of the sum, and the arrays grow with the root of the blocks only.
    """

    def log_chance(a: Column, k: Column) -> Column:
        return -(
            _log_factorial(k)
            + _log_factorial(a["good"] - k)
            + _log_factorial(a["draws"] - k)
            + _log_factorial(a["rest"] - a["draws"] + k)
        )

    def bounds(a: Column) -> tuple[Column, Column, Column]:
        """Least, likeliest and largest count that matter."""
        least, most = F.greatest(F.lit(0).cast("bigint"), a["draws"] - a["rest"]), F.least(a["good"], a["draws"])
        everything = a["good"] + a["rest"]
        likeliest = F.greatest(least, F.least(most, F.floor((a["draws"] + 1) * (a["good"] + 1) / (everything + 2))))
        deviation = F.sqrt(a["draws"] * (a["good"] / F.greatest(everything, F.lit(1))))
        reach = F.ceil(40 * (deviation + 1))
        return F.greatest(least, likeliest - reach), likeliest, F.least(most, likeliest + reach)

    def chances(a: Column) -> Column:
        """Chance of every count within the bounds relative to the likeliest one."""
        least, likeliest, most = bounds(a)
        peak = log_chance(a, likeliest)
        return _let(peak, lambda top: F.transform(F.sequence(least, most), lambda k: F.exp(log_chance(a, k) - top)))

    def passed(a: Column, each: Column) -> Column:
        """Number of counts whose cumulated chance lies below the uniform number."""
        goal = a["uniform"] * F.aggregate(each, F.lit(0.0), lambda s, p: s + p)
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("bigint").alias("n"))
        return _let(
            goal,
            lambda g: F.aggregate(
                each, start, lambda s, p: F.struct((s["sum"] + p).alias("sum"), (s["n"] + F.when(s["sum"] + p < g, 1).otherwise(0)).alias("n"))
            )["n"],
        )

    def draw(a: Column) -> Column:
        least, _, most = bounds(a)
        return F.least(most, least + _let(chances(a), lambda each: passed(a, each)))

    return _let(F.struct(uniform.alias("uniform"), good.alias("good"), rest.alias("rest"), draws.alias("draws")), draw)


def _halved(nodes: DataFrame, level: int, spec: MixSpec) -> DataFrame:
    """Split every node's blocks between two halves, source by source, by exact conditional draws."""
    start = F.struct(
        F.col("total").alias("rest"),
        F.floor((F.col("total") + F.col("node") % 2) / 2).alias("draws"),
        F.array().cast("array<bigint>").alias("taken"),
    )

    def split(state: Column, quota: Column) -> Column:
        bits = F.xxhash64(F.lit(spec.seed), F.lit(level), "node", quota["source_key"])
        others = state["rest"] - quota["n"]
        return _let(
            _hypergeometric(F.shiftrightunsigned(bits, 11) / 2.0**53, quota["n"], others, state["draws"]),
            lambda here: F.struct(
                others.alias("rest"), (state["draws"] - here).alias("draws"), F.concat(state["taken"], F.array(here)).alias("taken")
            ),
        )

    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda s, q: s + q["n"])
    drawn = nodes.withColumn("total", total).withColumn("taken", F.aggregate("quotas", start, split)["taken"])
    left = F.zip_with("quotas", "taken", lambda q, t: F.struct(q["source_key"].alias("source_key"), t.alias("n")))
    right = F.zip_with("quotas", "taken", lambda q, t: F.struct(q["source_key"].alias("source_key"), (q["n"] - t).alias("n")))
    halves = F.array(
        F.struct((F.col("node") * 2).alias("node"), left.alias("quotas")),
        F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("quotas")),
    )
    return drawn.select(F.explode(halves).alias("half")).select("half.node", "half.quotas")


def shard_quotas(blocks: DataFrame, spec: MixSpec) -> DataFrame:
    """``(shard, source_key, quota)`` from ``(source_key, n)``: how many blocks of each source every shard gets.

    Shards get equally many blocks, up to rounding at each split.  The tree holds one
    row per node, whose size is the number of sources.
    """
    source = F.struct("source_key", F.col("n").cast("bigint").alias("n"))
    nodes = blocks.agg(F.sort_array(F.collect_list(source)).alias("quotas")).select(F.lit(0).alias("node"), "quotas")
    for level in range(int(math.log2(spec.shards))):
        nodes = staged(_halved(nodes, level, spec), "mix-tree")
    return nodes.select(F.col("node").alias("shard"), F.explode("quotas").alias("q")).select(
        "shard", "q.source_key", F.col("q.n").alias("quota")
    )


def plan_mix(docs: DataFrame, spec: MixSpec = MixSpec()) -> tuple[DataFrame, DataFrame, MixSpec]:
    """Sizes of the documents, which blocks go where, and ``spec`` grown to the corpus.

    The first table is ``(doc_id, source_key, size, place)``.  The second has one row
    per block of each source: ``source_size``, ``target``, ``cut``, the ``passes`` shards that
    take the whole block and the ``part`` shard that takes its documents up to the cut.
    """
    place = _place("doc_id", spec)
    sizes = staged(
        docs.select(
            "doc_id", _source_key("source").alias("source_key"), word_count(F.col("text")).alias("size"), place.alias("place")
        ),
        "mix-sizes",
    )
    spec = spec.grown_for(sizes.agg(F.sum("size")).first()[0] or 0)
    blocked = sizes.withColumn("block", _block(F.col("place"), spec))
    goals = staged(_cuts(blocked, source_targets(sizes, spec), spec), "mix-targets")
    present = blocked.select("source_key", "block").distinct().join(goals, "source_key")
    copies = F.sequence(F.lit(0), F.col("passes"))
    drawn = present.select("source_key", "block", "passes", "cut", F.explode(copies).alias("copy")).where(
        (F.col("copy") < F.col("passes")) | (F.col("block") <= _block(F.greatest("cut", F.lit(0)), spec)) & (F.col("cut") >= 0)
    )
    order = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(spec.seed), "copy", "block"), "copy", "block")
    drawn = staged(drawn.withColumn("turn", F.row_number().over(order).cast("bigint") - 1), "mix-blocks")
    quotas = shard_quotas(drawn.groupBy("source_key").agg(F.count("*").alias("n")), spec)
    upto = F.sum("quota").over(Window.partitionBy("source_key").orderBy("shard"))
    turns = (
        quotas.withColumn("upto", upto)
        .where("quota > 0")
        .select("source_key", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota"), F.col("upto") - 1)).alias("turn"))
    )
    dealt = (
        drawn.join(turns, ["source_key", "turn"])
        .groupBy("source_key", "block")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("copy") < F.col("passes"), F.col("shard")))).alias("whole"),
            F.max(F.when(F.col("copy") == F.col("passes"), F.col("shard"))).alias("part"),
        )
    )
    plan = present.join(dealt, ["source_key", "block"], "left").select(
        "source_key", "block", "source_size", "target", "cut", "whole", "part"
    )
    return sizes, staged(plan, "mix-plan"), spec


def _shards(place: Column) -> Column:
    """The shards that take a document: one entry per copy."""
    part = F.when(F.col("part").isNotNull() & (place <= F.col("cut")), F.array("part"))
    none = F.array().cast("array<int>")
    return F.concat(F.coalesce("whole", none), F.coalesce(part, none))


def _deal(docs: DataFrame, plan: DataFrame, spec: MixSpec) -> DataFrame:
    """``(shard, row)``: every copy of a document in its shard's partition, in the shard's own random order."""
    place = _place("doc_id", spec)
    keyed = docs.select(F.struct(*docs.columns).alias("row"), _source_key("source").alias("source_key"), place.alias("place"))
    keyed = keyed.withColumn("block", _block(F.col("place"), spec))
    taken = keyed.join(plan, ["source_key", "block"]).select("row", "place", F.explode(_shards(F.col("place"))).alias("shard"))
    order = F.xxhash64(F.lit(spec.seed), "shard", "place")
    return taken.repartitionById(spec.shards, F.col("shard").cast("int")).sortWithinPartitions(order).select("shard", "row")


def mix_documents(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """The mix: the rows of ``docs``, each as often as it is taken, dealt to shards and shuffled within them.

    ``docs`` needs ``doc_id``, ``source`` (null is a source of its own) and ``text``; all
    its columns are returned.  Blank texts have size 0 and come along with their block.
    Repeated rows are taken equally often, and an empty table gives an empty mix.
    Runs over the same rows take the same documents.
    """
    _, plan, grown = plan_mix(docs, spec)
    return _deal(docs, plan, grown).select("row.*")


def taken_words(docs: DataFrame, spec: MixSpec = MixSpec()) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)``: what the mix takes of every document.

    The mix is made and written first; ``copies`` counts a document's rows in it.  Rows that
    share id and source lie at the same place and are taken equally often.
    """
    sizes, plan, grown = plan_mix(docs, spec)
    spark = docs.sparkSession
    mix = spark.read.parquet(write_layer(_deal(docs, plan, grown), os.path.join(checkpoint_root(spark), "source-mix")))
    goals = plan.select("source_key", "source_size", "target").distinct()
    given = sizes.select("doc_id", "source_key", "size", F.lit(0).alias("copy"))
    dealt = mix.select("row.doc_id", _source_key("row.source").alias("source_key"), F.lit(None).alias("size"), F.lit(1).alias("copy"))
    same = Window.partitionBy("doc_id", "source_key")
    copies = F.sum("copy").over(same) / F.sum(1 - F.col("copy")).over(same)
    counted = given.union(dealt).withColumn("copies", copies.cast("int")).where("copy = 0")
    taken = (F.col("size") * F.col("copies")).cast("bigint").alias("taken")
    return counted.join(goals, "source_key").select("doc_id", "size", "source_size", "target", taken, "copies")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make a mix of one and a half times the corpus and report how many words of each document it took."""
    return taken_words(read_table(spark, data_dir, "documents"))
