"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is written to the
shared checkpoint folder and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.bpe import tokenize_texts, with_token_digests
from roadrisk.llm.languages import UNDETERMINED, identify_languages, learn_languages
from roadrisk.llm.near_duplicates import MinHashSpec, near_duplicate_groups
from roadrisk.llm.source_mixing import mix_documents
from roadrisk.llm.tables import read_table, staged
from roadrisk.llm.toxicity import score_texts


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the scores are learnt from the ``labels`` table."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    return score_texts(docs, labels).where("predicted = 0").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, because they hold no letters.

    Without any labelled document no language can be learnt; the letters alone decide then.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(found.lang_pred != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose word shingles are at least 80 % alike."""
    kept = near_duplicate_groups(docs, MinHashSpec(percent=80)).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that the sources meet their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_token_digests(tokenize_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("languages", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
