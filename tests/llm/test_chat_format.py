"""Formatted conversations read back to what was said, whatever the texts contain."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from roadrisk.llm.chat_format import PART_TYPE, format_conversations, read_trained_text, read_turns, text_parts


def test_texts_survive_the_template(spark):
    # Made-up turns from pieces of control strings and odd characters.
    rng = random.Random(5)
    pieces = ["<", "|", "\\", "<|", "<\\|", "<|end|>", "<|turn|>", "<\\\\|says|>", "$1", "é", "日", "\n", " ok ", ">", ""]
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 9])):
            text = rng.choice([None, "".join(rng.choices(pieces, k=rng.choice([1, 3, 20])))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "<|end|>", None]), text, "x"))
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted string")
    found = format_conversations(table.repartition(5).withColumn("parts", text_parts(F.col("text"))))
    got = found.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    ).collect()
    assert len(got) == 60
    for r in got:
        mine = [x for x in rows if x[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in mine]
        assert r.trained == "".join(x[3] or "" for x in mine if x[2] == "assistant")


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 4), ("document", None, "b.pdf", None), (None, "!", None, None)]
    rows = [(1, 1, "user", parts), (1, 2, "assistant", [("audio", None, "c.wav", 10)]), (2, 1, "user", None)]
    table = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>")
    got = {r.conv_id: r for r in format_conversations(table).collect()}
    assert got[1].formatted == (
        "<|turn|>user<|says|>see <\\|image|><|image|><|document|>!<|end|><|turn|>assistant<|says|><|audio|><|end|>"
    )
    assert [tuple(a) for a in got[1].attachments] == [("image", "a.png", 1024), ("document", "b.pdf", 600), ("audio", "c.wav", 250)]
    assert got[1].attachment_tokens == 1874 and got[2].attachment_tokens == 0
    assert got[2].formatted == "<|turn|>user<|says|><|end|>"


def test_no_conversations(spark):
    table = spark.createDataFrame([], f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>")
    assert format_conversations(table).collect() == []
