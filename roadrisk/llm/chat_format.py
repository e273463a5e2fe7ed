"""Chat conversations as training text, with typed content parts, a loss mask and attachment records.

A message is a list of parts.  Each part is visited in order: text is written with
control strings escaped, and an image, audio or document part becomes a placeholder
whose reference and token count are recorded.  Turns are rendered row by row and then
gathered per conversation, so texts are shuffled once.

A turn reads ``<|turn|>role<|says|>content<|end|>``.  In texts, ``<|`` gets a backslash
between its two characters, and one more if it has some already; reading a text back
takes one away.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"

# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

PART_TYPE = "struct<type: string, text: string, ref: string, units: bigint>"


def escape(text: Column) -> Column:
    """A text without control strings; null becomes empty."""
    return F.coalesce(F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|"), F.lit(""))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """Content that is one plain text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"), none.alias("units"))).cast(
        f"array<{PART_TYPE}>"
    )


def _written_part(part: Column) -> Column:
    """A text part escaped, an attachment as a placeholder that names its type."""
    return F.when(F.coalesce(part["type"], F.lit("text")) == "text", escape(part["text"])).otherwise(
        F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"[|<>\\]", ""), F.lit("|>"))
    )


def _attachments(parts: Column, unit_tokens: Mapping[str, int]) -> Column:
    """Type, reference and expanded token count of every part that is no text, in order."""

    def record(part: Column) -> Column:
        tokens = F.lit(1)
        for kind, rate in unit_tokens.items():
            tokens = F.when(part["type"] == kind, F.coalesce(part["units"], F.lit(1)) * rate).otherwise(tokens)
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("bigint").alias("tokens"))

    return F.transform(F.filter(parts, lambda p: F.coalesce(p["type"], F.lit("text")) != "text"), record)


def format_conversations(messages: DataFrame, unit_tokens: Mapping[str, int] = UNIT_TOKENS) -> DataFrame:
    """``(conv_id, formatted, loss_spans, attachments, attachment_tokens)``, one row per conversation.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``type, text, ref, units``); other columns are ignored.  Turns go in the order of
    ``turn``, equal ones by role and content, and repeated rows are kept.  A null role,
    text or part list is empty.  ``loss_spans`` gives start (from 1) and length, in code
    points, of the content of every assistant turn.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    content = F.array_join(F.transform(parts, _written_part), "")
    turns = messages.select(
        "conv_id",
        F.struct(
            "turn",
            head.alias("head"),
            content.alias("content"),
            F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
            _attachments(parts, unit_tokens).alias("attachments"),
        ).alias("said"),
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    empty = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def advance(state: Column, turn: Column) -> Column:
        start, size = state["at"] + F.length(turn["head"]), F.length(turn["content"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        spans = F.when(turn["trained"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + size + len(END)).alias("at"), spans.alias("spans"))

    attached = F.flatten(F.transform("said", lambda t: t["attachments"]))
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("said", empty, advance)["spans"].alias("loss_spans"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted conversation: an array of ``role, text``."""
    turns = F.split(formatted, r"<\|turn\|>")

    def read(turn: Column) -> Column:
        pieces = F.split(turn, r"<\|says\|>|<\|end\|>")
        return F.struct(unescape(pieces[0]).alias("role"), unescape(pieces[1]).alias("text"))

    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), read)


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
