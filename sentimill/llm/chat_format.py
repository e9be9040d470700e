"""Conversations as training text, with a mask of what the model learns to say.

Everything is built from Spark expressions. A block of adjacent turns of one role
reads ``<|im_start|>role\\ntext<|im_end|>\\n``; texts merged into one block are
parted by ``<|im_sep|>``. Control strings inside texts are escaped by a backslash
before their bar (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so that no
text can open or close a turn and reading back restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SEPARATOR = "<|im_start|>", "<|im_end|>", "<|im_sep|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: backslashes and line feeds written as ``\\\\`` and ``\\n``."""
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_read(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\", -1), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return unescaped(F.array_join(parts, "\\"))


def format_chats(
    turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``loss_spans``.

    Turns are sorted by ``turn`` (null first), then role and text; repeated rows
    stay. A null role or text is empty. ``loss_spans`` holds, for each assistant
    text, its start and length in ``formatted``, in characters. Rows with a null id
    form one conversation. An empty table gives no rows; other columns are ignored.
    """
    ordered = turns.select(
        F.col(conversation).alias("id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("t"),
    )
    chats = ordered.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # Each turn becomes a piece: what stands before its text, the text, what stands after it.
    indexes = F.sequence(F.lit(0), F.size("turns") - 1)

    def piece(i: Column) -> Column:
        this = F.get("turns", i)
        opens = ~F.equal_null(F.get("turns", i - 1)["role"], this["role"])
        closes = ~F.equal_null(F.get("turns", i + 1)["role"], this["role"])
        return F.struct(
            F.when(opens, F.concat(F.lit(START), _role_line(this["role"]), F.lit("\n"))).otherwise(F.lit(SEPARATOR)).alias("head"),
            escaped(this["text"]).alias("body"),
            F.when(closes, F.lit(END + "\n")).otherwise(F.lit("")).alias("tail"),
            (this["role"] == LEARNED_ROLE).alias("learned"),
        )

    pieces = chats.select("id", F.transform(indexes, piece).alias("pieces"))
    length = lambda p: F.length(p["head"]) + F.length(p["body"]) + F.length(p["tail"])
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + length(p)).alias("at"),
            F.when(
                p["learned"],
                F.concat(s["spans"], F.array(F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))),
            ).otherwise(s["spans"]).alias("spans"),
        ),
    )["spans"]
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "")
    return pieces.select(F.col("id").alias(conversation), joined.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns behind a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.transform(
        F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda b: b != ""),
        lambda b: F.struct(
            _role_read(F.substring(F.substring_index(b, "\n", 1), len(START) + 1, F.length(b))).alias("role"),
            F.split(F.substring(b, F.length(F.substring_index(b, "\n", 1)) + 2, F.length(b)), r"<\|im_sep\|>", -1).alias("texts"),
        ),
    )
    return F.flatten(
        F.transform(blocks, lambda b: F.transform(b["texts"], lambda t: F.struct(b["role"].alias("role"), unescaped(t).alias("text"))))
    )


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")
