"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds events of four kinds.  ``start`` opens a message, ``delta`` adds
streamed text to it, and ``edit`` and ``regenerate`` replace what it said so
far.  Events are grouped by conversation and message and folded in sequence:
the last event that is not a delta, and the deltas after it, make up the final
text.  Events that a log repeats count once.

Messages are rendered between control strings.  Wherever a text or role
contains a control string of this or another common template, a backslash is
put into it, and one more where there are some already, so that texts can
neither end a turn nor open one and are read back unchanged.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# An opening bracket, backslashes, and what makes it a control string:
# <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> or <</SYS>>.
_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _TAIL, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conversation``, ``message``, ``role`` and ``text``.

    ``events`` has ``conversation``, ``message`` (any orderable type, in the
    order of the conversation), ``sequence``, ``kind``, ``role`` and ``text``.
    The role is that of the last event that names one.  A NULL text is empty,
    a NULL sequence comes first, and a message may lack its ``start``.
    """
    event = F.struct(F.coalesce("sequence", F.lit(-(1 << 63))).alias("sequence"), "kind", "role", "text")
    whole = F.filter("log", lambda e: ~(e["kind"] == "delta"))
    last = F.coalesce(F.array_max(F.transform(whole, lambda e: e["sequence"])), F.lit(-(1 << 63)))
    after = F.filter("log", lambda e: e["sequence"] >= F.col("last"))
    named = F.filter("log", lambda e: e["role"].isNotNull())
    return (
        events.groupBy("conversation", "message")
        .agg(F.sort_array(F.collect_set(event)).alias("log"))
        .withColumn("last", last)
        .select(
            "conversation",
            "message",
            F.get(named, F.size(named) - 1)["role"].alias("role"),
            F.array_join(F.transform(after, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conversation`` and ``segments``.

    The ``text`` of all segments in order is the formatted conversation;
    ``loss`` marks those a model learns to write, the assistant's texts.  One
    conversation is one row, so it must fit into a task's memory.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(
        "message",
        F.concat(F.lit(START), escape(role), F.lit(MIDDLE)).alias("head"),
        escape(F.col("text")).alias("text"),
        (role == LEARNED_ROLE).alias("loss"),
    )

    def segments(t: Column) -> Column:
        plain = F.lit(False).alias("loss")
        return F.array(
            F.struct(t["head"].alias("text"), plain),
            F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
            F.struct(F.lit(END).alias("text"), plain),
        )

    turns = F.sort_array(F.collect_list(turn))
    return messages.groupBy("conversation").agg(F.flatten(F.transform(turns, segments)).alias("segments"))


def formatted(segments: Column | str = "segments") -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    turns = F.split(text, r"<\|im_end\|>")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(START) + 1, 1 << 30), r"<\|im_sep\|>")
        return F.struct(unescape(F.get(parts, F.lit(0))).alias("role"), unescape(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def learned_text(segments: Column | str = "segments") -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
