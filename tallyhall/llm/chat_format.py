"""Write conversations as training examples, one for each assistant reply.

A turn is written as ``### role: text</turn>`` and a line break.  Every assistant turn
becomes an example of its own: all earlier turns are its context and only the reply
is trained on.  Turns after the last reply go out in a closing example with nothing to train on,
so that the examples hold the whole conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>\n"

# What stands for a control string inside a text.  The backslash comes first: after
# it, every backslash in an escaped text begins one of these codes.
CODES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e", ":": "\\c"}


def escape(text: Column, name: bool = False) -> Column:
    """Replace control strings by codes; a colon only in a role's ``name``."""
    for plain, code in CODES.items():
        if name or plain != ":":
            text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per example of every conversation.

    Columns: ``conv_id``; ``example`` from 0; ``text``; ``loss_start`` (from 1) and
    ``loss_length``, the characters to train on, null in a closing example; ``whole``,
    true for the example that holds every turn.  Turns follow ``turn``, equal ones role and
    text; a null turn comes first.  A null role or text is empty.  Repeated rows are turns of their own.
    """
    role = F.coalesce(conversations["role"].cast("string"), F.lit(""))
    text = F.coalesce(conversations["text"].cast("string"), F.lit(""))
    turns = conversations.select(
        conversations["conv_id"], conversations["turn"], role.alias("role"), text.alias("said"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "said"))).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), escape(t["role"], name=True), F.lit(SAYS), escape(t["said"]), F.lit(CLOSE)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))))
    expanded = whole.select("conv_id", "turns", lines.alias("lines"), F.posexplode(ends).alias("example", "end"))
    trained = F.element_at("turns", F.col("end"))["role"] == "assistant"
    length = F.length(escape(F.element_at("turns", F.col("end"))["said"]))
    written = expanded.select(
        "conv_id", "example", F.array_join(F.slice("lines", F.lit(1), F.col("end")), "").alias("text"),
        F.when(trained, length).alias("loss_length"), (F.col("end") == F.size("turns")).alias("whole"))
    return written.select(
        "conv_id", "example", "text",
        (F.length("text") - len(CLOSE) - F.col("loss_length") + 1).alias("loss_start"), "loss_length", "whole")


def read_back(examples: DataFrame) -> DataFrame:
    """Read the conversations from formatted examples and sum them up.

    One row per conversation: its turns and a digest of their roles and texts, the
    characters trained on and their digest, and the characters of all examples.
    """
    turns = F.filter(F.split("text", CLOSE), lambda t: t != "")
    name = lambda t: F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), SAYS, 1)
    said = lambda t: F.substr(t, F.length(name(t)) + len(OPEN) + len(SAYS) + 1)
    told = F.transform(turns, lambda t: F.concat(unescape(name(t)), F.lit("\n"), unescape(said(t)), F.lit("\n")))
    loss = unescape(F.substr("text", F.col("loss_start"), F.col("loss_length")))
    parts = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), F.coalesce(loss, F.lit("")).alias("loss"),
        F.when(F.col("whole"), F.size(turns)).alias("n"),
        F.when(F.col("whole"), F.sha2(F.array_join(told, "").cast("binary"), 256)).alias("told"))
    replies = F.sort_array(F.collect_list(F.struct("example", "loss")))
    trained = F.array_join(F.transform("replies", lambda r: r["loss"]), "")
    return (parts.groupBy("conv_id")
            .agg(F.max("n").cast("long").alias("n_turns"), F.max("told").alias("turns_sha256"),
                 replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
                    F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
