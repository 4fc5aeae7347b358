"""Training examples from conversations: one for each reply of the assistant.

An example is a reply with all turns before it as context, and only the reply is trained on.
A long conversation has many examples, and each context begins like the one before. So a row
holds what its example adds, the turns since the reply before it and its own reply;
:func:`with_context` puts whole examples together. What all rows store is as long as the
conversations, not as their length squared.

A turn is written as ``<|start|>role<|message|>text<|end|>``. Inside texts and roles, control
strings of this and other common templates get a backslash after their first sign, and one more
if they have some already, so reading takes one off and returns the text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
ASSISTANT = "assistant"

# What makes a control string after its first sign: <|, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def _written(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit(MESSAGE), escape(turn["text"]), F.lit(END))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """``(conv_id, example, context_chars, text, loss_start, loss_chars)``: a row for each reply.

    ``text`` is what the example adds to the one before; ``context_chars`` counts the characters
    of the conversation before it. The reply's text is ``loss_chars`` long, from ``loss_start`` in
    ``text`` (from 0). Turns after the last reply form a row with nothing to train on, so no turn
    is lost.

    Null roles and texts are empty. Turns with one number follow each other by role and text, and
    those without a number come first. Rows without a conv_id are one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    size = F.size("turns")
    is_end = lambda i: (i == size) | (F.get("turns", i - 1)["role"] == ASSISTANT)
    ends = whole.withColumn("ends", F.filter(F.sequence(F.lit(1), size), is_end))
    start = lambda i: F.coalesce(F.get("ends", i - 1), F.lit(0))
    parts = F.transform("ends", lambda end, i: F.slice("turns", start(i) + 1, end - start(i)))
    rows = ends.select("conv_id", F.posexplode(parts).alias("example", "part"))
    last = F.element_at("part", -1)
    reply = F.when(last["role"] == ASSISTANT, F.length(escape(last["text"]))).otherwise(0)
    rows = rows.select("conv_id", "example", F.array_join(F.transform("part", _written), "").alias("text"), reply.alias("loss_chars"))
    before = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "conv_id", "example", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)).alias("context_chars"), "text",
        (F.length("text") - len(END) - F.col("loss_chars")).alias("loss_start"), "loss_chars",
    )


def with_context(examples: DataFrame) -> DataFrame:
    """Whole examples: ``text`` with all turns before the reply, ``loss_start`` moved along.

    For conversations that fit a model's context; the result grows with the square of their length.
    """
    so_far = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, 0)
    return examples.withColumns({
        "text": F.array_join(F.collect_list("text").over(so_far), ""),
        "loss_start": F.col("context_chars") + F.col("loss_start"),
    })


def read_turns(text: Column) -> Column:
    """The turns ``(role, text)`` in written text."""
    bodies = F.filter(F.split(text, r"<\|start\|>"), lambda _, i: i > 0)
    inner = lambda body: F.split(F.substring(body, 1, F.length(body) - len(END)), r"<\|message\|>", 2)
    return F.transform(bodies, lambda body: F.struct(unescape(inner(body)[0]).alias("role"), unescape(inner(body)[1]).alias("text")))
