"""Chat formatting: every assistant turn becomes its own training example.

An example holds all turns up to one assistant turn. Only that reply is
trainable; the turns before it are context. A conversation that does not end
with a reply gives one more example with nothing to train on, so that the
output holds every turn.

Template: ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line
break. Texts and roles may themselves hold such control strings, or those of
other templates (``MARKERS``). In them, every marker gets a backslash after its
first character and every backslash is written twice, so a marker can only come
from the template and the texts can be read back exactly. ``parsed`` does that.

The examples of a conversation grow with its length, so their text grows with
the square of its turns, as the format asks. Conversations are grouped by id;
the turns of one must fit in a task's memory.

Odd rows: null texts and roles count as empty, and a line break in a role
becomes a space. Turns without a number come
last, and equal numbers are ordered by role and text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
#: Control strings, or their beginnings, that common chat templates and tokenizers give a meaning of their own.
MARKERS = (
    "<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<bos>", "<eos>", "<pad>", "<unk>", "<start_of_turn>", "<end_of_turn>",
)
_MARKER = "|".join(f"{re.escape(first)}(?={'|'.join(re.escape(m[1:]) for m in MARKERS if m[0] == first)})" for first in "<[")


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _MARKER, "$0\\\\")


def unescaped(text: Column) -> Column:
    """A doubled backslash is one, a single one only parts a marker."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def formatted(turns: DataFrame) -> DataFrame:
    """Examples ``(conv_id, example, text, loss_start, loss_chars)`` from rows ``(conv_id, turn, role, text)``.

    ``example`` numbers the examples of a conversation from 0. The trainable
    part is ``loss_chars`` characters from the 0-based ``loss_start``.
    """
    role = escaped(F.replace(F.coalesce("role", F.lit("")), F.lit("\n"), F.lit(" ")))
    text = escaped(F.coalesce("text", F.lit("")))
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.concat(F.lit(TURN), role, F.lit("\n"), text, F.lit(END)).alias("piece"),
    )
    by_conversation = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    trained = F.col("at.role") == TRAINED_ROLE
    prefix = F.concat_ws("", F.slice("turns.piece", F.lit(1), F.col("n") + 1))
    size = F.when(trained, F.char_length("at.text")).otherwise(0)
    return (
        by_conversation.select("conv_id", "turns", F.posexplode("turns").alias("n", "at"))
        .where(trained | (F.col("n") == F.size("turns") - 1))
        .select("conv_id", F.col("n").alias("example"), prefix.alias("text"), size.alias("loss_chars"))
        .withColumn("loss_start", F.char_length("text") - len(END) - F.col("loss_chars"))
    )


def parsed(text: Column) -> Column:
    """The turns of an example, read back from its text: an array of ``(role, text)``."""
    pieces = F.filter(F.split(text, r"<\|end\|>\n"), lambda p: p != "")
    body = lambda p: F.substr(p, F.lit(len(TURN) + 1))
    role = lambda p: F.substring_index(body(p), "\n", 1)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(role(p)).alias("role"),
            unescaped(F.substr(body(p), F.char_length(role(p)) + 2)).alias("text"),
        ),
    )


def round_trip(examples: DataFrame) -> DataFrame:
    """Per conversation, from its examples alone: number and digest of its turns, and of all trainable text.

    ``turns_sha256`` digests role, line break, text, line break of every turn;
    ``loss_sha256`` the replies one after another. ``formatted_chars`` counts
    the characters of all examples.
    """
    trained = unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.concat_ws("", F.sort_array(F.collect_list(F.struct("example", trained.alias("reply"))))["reply"]).alias("replies"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.withColumn("turns", parsed(F.col("whole"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.char_length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
