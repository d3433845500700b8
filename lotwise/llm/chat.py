"""Chat formatting with prefix-target expansion.

Every assistant turn becomes a training example of its own: the text holds the
conversation up to and including that reply, and only the reply is trainable.

A turn is written as ``<|role|>``, a line feed, its text, ``</s>`` and a line
feed.  Texts may hold such control strings themselves.  They are escaped with a
backslash after their first character, and a backslash is doubled, so no text
can open or close a turn and :func:`unescape` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURN_END = "</s>\n"
#: The first character of every control string, if the rest of one follows.
_CONTROL = r"(<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """``text`` without control strings; a null text is empty."""
    return F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into one example per assistant turn.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``, one row a turn; other
    columns are ignored.  Turns are ordered by ``turn``, then role and text, so
    repeated turn numbers have a fixed order and repeated rows stay; null turn
    numbers come first and null roles and texts are empty.

    Returns ``conv_id``, ``example`` (number of turns in it), ``text``,
    ``loss_start`` and ``loss_length`` (the trainable span of ``text`` in code
    points, from 0) and ``whole`` (the example holds all turns).  Turns after
    the last reply come as one more row whose span is null, so that nothing of
    a conversation is lost.
    """
    body = F.struct("turn", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    gathered = turns.select("conv_id", body.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    written = gathered.select(
        "conv_id",
        "rows",
        F.transform("rows", lambda x: F.concat(F.lit("<|"), x["role"], F.lit("|>\n"), x["text"], F.lit(TURN_END))).alias("parts"),
        F.filter(
            F.sequence(F.lit(1), F.size("rows")),
            lambda i: (i == F.size("rows")) | (F.element_at("rows", i)["role"] == TRAINED_ROLE),
        ).alias("ends"),
    )
    last = F.element_at("rows", F.col("example"))
    examples = written.select("conv_id", "rows", "parts", F.explode("ends").alias("example")).select(
        "conv_id",
        "example",
        F.array_join(F.slice("parts", 1, F.col("example")), "").alias("text"),
        F.when(last["role"] == TRAINED_ROLE, F.length(last["text"])).alias("loss_length"),
        (F.col("example") == F.size("rows")).alias("whole"),
    )
    return examples.select(
        "conv_id", "example", "text", (F.length("text") - len(TURN_END) - F.col("loss_length")).alias("loss_start"), "loss_length", "whole"
    )


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples hold, read back from them.

    ``turns_sha256`` covers every turn as role, line feed, text, line feed;
    ``loss_chars`` and ``loss_sha256`` cover the trainable texts in order, and
    ``formatted_chars`` is the length of the whole conversation as formatted.
    """
    header = lambda turn: F.substring_index(turn, "|>\n", 1)
    turns = F.transform(
        F.filter(F.split("text", TURN_END), lambda turn: turn != ""),
        lambda turn: F.concat(
            unescape(F.substr(header(turn), F.lit(3))), F.lit("\n"), unescape(F.substr(turn, F.length(header(turn)) + 4)), F.lit("\n")
        ),
    )
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id",
        F.struct("example", F.coalesce(trained, F.lit("")).alias("text")).alias("trained"),
        F.when(F.col("whole"), F.struct(
            F.col("example").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"), F.length("text").alias("formatted_chars")
        )).alias("conversation"),
    )
    loss = F.array_join(F.transform(F.sort_array(F.collect_list("trained")), lambda x: x["text"]), "")
    return read.groupBy("conv_id").agg(F.max("conversation").alias("conversation"), loss.alias("loss")).select(
        "conv_id",
        F.col("conversation.n_turns").cast("long").alias("n_turns"),
        "conversation.turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("conversation.formatted_chars").cast("long").alias("formatted_chars"),
    )
