"""Conversations as single training texts, with the assistant's parts marked for the loss.

A formatted conversation is a row of blocks, one per run of turns of the same role::

    <turn:user>first text<turn/>second text</turn>
    <turn:assistant>answer</turn>

Markers inside a text are broken up with a backslash, and backslashes are doubled, so the original
turns can always be read back. Roles are written URL-encoded. Everything here is built from Spark
SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.arrays import running_total

END = "</turn>\n"
NEXT = "<turn/>"
#: What a text must not contain as such, and how it is written instead.
ESCAPES = (("\\", "\\\\"), ("<turn", "<\\turn"), ("</turn", "<\\/turn"))


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _blocks(turns: Column) -> Column:
    """Runs of turns of the same role, as an array of ``role`` and ``texts``."""
    role = lambda i: F.get(turns, i)["role"]
    starts = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (role(i) != role(F.greatest(i - 1, F.lit(0))))
    )
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(turns)))
    return F.zip_with(
        starts, ends,
        lambda start, end: F.struct(role(start).alias("role"), F.slice(turns, start + 1, end - start)["text"].alias("texts")),
    )


def _pieces(block: Column, loss_role: str) -> Column:
    """A block as its marker and text pieces in order, each with its loss flag."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit("<turn:"), F.url_encode(block["role"]), F.lit(">"))
    texts = F.transform(
        block["texts"],
        lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(escape(text), block["role"] == loss_role),
        ),
    )
    return F.concat(F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its ``formatted`` text and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, ties
    by role, then text, and a NULL turn comes first; repeated rows are turns of their own. A NULL
    role or text counts as empty; each row without a ``conv_id`` is a conversation of its own.
    ``loss_spans`` lists the code-point ranges (``start`` from 1, ``chars``) of the texts of
    ``loss_role``.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    known = F.col("conv_id").isNotNull()
    conversations = turns.where(known).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    alone = turns.where(~known).select("conv_id", F.array(turn).alias("turns"))
    pieces = F.flatten(F.transform("blocks", lambda b: _pieces(b, loss_role)))
    ends = running_total(F.transform("pieces", lambda p: F.length(p["text"])))
    spans = F.zip_with("pieces", ends, lambda p, end: F.when(p["loss"], F.struct(
        (end - F.length(p["text"]) + 1).cast("int").alias("start"), F.length(p["text"]).alias("chars")
    )))
    return (
        conversations.union(alone)
        .select("conv_id", _blocks(F.col("turns")).alias("blocks"))
        .select("conv_id", pieces.alias("pieces"))
        .select("conv_id", F.array_join("pieces.text", "").alias("formatted"), F.array_compact(spans).alias("loss_spans"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, ">", 1)
        role = F.url_decode(F.substring(head, len("<turn:") + 1, F.length(head)))
        body = F.substring(block, F.length(head) + 2, F.length(block))
        return F.transform(
            F.split(body, NEXT), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    blocks = F.filter(F.split(formatted, END), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["chars"])))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, worked out from the formatted text.

    They let two stores of the same conversations be compared without moving their texts.
    """
    turns = read_turns(F.col("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        turns.alias("turns"),
        F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss_text"),
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
