"""Chat transcripts rebuilt from an event log and rendered as training text.

A chat service logs events, not messages: pieces of a reply as they stream,
edits that replace a message, and regenerations that discard a reply and start
it again. The log is partitioned by conversation, ordered by sequence number
and folded into final messages, which a template renders with a loss mask.
All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Kinds of events that discard what a message held before.
RESETS = ("edit", "regenerate")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of a log.

    ``events`` has conv_id, message (its place in the conversation), seq, kind,
    role and text. A ``delta`` adds its text to the message, an ``edit``
    replaces the message by its text, and a ``regenerate`` does the same for a
    reply that is produced again. The role is the one of the last event. A null
    text adds nothing; events that tie in seq follow in order of kind and text;
    events that repeat exactly each count.
    """
    reset = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).over(Window.partitionBy("conv_id", "message"))
    live = (
        events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"), reset.alias("reset"))
        .where("reset IS NULL OR seq >= reset")
    )
    # A reset comes first among events of the same seq.
    piece = F.struct("seq", (~F.col("kind").isin(*RESETS)).alias("adds"), "kind", "text", "role")
    pieces = F.array_sort(F.collect_list(piece))
    folded = live.groupBy("conv_id", "message").agg(pieces.alias("pieces"))
    return folded.select(
        "conv_id", "message",
        F.element_at("pieces", -1)["role"].alias("role"),
        F.array_join(F.col("pieces.text"), "").alias("text"),
    )


def escape(text: Column) -> Column:
    """Text without any control string: a backslash parts ``<`` from ``|``, and backslashes are doubled."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``segments`` of rendered text, each with its loss flag.

    A message becomes ``<|im_start|>role``, a new line, its escaped text and
    ``<|im_end|>`` with a new line; only an assistant's text is marked for the
    loss. The training text is the segments joined. A null role or text counts
    as empty; line breaks in a role become spaces.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    turn = F.struct("message", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(START), escape(t["role"]), F.lit("\n")), F.lit(False)),
            part(escape(t["text"]), t["role"] == "assistant"),
            part(F.lit(f"{END}\n"), F.lit(False)),
        )

    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    rendered = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    head = F.length(F.lit(START)) + 1

    def turn(t: Column) -> Column:
        role = F.substring_index(t, "\n", 1)
        return F.struct(
            unescape(F.substr(role, head)).alias("role"),
            unescape(F.substr(t, F.length(role) + 2)).alias("text"),
        )

    return F.transform(rendered, turn)


def describe_rendered(rendered: DataFrame) -> DataFrame:
    """Digests of rendered conversations, taken from their text and loss mask alone."""
    formatted = F.array_join(F.col("segments.text"), "")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = rendered.select("conv_id", formatted.alias("formatted"), F.array_join(loss, "").alias("loss"))
    turns = read.select("*", parse(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def format_log(events: DataFrame) -> DataFrame:
    """Rebuild, render and describe all conversations of an event log."""
    return describe_rendered(render(fold_events(events)))
