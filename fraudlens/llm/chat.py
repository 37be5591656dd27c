"""Rebuild conversations from an event log and render them for training.

The log holds one row per event: (conv_id, seq, turn, kind, role, text). A
``delta`` adds text to its turn's message, an ``edit`` replaces the message and
a ``regenerate`` throws away what the turn held so far. Events are folded per
turn in the order of ``seq``; the messages of a conversation are then rendered
in the order of ``turn``.

Template: ``### role: text</turn>`` and a line end. Texts are escaped so that
neither ``###`` nor ``</turn>`` occurs in them; ``unescaped`` gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fraudlens.llm.text import whole

END = "</turn>"


def escaped(text: Column) -> Column:
    """The text with backslashes and the template's control strings broken up by backslashes."""
    for old, new in (("\\", "\\\\"), ("##", "#\\#"), (END, "<\\/turn>")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of an event log.

    An event delivered twice counts once. Events with equal ``seq`` follow each
    other by kind, role and text; a null ``seq`` comes first. Null texts are
    empty. A turn that ends on a ``regenerate`` keeps an empty message. The role
    is the last one that is not null.
    """
    event = F.struct(F.coalesce("seq", F.lit(-(1 << 62))).alias("seq"), "kind", "role", whole("text").alias("text"))
    resets = F.filter("events", lambda e: F.coalesce(e["kind"].isin("edit", "regenerate"), F.lit(False)))
    reset = F.element_at(resets, -1)
    live = F.when(F.size(resets) == 0, F.col("events")).otherwise(
        F.slice("events", F.array_position("events", reset).cast("int"), F.size("events")))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return (
        events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("events"))
        .select("conv_id", "turn",
                F.when(F.size(roles) > 0, F.element_at(roles, -1)).otherwise("").alias("role"),
                F.array_join(F.transform(live, lambda e: F.when(
                    F.coalesce(e["kind"] == "regenerate", F.lit(False)), "").otherwise(e["text"])), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` lists (start, length), in code points of ``formatted``, of the
    assistant texts, the only parts that a model is trained to produce. Messages
    with a null turn come first; ties are ordered by role and text.
    """
    head = F.concat(F.lit("### "), F.replace(escaped(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    part = F.struct("turn", "role", "text", head.alias("head"), escaped(F.col("text")).alias("body"))
    rendered = lambda p: F.concat(p["head"], p["body"], F.lit(f"{END}\n"))
    sizes = F.transform("parts", lambda p: F.char_length(rendered(p)))
    spans = F.transform("parts", lambda p, i: F.struct(
        (p["role"] == "assistant").alias("learned"),
        (F.aggregate(F.slice("sizes", F.lit(1), i), F.lit(0), lambda a, n: a + n) + F.char_length(p["head"])).alias("start"),
        F.char_length(p["body"]).alias("length")))
    return (
        messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .withColumn("sizes", sizes)
        .select("conv_id", F.array_join(F.transform("parts", rendered), "").alias("formatted"),
                F.transform(F.filter(spans, lambda s: s["learned"]),
                            lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"))
    )


def read_turns(formatted: str | Column) -> Column:
    """The (role, text) pairs of a rendered conversation, read from its text alone."""
    pieces = F.split(formatted, f"{END}\n", -1)
    head = r"^### ((?:[^:\\]|\\.)*): "
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.regexp_extract(p, head, 1)).alias("role"),
        unescaped(F.regexp_replace(p, head, "")).alias("text")))


def read_learned(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescaped(F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold and render a log, then describe each conversation as read back from the rendered text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return render(fold_events(events)).select(
        "conv_id", read_turns("formatted").alias("turns"), read_learned("formatted", "loss_spans").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
