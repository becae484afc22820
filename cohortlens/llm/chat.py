"""Rebuild chats from their event logs and render them as training text.

An event log holds, for each message, a ``start`` (with its role), ``delta``s
that append text, ``edit``s that replace the whole text, and ``regenerate``s
that drop it before new deltas stream in.  Events are folded in the order of
``seq``.

The template is ``<role>R<text>T<end>`` for each message.  Inside R and T a
backslash becomes two and ``<`` becomes a backslash and ``l``, so no text can
imitate a mark, and reading it back restores every text.  Null texts and
roles count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\\\\"), lambda x: F.replace(x, F.lit("\\l"), F.lit("<"))), "\\")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of events (conv_id, message, seq, kind, role, text).

    A message's text is what was appended since its last edit or regeneration.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    own = events.groupBy("conv_id", "message").agg(F.max("role").alias("role"), log.alias("log"))
    last = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin("start", "edit", "regenerate"), i).otherwise(F.lit(0))))
    return own.withColumn("last", last).select(
        "conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("log", F.col("last") + 1, F.size("log")), lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per chat: ``formatted`` and ``loss``, the code-point spans of the assistant's texts."""
    head = F.concat(F.lit("<role>"), escape(F.col("role")), F.lit("<text>"))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    parts = parts.withColumn("whole", F.concat("head", "body", F.lit("<end>")))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("whole")).over(before), F.lit(0)) + F.length("head")
    parts = parts.withColumn("start", start)
    span = F.when(F.col("role") == "assistant", F.struct("start", (F.col("start") + F.length("body")).alias("end")))
    return parts.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("message", "whole"))), lambda x: x["whole"]), "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss"))


def read_back(chats: DataFrame) -> DataFrame:
    """Parse rendered chats: ``turns`` (role, text) and ``loss_texts``, both unescaped."""
    pieces = F.filter(F.split("formatted", "<end>"), lambda x: x != "")
    fields = F.transform(pieces, lambda x: F.split(F.substring(x, 7, 2**31 - 1), "<text>"))
    return chats.select(
        "conv_id", "formatted",
        F.transform(fields, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))).alias("loss_texts"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Format every chat of an event log and describe what reads back from the result."""
    back = read_back(render(fold_events(events)))
    loss = F.array_join("loss_texts", "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
