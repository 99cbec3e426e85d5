"""Chat transcripts for training, rebuilt from logs of what happened in each conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Events that begin a message's text anew; ``delta`` adds to it.
ANEW = ("message", "edit", "retry")


def escaped(text: Column) -> Column:
    """Text in which no mark of the template can occur: a backslash more after its first character."""
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|im_", r"<$1|im_")


def messages(log: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id``, ``turn``, ``role`` and ``text``.

    ``log`` has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``. Events count in the
    order of ``seq``, however they arrive; an event logged twice counts once. ``message`` begins the
    message of a turn, ``delta`` adds streamed text, ``edit`` replaces the text, and ``retry`` begins
    an answer anew. An edit or retry also removes the later turns that were there before it.

    The role is that of the last event that has one; a null role or text counts as empty. Events
    without ``seq`` come first, turns without a number too. A null ``kind`` counts as ``message``.
    Deltas without a message before them are a message.
    """
    event = F.struct(F.coalesce("seq", F.lit(-1 << 63)).alias("seq"), F.coalesce("kind", F.lit("message")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    events = log.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("events"))
    last = lambda *kinds: F.array_max(F.transform(F.filter("events", lambda e: e.kind.isin(*kinds)), lambda e: e.seq))
    of_roles = F.filter("events", lambda e: e.role.isNotNull())
    folded = events.withColumn("began", F.coalesce(last(*ANEW), F.lit(-1 << 63))).select(
        "conv_id", "turn", F.coalesce(F.try_element_at(of_roles, F.lit(-1)).role, F.lit("")).alias("role"),
        F.array_join(F.transform(F.filter("events", lambda e: e.seq >= F.col("began")), lambda e: e.text), "").alias("text"),
        F.element_at("events", -1).seq.alias("last"), last("edit", "retry").alias("changed"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return folded.withColumn("changed", F.max("changed").over(before)).where("changed is null or changed <= last") \
        .select("conv_id", "turn", "role", "text")


def formatted(log: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id``, the transcript ``formatted``, and ``loss``, where in it the texts to learn are.

    ``log`` is as for :func:`messages`. A turn is the start mark, its role, the middle mark, its
    text and the end mark with a line feed. Marks inside roles and texts are escaped. ``loss`` lists
    ``start`` (from 0) and ``length`` in characters of the texts whose role is ``learned``.
    """
    turns = messages(log).select("conv_id", "turn", (F.col("role") == learned).alias("learn"), F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE)).alias("head"), escaped(F.col("text")).alias("body"))
    whole = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length(whole)).over(before), F.lit(0)) + F.length("head"))
    parts = F.array_sort(F.collect_list(F.struct("turn", whole.alias("whole"), "learn", "start", F.length("body").alias("length"))))
    return placed.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p.whole), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p.learn), lambda p: F.struct(p.start.alias("start"), p.length.cast("long").alias("length"))).alias("loss"))


def read_back(chats: DataFrame) -> DataFrame:
    """``turns`` (roles and texts) and ``learned`` (the text to learn) as a transcript holds them, beside its columns."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    halves = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.split(F.substring(p, len(START) + 1, 1 << 30), r"<\|im_sep\|>"))
    span = lambda s: unescaped(F.col("formatted").substr((s.start + 1).cast("int"), s.length.cast("int")))
    return chats.select("*", F.transform(halves, lambda h: F.struct(unescaped(h[0]).alias("role"), unescaped(h[1]).alias("text"))).alias("turns"),
                        F.array_join(F.transform("loss", span), "").alias("learned"))
