"""Training samples from conversations, one for each participant's view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't open or close a turn: a space breaks the markers."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|im_"), F.lit("< |im_"))


def _carried(said: DataFrame) -> DataFrame:
    """For each part after the first: the conversation's first instruction, and the last one before the part."""
    message = F.when(F.col("fixed"), F.struct("turn", "speaker", "words"))
    parts = said.where("part is not null").groupBy("conv_id", "part").agg(F.min(message).alias("first"), F.max(message).alias("last"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    known = F.array(F.min("first").over(before), F.last("last", ignorenulls=True).over(before))
    again = parts.select("conv_id", "part", known.alias("known")).select("conv_id", "part", F.explode(F.array_distinct(F.array_compact("known"))).alias("m"))
    return again.select("conv_id", "m.turn", "m.speaker", "m.words", F.lit(True).alias("fixed"), "part")


def perspectives(messages: DataFrame, instructions: Sequence[str] = ("system",), turns: int = 256) -> DataFrame:
    """Render every conversation once for each participant.

    ``messages`` needs ``conv_id, turn, role, text``; other columns are
    ignored. The participant whose view it is speaks as ``assistant``, all
    others as ``user`` with their name. Roles in ``instructions`` are not
    participants; their messages stay as they are in every view. A
    conversation without participants has no view.

    Conversations come in parts of ``turns`` turn numbers, so that one of any
    length is spread over many rows; up to ``turns`` turns it is a single part.
    Later parts repeat the conversation's first instruction and the last one
    before the part, ahead of their own turns.
    Messages of one turn are ordered by role and text, equal ones count once.
    A null role is the participant ``unknown``, a null text is empty, and null
    ``conv_id`` is one conversation. An empty table gives no rows. Messages without a turn number have no
    place in the order: each is a part of its own, with a null ``part``.

    Returns ``conv_id, participant, part, text, mask``. ``mask`` lists the
    spans of ``text`` to learn from (``start`` and ``length`` in characters):
    the participant's own words with the marker that ends the turn.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    part = F.floor(F.col("turn") / F.lit(turns)).cast("long")
    said = messages.select(
        "conv_id", "turn", F.regexp_replace(_plain(role), r"\s+", "_").alias("speaker"), _plain(F.col("text")).alias("words"), role.isin(*instructions).alias("fixed"), part.alias("part")
    ).distinct()
    people = said.where(~F.col("fixed")).select(F.col("conv_id").alias("conv"), F.col("speaker").alias("participant")).distinct()
    own = (F.col("speaker") == F.col("participant")) & ~F.col("fixed")
    head = F.when(F.col("fixed"), F.col("speaker")).when(own, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), F.col("speaker")))
    turn = F.struct(
        "turn", "speaker", "words", own.alias("own"), F.concat(F.lit(BEGIN), head, F.lit("\n")).alias("head"), F.concat("words", F.lit(END)).alias("body")
    )
    alone = F.when(F.col("turn").isNull(), F.xxhash64("speaker", "words"))
    views = said.unionByName(_carried(said)).join(people, F.col("conv_id").eqNullSafe(F.col("conv")))
    parts = views.groupBy("conv_id", "participant", "part", alone.alias("alone")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def add(so_far: Column, t: Column) -> Column:
        begin, length = so_far["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + 1).alias("at"), F.when(t["own"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return parts.select("conv_id", "participant", "part", text.alias("text"), F.aggregate("turns", start, add)["spans"].alias("mask"))
