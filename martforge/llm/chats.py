"""Logged conversations as training text, each one once.

Chat services log a conversation again after every turn, so a log holds many snapshots of it, each
the beginning of the next. Only the longest are worth training on.

Method (cumulative-snapshot collapse):

1. Every turn gets the hash of the conversation up to and including it. The hash combines the
   turns' own hashes with their positions, so long conversations are hashed in parts.
2. A conversation is a snapshot if some other one has its last hash and goes on. Anti-joins on the
   hashes, which carry no text, leave the maximal conversations; equal ones leave the smallest id.
3. The turns of those are rendered with markers around each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.ranks import with_rank
from martforge.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>"
# Turns that are sorted or rendered together.
PART = 1000


def render_chats(turns: DataFrame) -> DataFrame:
    """conv_id, part, n_turns and text of every maximal conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text. Conversations of up to 1000 turns are one row (part
    0); longer ones go on in further parts. A turn that is logged twice in one conversation counts
    once; different texts with one turn number follow each other in a fixed order. A null turn
    comes first, a null role is a user, a null text is empty. Turns without a conv_id belong to no
    conversation and are left out. Markers inside a text are defused, so no text can pose as a turn.
    """
    said = _said(turns)
    whole = said.join(maximal_conversations(turns), "conv_id", "left_semi")
    return (
        whole.groupBy("conv_id", _part(F.col("turn")).alias("part"))
        .agg(F.array_sort(F.collect_set(F.struct("turn", "hash", "role", "text"))).alias("turns"))
        .select(
            "conv_id", "part", F.size("turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("turns", _message), "").alias("text"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of the conversations that are no beginning or larger-numbered copy of another one."""
    said = _said(turns).select("conv_id", "turn", "hash", "check").distinct()
    said = with_rank(said, ["conv_id"], ["turn", "hash"], _part(F.col("turn")), "position")
    said = said.select(
        "conv_id", "position", _part(F.col("position")).alias("part"),
        F.xxhash64("position", "hash").alias("hash"), F.xxhash64("position", "check").alias("check"),
    )
    parts = said.groupBy("conv_id", "part").agg(F.bit_xor("hash").alias("_hash"), F.bit_xor("check").alias("_check"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_hash", "_check")]
    )
    before = Window.partitionBy("conv_id", "part").orderBy("position")
    so_far = stored(
        said.join(earlier, ["conv_id", "part"]).select(
            "conv_id", "position", F.struct("hash", "check").alias("own"),
            F.struct(*[F.bit_xor(c).over(before).bitwiseXOR(F.col(f"_{c}")).alias(c) for c in ("hash", "check")]).alias("upto"),
        ),
        "turn-hashes",
    )
    # What stood before a turn is a beginning that goes on.
    goes_on = so_far.where("position > 0").select(
        (F.col("position") - 1).alias("position"),
        *[F.col(f"upto.{c}").bitwiseXOR(F.col(f"own.{c}")).alias(c) for c in ("hash", "check")],
    )
    ends = so_far.groupBy("conv_id").agg(F.max(F.struct("position", "upto")).alias("end"))
    ends = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id"))
    ends = ends.select("conv_id", "end.position", "end.upto.hash", "end.upto.check")
    return ends.join(goes_on.distinct(), ["position", "hash", "check"], "left_anti").select("conv_id")


def _said(turns: DataFrame) -> DataFrame:
    """Turns with defaults in place of nulls, and two hashes of who said what."""
    said = turns.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return said.select("*", F.xxhash64("role", "text").alias("hash"), F.xxhash64(F.lit(1), "text", "role").alias("check"))


def _message(turn: Column) -> Column:
    return F.concat(F.lit(START), _plain(turn["role"]), F.lit("\n"), _plain(turn["text"]), F.lit(f"{END}\n"))


def _part(position: Column) -> Column:
    return F.floor(F.greatest(position, F.lit(0)) / PART)


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")
