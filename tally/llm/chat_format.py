"""Training text from logged chat conversations, without their earlier snapshots.

Chat services often log a conversation again after every turn, so one dialogue appears as
a series of growing snapshots.  Only conversations that no longer one continues are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are not the beginning of a longer one.

    A rolling hash after each turn is equal for conversations that begin with the same turns.
    Of conversations with exactly the same turns the smallest ``conv_id`` is kept.  Only
    hashes are shuffled; a first turn shared by very many conversations is reduced to one
    row on each executor before it is.
    """
    # A hash skips nulls, so whether a value is missing is hashed too.
    message = [part for name in ("role", "text") for part in (F.col(name).isNull(), F.col(name))]
    hashed = turns.select("conv_id", "turn", F.xxhash64(*message).alias("hash")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy("turn", "hash")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = (
        hashed.withColumn("length", F.row_number().over(in_order))
        .withColumn("is_whole", F.lead("length").over(in_order).isNull())
        .withColumn("prefix", F.bit_xor(F.xxhash64("length", "hash")).over(so_far))
    )
    whole = prefixes.where("is_whole").groupBy("prefix", "length").agg(F.min("conv_id").alias("conv_id"))
    beginnings = prefixes.where("not is_whole").select("prefix", "length").distinct()
    return whole.join(beginnings, ["prefix", "length"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every maximal conversation, ready for training.

    Turns are rendered in order as ``<|role|>``, a line feed, the text and ``<|end|>``.  A
    turn logged twice counts once; different texts for one turn number are kept in text
    order.  A missing role is rendered as ``unknown``, a missing text as empty, and a turn
    without number comes first.  Rows without ``conv_id`` belong to no conversation.
    """
    known = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(known)
    return (
        known.join(kept, "conv_id", "left_semi")
        .distinct()
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", _render), "").alias("text"),
        )
    )


def _render(turn: Column) -> Column:
    return F.concat(
        F.lit("<|"),
        F.coalesce(turn.role, F.lit("unknown")),
        F.lit("|>\n"),
        F.coalesce(turn.text, F.lit("")),
        F.lit("<|end|>\n"),
    )
