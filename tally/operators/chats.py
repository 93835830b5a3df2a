"""Saved chats that continue one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_snapshots(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id`` and the number of snapshots that each one continues.

    A snapshot continues those whose messages it begins with, if it has more.  Messages are
    hashed together with their place, so the hashes up to some message add up to a key of
    the whole beginning.  Equal snapshots are counted before they are matched, which keeps a
    beginning shared by very many chats to one row on that side.
    """
    message = [F.col(f"m.{c}") for c in ("role", "text")]
    parts = [F.col("place"), *[p for c in message for p in (c.isNull(), c)]]
    ordered = Window.partitionBy("snapshot_id").orderBy("place")
    key = [F.bit_xor(F.xxhash64(F.lit(seed), *parts)).over(ordered).alias(f"key_{seed}") for seed in (1, 2)]
    beginnings = snapshots.select("snapshot_id", F.size("messages").alias("size"), F.posexplode("messages").alias("place", "m")).select(
        "snapshot_id", "size", (F.col("place") + 1).alias("length"), *key
    )
    same = ["length", "key_1", "key_2"]
    whole = beginnings.where("length = size").groupBy(*same).agg(F.count(F.lit(1)).alias("snapshots"))
    found = beginnings.where("length < size").join(whole, same).groupBy("snapshot_id").agg(F.sum("snapshots").alias("found"))
    return snapshots.select("snapshot_id").join(found, "snapshot_id", "left").select(
        "snapshot_id", F.coalesce("found", F.lit(0)).alias("earlier_snapshots")
    )
