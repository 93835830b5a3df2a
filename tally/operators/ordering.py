"""Ordering operators: ranked top-k, positions and suffix minima in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition; the rank is numbered over
    those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based position of every row in a total ``order``.

    Rows are range-partitioned on the order (``spark.sql.shuffle.partitions``
    ranges, which adaptive execution may merge into fewer contiguous ones)
    and sorted within partitions, so no task holds more than its share.  Each row is tagged with its
    partition and index; the tagged rows are checkpointed to the shared
    checkpoint folder so that a re-run after a lost executor sees the same
    tags.  Partition sizes (one row per partition) give each partition its
    offset; that table is bounded by the partition count, so it is
    broadcast.  ``order`` must be total (break ties explicitly) for
    positions to be reproducible.
    """
    shared_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_tag"), _LOCAL_BITS))
        .withColumn("_index", F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_index") + 1).cast("bigint"))
        .drop("_tag", "_part", "_index", "_offset")
    )


def running_total(df: DataFrame, order: list[Column], weight: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over all rows up to and including each row.

    Works over range partitions like :func:`min_after`; what earlier partitions add up to
    comes from a table with one row per partition, which is broadcast.  ``order`` must be
    total.
    """
    shared_root(df.sparkSession)
    tagged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    up_to_here = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy("_part").agg(F.sum(weight).alias("_sum"))
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    return (
        tagged.withColumn("_within", F.sum(weight).over(up_to_here))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_within") + F.col("_offset"))
        .drop("_part", "_within", "_offset")
    )


def min_after(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the minimum of ``value`` over all rows strictly after each
    row in a total ``order`` (NULL for the last row).

    Rows are range-partitioned on the order and the partition of each row is
    checkpointed, so recomputation cannot move rows between partitions.
    Within a partition a window over the following rows gives the local
    part; the minimum of every later partition comes from a table with one
    row per partition, which is broadcast.  No task holds more than one
    range partition.
    """
    shared_root(df.sparkSession)
    tagged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    following = Window.partitionBy("_part").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    within = tagged.withColumn("_in_part", F.min(value).over(following))
    later_parts = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    part_minimums = tagged.groupBy("_part").agg(F.min(value).alias("_part_min"))
    later = part_minimums.select("_part", F.min("_part_min").over(later_parts).alias("_in_later"))
    return (
        within.join(F.broadcast(later), "_part")
        .withColumn(name, F.least(F.col("_in_part"), F.col("_in_later")))
        .drop("_part", "_in_part", "_in_later")
    )
