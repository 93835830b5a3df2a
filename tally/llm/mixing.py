"""Mix sources to target weights by Poisson replication.

Every document of a source is repeated a Poisson-distributed number of times whose mean
is the source's target share divided by its actual share.  The counts come from a hash of
the document and a seed, so a re-run or a recomputed task gives the same mixture, and no
source has to be sorted or gathered to reach its target.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.stored_steps import BROADCAST_ROWS

#: Largest mean inverted in one draw; exp(-mean) must not vanish.  Larger means are split.
_DRAW_MEAN = 256


def uniform_hash(*values: Column) -> Column:
    """A hash of ``values``, uniform in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(2.0**53)


def poisson_count(mean: Column, seed: int, *identity: Column) -> Column:
    """Invert the Poisson distribution with this ``mean`` at a hash of ``identity``.

    Adds the probabilities of 0, 1, 2, ... until they pass the hash.
    """
    draws = F.greatest(F.ceil(mean / _DRAW_MEAN), F.lit(1)).cast("int")
    part = mean / draws

    def draw(number: Column) -> Column:
        target = uniform_hash(F.lit(seed), number, *identity)
        zero = F.exp(-part)
        start = F.struct(zero.alias("chance"), zero.alias("below"), F.lit(0).alias("count"))

        def step(state: Column, k: Column) -> Column:
            chance = state.chance * part / k
            passed = target < state.below
            return F.when(passed, state).otherwise(
                F.struct(chance.alias("chance"), (state.below + chance).alias("below"), k.alias("count"))
            )

        longest = (part + 12 * F.sqrt(part) + 20).cast("int")
        return F.aggregate(F.sequence(F.lit(1), longest), start, step, lambda state: state["count"])

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, number: total + draw(number))


def source_rates(documents: DataFrame, weights: Mapping[str | None, float] | None, temperature: float) -> DataFrame:
    """``source`` and ``rate``, the mean number of times each of its documents is repeated."""
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(share)).otherwise(weight)
    weighted = counts.withColumn("weight", weight)
    total = weighted.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weights"))
    return weighted.join(F.broadcast(total)).select(
        "source", (F.col("weight") / F.col("all_weights") * F.col("all_rows") / F.col("rows")).alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """``documents`` repeated to the target weights of their sources, in random order.

    ``weights`` gives each source's share of the result (any scale; a source that it leaves
    out gets none).  Without it, a source's share grows with its row count to the power
    ``temperature``: 1 keeps the proportions, 0 makes all sources equal.  ``size`` is the
    expected number of rows of the result relative to the input.

    Rows keep all their columns.  Rows without a source form a source of their own; equal
    rows are repeated equally often.  An empty table gives an empty result.
    """
    rates = source_rates(documents, weights, temperature)
    if rates.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)
    rows = documents.select(F.struct("*").alias("row"), F.col("source").alias("mixed_source"))
    identity = [F.col("row.doc_id"), F.col("row.text")]
    copies = (
        rows.join(rates, F.col("mixed_source").eqNullSafe(F.col("source")))
        .withColumn("copies", poisson_count(F.col("rate") * size, seed, *identity))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "copy", *identity))
    )
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")
