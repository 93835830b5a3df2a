"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.stored_steps import StoredSteps


def connected_components(links: DataFrame, steps: StoredSteps) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links(a, b)``.

    Alternates two star contractions: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Both keep the components, and repeated
    they leave one star per component after a number of rounds that grows with the
    logarithm of the longest chain.  Links stay in distributed tables throughout, and a
    node with very many links is reduced to one minimum before anything is joined to it.
    """
    links = steps.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    checksum = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        spread = both.join(smallest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        spread = spread.distinct()
        smallest = spread.groupBy("a").agg(F.min("b").alias("low"))
        contracted = (
            spread.join(smallest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")
            .where("a <> b")
            .distinct()
        )
        contracted = steps.store(contracted)
        steps.drop(links)
        links = contracted
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == checksum:
            break
        checksum = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
