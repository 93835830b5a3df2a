"""How many texts of each class hold each hashed feature, over a whole training table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: For a text array: hashed features on end, each once per text, and where each text's end.
Features = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]


def count_by_class(training: DataFrame, make_features: Callable[[], Features], buckets: int, classes: int) -> np.ndarray:
    """Counts by class and feature from ``text`` and ``class`` (0 to ``classes - 1``).

    Tasks add up their own rows first, so the shuffle and the result are bounded by the
    number of buckets and classes, whatever the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, totals = make_features(), np.zeros(classes * buckets, dtype=np.int64)
        for batch in batches:
            found, ends = features(batch.column("text"))
            sizes = np.diff(np.concatenate([[0], ends]))
            kinds = np.repeat(batch.column("class").to_numpy().astype(np.int64), sizes)
            totals += np.bincount(kinds * buckets + found, minlength=len(totals))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals[cells])], ["cell", "texts"])

    counted = (
        training.select("text", F.col("class").cast("int"))
        .mapInArrow(count, "cell bigint, texts bigint")
        .groupBy("cell")
        .agg(F.sum("texts").alias("texts"))
        .toPandas()
    )
    totals = np.zeros(classes * buckets)
    totals[counted["cell"].to_numpy(dtype=np.int64)] = counted["texts"].to_numpy()
    return totals.reshape(classes, buckets)


def fitting_sample(training: DataFrame, rows: int) -> pa.Table:
    """At most ``rows`` different texts, chosen by their hash, to fit weights on in one process.

    The number of different texts tells below which hash about twice as many lie.  Only
    those are sorted, so what reaches one task is bounded whatever the size of the table.
    """
    hashed = training.select("text", "class", F.xxhash64("text").alias("hash"))
    different = hashed.agg(F.approx_count_distinct("hash")).first()[0]
    share = min(1.0, 2 * rows / max(1, different))
    highest = min(2**63 - 1, int(2**64 * share) - 2**63)
    return (
        hashed.where(F.col("hash") <= highest)
        .dropDuplicates(["hash", "class"])
        .orderBy("hash", "class")
        .limit(rows)
        .select("text", "class")
        .toArrow()
    )
