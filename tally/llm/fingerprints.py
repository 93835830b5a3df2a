"""Bottom-k fingerprints of documents.

A fingerprint holds the ``size`` smallest hashes of a text's five-word shingles, in
ascending order.  The smallest hashes of a union are the smallest of both fingerprints,
so fingerprints of parts merge into that of the whole without reading the texts again.
Those smallest hashes are a random sample of the union, which gives estimates of
resemblance, containment and the number of distinct shingles; sets of fewer than ``size``
shingles give exact values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.word_hashes import WordHasher

FINGERPRINT_SIZE = 128
_HASH_RANGE = 2.0**63


def fingerprint_texts(hasher: WordHasher, texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint hashes of all texts on end, and where each text's end."""
    hashes, ends = hasher.shingle_sets(texts)
    counts = np.diff(np.concatenate([[0], ends]))
    place = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    return (hashes[place < size] >> np.uint64(1)).view(np.int64), np.cumsum(np.minimum(counts, size))


def resemblance(left: np.ndarray, right: np.ndarray, size: int = FINGERPRINT_SIZE) -> float:
    """Estimated Jaccard similarity; 1 when both sets are empty."""
    union = np.union1d(left, right)[:size]
    if not len(union):
        return 1.0
    return float(np.isin(union, np.intersect1d(left, right, assume_unique=True), assume_unique=True).mean())


def distinct_shingles(fingerprint: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated number of distinct shingles behind a fingerprint column."""
    full = (size - 1) * F.lit(_HASH_RANGE) / F.element_at(fingerprint, -1)
    return F.when(F.size(fingerprint) < size, F.size(fingerprint).cast("double")).otherwise(full)


def containment(part: Column, whole: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` also has; 1 for an empty part."""
    union = F.slice(F.array_sort(F.array_union(part, whole)), 1, size)
    common = F.size(F.array_intersect(union, F.array_intersect(part, whole)))
    shared = common / F.size(union) * distinct_shingles(union, size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(part, size)))


def document_fingerprints(documents: DataFrame, size: int = FINGERPRINT_SIZE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row.

    Null texts and texts without words have an empty fingerprint; a text of fewer than
    five words has one shingle, its whole word sequence.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(*fingerprint_texts(hasher, batch.column("text"), size))],
                ["doc_id", "fingerprint"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sketch, "doc_id bigint, fingerprint array<bigint>"
    )


def merge_fingerprints(fingerprints: DataFrame, *keys: str, size: int = FINGERPRINT_SIZE) -> DataFrame:
    """``keys`` and the ``fingerprint`` of all texts of each group together.

    Each task keeps at most ``size`` hashes of a group before the shuffle, so a group may
    hold any share of the rows.  Groups without any shingle are left out.
    """
    hashes = fingerprints.select(*keys, F.explode("fingerprint").alias("hash")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("hash")
    return (
        hashes.withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= size)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("hash")).alias("fingerprint"))
    )


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(documents: DataFrame) -> DataFrame:
    """Rows in ascending ``doc_id`` within ranges, each range ending with the next one's first row.

    Returns ``range``, ``doc_id``, ``text`` and ``closing`` (true for that extra row, which
    only serves as the follower of the one before it).  Ranges are cut at ids that occur,
    so every text is shuffled once and none passes through the driver.  After the last row
    comes the first one again.  Rows without ``doc_id`` come first; rows with equal ids are
    ordered by text.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts, first = documents.agg(
        F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges),
        F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")),
    ).first()
    edges = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        found = np.searchsorted(edges, ids.fillna(0).astype("int64"), side="right")
        return pd.Series(np.where(known, found, 0).astype("int32"))

    own = F.struct(F.col("own").alias("range"), F.lit(False).alias("closing"))
    before = F.when(F.col("edge"), F.struct((F.col("own") - 1).alias("range"), F.lit(True).alias("closing")))
    wrapped = F.when(
        F.col("doc_id").eqNullSafe(F.lit(first.doc_id if first else None)),
        F.struct(F.lit(len(edges)).alias("range"), F.lit(True).alias("closing")),
    )

    @F.pandas_udf("boolean")
    def is_edge(ids: pd.Series) -> pd.Series:
        return ids.isin(edges)

    placed = documents.withColumn("own", range_of("doc_id")).withColumn("edge", is_edge("doc_id"))
    return (
        placed.withColumn("place", F.explode(F.array_compact(F.array(own, before, wrapped))))
        .select("place.range", "doc_id", "text", "place.closing")
        .repartition("range")
        .sortWithinPartitions("range", "closing", "doc_id", "text")
    )


def edit_likeness(documents: DataFrame, size: int = FINGERPRINT_SIZE) -> DataFrame:
    """How far fingerprints recognise a document whose last half was overwritten.

    For every row: ``n_chars``, ``edited_sha256`` (of the text spliced with the next
    document's beginning), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (resemblance to the edited text and to the next document).  A null text
    counts as empty; two empty fingerprints resemble each other fully.  The last document
    is followed by the first, a single one by itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        pending = None
        for batch in batches:
            texts = batch.column("text").fill_null("")
            values, ends = fingerprint_texts(hasher, texts, size)
            prints = np.split(values, ends[:-1]) if len(ends) else []
            rows = list(
                zip(
                    batch.column("range").to_pylist(),
                    batch.column("closing").to_pylist(),
                    batch.column("doc_id").to_pylist(),
                    texts.to_pylist(),
                    prints,
                    strict=True,
                )
            )
            if pending:
                rows.insert(0, pending)
            done = [
                (here, after)
                for here, after in zip(rows, rows[1:])
                if not here[1] and here[0] == after[0]
            ]
            pending = rows[-1] if rows else pending
            edited = [splice(here[3], after[3]) for here, after in done]
            values, ends = fingerprint_texts(hasher, pa.array(edited, pa.large_string()), size)
            edited_prints = np.split(values, ends[:-1]) if len(ends) else []
            own = [here[4] for here, _ in done]
            sizes = np.array([len(x) for x in own], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([here[2] for here, _ in done], pa.int64()),
                    pa.array([len(here[3]) for here, _ in done], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    _lists(np.concatenate(own) if own else values[:0], np.cumsum(sizes)),
                    _lists(values, ends),
                    pa.array([resemblance(x, y, size) for x, y in zip(own, edited_prints, strict=True)], pa.float64()),
                    pa.array([resemblance(here[4], after[4], size) for here, after in done], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return with_following(texts).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint array<bigint>,"
        " edited_fingerprint array<bigint>, near_edited double, near_next double",
    )
