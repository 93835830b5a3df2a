"""Near-duplicate groups from 64-bit SimHash fingerprints of word shingles.

Every bit of a fingerprint is the majority vote of the hashes of a text's shingles, so
texts that share most shingles differ in few bits.  Close fingerprints are found with
pigeonhole blocks: if 64 bits are cut into ``b`` blocks, fingerprints that differ in at
most ``d`` bits agree on at least ``b - d`` whole blocks.  Each fingerprint is therefore
filed under every choice of ``b - d`` blocks, and only fingerprints filed together are
compared.

A file may hold a large family of near copies.  It is not expanded into pairs: all its
members are first compared with one of them, and after that only members which are still
in different groups are compared, a bounded number in each task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.stored_steps import StoredSteps

BITS = 64
SHINGLE_WORDS = 4
HASH_SEED = 42
#: Fingerprints that differ in at most this many bits are linked.
MAX_DISTANCE = 4
#: Members of one file that a task compares with each other at a time.
DEALT_MEMBERS = 1000
#: Shingles whose votes are counted at once, which bounds memory for very long texts.
_COUNTED_SHINGLES = 100_000


def fingerprint(text: str | None) -> int:
    """SimHash of a text's shingles, repeats included; 0 for a text without words.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z
    lower-cased.  A text with fewer words than a shingle is one shingle.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == ord(" ")).tolist()
    ends = [*gaps, len(joined)][min(SHINGLE_WORDS - 1, len(gaps)) :]
    starts = [0, *(gap + 1 for gap in gaps)][: len(ends)]
    votes = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(ends), _COUNTED_SHINGLES):
        part = slice(first, first + _COUNTED_SHINGLES)
        hashes = [
            xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
            for start, end in zip(starts[part], ends[part], strict=True)
        ]
        votes += np.unpackbits(np.array(hashes, dtype=np.uint64).view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends)).view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def block_masks(blocks: int, distance: int = MAX_DISTANCE) -> list[int]:
    """One mask for every choice of ``blocks - distance`` of the blocks, as signed 64-bit values."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def enough_blocks(fingerprints: int, distance: int = MAX_DISTANCE) -> int:
    """The fewest blocks for which files of unrelated fingerprints hold about one each.

    More blocks make more, but longer keys; the links found are the same for any number.
    """
    blocks = distance + 1
    while BITS * (blocks - distance) / blocks < math.log2(max(2, fingerprints)) and blocks < 2 * distance:
        blocks += 1
    return blocks


def _close(left: str, right: str, distance: int) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right))) <= distance


def linked_fingerprints(fingerprints: DataFrame, steps: StoredSteps, distance: int = MAX_DISTANCE) -> DataFrame:
    """``node`` and ``component`` of every value of ``bits`` that is close to another one.

    ``fingerprints`` holds each value of ``bits`` once.
    """
    masks = block_masks(enough_blocks(fingerprints.count(), distance), distance)
    keys = [F.struct(F.lit(i).alias("slot"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]
    filed = fingerprints.select("bits", F.explode(F.array(*keys)).alias("file")).select("bits", "file.*")
    files = (
        filed.groupBy("slot", "key")
        .agg(F.count(F.lit(1)).alias("members"), F.min("bits").alias("first"), F.max("bits").alias("last"))
        .where("members > 1")
    )
    shared = steps.store(filed.join(files, ["slot", "key"]))
    near_first = shared.where(F.col("bits") != F.col("first")).where(_close("bits", "first", distance))
    near_last = shared.where(F.col("bits") != F.col("last")).where(_close("bits", "last", distance))
    links = steps.store(
        near_first.select(F.col("bits").alias("a"), F.col("first").alias("b"))
        .union(near_last.select(F.col("bits").alias("a"), F.col("last").alias("b")))
        .distinct()
    )
    groups = steps.store(connected_components(links, steps))
    return connected_components(links.union(_links_between_groups(shared, groups, distance)), steps)


def _links_between_groups(shared: DataFrame, groups: DataFrame, distance: int) -> DataFrame:
    """Links between members of one file that belong to different groups so far.

    The members that were compared with all others of their file are left out.  A file's
    members are dealt into parts, and each pair of parts meets in a key of its own.
    """
    members = (
        shared.where("members > 2 and bits not in (first, last)")
        .join(groups, F.col("bits") == F.col("node"), "left")
        .select("slot", "key", "members", "bits", F.coalesce("component", "bits").alias("group"))
    )
    mixed = (
        members.groupBy("slot", "key")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low <> high")
        .select("slot", "key")
    )
    apart = members.join(mixed, ["slot", "key"]).withColumn("parts", F.ceil(F.col("members") / DEALT_MEMBERS).cast("int"))
    own_part = F.pmod(F.xxhash64("bits"), "parts").cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = apart.select("slot", "key", F.col("bits").alias("a"), F.col("group").alias("a_group"), own_part.alias("i"), every_part.alias("j"))
    right = apart.select("slot", "key", F.col("bits").alias("b"), F.col("group").alias("b_group"), own_part.alias("j"), every_part.alias("i"))
    return (
        left.join(right, ["slot", "key", "i", "j"])
        .where(F.col("a_group") < F.col("b_group"))
        .where(_close("a", "b", distance))
        .select("a", "b")
    )


def near_copy_groups(documents: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.  ``fingerprint`` has
    16 hexadecimal digits.  A text that is null, empty or blank has the fingerprint zero
    and is linked like any other.  Equal fingerprints are compared once, however many rows
    hold them.  A row without ``doc_id`` takes part but never names a component; where no
    row has one, ``component_id`` is null.
    """
    steps = StoredSteps(documents.sparkSession, "simhash")
    rows = steps.store(
        documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_fingerprints, "doc_id bigint, bits bigint")
    )
    firsts = steps.store(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    linked = linked_fingerprints(firsts.select("bits"), steps, distance)
    members = firsts.join(linked, F.col("bits") == F.col("node"), "left").withColumn("group", F.coalesce("component", "bits"))
    named = members.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(members.join(named, "group").select("bits", "component_id"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
