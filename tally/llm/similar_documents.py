"""Documents whose word-shingle sets have a Jaccard similarity of at least 0.8.

Links are found exactly, by prefix filters under several global token orders:

1. If two sets are similar, at most a fifth of either lies outside the other.  Under a
   first order (by hash), the front 30 % of every set is counted over the corpus; a set
   with more than a fifth of tokens that occur nowhere else has no partner.
2. Among the sets left, tokens are ordered from rare to frequent.  Two similar sets share
   a token in their prefixes under this order, so only sets that meet in a prefix token
   can be linked.  Tokens held by exactly the same sets count as one.
3. A pair that meets must also share prefix tokens under two further hash orders before
   the whole sets are compared.

Large groups of near copies are not expanded into pairs.  In each group the set with the
fewest tokens of its own is compared with the others; after that, only sets that are
still in different components are compared, and only links leave the join.  Their parity
bits come first: texts put together from the same passages meet in great numbers, and most
such pairs differ in too many bits to be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected_components
from tally.llm.stored_steps import StoredSteps, drop_matching, keep_matching
from tally.llm.word_hashes import WordHasher, mix

#: Share of each set counted under the first order; above the fifth that may differ.
COUNTED_SHARE = 0.3
#: Sets of this size always pass the count.  A partner with one token more may hold all their
#: tokens, yet have one of them outside its own front, and none of four may differ.
UNCOUNTED_SIZE = 4
#: Parity bits per set: each tells whether an odd number of tokens falls on it.  They settle
#: most pairs of up to about 2,000 tokens; larger sets fill them, and are compared in full.
PARITY_BITS = 1024
_ORDER_SEEDS = (np.uint64(0x51_7C_C1_B7_27_22_0A_95), np.uint64(0x2545F4914F6CDD1D))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values.view(np.int64)))


def _set_ids(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per set; equal sets have equal ones."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(np.concatenate([[0], ends]))
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        hashes, ends = hasher.shingle_sets(batch.column("text"))
        sizes = np.diff(np.concatenate([[0], ends]))
        fronts = np.where(sizes > 0, (COUNTED_SHARE * sizes).astype(np.int64) + 1, 0)
        place = np.arange(len(hashes)) - np.repeat(ends - sizes, sizes)
        front = hashes[place < np.repeat(fronts, sizes)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_key"),
                pa.array(sizes),
                pa.array(_set_ids(hashes, ends)),
                _lists(front, np.cumsum(fronts)),
            ],
            ["doc_id", "row_key", "n_shingles", "set_id", "front"],
        )


def _parities(hashes: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    words, start = [np.zeros(0, np.uint64)], 0
    for end in ends.tolist():
        hits = np.bincount((hashes[start:end] % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
        words.append(np.packbits((hits & 1).astype(np.uint8)).view(np.uint64))
        start = end
    return _lists(np.concatenate(words), np.arange(1, len(ends) + 1) * (PARITY_BITS // 64))


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        hashes, ends = hasher.shingle_sets(batch.column("text"))
        sizes = np.diff(np.concatenate([[0], ends]))
        prefix = _prefix_length(sizes)
        fronts = []
        for seed in _ORDER_SEEDS:
            order, start, parts = mix(hashes ^ seed), 0, [hashes[:0]]
            for end, length in zip(ends.tolist(), prefix.tolist(), strict=True):
                parts.append(np.sort(order[start:end])[:length])
                start = end
            fronts.append(_lists(np.concatenate(parts), np.cumsum(prefix)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(_set_ids(hashes, ends)), pa.array(sizes), _parities(hashes, ends), _lists(hashes, ends), *fronts],
            ["set_id", "n", "parity", "tokens", "second", "third"],
        )


_TOKEN_SETS = (
    "set_id bigint, n bigint, parity array<bigint>, tokens array<bigint>, second array<bigint>, third array<bigint>"
)


def _prefix_length(sizes: np.ndarray) -> np.ndarray:
    """Tokens of a set of which a similar set must hold one, whatever the order."""
    return np.where(sizes > 0, sizes - (8 * sizes + 9) // 10 + 1, 0)


def _few_bits_differ(left: str, right: str) -> Column:
    """Similar sets have at most a ninth of their tokens alone, and each turns one parity bit."""
    words = range(PARITY_BITS // 64)
    differing = [F.bit_count(F.get(f"{left}.parity", F.lit(i)).bitwiseXOR(F.get(f"{right}.parity", F.lit(i)))) for i in words]
    return sum(differing[1:], differing[0]) * 9 <= F.col(f"{left}.n") + F.col(f"{right}.n")


def _similar(left: str, right: str) -> Column:
    """The two sets share prefix tokens under the further orders, and are similar."""
    common = F.size(F.array_intersect(f"{left}.tokens", f"{right}.tokens"))
    union = F.col(f"{left}.n") + F.col(f"{right}.n") - common
    return (
        _few_bits_differ(left, right)
        & F.arrays_overlap(f"{left}.second", f"{right}.second")
        & F.arrays_overlap(f"{left}.third", f"{right}.third")
        & (common * 100 >= union * 80)
    )


def _may_be_similar(left: str, right: str) -> Column:
    """What two sets can share at most, the tokens that are not theirs alone, suffices."""
    return F.least(f"{left}.shared", f"{right}.shared") * 9 >= (F.col(f"{left}.n") + F.col(f"{right}.n")) * 4


def similar_sets(token_sets: DataFrame, steps: StoredSteps) -> DataFrame:
    """``node`` and ``component`` of all sets linked with another one."""
    tokens = token_sets.select("set_id", "n", F.explode("tokens").alias("token"))
    held_by = (
        tokens.groupBy("token")
        .agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set_id")).alias("holders"))
        .where("sets > 1")
    )
    ordered = (
        tokens.join(held_by, "token")
        .groupBy("set_id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "holders"))).alias("ordered"))
        .withColumn("shared", F.size("ordered"))
        .where("shared * 10 >= n * 8")
    )
    prefix = F.expr("slice(ordered.holders, 1, int(shared - ceil(n * 8 / 10.0) + 1))")
    meeting = steps.store(
        ordered.select("set_id", "n", "shared", F.explode(F.array_distinct(prefix)).alias("holders"))
    )
    typical = meeting.groupBy("holders").agg(
        F.max(F.struct(F.expr("shared / n").alias("fill"), "set_id", "n", "shared")).alias("typical"),
    )
    pairs = (
        meeting.alias("a")
        .join(typical.select("holders", "typical.*").alias("b"), "holders")
        .where(F.col("a.set_id") != F.col("b.set_id"))
        .where(_may_be_similar("a", "b"))
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .distinct()
    )
    links = steps.store(
        pairs.join(token_sets.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(token_sets.alias("y"), F.col("b") == F.col("y.set_id"))
        .where(_similar("x", "y"))
        .select("a", "b")
    )
    first = steps.store(connected_components(links, steps))
    grouped = meeting.join(first, meeting.set_id == first.node, "left").select(
        "holders", "set_id", "n", "shared", F.coalesce("component", "set_id").alias("component")
    )
    mixed = (
        grouped.groupBy("holders")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("holders")
    )
    apart = grouped.join(mixed, "holders")
    different = (
        (F.col("x.holders") == F.col("y.holders"))
        & (F.col("x.component") != F.col("y.component"))
        & _may_be_similar("x", "y")
    )
    apart = steps.store(
        apart.alias("x").join(apart.alias("y"), different, "left_semi").join(token_sets.drop("n"), "set_id")
    )
    more = (
        apart.alias("x")
        .join(
            apart.alias("y"),
            different & (F.col("x.component") < F.col("y.component")) & _similar("x", "y"),
        )
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    )
    return connected_components(links.union(more), steps)


def _row_key() -> Column:
    """Tells rows apart by id and text, since an id may be null or repeated."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_key")


def _one_row_each(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One row for each ``row_key`` of ``keys``; only rows that have ``copies`` are shuffled."""
    alone = keep_matching(rows, keys.where("copies = 1").select("row_key"), "row_key")
    repeated = keep_matching(rows, keys.where("copies > 1").select("row_key"), "row_key")
    return alone.union(repeated.dropDuplicates(["row_key"]))


def _grouped_rows(documents: DataFrame, steps: StoredSteps) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and the ``first`` row of its group for every row.

    ``first`` has the smallest ``doc_id`` of the group and that row's ``row_key``; it is
    null for a text without shingles.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text"), _row_key())
    profiles = steps.store(
        texts.mapInArrow(
            _profiles, "doc_id bigint, row_key bigint, n_shingles bigint, set_id bigint, front array<bigint>"
        )
    )
    sets = (
        profiles.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles", "row_key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("set_id", "n_shingles")
        .agg(F.min(F.struct("copies", "row_key")).alias("row"))
    )
    lonely = (
        profiles.select("set_id", F.explode("front").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
        .where("set_id = other")
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("lonely"))
    )
    possible = steps.store(
        sets.join(lonely, "set_id", "left")
        .where(f"n_shingles = {UNCOUNTED_SIZE} or coalesce(lonely, 0) <= n_shingles - ceil(n_shingles * 8 / 10.0)")
        .select("row.*")
    )
    owners = steps.store(profiles.select("doc_id", "row_key", "n_shingles", "set_id"))
    steps.drop(profiles)
    token_sets = steps.store(
        _one_row_each(texts, possible)
        .select("text")
        .mapInArrow(_token_sets, _TOKEN_SETS)
    )
    linked = similar_sets(token_sets, steps)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    sets = owners.where("n_shingles > 0").groupBy("set_id").agg(F.min(row).alias("first"))
    components = (
        sets.join(linked, sets.set_id == linked.node, "left")
        .select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    )
    named = components.groupBy("component").agg(F.min("first").alias("first"))
    return owners.join(components.drop("first").join(named, "component").select("set_id", "first"), "set_id", "left")


def similar_document_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents are linked when the sets of their distinct five-word shingles have a
    Jaccard similarity of at least 0.8; ``component_id`` is the smallest ``doc_id`` that
    links lead to.  A text of fewer than five words has one shingle; a null text, or one
    without words, has none and is its own component.  Equal sets are compared once.  A
    row whose ``doc_id`` is null takes part, but never names a component.
    """
    grouped = _grouped_rows(documents, StoredSteps(documents.sparkSession, "similar-documents"))
    return grouped.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near copies: one stays of each similar group.

    It is the one with the smallest ``doc_id``.  Rows are told apart by id and text, so
    another text with the id of a near copy stays.  Texts without words all stay.
    """
    steps = StoredSteps(documents.sparkSession, "near-copies")
    grouped = _grouped_rows(documents, steps).where("first is not null")
    is_first = (F.col("row_key") == F.col("first.row_key")).alias("is_first")
    copies = F.count(F.lit(1)).alias("copies")
    others = steps.store(grouped.groupBy("row_key", is_first).agg(copies).where("copies > 1 or not is_first"))
    rows = documents.select(F.struct("*").alias("row"), _row_key())
    repeated = _one_row_each(rows, others.where("is_first"))
    return drop_matching(rows, others.select("row_key"), "row_key").unionByName(repeated).select("row.*")
