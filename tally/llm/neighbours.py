"""Nearest neighbours by cosine, searched in a hash-prefix forest.

Every vector gets one long hash string per tree: the signs of its products with random
directions.  A tree is the sorted array of these strings.  A query descends to the place
of its own string, where the longest common prefixes are, then ascends in all trees at
once, shortening the prefix bit by bit, until enough candidates share it.  Only they are
compared in full.

Vectors are dealt into blocks with a forest each, queries into blocks as well, and every
pair of blocks is one independent task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 32
HASH_BITS = 32
#: Candidates wanted per query, counted in every tree they are found in, as a share of the
#: block.  Sized for vectors without any clusters, whose neighbours are hardly closer than
#: the rest; clustered vectors reach the same recall with far less.
CANDIDATE_SHARE = 0.75
#: Distinct candidates compared per query beyond the neighbours asked for, if the block has
#: as many: in a small block, the share above is soon made up of a few vectors found in every tree.
LEAST_CANDIDATES = 400
INDEX_BLOCK = 8_192
QUERY_BLOCK = 4_096


class PrefixForest:
    """Sorted hash strings of distinct vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7) -> None:
        self._planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * HASH_BITS))
        self._trees = trees
        strings = self.hash_strings(vectors)
        self._order = np.argsort(strings, axis=1, kind="stable")
        self._sorted = np.take_along_axis(strings, self._order, axis=1)

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``HASH_BITS``-bit strings per tree."""
        signs = (vectors @ self._planes > 0).reshape(len(vectors), self._trees, HASH_BITS)
        weights = np.uint64(1) << np.arange(HASH_BITS - 1, -1, -1, dtype=np.uint64)
        return np.ascontiguousarray((signs * weights).sum(axis=2, dtype=np.uint64).T)

    def candidates(self, queries: np.ndarray, wanted: np.ndarray, least: int) -> list[np.ndarray]:
        """For each query, the vectors that share the longest prefixes with it.

        The ascent of a query ends with ``wanted`` matches over all trees, which has one
        number per query, and ``least`` distinct vectors, or with the whole forest.
        """
        size = self._order.shape[1]
        found = [np.arange(size)] * len(queries)
        if size <= least:
            return found
        strings = self.hash_strings(queries)
        low = np.zeros(strings.shape, dtype=np.int64)
        high = np.zeros(strings.shape, dtype=np.int64)
        open_ = np.arange(len(queries))
        for free_bits in range(HASH_BITS):
            rest = np.uint64((1 << free_bits) - 1)
            for tree, values in enumerate(self._sorted):
                first = strings[tree, open_] & ~rest
                low[tree, open_] = np.searchsorted(values, first, side="left")
                high[tree, open_] = np.searchsorted(values, first | rest, side="right")
            done = np.zeros(len(queries), dtype=bool)
            for query in open_[(high - low)[:, open_].sum(axis=0) >= np.maximum(wanted[open_], least)]:
                hit = np.zeros(size, dtype=bool)
                for tree in range(self._trees):
                    hit[self._order[tree, low[tree, query] : high[tree, query]]] = True
                near = np.flatnonzero(hit)
                if len(near) >= least:
                    found[query], done[query] = near, True
            open_ = open_[~done[open_]]
            if not len(open_):
                break
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def search_block(queries: pa.Table, index: pa.Table, nearest: int) -> pa.Table:
    """The ``nearest`` candidates of each query within one block of vectors."""
    names = ["query_id", "vec_id", "score"]
    found: list[list[np.ndarray]] = [[], [], []]
    if len(queries) and len(index):
        vectors, wanted = _matrix(index["vector"]), _matrix(queries["vector"])
        ids = index["vec_id"].to_numpy()
        distinct, member_of = np.unique(vectors, axis=0, return_inverse=True)
        members = np.argsort(member_of, kind="stable")
        ends = np.cumsum(np.bincount(member_of, minlength=len(distinct)))
        starts = np.concatenate([[0], ends[:-1]])
        lengths = np.sqrt((distinct * distinct).sum(axis=1))
        forest = PrefixForest(distinct)
        own_entry = np.isin(queries["vec_id"].to_numpy(), ids) * TREES
        candidates = forest.candidates(wanted, CANDIDATE_SHARE * len(distinct) + own_entry, LEAST_CANDIDATES + nearest)
        for query_id, query, near in zip(queries["vec_id"].to_pylist(), wanted, candidates, strict=True):
            rough = distinct[near] @ query / lengths[near]
            if len(near) > nearest + 1:
                least = np.partition(rough, -nearest - 1)[-nearest - 1]
                near = near[rough >= least - 1e-9 * np.abs(rough).max()]
            score = (distinct[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            copies = [members[starts[k] : ends[k]] for k in near]
            score = np.repeat(score, [len(c) for c in copies])
            own = ids[np.concatenate(copies)] if copies else ids[:0]
            others = own != query_id
            own, score = own[others], score[others]
            best = np.lexsort((own, -score))
            best = best[np.sort(np.unique(own[best], return_index=True)[1])][:nearest]
            for part, values in zip(found, (np.full(len(best), query_id), own[best], score[best]), strict=True):
                part.append(values)
    types = [pa.int64(), pa.int64(), pa.float64()]
    return pa.table([pa.array(np.concatenate(p) if p else [], t) for p, t in zip(found, types, strict=True)], names)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors found per query.

    Both tables have ``vec_id`` and ``embedding``.  Nearness is the cosine, computed in
    double precision on the original vectors; equal ones are ordered by ``vec_id``.  A
    query is never its own neighbour.  A ``vec_id`` that occurs several times counts once, at
    its highest cosine to any vector of the query's id.  Vectors that are null, empty, zero or hold a null
    or non-finite component take no part, and only vectors of equal length are compared.
    """
    searched, asked = _usable(vectors), _usable(queries)
    n_blocks = max(1, -(-searched.count() // INDEX_BLOCK))
    n_query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    index_rows = searched.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_query_blocks - 1).cast("bigint"))).alias("query_block"),
    )
    query_rows = asked.select(
        "*",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks)).alias("query_block"),
    )
    keys = ["dimensions", "block", "query_block"]

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        return search_block(queries, index, nearest)

    found = (
        query_rows.groupBy(*keys)
        .cogroup(index_rows.groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("dimensions", F.size("vector"))
    )
