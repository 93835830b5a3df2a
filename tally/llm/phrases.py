"""Phrases whose words occur together far more often than apart, for each language.

Counting every run of up to five words is done with depth-truncated suffix trees:

1. Word pairs are counted over the corpus.  A suffix (the words from some place on) is
   cut where its next pair is rare, since no frequent phrase reaches beyond it.
2. Equal suffixes are combined; they are the leaves of one large tree.  Sorted leaves are
   dealt into groups of neighbouring prefixes that fit a memory budget: rare prefixes share
   a group, and a frequent one is divided by the words that follow.
3. Each group builds its subtree on its own.  A phrase is a node, and its count is the
   total of the leaves below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.stored_steps import StoredSteps, drop_matching, keep_matching
from tally.llm.word_hashes import mix, slices

MAX_WORDS = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
#: Leaves that one group's subtree is built from.
GROUP_LEAVES = 1_000_000
#: Size of the filter for frequent pairs (16 MB); a fuller one only lets more suffixes through.
FILTER_BITS = 2**27
#: Bytes of text whose suffixes are combined at once; a longer text is still taken whole.
_SLICE_BYTES = 3_000_000

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_ENDS_PIECE | np.isin(_BYTES, list(b" \t")))


class _Words(NamedTuple):
    """All words of some texts in order."""

    ids: np.ndarray
    vocabulary: pa.StringArray
    #: Words from each one to the end of its piece, itself included.
    left: np.ndarray
    lang: np.ndarray
    langs: pa.StringArray


def _find_words(texts: pa.StringArray, langs: pa.StringArray) -> _Words:
    texts = texts.fill_null("")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")
    data = _LOWER[np.frombuffer(joined[0].as_buffer(), dtype=np.uint8)]
    bounds = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts = edges[::2]
    kinds = langs.dictionary_encode()
    lang = kinds.indices.to_numpy()[np.searchsorted(bounds, starts, side="right")]
    if not len(starts):
        return _Words(starts, pa.array([], pa.string()), starts, lang, kinds.dictionary)
    # Every second stretch between edges is a word, the others are what separates them.
    stretches = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    )
    words = stretches.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True))
    left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1
    return _Words(words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string()), left, lang, kinds.dictionary)


def _hashes(values: pa.StringArray) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _pair_hashes(words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Places where a pair begins, and the hash of each pair and its language."""
    at = np.flatnonzero(words.left > 1)
    each = _hashes(words.vocabulary)[words.ids] if len(at) else np.zeros(0, dtype=np.uint64)
    lang = _hashes(words.langs)[words.lang[at]] if len(at) else each
    return at, mix(mix(each[at] + lang) + each[at + 1]) if len(at) else each


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        start = 0
        for texts in slices(batch.column("text"), _SLICE_BYTES):
            yield _find_words(texts, batch.column("lang").slice(start, len(texts)))
            start += len(texts)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _slices(batches):
        pairs, counts = np.unique(_pair_hashes(words)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["pair", "n"])


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for every frequent pair, at its hash modulo the number of bits."""
    cell = F.pmod("pair", F.lit(FILTER_BITS))
    filled = (
        texts.mapInArrow(_count_pairs, "pair bigint, n bigint")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
        .groupBy(F.shiftright(cell, 3).alias("byte"))
        .agg(F.bit_or(F.expr(f"shiftleft(1, int(pmod(pair, {FILTER_BITS}) & 7))")).alias("bits"))
        .select(F.col("byte").cast("int"), "bits")
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    bits[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    return bits


def _suffixes(words: _Words, frequent: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes, cut after ``max_words`` or before the first rare pair, and their counts."""
    at, pairs = _pair_hashes(words)
    cells = pairs % np.uint64(FILTER_BITS)
    goes_on = np.zeros(len(words.ids) + max_words, dtype=bool)
    goes_on[at] = frequent[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1
    size = len(words.vocabulary)
    open_, label = np.arange(len(words.ids)), words.lang.astype(np.int64) * size + words.ids
    for length in range(1, max_words + 1):
        longer = goes_on[open_ + length - 1] if length < max_words else np.zeros(len(open_), dtype=bool)
        _, firsts, counts = np.unique(label[~longer], return_index=True, return_counts=True)
        places = open_[~longer][firsts]
        found = words.vocabulary.take(pa.array(words.ids[places[:, None] + np.arange(length)].ravel()))
        ends = pa.array(np.arange(len(places) + 1, dtype=np.int32) * length)
        yield pa.RecordBatch.from_arrays(
            [words.langs.take(pa.array(words.lang[places])), pa.ListArray.from_arrays(ends, found), pa.array(counts)],
            ["lang", "words", "n"],
        )
        open_ = open_[longer]
        if not len(open_):
            break
        # Equal suffixes so far have equal labels; the next word tells them apart.
        label = np.unique(label[longer] * size + words.ids[open_ + length], return_inverse=True)[1]


def _subtree(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Total of each node from sorted leaves.

    Nodes on the way to the first or last leaf may have more leaves in another group, so
    their part of the total is returned however small.
    """
    path, totals, lang, found = [], [], None, []
    #: Nodes of the path that lead to the first leaf.
    from_first = 0

    def close(depth: int, is_last: bool = False) -> None:
        while len(path) > depth:
            total = totals.pop()
            if is_last or len(path) <= from_first or total >= min_count:
                found.append((lang, list(path), total))
            path.pop()
            if totals:
                totals[-1] += total

    for batch in batches:
        for next_lang, words, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "n")), strict=True):
            depth = 0
            if next_lang == lang:
                while depth < min(len(path), len(words)) and path[depth] == words[depth]:
                    depth += 1
            close(depth)
            from_first = len(words) if lang is None else min(from_first, depth)
            lang = next_lang
            path.extend(words[depth:])
            totals.extend([0] * (len(words) - depth))
            totals[-1] += n
        yield _nodes(found)
        found.clear()
    close(0, is_last=True)
    yield _nodes(found)


def _nodes(found: list[tuple[str, list[str], int]]) -> pa.RecordBatch:
    lang, words, n = zip(*found, strict=True) if found else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(lang, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(n, pa.int64())], ["lang", "words", "n"]
    )


_COUNTED = "lang string, words array<string>, n bigint"


def count_phrases(texts: DataFrame, steps: StoredSteps, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of up to ``max_words`` words, and the number of all words by language.

    Both have ``lang`` and ``n``; the phrases also have ``words``.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            yield from _suffixes(words, frequent.value, max_words)

    stored = steps.store(texts.mapInArrow(leaves, _COUNTED).groupBy("lang", "words").agg(F.sum("n").alias("n")))
    groups = math.ceil(stored.count() / GROUP_LEAVES)
    shuffled = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    phrases = (
        stored.repartitionByRange(max(groups, shuffled), "lang", "words")
        .sortWithinPartitions("lang", "words")
        .mapInArrow(lambda batches: _subtree(batches, min_count), _COUNTED)
        .groupBy("lang", "words")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    return steps.store(phrases), steps.store(stored.groupBy("lang").agg(F.sum("n").alias("n")))


def _part(start: int | Column, length: int | Column) -> Column:
    return F.slice("words", start, length)


def _within_longer(phrases: DataFrame) -> DataFrame:
    """``phrase_key`` of phrases that never occur outside one longer frequent phrase.

    If a longer phrase occurs as often, so does one that is longer by a single word.
    """
    shorter = F.array(_part(1, F.size("words") - 1), _part(2, F.size("words") - 1))
    return (
        phrases.where(F.size("words") > 2)
        .select("lang", "a", F.explode(shorter).alias("words"))
        .select(_key().alias("phrase_key"))
        .distinct()
    )


def _key() -> Column:
    return F.struct("lang", "words", "a")


def mine_phrases(
    documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP_PHRASES
) -> DataFrame:
    """The ``top`` collocations of each language of ``documents(text, lang)``.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; words lie between
    spaces or tabs.  A phrase of 2 to ``max_words`` words that occurs ``a >= min_count``
    times is cut in two where this gives the lowest score ``1000 * a * n / (l * r)``,
    rounded down, ``l`` and ``r`` being the counts of its parts and ``n`` the number of all
    words of the language; of equal cuts the first counts.  Phrases that occur only inside
    a longer one are left out.  Returned are ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``, by falling score, then falling ``a``, then phrase.  A null
    language is ``und``, a null text is empty, and repeated rows count as often as they occur.
    """
    steps = StoredSteps(documents.sparkSession, "phrases")
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts, totals = count_phrases(texts, steps, max_words, min_count)
    candidates = counts.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"))
    whole = drop_matching(candidates.withColumn("phrase_key", _key()), _within_longer(candidates), "phrase_key")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = whole.select("lang", "words", "a", cut).select(
        "*", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right")
    )
    parts = keep_matching(
        cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")), ["lang", "right"]),
        totals,
        "lang",
    )
    exact = {name: F.col(name).cast("decimal(19,0)").alias(f"exact_{name}") for name in ("a", "n", "l", "r")}
    score = F.expr("(exact_a * exact_n * 1000bd) div (exact_l * exact_r)").cast("bigint")
    scored = (
        parts.select("lang", "words", "a", "n", "cut", "l", "r", *exact.values())
        .groupBy("lang", F.array_join("words", " ").alias("phrase"), "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
    best_first = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # Ranking within parts of a language first leaves few rows for the final order.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    return (
        scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best_first)))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("bigint"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
