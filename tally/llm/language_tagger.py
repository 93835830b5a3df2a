"""Language of every word by a linear-chain conditional random field.

Texts may switch languages between words.  Each word is described by its first and last
characters, its character n-grams and how often each language uses it (a lexicon counted
over all training texts); learned transitions say how rarely neighbours differ.
Forward-backward gives each word's probability per language, given the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.class_counts import Features, count_by_class, fitting_sample
from tally.llm.word_hashes import WordHasher, mix, roll, slices, text_buffer

BUCKET_BITS = 17
#: Training texts that the weights are fitted on; the lexicon is counted over all of them.
FITTING_ROWS = 2_000
#: Words taken from one text, if it has as many, before a training sequence switches to another.
RUN_WORDS = 8
SEQUENCE_RUNS = 4
#: Words that are worked through one after the other.  Parts of a longer text advance side by
#: side, and messages between them make it one chain.
PART_WORDS = 256
UNDETERMINED = "und"
_AFFIXES = (1, 2, 3)
_STEPS, _RATE, _SHRINK = 60, 0.1, 1e-5


def lexicon_features() -> Features:
    """A function that finds the distinct hashed words of every text of an array."""
    hasher = WordHasher()

    def features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        found, ends = hasher.shingle_sets(texts, 1)
        return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), ends

    return features


def _word_features(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed affixes and three-byte n-grams of words, word after word, and where each word's begin.

    Every byte of a word is the middle of one n-gram, whatever the length of the word.
    """
    size = stops - starts
    first = np.cumsum(size + 2 * len(_AFFIXES)) - size - 2 * len(_AFFIXES)
    features = np.zeros(int(size.sum()) + 2 * len(_AFFIXES) * len(size), dtype=np.uint64)
    for number, length in enumerate(_AFFIXES):
        before = after = np.full(len(starts), length, dtype=np.uint64)
        for place in range(length):
            letter = data[np.minimum(starts + place, stops - 1)] | np.uint8(0x20)
            before = before * np.uint64(257) + np.where(place < size, letter, np.uint8(0))
            last = np.maximum(stops - 1 - place, starts)
            after = after * np.uint64(257) + (data[last] | np.uint8(0x20))
        features[first + 2 * number] = mix(before)
        features[first + 2 * number + 1] = mix(after + np.uint64(1 << 40))
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    middle = np.repeat(starts, size) + place
    gram = np.full(len(place), 99, dtype=np.uint64)
    for offset in (-1, 0, 1):
        inside = (place + offset >= 0) & (place + offset < np.repeat(size, size))
        letter = data[np.where(inside, middle + offset, middle)] | np.uint8(0x20)
        gram = gram * np.uint64(257) + np.where(inside, letter, np.uint8(0))
    features[np.repeat(first + 2 * len(_AFFIXES), size) + place] = mix(gram)
    return (features >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), first


class Words(NamedTuple):
    """Distinct words of some texts, and which of them stands where."""

    features: np.ndarray
    first_feature: np.ndarray
    entries: np.ndarray
    number: np.ndarray
    has_letter: np.ndarray
    ends: np.ndarray


def find_words(hasher: WordHasher, texts: pa.StringArray) -> Words:
    hashes, starts, stops, ends = hasher.words(texts)
    data, _ = text_buffer(texts)
    distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    letter = (data >= 0x80) | (((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")))
    letters = np.concatenate([[0], np.cumsum(letter)])
    return Words(
        *_word_features(data, starts[first], stops[first]),
        (roll(distinct, 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
        number,
        letters[stops] > letters[starts],
        ends,
    )


def forward_backward(
    emissions: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    transitions: np.ndarray,
    entering: np.ndarray | None = None,
    returning: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward messages and the evidence of each word.

    All chains advance together, one word per step; the longest come first, so those still
    running are always the front part.  ``entering`` and ``returning`` are the messages that
    reach the first and last word of each chain from outside, if it is part of a longer one.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    evidence = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    forward, backward = np.ones_like(evidence), np.ones_like(evidence)
    if entering is not None:
        forward[starts] = entering[order]
        backward[starts + sizes - 1] = returning[order]
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    moves = np.exp(transitions)
    for step, count in enumerate(running):
        here = starts[:count] + step
        state = (forward[here] if step == 0 else forward[here - 1] @ moves) * evidence[here]
        forward[here] = state / state.sum(axis=1, keepdims=True)
    for step in range(len(running) - 2, -1, -1):
        here = starts[: running[step + 1]] + step
        state = (backward[here + 1] * evidence[here + 1]) @ moves.T
        backward[here] = state / state.sum(axis=1, keepdims=True)
    return forward, backward, evidence


def _outer_messages(
    emissions: np.ndarray, starts: np.ndarray, sizes: np.ndarray, goes_on: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Messages that reach each part of a text from the parts before and after it.

    ``goes_on`` marks parts that continue the one before.  A part passes a message on as one
    small matrix, the product of its words' steps, found for all such parts side by side.
    """
    kinds, moves = transitions.shape[0], np.exp(transitions.astype(np.float64))
    entering, returning = np.ones((2, len(starts), kinds))
    parts = np.flatnonzero(goes_on | np.append(goes_on[1:], False))
    if not len(parts):
        return entering, returning
    parts = parts[np.argsort(-sizes[parts], kind="stable")]
    passing = np.tile(np.eye(kinds), (len(parts), 1, 1))
    for step in range(sizes[parts[0]]):
        count = np.searchsorted(-sizes[parts], -step, side="left")
        scores = emissions[starts[parts[:count]] + step].astype(np.float64)
        state = passing[:count] if step == 0 else passing[:count] @ moves
        state = state * np.exp(scores - scores.max(axis=1, keepdims=True))[:, None, :]
        passing[:count] = state / state.sum(axis=(1, 2), keepdims=True)
    passing = dict(zip(parts.tolist(), passing, strict=True))
    later = np.flatnonzero(goes_on).tolist()
    for part in later:
        message = entering[part - 1] @ passing[part - 1] @ moves
        entering[part] = message / message.sum()
    for part in reversed(later):
        message = moves @ (passing[part] @ returning[part])
        returning[part - 1] = message / message.sum()
    return entering, returning


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    trust: float
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """Score of every distinct word in every language."""
        by_language = [np.add.reduceat(column[words.features], words.first_feature) for column in self.weights.T]
        return np.stack(by_language, axis=1) + self.trust * self.lexicon[words.entries]

    def probabilities(self, words: Words) -> np.ndarray:
        """Probability of every language for every word, given the whole text it stands in."""
        if not len(words.number):
            return np.zeros((0, self.weights.shape[1]))
        counts = np.diff(np.concatenate([[0], words.ends]))
        place = np.arange(len(words.number)) - np.repeat(words.ends - counts, counts)
        starts = np.flatnonzero(place % PART_WORDS == 0)
        sizes = np.diff(np.concatenate([starts, [len(place)]]))
        emissions = self.emissions(words)[words.number]
        outer = _outer_messages(emissions, starts, sizes, place[starts] > 0, self.transitions)
        forward, backward, _ = forward_backward(emissions, starts, sizes, self.transitions, *outer)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    Labelled texts are in one language each, so training sequences are put together from
    runs of words of several texts; that teaches the model what a switch looks like.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    buckets, kinds = 1 << BUCKET_BITS, max(1, len(languages))
    number = F.array_position(F.array(*[F.lit(lang) for lang in languages]), F.col("lang")) - 1 if languages else F.lit(0)
    training = known.select("text", number.cast("int").alias("class"))
    counts = count_by_class(training, lexicon_features, buckets, kinds).T + 0.5
    share = np.log(counts / counts.sum(axis=0))
    lexicon = (share - share.mean(axis=1, keepdims=True)).astype(np.float32)
    weights = np.zeros((buckets, kinds), dtype=np.float32)
    model = LanguageModel(languages, lexicon, weights, 1.0, np.zeros((kinds, kinds), dtype=np.float32))
    sample = fitting_sample(training, FITTING_ROWS)
    if kinds < 2 or not len(sample):
        return model
    return _fit_weights(model, find_words(WordHasher(), sample["text"].combine_chunks()), sample["class"].to_numpy())


def _fit_weights(model: LanguageModel, words: Words, language: np.ndarray) -> LanguageModel:
    random = np.random.default_rng(11)
    counts = np.diff(np.concatenate([[0], words.ends]))
    usable = [np.flatnonzero((language == kind) & (counts > 0)) for kind in range(len(model.languages))]
    present = [kind for kind, texts in enumerate(usable) if len(texts)]
    if not present:
        return model
    runs = np.array([random.choice(usable[kind]) for kind in random.choice(present, FITTING_ROWS * SEQUENCE_RUNS)])
    taken = np.minimum(counts[runs], RUN_WORDS)
    begin = (words.ends - counts)[runs] + (random.random(len(runs)) * (counts[runs] - taken + 1)).astype(np.int64)
    place = np.arange(taken.sum()) + np.repeat(begin - np.cumsum(taken) + taken, taken)
    sizes = taken.reshape(-1, SEQUENCE_RUNS).sum(axis=1)
    starts = np.cumsum(sizes) - sizes
    used, number = np.unique(words.number[place], return_inverse=True)
    lengths = np.diff(np.append(words.first_feature, len(words.features)))[used]
    first = np.cumsum(lengths) - lengths
    repeated = np.repeat(np.arange(len(used)), lengths)
    features = words.features[np.arange(len(repeated)) + (words.first_feature[used] - first)[repeated]]
    part = words._replace(features=features, first_feature=first, entries=words.entries[used])
    truth = np.eye(len(model.languages))[np.repeat(language[runs], taken)]
    linked = np.setdiff1d(np.arange(len(place)), starts + sizes - 1)
    seen = truth[linked].T @ truth[linked + 1]
    weights, transitions, trust = model.weights.astype(np.float64), model.transitions.astype(np.float64), model.trust
    squares = [np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8), 1e-8]
    for _ in range(_STEPS):
        current = model._replace(weights=weights, transitions=transitions, trust=trust)
        forward, backward, evidence = forward_backward(current.emissions(part)[number], starts, sizes, transitions)
        expected = forward * backward
        error = expected / expected.sum(axis=1, keepdims=True) - truth
        by_word = np.stack([np.bincount(number, weights=column, minlength=len(used)) for column in error.T], axis=1)
        pairs = forward[linked][:, :, None] * np.exp(transitions) * (evidence * backward)[linked + 1][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        slopes = [
            np.stack(
                [
                    np.bincount(features, weights=column[repeated], minlength=len(weights))
                    for column in by_word.T
                ],
                axis=1,
            )
            / len(sizes)
            + _SHRINK * weights,
            (pairs.sum(axis=0) - seen) / len(sizes),
            float((by_word * model.lexicon[part.entries]).sum()) / len(sizes),
        ]
        squares = [square + slope**2 for square, slope in zip(squares, slopes, strict=True)]
        weights, transitions, trust = (
            value - _RATE * slope / np.sqrt(square)
            for value, slope, square in zip((weights, transitions, trust), slopes, squares, strict=True)
        )
    return model._replace(
        weights=weights.astype(np.float32), transitions=transitions.astype(np.float32), trust=float(trust)
    )


def tag_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``runs`` for every row of ``documents``.

    ``lang_pred`` is the language with the highest mean probability over the words with
    letters, and ``score`` that mean.  ``runs`` lists stretches of words in one language
    (``lang`` and ``words``), in order.  Texts without a letter, and null ones, are ``und``
    with score 0.  Only the text is looked at, as a whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    languages = model.languages or [UNDETERMINED]

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, names = WordHasher(), pa.array(languages)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), 4_000_000):
                words = find_words(hasher, texts)
                chances = shared.value.probabilities(words)
                counts = np.diff(np.concatenate([[0], words.ends]))
                text = np.repeat(np.arange(len(texts)), counts)
                weight = words.has_letter + 1e-9
                sums = np.stack([np.bincount(text, weights=c * weight, minlength=len(texts)) for c in chances.T], axis=1)
                means = sums / np.maximum(np.bincount(text, weights=weight, minlength=len(texts)), 1e-12)[:, None]
                best = chances.argmax(axis=1)
                changes = np.ones(len(best), dtype=bool)
                changes[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(changes)
                run_ends = np.searchsorted(first, words.ends).astype(np.int32)
                runs = pa.StructArray.from_arrays(
                    [names.take(pa.array(best[first])), pa.array(np.diff(np.append(first, len(best))).astype(np.int32))],
                    ["lang", "words"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(texts)),
                        batch.column("lettered").slice(done, len(texts)),
                        names.take(pa.array(means.argmax(axis=1))),
                        pa.array(np.clip(means.max(axis=1), 0, 1).astype(np.float64)),
                        pa.ListArray.from_arrays(np.concatenate([[0], run_ends]).astype(np.int32), runs),
                    ],
                    ["doc_id", "lettered", "lang_pred", "score", "runs"],
                )
                done += len(texts)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    tagged = documents.select(F.col("doc_id").cast("bigint"), "text", lettered.alias("lettered")).mapInArrow(
        tag,
        "doc_id bigint, lettered boolean, lang_pred string, score double, runs array<struct<lang: string, words: int>>",
    )
    return tagged.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        "runs",
    )
