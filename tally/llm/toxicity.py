"""Toxicity scores from a linear classifier on character n-grams.

The features of a text are its distinct character n-grams (bytes, A-Z lower-cased), hashed
into a fixed number of buckets and scaled by naive Bayes log-count ratios: how much more
often toxic texts hold the n-gram than others.  The ratios come from all labelled texts.  A
logistic regression on the scaled features then learns how far to trust each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.class_counts import Features, count_by_class, fitting_sample
from tally.llm.word_hashes import slices, text_buffer

NGRAM = 4
BUCKET_BITS = 18
#: Labelled texts that the regression is fitted on; the log-count ratios use all of them.
FITTING_ROWS = 4_000
THRESHOLD = 0.7
_STEPS, _RATE, _SHRINK, _SCALE = 80, 0.05, 1e-3, 10.0
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


def ngram_features() -> Features:
    """A function that finds the distinct hashed n-grams of every text of an array."""
    last_seen = np.zeros(1 << BUCKET_BITS, dtype=np.int64)

    def features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        found, sizes = [np.zeros(0, dtype=np.int32)], []
        for part in slices(texts):
            data, bounds = text_buffer(part)
            codes = _LOWER[data]
            count = max(0, len(codes) - NGRAM + 1)
            grams = np.zeros(count, dtype=np.uint32)
            for offset in range(NGRAM):
                grams = (grams << np.uint32(8)) | codes[offset : offset + count]
            buckets = ((grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
            places = np.arange(count)
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = buckets[start : max(start, end - NGRAM + 1)]
                here = places[start : start + len(own)]
                last_seen[own] = here
                own = own[last_seen[own] == here]
                found.append(own.astype(np.int32))
                sizes.append(len(own))
        return np.concatenate(found), np.cumsum(np.array(sizes, dtype=np.int64))

    return features


class ToxicityModel(NamedTuple):
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, found: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability of being toxic for texts given by their features."""
        texts = np.repeat(np.arange(len(ends)), np.diff(np.concatenate([[0], ends])))
        ratios = self.ratios[found]
        length = np.sqrt(np.bincount(texts, weights=ratios * ratios, minlength=len(ends)))
        total = np.bincount(texts, weights=ratios * self.weights[found], minlength=len(ends))
        return _logistic(_SCALE * total / np.maximum(length, 1e-9) + self.bias)


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out.

    Without a labelled row of either class, every text scores one half.
    """
    training = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").alias("class"))
    buckets = 1 << BUCKET_BITS
    clean, toxic = count_by_class(training, ngram_features, buckets, 2) + 1
    ratios = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    sample = fitting_sample(training, FITTING_ROWS)
    model = ToxicityModel(ratios.astype(np.float32), np.zeros(buckets, dtype=np.float32), 0.0)
    target = sample["class"].to_numpy().astype(np.float64)
    if not len(set(target.tolist())) == 2:
        return model
    found, ends = ngram_features()(sample["text"].combine_chunks())
    sizes = np.diff(np.concatenate([[0], ends]))
    texts = np.repeat(np.arange(len(ends), dtype=np.int32), sizes)
    values = model.ratios[found]
    length = np.sqrt(np.bincount(texts, weights=values * values, minlength=len(ends)))
    values = values * (_SCALE / np.maximum(length, 1e-9)).astype(np.float32)[texts]
    used, column = np.unique(found, return_inverse=True)
    column = column.astype(np.int32)
    weights, mean, square = (np.zeros(len(used) + 1) for _ in range(3))
    for step in range(1, _STEPS + 1):
        product = values * weights[:-1].astype(np.float32)[column]
        error = _logistic(np.bincount(texts, weights=product, minlength=len(ends)) + weights[-1]) - target
        pull = np.bincount(column, weights=values * error.astype(np.float32)[texts], minlength=len(used))
        slope = np.append(pull / len(ends) + _SHRINK * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= _RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights[used] = weights[:-1]
    return model._replace(bias=float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``documents`` after a leading ``score``, from 0 (clean) to 1 (toxic).

    A column of that name is replaced.  Only ``text`` is looked at, as a whole.  A null text scores like an empty one.
    """
    scored = _scored_rows(documents, model)
    return scored.select("score", *[F.col("row")[c].alias(c) for c in documents.columns if c != "score"])


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns as they are."""
    return _scored_rows(documents, model).where(F.col("score") < threshold).select("row.*")


def _scored_rows(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = ngram_features()
        for batch in batches:
            texts = batch.column("text")
            scores = [shared.value.scores(*features(part)) for part in slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.concatenate([*scores, np.zeros(0)]))], ["row", "score"]
            )

    rows = documents.select(F.struct("*").alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(score, f"row {kind}, score double")
