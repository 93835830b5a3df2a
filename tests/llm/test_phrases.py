"""Phrase mining against a plain version; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tally.llm import phrases


def plain_phrases(rows, max_words, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(len(words), i + max_words) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:j])] += 1
    result = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        inside = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and kept[p[i:j]] <= a}
        scored = []
        for p, a in kept.items():
            if p not in inside:
                options = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(options)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(10)
    vocabulary = ["the", "The", "a", "cat", "sat", "on", "mat", "é", "ça\x01", "ça", "x y", "\x02", "of"]
    fixed = ["on the mat today", "New York City hall of", "ça va"]
    rows = [(None, "en"), ("", None), (" \t. ,", "en"), ("one", "en"), ("word " * 3000, "fr")]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 60)):
            words.append(rng.choice(fixed) if rng.random() < 0.15 else rng.choice(vocabulary))
            words.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]))
        rows.append(("".join(words), rng.choice(["en", "en", "fr", None, "und", ""])))
    return rows


@pytest.mark.parametrize(("max_words", "min_count", "top"), [(5, 4, 2000), (3, 15, 7)])
def test_phrases_match_brute_force(spark, monkeypatch, max_words, min_count, top):
    monkeypatch.setattr(phrases, "_SLICE_BYTES", 4000)
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, 3) for r in rows], "text string, lang string, words int").repartition(3)
    found = phrases.mine_phrases(frame, max_words, min_count, top).collect()
    assert sorted(tuple(r) for r in found) == plain_phrases(rows, max_words, min_count, top)


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 9_876_543_210_123, 98_765_432_101_234_567, 9_876_543_210_124, 9_999_999_999_999
    value = spark.sql(f"select ({a}bd * {n}bd * 1000bd) div ({l}bd * {r}bd) as score").first().score
    assert value == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
