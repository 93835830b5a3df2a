"""Word counts, token counts and line splitting on hand-built texts."""

from __future__ import annotations

import re
from collections import Counter

from tally.operators import text


def docs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")


TEXTS = [
    "a A a.\tb  c\n\nd\r\ne\x0bf g",
    "your your. Your your?\n",
    "",
    None,
    "trailing \n",
    "\x0cform\x0cfeed",
]


def test_word_count_keeps_case_and_punctuation(spark):
    got = {r["word"]: r["count"] for r in text.word_count(docs(spark, TEXTS)).collect()}
    expected = Counter()
    for t in TEXTS:
        if t:
            expected.update(w for w in re.split("[ \t\n\r\f]+", t) if w)
    assert got == dict(expected)
    assert got["a"] == 1 and got["A"] == 1 and got["a."] == 1 and got["e\x0bf g"] == 1


def test_space_tokens_count_empty_pieces_and_number_tokens_in_order(spark):
    texts = ["a  b\n\nc\n", "b\tc d\r\n", "", None, "x"]
    got = [tuple(r) for r in text.space_token_count(docs(spark, texts)).orderBy("position").collect()]
    pieces = Counter()
    for t in texts:
        if t is not None:
            parts = re.split("[ \n]", t)
            if t.endswith("\n"):
                parts = parts[:-1]
            pieces.update(parts)
    expected = [(i + 1, tok, n) for i, (tok, n) in enumerate(sorted(pieces.items(), key=lambda kv: kv[0].encode()))]
    assert got == expected


def test_document_lines_split_like_a_text_scan(spark):
    texts = ["one\ntwo\r\nthree\rfour", "last\n", "", None, "\n\n", "a\r\n"]
    got = sorted(tuple(r) for r in text.document_lines(docs(spark, texts)).collect())
    assert got == [
        (0, 1, "one"), (0, 2, "two"), (0, 3, "three"), (0, 4, "four"),
        (1, 1, "last"),
        (4, 1, ""), (4, 2, ""),
        (5, 1, "a"),
    ]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, count bigint")
    assert [tuple(r) for r in text.top_words(counts, 3).collect()] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_word_counts_round_trip_through_text_files(spark, tmp_path):
    counts = text.word_count(docs(spark, TEXTS))
    text.write_word_counts(counts, str(tmp_path / "counts"))
    back = text.read_word_counts(spark, str(tmp_path / "counts"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_distinct_word_estimate(spark):
    df = spark.range(0, 3000).selectExpr("id AS doc_id", "concat('w', id % 1000, ' w', id % 1000, 'x') AS text")
    estimate = text.approx_distinct_words(df).first()["words_estimate"]
    assert abs(estimate - 2000) / 2000 < 0.05
    assert text.approx_distinct_words(docs(spark, ["", None])).first()["words_estimate"] == 0
