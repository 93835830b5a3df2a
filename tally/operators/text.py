"""Word counts and line splitting over document texts.

Texts are tokenised inside their own rows and exploded; counting is one
aggregation with a map-side partial step, so frequent words ("the") are
combined on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.tokens import space_tokens, word_pieces
from tally.operators.ordering import number_rows, top_k


def words(docs: DataFrame, column: str = "text") -> DataFrame:
    """One row per word occurrence: ``word``."""
    pieces = docs.select(F.explode(word_pieces(F.col(column))).alias("word"))
    return pieces.where(F.col("word") != "")


def word_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """``word, count`` over all texts; words are runs of non-white-space characters."""
    return words(docs, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def space_token_count(docs: DataFrame, column: str = "text") -> DataFrame:
    """``position, token, count`` for tokens cut at single spaces and line feeds.

    Empty tokens count.  ``position`` numbers the tokens in binary order;
    it is computed over range partitions, never in a single task.
    """
    tokens = docs.select(F.explode(space_tokens(F.col(column))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    positioned = number_rows(counts, [F.col("token")], "position")
    return positioned.select(F.col("position").cast("int").alias("position"), "token", "count")


def text_lines(text: Column) -> Column:
    """``array<string>`` of lines split at ``\\n``, ``\\r\\n`` or a lone ``\\r``.

    A final line break starts no extra line; empty text has no lines.
    """
    parts = F.split(text, "\r\n|\r|\n", -1)
    ends_open = text.rlike("[\r\n]\\z") | (text == "")
    return F.when(ends_open, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def document_lines(docs: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``doc_id, line_no, line``: texts read as a plain text scan reads files."""
    exploded = docs.where(F.col(column).isNotNull()).select(
        key, F.posexplode(text_lines(F.col(column))).alias("pos", "line")
    )
    return exploded.select(key, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words ranked 1..k, ties by word in binary order."""
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()]).select("rank", "word", "count")


def approx_distinct_words(docs: DataFrame, column: str = "text", relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return words(docs, column).agg(
        F.approx_count_distinct("word", rsd=relative_error).cast("double").alias("words_estimate")
    )


def write_word_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``<word>\\t<count>`` lines as text files (words never hold a tab)."""
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value")).write.mode(mode).text(path)


def read_word_counts(spark, path: str) -> DataFrame:
    """Read word counts written by :func:`write_word_counts`."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count"))
