"""Document-text queries: word counts, token counts, lines and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import text as ops
from tally.operators.chats import earlier_snapshots
from tally.sources.parts import store_output
from tally.sources.tables import documents, read_table


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Counts of every whitespace-separated word, written to a folder and read back.

    Counts that an earlier run stored in ``output`` are replaced.
    """
    counts = ops.word_count(documents(spark, data_dir))
    stored = store_output(spark, "word_counts", output, lambda path: ops.write_word_counts(counts, path))
    return ops.read_word_counts(spark, stored)


WORD_TOKENS_SQL = """
SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM documents WHERE text IS NOT NULL
"""

WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({WORD_TOKENS_SQL}) WHERE word <> '' GROUP BY word"


def space_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens cut at single spaces and line feeds, counted and numbered in order."""
    return ops.space_token_count(documents(spark, data_dir))


SPACE_TOKEN_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS position, token, count FROM (
  SELECT token, CAST(count(*) AS BIGINT) AS count FROM (
    SELECT unnest(CASE WHEN suffix(text, chr(10)) THEN parts[1:len(parts) - 1] ELSE parts END) AS token
    FROM (SELECT text, regexp_split_to_array(text, '[ \\n]') AS parts FROM documents WHERE text IS NOT NULL)
  ) GROUP BY token
)
"""


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts as numbered lines."""
    return ops.document_lines(documents(spark, data_dir))


DOCUMENT_LINES_SQL = """
SELECT doc_id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS line FROM (
  SELECT doc_id,
         CASE WHEN text = '' OR regexp_matches(text, '[\\r\\n]$') THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM (SELECT doc_id, text, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS parts FROM documents WHERE text IS NOT NULL)
)
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return ops.top_words(ops.word_count(documents(spark, data_dir)), 20)


TOP_WORDS_SQL = f"""
SELECT CAST(rnk AS INTEGER) AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rnk FROM ({WORD_COUNT_SQL})
) WHERE rnk <= 20
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return ops.approx_distinct_words(documents(spark, data_dir))


def cumulative_chat_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved chat, the number of earlier snapshots that it continues."""
    return earlier_snapshots(read_table(spark, data_dir, "chat_snapshots"))


CUMULATIVE_CHAT_GROWTH_SQL = """
WITH beginnings AS (
  SELECT snapshot_id, len(messages) AS size, unnest(range(1, len(messages))) AS length, messages FROM chat_snapshots
), whole AS (SELECT messages, count(*) AS snapshots FROM chat_snapshots WHERE len(messages) > 0 GROUP BY messages),
found AS (
  SELECT snapshot_id, sum(snapshots) AS found FROM beginnings b JOIN whole w ON b.messages[1:length] = w.messages GROUP BY ALL
)
SELECT snapshot_id, CAST(coalesce(found, 0) AS BIGINT) AS earlier_snapshots FROM chat_snapshots LEFT JOIN found USING (snapshot_id)
"""
