"""Ready-made training-data jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (
    byte_bpe,
    chat_format,
    fingerprints,
    language_tagger,
    line_dedup,
    mixing,
    neighbours,
    phrases,
    similar_documents,
    simhash,
    toxicity,
    url_rules,
)
from tally.llm.stored_steps import keep_matching
from tally.sources.tables import read_table


RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _held_out() -> Column:
    """Every third document by a checksum of its id; models never learn from these."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents that models may learn from."""
    known = labels.where(F.col("toxic").isNotNull() & ~_held_out()).select("doc_id", "toxic")
    return keep_matching(documents.select("doc_id", "text"), known, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(labelled_texts(documents, read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that labels each of its words."""
    documents = read_table(spark, data_dir, "documents")
    model = language_tagger.fit_languages(documents.where(~_held_out()).select("text", "lang"))
    return language_tagger.tag_languages(documents, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    rank_lines = byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), rank_lines)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_documents.similar_document_groups(read_table(spark, data_dir, "documents"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat conversations as training text, without their earlier snapshots."""
    return chat_format.format_conversations(read_table(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognise half-overwritten copies."""
    compared = fingerprints.edit_likeness(read_table(spark, data_dir, "documents"))
    return compared.withColumns(
        {name: F.concat_ws(",", name) for name in ("fingerprint", "edited_fingerprint")}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, judged by rules on host and path."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_copy_groups(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of two to five words in each language."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
