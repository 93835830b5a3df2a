"""From raw documents to token ids: a training corpus in five stages.

    toxicity           documents that the classifier finds toxic go
    line_dedup         lines that repeat an earlier line go, and documents left without any
    similar_documents  one document stays of each group of near copies
    source_mixture     documents are repeated to their sources' target weights, and shuffled
    tokens             every text becomes token ids

``run`` stores each stage as Parquet below ``spark.checkpoint.dir`` and reads it again, so
a failure costs one stage at most.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_bpe, line_dedup, mixing, similar_documents, toxicity
from tally.llm.queries import RANK_FILE
from tally.llm.stored_steps import StoredSteps, keep_matching
from tally.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where("toxic is not null").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(keep_matching(docs.select("doc_id", "text"), labels, "doc_id"))
    return toxicity.without_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines, and without those that only repeated others."""
    cleaned = line_dedup.remove_repeated_lines(docs, keep_emptied=False)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return similar_documents.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every text."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("similar_documents", one_of_each_group),
    ("source_mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    steps = StoredSteps(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        done = steps.store(stage(spark, docs, sf_dir))
        if number:
            steps.drop(docs)
        docs = done
    return docs
