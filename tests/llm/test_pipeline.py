"""The corpus pipeline from documents to token ids."""

from pyspark.sql import functions as F

import corpus_pipeline
from tally.sources.tables import read_table


def test_pipeline_keeps_clean_documents_and_their_columns(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    documents = read_table(spark, data_dir, "documents")
    documents = documents.withColumn("score", F.lit("kept"))
    docs, counts = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == documents.columns, name
        counts.append(docs.count())
    assert {r.score for r in docs.select("score").distinct().collect()} == {"kept"}
    start, clean, unrepeated, single, mixed = counts
    assert start >= clean >= unrepeated >= single > start / 2 and mixed > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = {r.doc_id: r.ids for r in tokens.collect()}
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() == mixed
    assert {i: bool(ids) for i, ids in found.items()} == {i: bool(text) for i, text in texts.items()}
