"""Long texts and large sets are handed to Python in small batches."""

from __future__ import annotations

import corpus_pipeline
from aevigil.llm import near_dedup

KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_python_gets_few_bytes_at_a_time(spark, monkeypatch):
    before, seen, plain = spark.conf.get(KEY), {}, near_dedup.stored

    def noting(rows, purpose):
        seen[purpose] = spark.conf.get(KEY)
        return plain(rows, purpose)

    monkeypatch.setattr(near_dedup, "stored", noting)
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    texts = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "id long, text string")
    assert near_dedup.confirmed(pairs, texts, near_dedup.Likeness()).count() == 1
    assert seen["sets"] == seen["links"] == str(near_dedup.BATCH_BYTES)
    assert spark.conf.get(KEY) == before


def test_languages_are_tagged_on_few_bytes_at_a_time(spark, monkeypatch):
    seen, plain = {}, near_dedup.stored

    def noting(rows, purpose):
        seen[purpose] = spark.conf.get(KEY)
        return plain(rows, purpose)

    monkeypatch.setattr(near_dedup, "stored", noting)
    # Made-up texts in two languages.
    texts = [("en", "the house and the garden"), ("de", "das Haus und der Garten")]
    rows = [(i, f"{text} {i}", lang) for i, (lang, text) in enumerate(texts * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_languages(spark, docs, "").columns == docs.columns
    assert seen == {"languages": str(near_dedup.BATCH_BYTES)}
