"""From raw documents to training tokens, in five stages.

Each stage reads what its predecessor kept, as a table of documents, and its
result is written before the next one starts. The last stage returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.llm.byte_bpe import encode_texts, read_ranks
from aevigil.llm.components import stored
from aevigil.llm.language_id import UNDETERMINED, document_tagger, tag_languages
from aevigil.llm.line_dedup import remove_repeated_chunks
from aevigil.llm.mixing import mixed_documents
from aevigil.llm.near_dedup import near_duplicates, stored_in_small_batches
from aevigil.llm.token_queries import RANK_FILE
from aevigil.sources.tables import read_table

#: How far the certainty of a document's languages must lie above chance, on the way from chance to 1.
ABOVE_CHANCE = 0.2


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the table's labels teach.

    A document is in none of them if its words are hardly more likely to be in
    their best language than in any other. Without labels there is nothing to
    learn from, and every document with a letter stays.
    """
    tagger = document_tagger(docs)
    if not tagger.weights.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    chance = 1 / len(tagger.languages)
    tagged = tag_languages(docs, "text", tagger)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("certainty") >= chance + ABOVE_CHANCE * (1 - chance))
    # Later stages run beside whatever memory the tagging leaves its processes with.
    return stored_in_small_batches(tagged.where(known).select(*docs.columns), "languages")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents of which nothing is left."""
    cleaned = remove_repeated_chunks(docs).where(F.trim("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document taken twice is there twice.

    Rows that share a doc_id, null included, are taken equally often.
    """
    taken = mixed_documents(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), "copies").dropDuplicates(["_id"])
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, "doc_id", "text", read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
