"""Tokens of all documents, with digests of the ids and of the text read back."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import tee

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from aevigil.llm.byte_bpe import decoder, encoder, read_ranks
from aevigil.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode the ids, and return counts and digests of both.

    ``tokenizer_dir`` holds the rank file and defaults to the environment
    variable TOKENIZER_DIR. A null text counts as empty.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encode, decode = encoder(ranks), decoder(ranks)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded, again = tee(encode(batches))
        for tokens, text in zip(encoded, decode(again), strict=True):
            ids = pc.binary_join(tokens["token_ids"].cast(pa.list_(pa.string())), ",")
            digests = [[hashlib.sha256(x.as_buffer()).hexdigest() for x in column] for column in (ids, text["bytes"])]
            counts = pc.list_value_length(tokens["token_ids"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([tokens["doc_id"], counts, *map(pa.array, digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(round_trip, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
