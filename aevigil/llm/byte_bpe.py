"""Byte-level BPE encoding and decoding by recursive DuckDB queries in each partition.

Texts are cut into pieces as the vocabulary's split pattern does. The pieces a
partition has not met before become token rows, starting from single bytes: a
recursive query joins neighbouring tokens with the merge table and contracts
each piece's leftmost pair of the lowest rank until none is left. Decoding
joins tokens with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aevigil.llm.code_points import LETTER, OTHER, SPACE, character_classes, code_points, run_hashes
from aevigil.llm.word_arrays import text_blocks

SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

#: Pieces of more bytes contract all places of their lowest pair in one step, which takes fewer steps.
LONG_PIECE = 256
#: Pieces that a worker remembers before it starts anew.
REMEMBERED = 1_000_000

CONTRACT_LEFTMOST = """
WITH RECURSIVE state AS (
  SELECT piece, tokens FROM pieces
  UNION ALL
  SELECT state.piece, list_concat(tokens[:best.pos - 1], [best.rank], tokens[best.pos + 2:])
  FROM state JOIN (
    SELECT piece, min(rank * 1048576 + pos) % 1048576 AS pos, (min(rank * 1048576 + pos) // 1048576)::INTEGER AS rank
    FROM (
      SELECT piece, pos, tokens[pos]::BIGINT * 4294967296 + tokens[pos + 1] AS pair
      FROM (SELECT piece, tokens, unnest(range(1, len(tokens))) AS pos FROM state)
    ) JOIN merges USING (pair)
    GROUP BY piece
  ) best USING (piece)
)
SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM state GROUP BY piece ORDER BY piece
"""

# Merges come in rising rank, so all places of the lowest pair can go at once. Where places
# overlap, as in a run of one letter, every other one from the left goes.
CONTRACT_EVERY = """
WITH RECURSIVE state AS (
  SELECT piece, tokens FROM pieces
  UNION ALL
  SELECT piece, list(CASE WHEN chosen THEN rank ELSE token END ORDER BY pos) FILTER (WHERE NOT taken)
  FROM (
    SELECT *, coalesce(lag(chosen) OVER (PARTITION BY piece ORDER BY pos), false) AS taken
    FROM (
      SELECT *, lowest AND (pos - coalesce(max(CASE WHEN NOT lowest THEN pos END) OVER (PARTITION BY piece ORDER BY pos), 0)) % 2 = 1 AS chosen
      FROM (
        SELECT piece, pos, token, rank, coalesce(rank = min(rank) OVER (PARTITION BY piece), false) AS lowest
        FROM (
          SELECT piece, pos, tokens[pos] AS token, tokens[pos]::BIGINT * 4294967296 + tokens[pos + 1] AS pair
          FROM (SELECT piece, tokens, unnest(range(1, len(tokens) + 1)) AS pos FROM state)
        ) LEFT JOIN merges USING (pair)
      )
    )
  )
  GROUP BY piece HAVING bool_or(chosen)
)
SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM state GROUP BY piece ORDER BY piece
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: each line has a token in base 64 and its rank, which is its id."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in Path(path).read_bytes().splitlines() if line)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes together are a token, with that token's rank."""
    rows = [
        (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
        for token, rank in ranks.items()
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    pairs = np.array(rows, np.int64).reshape(-1, 2)
    return pa.table({"pair": pairs[:, 0], "rank": pairs[:, 1]})


def connect(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """A database in this process alone, on one thread, holding the given tables."""
    con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
    for name, table in tables.items():
        con.register("given", table)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        con.unregister("given")
    return con


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the split pattern begin.

    The pattern is 's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """
    n = len(codes)
    kind = character_classes()[codes]
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    starts = text_start[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last space before other characters is a piece of its own, or joins what follows if it is a plain space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text_start[1:n])
    starts[last] = True
    starts[last[codes[last] == 0x20] + 1] = False
    # An apostrophe that begins a piece takes one of the suffixes with it.
    marks = np.flatnonzero((codes == ord("'")) & starts & (kind == OTHER))
    padded = np.concatenate([codes, np.zeros(3, np.uint32)])
    ends = np.concatenate([text_start, np.ones(3, bool)])
    for suffix in SUFFIXES:
        hit = marks
        for i, letter in enumerate(suffix, 1):
            hit = hit[(padded[hit + i] == ord(letter)) & ~ends[hit + i]]
        after = hit + len(suffix) + 1
        starts[hit + 1] = False
        after = after[after < n]
        starts[after[kind[after] == LETTER]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Token ids of pieces, each worked out once while remembered."""

    def __init__(self, merges: pa.Table, byte_ids: np.ndarray):
        self.con, self.byte_ids = connect(merges=merges), byte_ids
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode(self, pieces: list[bytes]) -> None:
        """Append the token ids of new pieces."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        found: list = [None] * len(pieces)
        for sql, chosen in ((CONTRACT_LEFTMOST, lengths <= LONG_PIECE), (CONTRACT_EVERY, lengths > LONG_PIECE)):
            if rows := np.flatnonzero(chosen).tolist():
                tokens = self.byte_ids[np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8)]
                ends = np.concatenate([[0], np.cumsum(lengths[rows])]).astype(np.int32)
                self.con.register("pieces", pa.table({"piece": pa.array(rows, pa.int64()), "tokens": pa.ListArray.from_arrays(ends, tokens)}))
                for i, ids in zip(rows, self.con.sql(sql).to_arrow_table()["tokens"].to_pylist(), strict=True):
                    found[i] = ids
        for ids in found:
            self.ids.extend(ids)
            self.ends.append(len(self.ids))

    def texts(self, column: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        joined, codes, offsets = code_points(column)
        if not len(codes):
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        starts = piece_starts(codes, offsets)
        ends = np.append(starts[1:], len(codes))
        keys, first, which = np.unique(run_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        at = len(self.known)
        self.encode([joined[a:b].encode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        self.known.update((keys[i], at + k) for k, i in enumerate(new))
        index = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
        bounds, ids = np.array(self.ends), np.array(self.ids, np.int32)
        begin, lengths = bounds[index], bounds[index + 1] - bounds[index]
        total = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.repeat(begin - total[:-1], lengths) + np.arange(total[-1])]
        return pa.ListArray.from_arrays(total[np.searchsorted(starts, offsets)].astype(np.int32), flat)


def encoder(ranks: dict[bytes, int]):
    """A function from record batches of (key, text) to batches of (key, token_ids)."""
    merges, byte_ids = merge_table(ranks), np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceEncoder(merges, byte_ids)
        for batch in batches:
            for a, b in text_blocks(batch[1]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part[0], pieces.texts(part[1])], [batch.schema.names[0], "token_ids"])

    return encode


def decoder(ranks: dict[bytes, int]):
    """A function from record batches of (key, token_ids) to batches of (key, bytes)."""
    # Bytes travel as characters of the same number, as SQL joins text.
    vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = connect(vocabulary=vocabulary)
        for batch in batches:
            tokens, ends = batch[1].flatten(), np.diff(batch[1].offsets.to_numpy())
            con.register("tokens", pa.table({"text": np.repeat(np.arange(len(batch)), ends), "pos": np.arange(len(tokens)), "token": tokens}))
            out = [b""] * len(batch)
            for text, chars in zip(*con.sql(DECODE).to_arrow_table().to_pydict().values(), strict=True):
                out[text] = chars.encode("latin-1")
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(out, pa.binary())], [batch.schema.names[0], "bytes"])

    return decode


def encode_texts(rows: DataFrame, key: str, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of every whole text: columns ``key`` and token_ids. Null and empty texts have none."""
    rows = rows.select(key, text)
    return rows.mapInArrow(encoder(ranks), f"`{key}` {rows.schema[key].dataType.simpleString()}, token_ids array<int>")


def decode_tokens(rows: DataFrame, key: str, tokens: str, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that every array of token ids stands for: columns ``key`` and bytes."""
    rows = rows.select(key, tokens)
    return rows.mapInArrow(decoder(ranks), f"`{key}` {rows.schema[key].dataType.simpleString()}, bytes binary")
