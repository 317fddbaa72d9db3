"""Texts as arrays of Unicode code points, with tables of character classes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

OTHER, SPACE, LETTER, NUMBER = range(4)


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    codes = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    every = codes.astype("<u4").tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[codes[run.start() : run.end()]] = kind
    return table


@cache
def lower_case() -> np.ndarray:
    """The lower-case form of every code point, itself where that is not a single one."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in np.flatnonzero(character_classes() == LETTER).tolist():
        lower = chr(code).lower()
        if len(lower) == 1:
            table[code] = ord(lower)
    return table


def code_points(column: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """A column's texts joined, their code points, and the offset of each text (nulls are empty)."""
    column = pc.fill_null(column, "")
    joined = "".join(column.to_pylist())
    lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    return joined, np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the code points from each start to its end; runs are sorted and apart."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = np.cumsum(lengths)
    place = np.arange(total[-1]) - np.repeat(total - lengths, lengths)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        values = (codes[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        values = (values ^ (values >> np.uint64(32))) * power[place]
        return np.add.reduceat(values, total - lengths)
