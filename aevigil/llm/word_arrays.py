"""Words and word shingles of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; the letters A-Z count as their lower-case forms. Each word is hashed to
64 bits straight from the UTF-8 bytes, with no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE[_IS_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE = _rng.integers(1, 2**64, 16, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_blocks(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about ``max_bytes`` of text each, a longer text alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(column):
        base = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
        yield row, end
        row = end


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts as one byte array, and the offset at which each text starts (nulls are empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The column's bytes, where each word starts, and the index of each text's first word."""
    data, offsets = utf8_bytes(column)
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    return data, starts, np.searchsorted(starts, offsets)


def run_values(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for the word at each start."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
        values = _BYTE_VALUE[data[starts[0] :]] * power[place]
        return mix(np.add.reduceat(values, starts - starts[0]))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, in order, and the index of each text's first word."""
    data, starts, first = word_runs(column)
    return run_values(data, starts), first


def shingle_sets(column: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words, 16 at most, as 64-bit hashes.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    words, first = word_hashes(column)
    with np.errstate(over="ignore"):
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size if len(runs) else 0):
            runs += words[k : k + len(runs)] * _SHINGLE[k]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * _SHINGLE[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
