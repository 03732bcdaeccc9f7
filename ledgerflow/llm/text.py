"""Whole Arrow batches of text as NumPy arrays: bytes, words and their hashes.

A word is a maximal run of characters other than space and the control characters 9 to 13. The
functions work on the UTF-8 bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that are hashed at once; temporary arrays take about 50 times as much.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

FOLD = np.arange(256, dtype=np.uint8)  # lower-cases A-Z only
FOLD[65:91] += 32

STEP = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2**64


class Words(NamedTuple):
    """Words of a batch in text order: the text each belongs to, its byte span and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and where each text starts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with at most ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(4)
def powers(size: int, step: int) -> np.ndarray:
    """``step**0 .. step**size`` modulo 2**64."""
    factors = np.full(size + 1, step, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's step and of its inverse, for texts of up to ``size`` bytes."""
    room = max(SLICE_BYTES, 1 << max(size, 1).bit_length())
    return powers(room, STEP), powers(room, pow(STEP, -1, 1 << 64))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any byte span without reading it again."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * power_table(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans get equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * power_table(len(sums))[1][start])


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """All words of the texts; ``fold`` lower-cases A-Z before hashing."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    before = inside[:-1].copy()
    before[offsets] = False  # a text's first character follows no other
    start = np.flatnonzero(inside[1:] & ~before)
    after = inside[1:].copy()
    after[offsets] = False  # nor does its last character have a successor
    end = np.flatnonzero(inside[:-1] & ~after)
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, span_hashes(prefix_hashes(FOLD[data] if fold else data), start, end))


def pieces(values: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """``values`` cut at the positions ``first[1:-1]``, one part for each text."""
    return np.split(values, first[1:-1])
