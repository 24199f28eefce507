"""Vectorised scanning of text columns inside Arrow tasks.

Texts of a record batch are read as one byte array.  Words and windows of
words get 64-bit rolling hashes from prefix sums, so a batch costs a handful of
numpy passes and no Python object per word.  Batches are cut into slices of
about a megabyte, which bounds a task's memory; a longer text is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

#: ``fold[b]`` is byte b with A-Z in lower case.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Bytes that belong to words when words are separated by ASCII white space.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words of digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one to one)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the rolling base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which :func:`range_codes` gets the hash of any range of ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][:len(codes)], out=sums[1:])
    return sums


def range_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal content wherever it stands."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


class Slice(NamedTuple):
    """Some rows of a batch with their texts: row i is data[bounds[i]:bounds[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: hash, first and last byte, and the word range of each row."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system: workers live on after a task, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut record batches into slices of at most ``max_bytes`` of text; null reads as empty.

    Freed memory is given back at the end.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        texts = pc.fill_null(texts, b"") if texts.null_count else texts
        _, offsets, content = texts.buffers()
        if not len(texts):
            continue
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + max_bytes, "right")) - 1)
            yield Slice(batch.slice(i, j - i), data[ends[i]:ends[j]], ends[i:j + 1] - ends[i])
            i = j
    give_back_memory()


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray,
                fold: bool = True) -> Words:
    """The maximal runs of word bytes in each row, A-Z in lower case if ``fold``."""
    if fold:
        data = FOLD[data]
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    codes = range_codes(prefix_sums(BYTE_CODES[data]), starts, ends)
    return Words(codes, starts, ends, np.searchsorted(starts, bounds))


def window_codes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows of ``length`` words that stay in one row."""
    n = len(words.codes)
    row_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    first = np.flatnonzero(np.arange(n) + length <= row_end)
    return first, range_codes(prefix_sums(words.codes), first, first + length)


def row_of(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that holds each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of n positions lies in any range [start, end)."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each row."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
