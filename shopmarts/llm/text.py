"""Vectorised word splitting and hashing over Arrow string columns.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  All functions work on whole texts; callers cut
a batch into slices of a few megabytes with :func:`slices`, so memory depends
on the slice (or the longest single text), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10
#: Numbers of texts and the one after the last fit 16 bits.
SLICE_ROWS = (1 << 16) - 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with at most ``limit`` text bytes, one row at least."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, at = np.cumsum(size), 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(total, before + limit, "right"))), at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


class Texts(NamedTuple):
    """The UTF-8 bytes of a column and where each text begins; a null text has none."""

    data: np.ndarray
    offsets: np.ndarray


def texts(column: pa.Array) -> Texts:
    column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from differences of one running polynomial sum."""
    global _powers
    if len(_powers[0]) < len(data):
        n = max(len(data), SLICE_BYTES)
        up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = (np.cumprod(up), np.cumprod(down))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=total[1:])
    inside = start < end
    return mix(np.where(inside, (total[end] - total[start]) * _powers[1][np.where(inside, start, 0)], 0))


class Words(NamedTuple):
    """All words of a column in order; words of text i are first[i] up to first[i + 1]."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(text: Texts, between: np.ndarray = SPACE) -> Words:
    """Longest runs of bytes that are not ``between`` words, within one text each."""
    edge = np.zeros(len(text.data) + 1, bool)
    edge[text.offsets] = True
    inside = np.concatenate([[False], ~between[text.data], [False]])
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    start = start[start < len(text.data)]
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(np.searchsorted(start, text.offsets), start, end, span_hashes(text.data, start, end))


def windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words inside one text, and the index of its first word."""
    if len(w.hash) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(len(w.hash) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + w.hash[i : len(w.hash) - n + 1 + i]
    doc = w.doc
    at = np.flatnonzero(doc[: len(total)] == doc[n - 1 :])
    return mix(total[at]), at


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's range of positions."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
