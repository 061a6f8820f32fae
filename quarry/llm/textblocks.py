"""Vectorised helpers over Arrow text columns: bytes, words, rolling hashes, set sizes.

Python inside a task costs far more per call than per byte, so texts are handled a slice of
a batch at a time: the UTF-8 bytes of many documents lie back to back in one numpy array and
every step is an array operation over all of them. Slices are cut at ``SLICE_BYTES`` (a single
longer text is a slice of its own), which bounds what a task holds at once.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` as a task step that hands memory back at its end.

    Python processes outlive their tasks, and what their allocators keep is missing to the stages after.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return task


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> _HALF)
    x = x * _MIX
    x = x ^ (x >> _HALF)
    x = x * _MIX
    return x ^ (x >> _HALF)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column back to back, and its ``len + 1`` offsets.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes of text each."""
    if batch.num_rows == 0:
        return
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and nothing else."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def words(
    data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row of every maximal run of bytes for which ``is_word[byte]`` holds.

    Runs never cross from one text into the next.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = is_word[data]
    edge = np.zeros(n + 1, bool)  # a new text begins here
    edge[offsets] = True
    before = np.empty(n, bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.empty(n, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


_powers = np.ones(1, np.uint64)


def _weights(n: int) -> np.ndarray:
    """Odd 64-bit weights by position, the same in every process."""
    global _powers
    if len(_powers) < n:
        _powers = mix(np.arange(1, max(n, 256) * 2, dtype=np.uint64) * _ODD) | np.uint64(1)
    return _powers


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``data[start:end]``; runs must be in order and not overlap."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    place = np.arange(total) - np.repeat(first, lengths)
    source = place + np.repeat(starts, lengths)
    value = (data[source].astype(np.uint64) + np.uint64(1)) * _weights(int(lengths.max()))[place]
    value ^= value >> _HALF
    value *= _MIX
    return mix(np.add.reduceat(value, first) + lengths.astype(np.uint64) * _ODD)


def roll(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every ``k`` consecutive hashes, by where they start."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, k):
        out = mix(out) + hashes[i : i + n]
    return mix(out)


def byte_table(inside: bytes | None = None, outside: bytes | None = None) -> np.ndarray:
    """Which of the 256 byte values belong to a word."""
    table = np.zeros(256, bool) if inside is not None else np.ones(256, bool)
    table[np.frombuffer(inside if inside is not None else outside, np.uint8)] = inside is not None
    return table
