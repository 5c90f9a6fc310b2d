"""Words, lines and shingles of a batch of texts as numpy arrays.

Tasks read texts as Arrow columns. The functions here work on the UTF-8 bytes
of many texts at once, so no Python code runs per word. Words are runs of
bytes other than space and U+0009 to U+000D; these bytes never occur inside a
multi-byte character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
"""Texts are taken in slices of about this size, as the arrays need a multiple of it."""

SLICE_TEXTS = 60_000
"""A slice holds at most this many texts, so that 16 bits number them."""

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


@dataclass
class Texts:
    """``data``: the bytes of all texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Words or lines: byte ranges, and the text each lies in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def release_memory() -> None:
    """Give freed memory back to the system, which large arrays otherwise leave with the process."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def releasing(run: Callable) -> Callable:
    """``run``, a function for ``mapInArrow``, with :func:`release_memory` after each task, as Python workers wait for more."""

    def released(batches):
        yield from run(batches)
        release_memory()

    return released


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """(index of the first row, texts) for consecutive rows; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column), first + SLICE_TEXTS)
        own = offsets[first : last + 1]
        yield first, Texts(data[own[0] : own[-1]], own - own[0])
        first = last


def words(texts: Texts) -> Spans:
    """All words, in order."""
    inside = ~IS_SPACE[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(texts.offsets, start, "right") - 1)


def lines(texts: Texts) -> Spans:
    """All lines, split at newlines; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.concatenate([texts.offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.offsets, breaks, "right") - 1])
    order = np.lexsort((start, owner))
    start, owner = start[order], owner[order]
    last = np.append(owner[1:] != owner[:-1], True)
    end = np.where(last, texts.offsets[1:][owner], np.append(start[1:], 0) - 1)
    return Spans(start, end, owner)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes wherever they lie."""
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of ``size`` words; a text with fewer words has its whole word sequence as one."""
    n = len(hashes)
    if not n:
        return hashes, text
    first = np.append(True, text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, n))
    left = np.repeat(starts + counts, counts) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        part = mix(hashes[k:] + np.uint64(k + 1))
        total[: n - k] += np.where(left[: n - k] > k, part, np.uint64(0))
    keep = (left >= size) | (first & (left < size))
    return mix(total[keep]), text[keep]


def distinct_per_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, cut to 48 bits and sorted, with their text; up to 65,536 texts."""
    joint = np.sort(text.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    if len(joint):
        joint = joint[np.append(True, joint[1:] != joint[:-1])]
    return joint & np.uint64((1 << 48) - 1), (joint >> np.uint64(48)).astype(np.int64)
