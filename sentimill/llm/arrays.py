"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a longest run of word bytes. Every byte of a non-ASCII character is
0x80 or above, so byte classes state the same words as character classes do.
Letters A-Z are lower-cased; nothing else changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, so memory does not follow the batch.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, bool)
    for first, last in excluded:
        table[first : last + 1] = False
    return table


# Letters, digits and every non-ASCII character; and everything but white space.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
NON_SPACE = _byte_class([(0x20, 0x20), (0x09, 0x0D)])


class Words(NamedTuple):
    """Words of a slice of texts, in order; ``offsets`` bound each text's words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def byte_slices(texts: pa.StringArray, limit: int = SLICE_BYTES, lowered: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, lower-cased bytes, text offsets) of slices of about ``limit`` bytes, each of whole texts."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        part = data[bounds[first] : bounds[last]]
        yield first, _LOWER[part] if lowered else part, bounds[first : last + 1] - bounds[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts that ``bounds`` cuts ``data`` into; none spans two texts."""
    inside = word_bytes[data]
    cuts = bounds[bounds < len(data)]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[cuts] = False
    start = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[cuts] = False
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def numbered(words: Words) -> tuple[np.ndarray, pa.StringArray]:
    """Each word's number in the list of distinct words, and that list."""
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.start] = 1
    steps[words.end] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8).view(bool)
    bounds = np.concatenate(([0], np.cumsum(words.end - words.start))).astype(np.int32)
    listed = pa.StringArray.from_buffers(len(words.start), pa.py_buffer(bounds), pa.py_buffer(words.data[inside])).dictionary_encode()
    return listed.indices.to_numpy(), listed.dictionary


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    table = np.full(n, factor, np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; any stretch is hashed from its two ends."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``start`` to ``end``, the same wherever the bytes stand."""
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(sums))[start])


def word_hashes(words: Words) -> np.ndarray:
    """One 64-bit hash per word."""
    return stretch_hashes(byte_sums(words.data), words.start, words.end)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """First words of the runs of ``length`` words that lie within one text."""
    inside = np.ones(max(0, int(offsets[-1]) - length + 1), bool)
    for back in range(1, length):
        at = offsets[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return np.flatnonzero(inside)
