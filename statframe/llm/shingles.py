"""Word shingles of texts, hashed in blocks with NumPy.

Words are runs of anything but ASCII white space, A-Z in lower case.  A text's shingles are
its distinct runs of five words; a text with fewer words has one, all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = _SPACE.copy()  # the same and ASCII punctuation, for matches that ignore it
PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of a string column in blocks: (index of the first text, bytes, text offsets).

    NULL counts as empty.  Texts are never cut, so a long one makes a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of a block, and the byte after its last."""
    inside = np.concatenate([[False], ~blank[data], [False]])
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True  # a text's first byte never continues the word before it
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    return starts, np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and the index of each text's first word (one more at the end).

    ``blank`` marks the bytes that separate words.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_bounds(data, offsets, blank)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE, dtype=np.uint64))
    letters = np.flatnonzero(~blank[data])
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = (_LOWER[data[letters]] + np.uint64(1)) * powers[place]
    hashes = mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of every run of ``words`` neighbouring words."""
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        runs = runs * _BASE + hashes[i : i + len(runs)]
    return mix(runs)


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text of a column: the sorted, distinct hashes of its shingles; none without words."""
    for _, data, offsets in byte_blocks(column):
        hashes, bounds = word_hashes(data, offsets)
        runs = shingle_runs(hashes, words)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                place = np.arange(1, b - a + 1, dtype=np.uint64)
                yield mix(mix(hashes[a:b] + place * _BASE).sum(keepdims=True, dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
