"""A run-length Burrows-Wheeler index of many short, similar strings, and the repeats it finds.

In a repetitive collection the transform has few runs.  Only the suffixes at the start of a run
need their longest common prefix with the suffix before them worked out; for any other, it is
one less than that of the suffix one byte earlier.  Streaming these values over the text gives
each position's matching statistic against all other positions.
"""

from __future__ import annotations

import numpy as np


def suffix_ranks(symbols: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """(length, rank of every suffix by its first symbols) for doubling lengths up to ``depth``."""
    n = len(symbols)
    width = np.int64(int(symbols.max()) + 2)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(2, dtype=np.int64)])
    keys, length = (padded[:n] * width + padded[1 : n + 1]) * width + padded[2 : n + 2], 3
    levels = []
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(n, dtype=np.int32)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        levels.append((length, rank))
        if length >= depth or rank[order[-1]] == n - 1:
            return levels
        later = np.zeros(n, dtype=np.int64)
        later[: max(0, n - length)] = rank[length:]
        later[: max(0, n - length)] += 1
        keys, length = rank * np.int64(n + 1) + later, 2 * length


def common_prefix(one: np.ndarray, two: np.ndarray, symbols: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Length of the longest common prefix of pairs of different suffixes."""
    n, total = len(symbols), np.zeros(len(one), dtype=np.int64)
    for length, rank in reversed(levels):
        a, b = one + total, two + total
        inside = (a < n) & (b < n)
        same = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        total += length * same
    for _ in range(2):
        a, b = one + total, two + total
        inside = (a < n) & (b < n)
        total += inside & (symbols[np.minimum(a, n - 1)] == symbols[np.minimum(b, n - 1)])
    return total


def repeated_starts(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which starts of ``length``-byte strings occur more than once in a collection.

    Returns, for all starts of all strings in turn (a string of n bytes has n - length + 1),
    whether another start has the same bytes, and a number that equal starts share.
    """
    count = len(strings)
    sizes = np.fromiter(map(len, strings), dtype=np.int64, count=count)
    ends = np.cumsum(sizes + 1) - 1
    text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8)
    symbols = text.astype(np.int32) + count
    symbols[ends] = np.arange(count)  # every string ends with a symbol of its own, so matches never cross
    levels = suffix_ranks(symbols, int(sizes.max()) + 1)
    n, rank = len(symbols), levels[-1][1]
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)

    transform = symbols[suffixes - 1]
    heads = np.concatenate([[True], transform[1:] != transform[:-1]])
    sampled = np.flatnonzero(heads)[1:]
    prefix = np.full(n, -1, dtype=np.int64)  # by position: what it shares with the suffix before it in order
    prefix[suffixes[0]] = 0
    prefix[suffixes[sampled]] = common_prefix(suffixes[sampled], suffixes[sampled - 1], symbols, levels)
    positions = np.arange(n)
    known = np.maximum.accumulate(np.where(prefix >= 0, positions, 0))
    prefix = prefix[known] - (positions - known)

    before = prefix[suffixes] >= length
    matched = np.empty(n, dtype=bool)
    matched[suffixes] = before | np.concatenate([before[1:], [False]])
    group = np.empty(n, dtype=np.int64)
    group[suffixes] = np.cumsum(~before)
    left = np.repeat(ends, sizes + 1) - positions
    valid = left >= length
    return matched[valid], group[valid]
