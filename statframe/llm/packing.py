"""Pack tokenised documents into fixed-length training sequences by bin completion.

Pieces of equal length are interchangeable, so the search works on the number of pieces of
each length: at most ``capacity`` numbers, however many documents there are.  It fills the
sequence that holds the largest remaining piece and branches over all undominated fillings,
also those that leave a gap.  A filling is repeated as often as the counts allow first, then
less often.  Branch and bound keeps the best packing so far and drops branches whose waste
can't beat it; best-fit packing gives the first one.  Branches that depart least from the
preferred fillings come first, and of these the ones that may save most.  Spark then deals the pieces out to the places found.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.sources.files import save_and_reload

CAPACITY = 1024
END_OF_DOCUMENT = 2
NODES = 4000
RANK_ROWS = 500_000

Filling = tuple[tuple[int, int], ...]  # (length, copies), largest first


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """A fast encoder with the ids of a byte-level BPE ``tokenizers`` file (vocabulary and merges).

    Special tokens found in a text get their own ids, as with the ``tokenizers`` library.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        found = json.load(f)
    vocabulary, special = found["model"]["vocab"], {token["content"]: token["id"] for token in found["added_tokens"]}
    # byte-level files write each byte as a printable character: printable Latin-1 characters
    # stand for themselves, the other bytes for the characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special and all(c in byte_of for c in token)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def tokenize_pieces(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Token ids of each document plus an end mark, in pieces of at most ``capacity``.

    Returns (key, piece, start, length, ids_crc32) and, if asked, the ``ids`` themselves.  Only
    documents longer than ``capacity`` are cut: the first piece takes what the full ones leave.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = np.asarray([*encoding.encode(text or "", allowed_special="all"), END_OF_DOCUMENT], dtype="<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : first if not piece else start + capacity]
                    found = (i, piece, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None)
                    for column, value in zip(rows, found, strict=True):
                        column.append(value)
            columns = [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32())]
            columns += [pa.array(r, pa.int64()) for r in rows[2:5]]
            if with_ids:
                columns.append(pa.array(rows[5], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = docs.schema[docs.select(docs[key]).columns[0]].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return docs.select(docs[key], docs[text]).mapInArrow(pieces, schema)


def preferred_fillings(counts: np.ndarray, room: int, most: int = 3) -> list[Filling]:
    """Up to ``most`` promising ways to fill ``room`` with the pieces left, the best first.

    A single piece that fits exactly dominates every other filling.  Otherwise exact pairs and
    triples are tried, and where none exists the largest piece that fits is taken and the rest
    filled in the same way.
    """
    if room == 0:
        return [()]
    if counts[room]:
        return [((room, 1),)]
    free = counts[: room + 1] > 0
    sizes = np.flatnonzero(free)[::-1]
    if not len(sizes):
        return [()]
    found: list[Filling] = []

    def pair(room: int, below: int) -> tuple[int, int] | None:
        """The two pieces that fill ``room``, none above ``below``, as unequal as possible."""
        low = np.arange(max(1, room - below), room // 2 + 1)
        for a in low[free[low] & free[room - low]]:
            if 2 * a != room or counts[a] >= 2:
                return room - a, a
        return None

    if two := pair(room, room):
        found.append(_filling(two))
    for largest in sizes[sizes * 3 >= room]:
        if len(found) >= most:
            break
        rest = room - largest
        if rest and (two := pair(rest, largest)):
            three = (largest, *two)
            if all(counts[x] >= three.count(x) for x in three):
                found.append(_filling(three))
    if found:
        return found
    largest = int(sizes[0])
    copies = max(1, min(int(counts[largest]), room // largest - 2))
    left = counts.copy()
    left[largest] -= copies
    rest = preferred_fillings(left, room - copies * largest, 1)[0]
    merged = dict(rest)
    merged[largest] = merged.get(largest, 0) + copies
    return [tuple(sorted(merged.items(), reverse=True))]


def _filling(pieces: tuple[int, ...]) -> Filling:
    return tuple((int(x), pieces.count(x)) for x in sorted(set(pieces), reverse=True))


def undominated(counts: np.ndarray, filling: Filling, gap: int) -> bool:
    """Whether no piece left over could take the place of smaller ones, or of several that are as long together."""
    one, several = 0, 0  # bit n: one piece, or several together, have length n
    for size, copies in filling:
        for _ in range(copies):
            several |= (one | several) << size
            one |= 1 << size
    placed = dict(filling)
    for size in np.flatnonzero(counts).tolist():
        if counts[size] > placed.get(size, 0):
            # pieces of size - gap to size leave enough room for this one; none at all if it fits the gap
            shorter = ((1 << size) - 1) & ~((1 << max(0, size - gap)) - 1)
            if size <= gap or one & shorter or several & (shorter | 1 << size):
                return False
    return True


def fillings(counts: np.ndarray, room: int, largest_first: bool) -> Iterator[Filling | None]:
    """All undominated ways to fill ``room``, preferred ones first, then by the gap they leave.

    Preferred ones that leave a gap come first only with ``largest_first``.
    None stands for a dominated filling, so that the caller can count the effort.
    """
    first = preferred_fillings(counts, room)
    if not largest_first:
        first = [f for f in first if sum(size * copies for size, copies in f) == room]
    yield from first
    if room == 0 or counts[room]:
        return  # nothing is better than an exact piece
    sizes = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    within = (2 << room) - 1
    sums = [1]  # bit n of the i-th last: the i smallest sizes can fill exactly n
    for size in reversed(sizes):
        reached, copies, step = sums[-1], min(int(counts[size]), room // size), 1
        while copies:
            step = min(step, copies)
            reached |= reached << size * step & within
            copies, step = copies - step, 2 * step
        sums.append(reached)
    sums.reverse()

    def exact(i: int, room: int) -> Iterator[Filling]:
        if room == 0:
            yield ()
            return
        while i < len(sizes) and sums[i] >> room & 1:
            size = sizes[i]
            i += 1
            for copies in range(min(int(counts[size]), room // size), 0, -1):
                if sums[i] >> room - size * copies & 1:
                    for rest in exact(i, room - size * copies):
                        yield ((size, copies), *rest)

    for gap in range(room + 1):
        if sums[0] >> room - gap & 1:
            for filling in exact(0, room - gap):
                if filling not in first:
                    yield filling if undominated(counts, filling, gap) else None


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, Filling]]:
    """Greedy packing: each sequence takes the largest pieces that still fit; (times, filling) per kind."""
    counts, out = counts.copy(), []
    while counts.any():
        room, left, filling = capacity, counts.copy(), {}
        while len(fits := np.flatnonzero(left[: room + 1])):
            size = int(fits[-1])
            filling[size] = min(int(left[size]), room // size)
            room -= size * filling[size]
            left[size] = 0
        out.append(_take(counts, tuple(filling.items())))
    return out


def _take(counts: np.ndarray, filling: Filling) -> tuple[int, Filling]:
    """Remove a filling from the counts as often as they allow."""
    times = min(int(counts[size]) // copies for size, copies in filling)
    for size, copies in filling:
        counts[size] -= times * copies
    return times, filling


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY, nodes: int = NODES) -> list[tuple[int, Filling]]:
    """Pack ``counts[length]`` pieces of each length into as few sequences as the search finds.

    Returns (times, filling) pairs.  The search ends when it reaches the lower bound (all
    tokens divided by the capacity) or after twice ``nodes`` steps with the best packing so far;
    every piece is placed either way.
    """
    total = int(counts @ np.arange(len(counts)))
    best = best_fit(counts, capacity)
    fewest, least = sum(times for times, _ in best), -(-total // capacity)

    def branches(largest_first: bool, left: np.ndarray, used: int, waste: int, steps: tuple | None) -> Iterator[tuple | None]:
        """What can follow a state (pieces left, sequences, waste, steps so far); None counts as effort."""
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1

        def repeated(filling: Filling, times: int) -> tuple:
            after, gap = left.copy(), capacity
            for size, copies in filling:
                after[size] -= times * copies
                gap -= size * copies
            return after, used + times, waste + times * gap, (steps, (times, filling))

        # halves reach every number of times, as a filling may follow itself
        fewer: deque[tuple[Filling, int]] = deque()
        for filling in fillings(rest, capacity - largest, largest_first):
            if filling is None:
                yield None
            else:
                merged = dict(filling)
                merged[largest] = merged.get(largest, 0) + 1
                filling = tuple(sorted(merged.items(), reverse=True))
                times = min(int(left[size]) // copies for size, copies in filling)
                yield repeated(filling, times)
                fewer.append((filling, times // 2))
            if len(fewer) > 1:
                filling, times = fewer.popleft()
                if times:
                    yield repeated(filling, times)
                    fewer.append((filling, times // 2))
        while fewer:
            filling, times = fewer.popleft()
            if times:
                yield repeated(filling, times)
                fewer.append((filling, times // 2))

    for largest_first in (True, False):  # the one suits varied lengths, the other many copies of a few
        # (departures from the preferred branches, -waste that another branch could save, -number, waste, branches)
        waiting = [(0, -math.inf, 0, 0, branches(largest_first, counts, 0, 0, None))] if total else []
        seen: dict[bytes, int] = {}
        number = 0
        while waiting and number < nodes and fewest > least:
            number += 1
            departures, saving, _, before, following = heapq.heappop(waiting)
            state = next(following, ())
            if state == ():
                continue
            if state is None:
                heapq.heappush(waiting, (departures + 1, saving, -number, before, following))
                continue
            left, used, waste, steps = state
            heapq.heappush(waiting, (departures + 1, before - waste, -number, before, following))
            if -(-(total + waste) // capacity) >= fewest:
                continue
            if not left.any():
                fewest, best = used, []
                while steps:
                    steps, step = steps
                    best.append(step)
                continue
            key = hashlib.blake2b(left.tobytes(), digest_size=16).digest()
            if seen.get(key, used + 1) > used:
                seen[key] = used
                heapq.heappush(waiting, (departures, -math.inf, -number, waste, branches(largest_first, *state)))
    return best


def place_table(packing: list[tuple[int, Filling]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, copies, offset): where its n-th piece goes."""
    places: dict[int, list] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for times, filling in packing:
        offset = 0
        for size, copies in filling:
            places.setdefault(size, []).append((ranks.get(size, 0), sequence, copies, offset))
            ranks[size] = ranks.get(size, 0) + times * copies
            offset += size * copies
        sequence += times
    return {size: np.array(rows, dtype=np.int64) for size, rows in places.items()}


def rank_within_length(pieces: DataFrame, rows: int) -> DataFrame:
    """Add ``rank``, from 0 without gaps among the pieces of one length, without sorting a length in one task.

    Pieces are numbered in hash buckets of about ``RANK_ROWS`` rows, whose counts then give
    each bucket its first number.
    """
    bucket = F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(rows // RANK_ROWS + 1))
    pieces = pieces.withColumn("bucket", bucket)
    counts = pieces.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "bucket").orderBy("key", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(inside) - 1)
    return numbered.join(first, ["length", "bucket"]).withColumn("rank", F.col("first") + F.col("number"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, nodes: int = NODES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``tokenize_pieces``.

    ``pieces`` is read several times, so it should be a written table.  Every row gets a place;
    the places of a sequence follow each other without a gap from 0.  Repeated rows and NULL
    keys are placed like any other; an empty table stays empty.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    places = place_table(complete_bins(counts, capacity, nodes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(ranks), dtype=np.int64), np.zeros(len(ranks), dtype=np.int64)
            for size in np.unique(lengths):
                here, table = lengths == size, places[int(size)]
                row = table[np.searchsorted(table[:, 0], ranks[here], side="right") - 1]
                inside = ranks[here] - row[:, 0]
                sequence[here] = row[:, 1] + inside // row[:, 2]
                offset[here] = row[:, 3] + inside % row[:, 2] * size
            columns = [batch.column(n) for n in given]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names=names)

    given = pieces.columns
    names = [*given, "sequence_id", "offset"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return rank_within_length(pieces, int(counts.sum())).select(*given, "rank").mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Tokenise documents and pack them: one row per piece with its place.

    Returns (key, piece, start, length, ids_crc32[, ids], sequence_id, offset).  A NULL or empty
    text is the end mark alone.  Other columns of the input are ignored.
    """
    pieces = save_and_reload(tokenize_pieces(docs, tokenizer, key, text, capacity, with_ids), "token-pieces")
    packed = pack(pieces, capacity)
    return packed.withColumnRenamed("key", docs.select(docs[key]).columns[0])
