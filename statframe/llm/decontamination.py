"""Find benchmark items that have leaked into documents.

Every window of a document that has as many words as some benchmark item, or the whole document
if it is shorter, is compared with the item by its five-word shingles, which weigh more the
fewer items share them.

What a window shares with a similar item weighs three quarters of the item at least, so it holds
one of the item's rarest shingles if these weigh more than a quarter.  Only the surroundings of
such shingles are compared, and no similar window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.shingles import PUNCTUATION, WORDS, byte_blocks, mix, shingle_runs, word_hashes

SIMILARITY = 0.75
ITEM_BLOCK = 20_000
FILTER_BITS = 22


def window_sums(values: np.ndarray, before: np.ndarray, wide: int) -> np.ndarray:
    """For every ``wide`` neighbouring places the sum of their values, repeated shingles counted once.

    ``before`` has where each place's shingle occurred last, or a negative number.
    """
    place = np.arange(len(values))
    first = np.maximum(np.maximum(before, place - wide) + 1, 0)  # the first window to which the place adds
    steps = np.bincount(first, values, len(values) + 1) - np.bincount(place + 1, values, len(values) + 1)
    return np.cumsum(steps)[: len(values) - wide + 1]


class BenchmarkIndex:
    """A block of benchmark items, ready to be compared with documents."""

    def __init__(self, items: list[tuple[int, str]]):
        column = pc.utf8_lower(pa.array([text for _, text in items], pa.string()))
        self.ids: list[int] = []
        self.shingles: list[np.ndarray] = []
        words: list[int] = []
        for start, data, offsets in byte_blocks(column):
            hashes, bounds = word_hashes(data, offsets, PUNCTUATION)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if b > a:
                    self.ids.append(items[start + i][0])
                    self.shingles.append(np.unique(shingle_runs(hashes[a:b], min(int(b - a), WORDS))))
                    words.append(int(b - a))
        self.words = np.array(words, dtype=np.int64)
        self.sizes = np.minimum(self.words, WORDS)
        self.known, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *self.shingles]), return_counts=True)
        self.rare = 1 + np.log(max(1, len(items)))
        self.known_weights = self.rare - np.log(counts)

        rarest = [np.zeros(0, dtype=np.uint64)]
        for shingles in self.shingles:
            weights = self.weights(shingles)
            order = np.argsort(-weights, kind="stable")
            enough = np.cumsum(weights[order]) > (1 - SIMILARITY) * weights.sum() + 1e-6
            rarest.append(shingles[order[: int(enough.argmax()) + 1]])
        keys, holders = np.concatenate(rarest), np.repeat(np.arange(len(self.ids)), [len(x) for x in rarest[1:]])
        order = np.argsort(keys, kind="stable")
        self.keys, self.holders = keys[order], holders[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, shingles), max(0, len(self.known) - 1))
        return np.where(self.known[at] == shingles, self.known_weights[at], self.rare) if len(self.known) else np.zeros(len(shingles))

    def contains(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles are among the rarest of an item."""
        found = self.filter[shingles >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(found)
        found[at] = self.keys[np.minimum(np.searchsorted(self.keys, shingles[at]), len(self.keys) - 1)] == shingles[at]
        return found

    def candidates(self, shingles: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
        """(item, shingles in a window, start, end) of each part of a text that may hold an item."""
        hits = np.flatnonzero(self.contains(shingles))
        first = np.searchsorted(self.keys, shingles[hits], side="left")
        counts = np.searchsorted(self.keys, shingles[hits], side="right") - first
        item = self.holders[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        place = np.repeat(hits, counts)
        order = np.lexsort((place, item))
        order = order[self.sizes[item[order]] == size]
        item, place = item[order], place[order]
        wide = np.minimum(self.words[item] - size + 1, len(shingles))
        new = np.flatnonzero((item[1:] != item[:-1]) | (place[1:] - place[:-1] >= 2 * wide[1:])) + 1
        for a, b in zip([0, *new], [*new, len(item)], strict=True) if len(item) else ():
            yield int(item[a]), int(wide[a]), max(0, int(place[a] - wide[a] + 1)), min(len(shingles), int(place[b - 1] + wide[a]))

    def search(self, runs: dict[int, np.ndarray]) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window in every part of a text that matches an item.

        ``runs`` has the text's shingles by their number of words.
        """
        for size, shingles in runs.items():
            before = None
            for item, wide, start, end in self.candidates(shingles, size):
                if before is None:
                    weights, before = self.weights(shingles), np.full(len(shingles), -1)
                    order = np.argsort(shingles, kind="stable")
                    same = shingles[order[1:]] == shingles[order[:-1]]
                    before[order[1:][same]] = order[:-1][same]
                wanted, part, last = self.shingles[item], shingles[start:end], before[start:end] - start
                common = wanted[np.minimum(np.searchsorted(wanted, part), len(wanted) - 1)] == part
                shared = window_sums(weights[start:end] * common, last, wide)
                whole = self.weights(wanted).sum()
                if shared.max() < SIMILARITY * whole - 1e-6:
                    continue
                similar = shared / (window_sums(weights[start:end], last, wide) + whole - shared)
                best = int(similar.round(9).argmax())
                own = np.unique(part[best : best + wide])
                both = self.weights(np.intersect1d(own, wanted, assume_unique=True)).sum()
                union = self.weights(own).sum() + whole - both
                if both >= SIMILARITY * union - 1e-9:
                    yield self.ids[item], float(both / union), start + best, wide + size - 1


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_block: int = ITEM_BLOCK
) -> DataFrame:
    """(key, item_id, similarity, first_word, n_words): the best window of each document for each item found in it.

    ``benchmark`` has item_id and text; it is a stated set of queries and is compared with all
    documents in blocks of ``item_block`` items.  Case and ASCII punctuation don't count.  Items
    and documents without words match nothing; an item of fewer than five words matches its exact
    words.  Repeated rows and NULL keys are reported like others; an empty side gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), benchmark["text"].alias("text")).dropna()
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, item_id long, similarity double, first_word int, n_words int"

    def compare(block: list[tuple[int, str]]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(block)
            sizes = np.unique(index.sizes).tolist()
            for batch in batches:
                found: list[tuple] = []
                for start, data, offsets in byte_blocks(pc.utf8_lower(batch.column(1))):
                    hashes, bounds = word_hashes(data, offsets, PUNCTUATION)
                    runs = {n: shingle_runs(hashes, n) for n in sizes}
                    hits = np.concatenate([[0], *[np.flatnonzero(index.contains(runs[n])) for n in sizes]]).astype(np.int64)[1:]
                    for i in np.unique(np.searchsorted(bounds, hits, side="right") - 1):
                        a, b = bounds[i], bounds[i + 1]
                        best: dict[int, tuple] = {}
                        for item, *match in index.search({n: runs[n][a : max(a, b - n + 1)] for n in sizes}):
                            if item not in best or match[0] > best[item][0]:
                                best[item] = match
                        found += [(start + i, item, *match) for item, match in best.items()]
                if found:
                    row, *columns = zip(*found, strict=True)
                    kinds = [pa.int64(), pa.float64(), pa.int32(), pa.int32()]
                    arrays = [batch.column(0).take(pa.array(row))] + [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, names=[key, "item_id", "similarity", "first_word", "n_words"])

        return docs.select(docs[key], docs[text]).mapInArrow(rows, schema)

    found, block = None, []
    for item in items.toLocalIterator():
        block.append((item["item_id"], item["text"]))
        if len(block) == item_block:
            found, block = compare(block) if found is None else found.union(compare(block)), []
    if block or found is None:
        found = compare(block) if found is None else found.union(compare(block))
    return found
