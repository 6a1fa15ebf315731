"""Approximate nearest neighbours with a forest of sorted hash strings.

A tree gives every vector a long string of bits, each the side of a random hyperplane it lies
on, and keeps the strings in order.  A query finds the place where its own string would be:
there lie the vectors with the longest common prefix.  From that depth all trees ascend
together, a bit at a time, each step adding the vectors that share the next shorter prefix,
until there are enough candidates, which are then compared exactly.

The index is built in blocks of vectors, one task each, so it grows with the table.  Queries
come in blocks, too, visit every block of the index, and keep their best vectors of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.session import cut_lineage
from statframe.sources.files import save_and_reload

TREES = 24
CANDIDATES = 0.6  # share of a block that a query compares itself with, at least
INDEX_ROWS = 16_384
QUERY_ROWS = 4_096


class HashForest:
    """Sorted bit strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 3):
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], 64))
        self.strings, self.order = [], []
        for planes in self.planes:
            found = self.hashed(vectors, planes)
            self.order.append(np.argsort(found, kind="stable"))
            self.strings.append(found[self.order[-1]])

    @staticmethod
    def hashed(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """64 bits per vector, the first plane's bit the highest."""
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8").astype(np.uint64).ravel()

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Vectors to compare each query with: ``wanted`` at least, if there are so many."""
        count = len(self.order[0])
        wanted = min(wanted, count)
        hashes = [self.hashed(queries, planes) for planes in self.planes]
        depths = np.arange(64, -1, -1)
        masks = np.array([(1 << 64) - (1 << (64 - int(d))) for d in depths], dtype=np.uint64)
        ranges = []
        for strings, found in zip(self.strings, hashes, strict=True):
            low = found[:, None] & masks
            ranges.append((np.searchsorted(strings, low), np.searchsorted(strings, low | ~masks, side="right")))
        sizes = sum(high - low for low, high in ranges)  # with repeats: the union can be smaller
        for q in range(len(queries)):
            step = int(np.searchsorted(sizes[q], wanted))
            while True:
                step = min(step, 64)
                seen = np.zeros(count, dtype=bool)
                for (low, high), order in zip(ranges, self.order, strict=True):
                    seen[order[low[q, step] : high[q, step]]] = True
                if step == 64 or np.count_nonzero(seen) >= wanted:
                    break
                step += 1
            yield np.flatnonzero(seen)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = TREES,
    candidates: float = CANDIDATES,
    index_rows: int = INDEX_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest inner product found for each query.

    Both tables have vec_id (integer) and embedding (array of floats); a query is never its own
    neighbour.  Scores are exact inner products in double precision; ties go to the smaller id.
    Rows with a NULL id or vector, a NULL, infinite or NaN component, or only zeros take no part,
    nor do vectors of another length than most have.  Repeated rows count once.
    """

    def usable(table: DataFrame) -> DataFrame:
        value = F.transform(table["embedding"], lambda x: x.cast("double"))
        rows = table.select(table["vec_id"].cast("long").alias("id"), value.alias("v")).dropna()
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("v", lambda x: x != 0)).dropDuplicates(["id"])

    index = save_and_reload(usable(vectors), "vectors")
    asked = save_and_reload(usable(queries), "query-vectors")
    sizes = index.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").head(2)
    width = sizes[0]["size"] if sizes else 0
    index, asked = index.where(F.size("v") == width), asked.where(F.size("v") == width)
    blocks, parts = index.count() // index_rows + 1, asked.count() // query_rows + 1

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("id").combine_chunks()
        return table.column("id").to_numpy(), table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, stored = matrix(left)
            query_ids, wanted = matrix(right)
            # inner products rank like angles once a further component gives all vectors one length
            squares = (stored**2).sum(axis=1)
            longer = np.concatenate([stored, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1)
            forest = HashForest(longer, trees)
            padded = np.concatenate([wanted, np.zeros((len(wanted), 1))], axis=1)
            enough = max(4 * k, int(candidates * len(ids)))
            for query, vector, found in zip(query_ids, wanted, forest.candidates(padded, enough), strict=True):
                found = found[ids[found] != query]
                scores = stored[found] @ vector
                if len(found) > k:
                    least = np.partition(scores, len(scores) - k)[len(scores) - k]
                    found, scores = found[scores >= least], scores[scores >= least]
                best = np.lexsort([ids[found], -scores])[:k]
                out.append((np.full(len(best), query), ids[found[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    # each block of vectors meets each block of queries in one task
    hashed = F.xxhash64("id")
    stored = index.withColumn("block", F.pmod(hashed, F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    wanted = asked.withColumn("part", F.pmod(hashed, F.lit(parts))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = [F.col("block").cast("int"), F.col("part").cast("int")]
    pairs = stored.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    # k rows per query and block of the index: one short list per query, whatever is common
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    found = cut_lineage(pairs).groupBy("query_id").agg(best.alias("found"))
    ranked = found.select("query_id", F.posexplode("found").alias("place", "one"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.s")).alias("score"))
