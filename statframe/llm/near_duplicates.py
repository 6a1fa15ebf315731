"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Each of 128 registers holds a random function's minimum over a text's shingles in 16 bits: the
count of leading zeros and the next ten bits.  Four registers make a band; texts that agree in
a band are candidates.  Two texts at a similarity of 0.75 miss each other in all 32 bands five
times in a million.

Large groups of copies never meet pair by pair.  Equal sets are one node from the start.  Each
node then compares itself with two nodes of each band it is in, and components are formed.
What may still be linked is compared in blocks of full sets, but for the members of a block's
largest component among themselves.  Before that, counting rules most texts out: shingles that
no other candidate has can't be shared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.components import connected_components
from statframe.llm.shingles import mix, shingle_sets
from statframe.session import cut_lineage
from statframe.sources.files import save_and_reload

SIMILARITY = 75  # percent
REGISTERS, BAND = 128, 4
MANTISSA_BITS = 10
MARGIN = 0.2  # below the threshold an estimate may be: over five standard deviations
BLOCK_SHINGLES = 500_000  # of the texts that one task compares with as many others


def registers(hashes: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set: leading zeros and mantissa of each function's minimum."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(functions), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(low), 4096):
        x = low[i : i + 4096] ^ functions[:, :1]
        x *= functions[:, 1:]
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=1), out=least)
    mantissa, exponent = np.frexp(least.astype(np.float64) + 1)
    fraction = ((2 * mantissa - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return ((33 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | fraction


def hash_functions(seed: int = 1) -> np.ndarray:
    values = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) + np.uint64(seed << 32)).astype(np.uint32)
    return np.stack([values[:REGISTERS], values[REGISTERS:] | np.uint32(1)], axis=1)


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, n, digest, bands) for each row: set size, digest of the set and the registers, four to a long."""
    functions = hash_functions()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            bands = np.zeros((batch.num_rows, REGISTERS), dtype=np.uint16)
            for i, found in enumerate(shingle_sets(batch.column(1))):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if len(found):
                    bands[i] = registers(found, functions)
            packed = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), REGISTERS // BAND)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, packed.cast(pa.list_(pa.int64()))], names=["id", "n", "digest", "bands"])

    return docs.select(docs[key].cast("long"), docs[text]).mapInArrow(
        rows, "id long, n long, digest binary, bands array<long>"
    )


def estimate(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches allow the wanted similarity, with the estimate.

    Registers of unlike sets agree by chance now and then; the expected share is taken off.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (
                np.ascontiguousarray(batch.column(c).flatten().to_numpy()).view(np.uint16).reshape(-1, REGISTERS)
                for c in ("x", "y")
            )
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("n", "m"))
            chance = 0.7213 * 2.0**-MANTISSA_BITS * n * m / (n + m) ** 2
            found = ((one == two).mean(axis=1) - chance) / (1 - chance)
            kept = pa.array(found >= SIMILARITY / 100 - MARGIN)
            out = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], names=["a", "b", "similarity"])
            yield out.filter(kept)

    first = nodes.select(F.col("id").alias("a"), F.col("n"), F.col("bands").alias("x"))
    second = nodes.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("bands").alias("y"))
    # sizes alone rule out many pairs: the smaller set can't be less than 75 % of the larger
    possible = F.least("n", "m") * 100 >= F.greatest("n", "m") * SIMILARITY
    joined = pairs.join(first, "a").join(second, "b").where(possible)
    return joined.mapInArrow(rows, "a long, b long, similarity double")


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, two in zip(shingle_sets(batch.column("s")), shingle_sets(batch.column("t")), strict=True):
                shared = len(np.intersect1d(one, two, assume_unique=True))
                kept.append(100 * shared >= SIMILARITY * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = texts.select(F.col("id").alias("a"), F.col("text").alias("s"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("t"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "s", "t").mapInArrow(rows, "a long, b long")


def relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components that confirmed links connect."""
    one, two = (labels.select(F.col("id").alias(c), F.col("component").alias(f"{c}_in")) for c in ("a", "b"))
    between = links.join(one, "a").join(two, "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b"))
    merged = connected_components(between).withColumnRenamed("node", "component").toDF("component", "merged")
    found = labels.join(merged, "component", "left")
    return cut_lineage(found.select("id", F.coalesce("merged", "component").alias("component")))


def own_shingles(texts: DataFrame) -> DataFrame:
    """(id, own): how many shingles of a text no other text of the table has."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            ids = np.repeat(batch.column("id").to_numpy(), [len(x) for x in sets])
            hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(hashes)], names=["id", "shingle"])

    found = texts.select("id", "text").mapInArrow(rows, "id long, shingle long")
    single = found.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1")
    return single.groupBy("id").agg(F.count("*").alias("own"))


def open_clusters(buckets: DataFrame, labels: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, n, component, cluster, minor) of texts that can still be linked to another component.

    A cluster holds the texts that shared bands connect; ``minor`` marks those outside its
    largest component.  Texts with too many shingles of their own are left out.
    """
    rows = buckets.select("bucket", "id").join(labels, "id")
    parts = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = save_and_reload(rows.join(parts.where("low < high").select("bucket"), "bucket"), "mixed-buckets")
    own = own_shingles(texts.join(mixed.select("id").distinct(), "id", "left_semi"))
    sizes = nodes.select("id", "n").join(own, "id", "left")
    mixed = mixed.join(sizes.withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))), "id")
    # shared / (n + m - shared) >= 0.75 needs 7 shared >= 3 (n + m), and shared is at most common
    ends = mixed.groupBy("bucket").agg(F.min("n").alias("smallest"))
    able = mixed.join(ends, "bucket").where("7 * common >= 3 * (n + smallest)").select("bucket", "id", "component")
    able = save_and_reload(able, "open-buckets")
    pivots = able.groupBy("bucket").agg(F.min("id").alias("b"))
    clusters = connected_components(able.join(pivots, "bucket").select(F.col("id").alias("a"), "b"))
    members = able.select("id", "component").distinct().join(clusters.toDF("id", "cluster"), "id")
    counts = members.groupBy("cluster", "component").count()
    largest = counts.groupBy("cluster").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"), F.count("*").alias("parts")
    )
    found = members.join(largest.where("parts > 1"), "cluster").join(nodes.select("id", "n"), "id")
    return found.select("id", "n", "component", "cluster", (F.col("component") != F.col("largest")).alias("minor"))


def compare_clusters(members: DataFrame, texts: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) between components: each minor text against all of its cluster, on full sets.

    Large clusters are cut into blocks of about ``block_shingles``, and each pair of blocks is one
    group's work, so long texts don't add up to more memory than short ones.
    """

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        one, two = (list(shingle_sets(t.column(t.num_columns - 1).combine_chunks())) if len(t) else [] for t in (left, right))
        found: list[tuple[int, int]] = []
        if one and two:
            ids, other = left.column("id").to_numpy(), right.column("other_id").to_numpy()
            within, among = left.column("component").to_numpy(), right.column("other_component").to_numpy()
            known, numbers = np.unique(np.concatenate(two), return_inverse=True)
            sizes = np.array([len(s) for s in two])
            starts, held = np.cumsum(sizes) - sizes, np.zeros(len(known), dtype=np.int32)
            for i, shingles in enumerate(one):
                at = np.searchsorted(known, shingles)
                at = at[known[np.minimum(at, len(known) - 1)] == shingles]
                held[at] = 1
                shared = np.add.reduceat(held[numbers], starts)
                held[at] = 0
                alike = 100 * shared >= SIMILARITY * (len(shingles) + sizes - shared)
                alike = np.flatnonzero(alike & (among != within[i]))
                found += [(int(ids[i]), int(other[j])) for j in alike[np.unique(among[alike], return_index=True)[1]]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n") / block_shingles).alias("blocks"), F.ceil(F.sum(F.when(F.col("minor"), F.col("n"))) / block_shingles).alias("minors")
    )
    rows = members.join(blocks, "cluster").join(texts, "id")
    part, every = F.xxhash64("id"), lambda n: F.explode(F.sequence(F.lit(1), n))
    left = rows.where("minor").withColumn("i", F.pmod(part, F.col("minors")) + 1).withColumn("j", every(F.col("blocks")))
    right = rows.withColumn("j", F.pmod(part, F.col("blocks")) + 1).withColumn("i", every(F.col("minors")))
    columns = ["cluster", "i", "j", "id", "component", "text"]
    right = right.select(columns).toDF("in_cluster", "at_i", "at_j", "other_id", "other_component", "other_text")
    pairs = left.select(columns).groupBy("cluster", "i", "j").cogroup(right.groupBy("in_cluster", "at_i", "at_j"))
    return pairs.applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for each row of ``docs``.

    Texts whose sets share at least 75 % of their shingles are linked; component_id is the
    smallest key that links reach, and kept marks the row that has it.  NULL texts and texts
    without words are linked with nothing.  Keys are integers and should be unique; a row with
    a NULL key stays alone, has a NULL component_id and is kept.  Repeated rows share a
    component.  An empty table gives an empty result.
    """
    source = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    sketches = save_and_reload(sketch(source, "id", "text"), "sketches")
    usable = sketches.where("n > 0 and id is not null")
    classes = usable.groupBy("digest").agg(F.min("id").alias("first_id"))
    nodes = usable.join(classes, "digest").where("id = first_id").select("id", "n", "bands").dropDuplicates(["id"])
    nodes = save_and_reload(nodes, "sketch-nodes")

    keys = nodes.select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = save_and_reload(keys.join(shared, "bucket"), "sketch-buckets")
    candidates = buckets.select("id").distinct()
    texts = save_and_reload(source.join(candidates, "id", "left_semi"), "candidate-texts")

    stars = [buckets.select(F.col("id").alias("a"), F.col(end).alias("b")) for end in ("first", "last")]
    stars = estimate(stars[0].union(stars[1]).where("a != b").distinct(), nodes)
    best = stars.groupBy("a").agg(F.max_by("b", "similarity").alias("b"))
    labels = relabel(candidates.withColumn("component", F.col("id")), cut_lineage(confirm(best, texts)))

    members = save_and_reload(open_clusters(buckets, labels, nodes, texts), "open-clusters")
    labels = relabel(labels, cut_lineage(compare_clusters(members, texts)))

    found = classes.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
    found = found.select("digest", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.join(found, "digest", "left")
        .select("id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", docs.select(docs[key]).columns[0])
    )
