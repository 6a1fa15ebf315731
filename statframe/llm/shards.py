"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters records over buckets by a seeded hash, each small enough for one
task's memory; the second puts every bucket in random order (Fisher-Yates) and writes it.
Buckets follow each other in the output and the shards cut that order into equal runs, so
the result is one uniform random order of all records, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from statframe.session import work_dir

BUCKET_BYTES = 32 << 20
SLOTS = 1 << 16


def scatter_plan(docs: DataFrame, slot: F.Column, text: str, bucket_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each hash slot, position of each bucket's first record).

    Neighbouring slots are joined into buckets of about ``bucket_bytes``.  At most ``SLOTS``
    counts reach the Spark driver, however large the corpus is.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 64
    found = docs.select(slot.alias("slot"), size.alias("size")).groupBy("slot").agg(F.count("*"), F.sum("size")).collect()
    rows, size = np.zeros(SLOTS, dtype=np.int64), np.zeros(SLOTS, dtype=np.int64)
    for at, n, total in found:
        rows[at], size[at] = n, total
    bucket = (np.cumsum(size) - size) // bucket_bytes
    bucket = np.unique(bucket, return_inverse=True)[1]
    counts = np.bincount(bucket, weights=rows).astype(np.int64)
    return bucket, np.concatenate([[0], np.cumsum(counts)])


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
    path: str | None = None,
) -> DataFrame:
    """Write all records in random order as Parquet, a folder per shard, and return them read back.

    Adds ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0); input columns of
    these names give way.  Shard sizes differ by one record at most.  The order depends only
    on the records and the seed: a task that runs again after a lost executor writes the same
    rows.  NULL keys and texts are ordinary values, repeated rows are all kept, and an empty
    table gives an empty result.  Without a ``path`` the files go to the shared work folder.
    """
    spark = docs.sparkSession
    path = path or work_dir(spark, "shards")
    hashed = F.pmod(F.xxhash64(F.lit(seed), docs[key], docs[text]), F.lit(SLOTS)).cast("int")
    bucket_of, first = scatter_plan(docs, hashed, text, bucket_bytes)
    total = int(first[-1])
    cuts = np.array([-(-s * total // shards) for s in range(shards + 1)], dtype=np.int64)

    kept = [f for f in docs.schema.fields if f.name.lower() not in ("shard", "slot")]
    schema = StructType([*kept, StructField("slot", LongType()), StructField("shard", IntegerType())])
    names = [f"c{i}" for i in range(len(kept))]
    place_key = names[[f.name for f in kept].index(docs.select(docs[key]).columns[0])]

    def shuffled(bucket: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        number = bucket[0].as_py()
        # rows arrive in any order: start from a fixed one, so that the seed alone decides
        rows = rows.take(pc.sort_indices(rows, [(place_key, "ascending"), ("order", "ascending")]))
        order = np.random.default_rng([seed, number]).permutation(len(rows))  # a Fisher-Yates shuffle
        rows = rows.take(pa.array(order))
        position = first[number] + np.arange(len(rows))
        shard = np.searchsorted(cuts, position, side="right") - 1
        out = [rows.column(n) for n in names] + [pa.array(position - cuts[shard]), pa.array(shard.astype(np.int32))]
        return pa.Table.from_arrays(out, names=schema.names)

    if total:
        table = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bucket_of)], "hash_slot int, bucket int")
        keyed = docs.select(
            *[docs[f.name].alias(n) for f, n in zip(kept, names, strict=True)],
            F.xxhash64(*[docs[f.name] for f in kept]).alias("order"),
            hashed.alias("hash_slot"),
        )
        scattered = keyed.join(F.broadcast(table), "hash_slot").drop("hash_slot")  # SLOTS short rows
        scattered.groupBy("bucket").applyInArrow(shuffled, schema).write.partitionBy("shard").parquet(path)
    else:
        spark.createDataFrame([], schema).write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
