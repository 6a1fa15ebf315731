"""Exact duplicates by merging sorted runs of digests in a tree.

Each partition turns its texts into a sorted run of digests with one entry per distinct text:
the row that would stay and the number of copies.  The runs then trade entries in rounds, as
in a binomial tree: in a round every run meets the partners whose numbers differ from its own
in a few binary digits, hands them the entries whose home shares those digits, and merges what
it receives.  After the last round each entry is at home and has met all its copies.

A text that makes up a third of the corpus thus is one entry per run, and never many rows for
one task.  The answers go back down the tree the same way, from run to run, until they reach
the rows, so no join has a hot key either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.sources.files import save_and_reload

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAN_IN_BITS = 4  # binary digits settled in one exchange: a run merges up to 16 others

SAME = ["run", "digest", "n_bytes"]  # entries equal in these are copies of one text
ENTRY = [*SAME, "n_chars", "id", "row", "copies"]


def text_digests(docs: DataFrame, key: str, text: str, runs: int) -> DataFrame:
    """One entry per row: its run, the SHA-256 and length of its text without white space, and what ranks it."""
    body = F.coalesce(docs[text], F.lit(""))
    bare = F.translate(body, WHITE_SPACE, "")
    return docs.select(
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
        F.unhex(F.sha2(bare, 256)).alias("digest"),
        F.octet_length(bare).cast("long").alias("n_bytes"),
        F.char_length(body).cast("long").alias("n_chars"),
        docs[key].alias("id"),
        F.monotonically_increasing_id().alias("row"),
    )


def merge_runs(entries: DataFrame) -> DataFrame:
    """Merge the sorted runs of each partition: copies become one entry, that of the row that stays.

    A digest alone is not trusted: lengths must agree as well.  Entries stream through, so memory
    doesn't grow with a partition.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last entry, whose copies may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            new = np.ones(len(table), dtype=bool)
            if len(table) > 1:
                pairs = [(table.column(c).slice(1), table.column(c).slice(0, len(table) - 1)) for c in SAME]
                new[1:] = np.any([pc.not_equal(a, b).to_numpy() for a, b in pairs], axis=0)
            starts = np.flatnonzero(new)
            copies = pa.array(np.add.reduceat(table.column("copies").to_numpy(), starts))
            columns = [c.combine_chunks() for c in table.take(pa.array(starts)).columns[:-1]]
            merged = pa.RecordBatch.from_arrays([*columns, copies], schema=batch.schema)
            yield merged.slice(0, merged.num_rows - 1)
            held = [merged.slice(merged.num_rows - 1)]
        yield from held

    order = [*SAME, F.desc("n_chars"), F.asc_nulls_last("id"), "row"]
    return entries.select(ENTRY).sortWithinPartitions(*order).mapInArrow(rows, entries.select(ENTRY).schema)


def partner(digits: int, runs: int) -> Column:
    """The run that takes an entry in a round: its own number, with ``digits`` taken from the entry's home."""
    home = F.pmod(F.xxhash64("digest"), F.lit(runs)).cast("int")
    return F.col("run").bitwiseAND(F.lit(~digits)).bitwiseOR(home.bitwiseAND(F.lit(digits)))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", runs: int | None = None) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Texts are equal when only ASCII white space sets them apart; a NULL text counts as empty.  Of
    equal texts the longest in characters stays, then the one with the smallest key (a NULL key
    comes last).  Of rows repeated in full, one stays.  An empty table gives an empty result.

    ``runs`` is the number of sorted runs, by default that of shuffle partitions, and is
    rounded up to a power of two.
    """
    runs = 1 << (max(1, runs or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    rows = save_and_reload(text_digests(docs, key, text, runs), "text-digests")

    levels = [save_and_reload(merge_runs(rows.withColumn("copies", F.lit(1).cast("long"))), "digest-runs")]
    rounds = [((1 << FAN_IN_BITS) - 1 << low) & (runs - 1) for low in range(0, max(1, (runs - 1).bit_length()), FAN_IN_BITS)]
    for digits in rounds:
        sent = levels[-1].withColumn("run", partner(digits, runs)).repartitionById(runs, F.col("run"))
        levels.append(save_and_reload(merge_runs(sent), "digest-runs"))

    found = levels[-1].where("copies > 1").select(*SAME, F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), "copies")
    for digits, level in zip(reversed(rounds), reversed(levels[:-1]), strict=True):
        below = level.select(F.col("run").alias("from_run"), partner(digits, runs).alias("run"), "digest", "n_bytes")
        found = below.join(found, SAME).drop("run").withColumnRenamed("from_run", "run")
        found = found.dropDuplicates(SAME)  # partitions that share a number have made entries of their own

    alone = F.col("copies").isNull()
    return rows.join(found, SAME, "left").select(
        F.col("id").alias(docs.select(docs[key]).columns[0]),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
