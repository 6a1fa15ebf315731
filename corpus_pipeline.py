"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder of the tables) and returns documents again, the last one
the packed pieces.  ``run`` writes each stage's result before the next one starts, so a stage
can be repeated on its own and a lost executor costs part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.decontamination import benchmark_matches
from statframe.llm.near_duplicates import near_duplicates
from statframe.llm.packing import pack_documents
from statframe.llm.queries import toxic_scores
from statframe.llm.repeated_passages import remove_repeated_passages
from statframe.session import read_table
from statframe.sources.files import save_and_reload


PASSAGE_WORDS = 51  # from so many words on, a passage that occurs elsewhere is a repeat
HASHED = 1 << 62  # keys from here on are hashes of rows whose doc_id doesn't tell them apart


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scores = toxic_scores(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))
    return without(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that are repeated in id and text one stays, too.
    """
    rows = with_keys(docs)
    rejected = near_duplicates(rows, "key").where("not kept").select("key").distinct()
    kept = rows.join(rejected, "key", "left_anti")
    repeated = kept.where(F.col("key") >= HASHED).dropDuplicates(["key"])
    return kept.where(F.col("key") < HASHED).unionByName(repeated).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those that were nothing else go."""
    cleaned = remove_repeated_passages(with_keys(docs), "key", words=PASSAGE_WORDS)
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    cleaned = cleaned.where(r"n_removed = 0 or text rlike r'\S'")
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, benchmark_matches(docs, read_table(spark, folder, "benchmark", ["item_id", "text"])))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``key``: doc_id where one row has it, else a hash of id and text, which only copies share."""
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(HASHED - 1)).bitwiseOR(F.lit(HASHED))
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null")
    if shared.isEmpty():
        return docs.withColumn("key", F.coalesce("doc_id", hashed))
    rows = docs.join(shared, "doc_id", "left")
    return rows.select(*docs.columns, F.when(F.col("rows").isNull(), F.coalesce("doc_id", hashed)).otherwise(hashed).alias("key"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose doc_id isn't among the rejected ones; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, folder), f"corpus-{name}")
    return docs
