"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.arrow import id_remainder
from statframe.llm.decontamination import benchmark_matches
from statframe.llm.exact_duplicates import exact_duplicates
from statframe.llm.language_id import fit_profiles, identify_language
from statframe.llm.main_text import extract_main_text
from statframe.llm.near_duplicates import near_duplicates
from statframe.llm.neighbours import nearest_neighbours
from statframe.llm.packing import pack_documents
from statframe.llm.repeated_passages import remove_repeated_passages
from statframe.llm.shards import shuffle_into_shards
from statframe.llm.toxicity import fit_toxicity, score_toxicity
from statframe.session import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled documents.

    ``held_out`` marks the remaining fifth, on which accuracy can be measured.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    profiles = fit_profiles(docs.where(id_remainder(F.col("doc_id"), 5) != 0))
    found = identify_language(docs, "doc_id", profiles)
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of 1,024-token training sequences, with each piece's place.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order into 16 shards and return where each one went."""
    shards = shuffle_into_shards(read_table(spark, folder, "documents"), shards=16)
    content = F.coalesce(shards["text"], F.lit("")).cast("binary")
    return shards.select(
        "doc_id",
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere, too."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")


TOXIC = 0.7  # score from which a document counts as toxic


def toxic_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for ``docs``; a third of the labels is held out of training."""
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    known = labels.where(~held_out).select(F.col("doc_id").alias("id"), "toxic")
    model = fit_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), known)
    return score_toxicity(docs, "doc_id", model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return toxic_scores(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place of the best match."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return benchmark_matches(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    texts = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
