"""Helpers for operators that run NumPy code over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1_000_000


def text_blocks(texts: list[str | None], most: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Cut a list of texts into runs of about ``most`` characters: (index of the first, texts).

    NULL counts as empty.  A longer text forms a run of its own; it is never cut.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > most:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run


def code_points(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, ``gap`` spaces after each, and where each text starts."""
    joined = (" " * gap).join(texts) + " " * gap
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + gap
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), starts


def column_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, NULL as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def id_remainder(column: Column, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: the same fold for a row on every run."""
    return F.crc32(column.cast("string").cast("binary")) % divisor


def named(df: DataFrame, **columns: str) -> DataFrame:
    """Select columns under new names, so that other columns of the input can't clash."""
    return df.select(*[df[old].alias(new) for new, old in columns.items()])
