"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Means and covariance are sums of small matrices that each task forms over its own vectors; only
their totals, as large as the square of the dimension, reach the Spark driver, where the covariance is taken
apart.  The resulting projection, of the same bounded size, is broadcast to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from statframe.llm.spectral import principal_components
from statframe.sources.files import save_and_reload

BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors: their sums, each component's variance, and the projection.

    ``explained`` is a component's share of the total variance.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    projection: np.ndarray


def finite_vectors(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither NULL nor empty and holds no NULL, NaN or infinite entry."""
    bad = F.exists(df[column], lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return df.where((F.size(df[column]) > 0) & ~bad)


def blocks(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The vectors of a column as matrices of doubles, one vector a row."""
    for start in range(0, len(column), BLOCK_ROWS):
        yield column.slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over blocks of all vectors: each task adds up its own, Spark adds up the tasks'."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.asarray(sum(part(block) for batch in batches for block in blocks(batch.column(0), size)))
        if found.ndim:  # else the task had no vectors
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], names=["place", "value"])

    parts = vectors.mapInArrow(rows, "place long, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([row.value for row in found])


def centred_covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance matrix with divisor n; vectors are centred before they are multiplied."""
    size = len(mean)
    return total(vectors, size, lambda block: (block - mean).T @ (block - mean)).reshape(size, size) / n


def distinct_vectors(df: DataFrame, column: str) -> DataFrame:
    """Each different vector of ``df`` once, as column ``vector``, so that copies don't weigh more than others."""
    return save_and_reload(df.select(df[column].alias("vector")).distinct(), "distinct-vectors")


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learn from the column ``vector``.

    Vectors of another length than most take no part.  Directions without variance give no
    component, and an empty table gives none at all.
    """
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    common = sizes.first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n, vectors = common["count"], vectors.where(F.size("vector") == common["size"]).select("vector")
    sums = total(vectors, common["size"], lambda block: block.sum(axis=0))
    covariance = centred_covariance(vectors, n, sums / n)
    variances, directions = principal_components(covariance)
    variances, directions = variances[:components], directions[:, :components]
    return Whitening(n, sums, variances, variances / np.trace(covariance), directions / np.sqrt(variances))


def whiten(df: DataFrame, column: str, model: Whitening, output: str = "whitened") -> DataFrame:
    """``df`` with the whitened vector, an array of one double per component, in ``output``.

    Rows whose vector isn't finite, or has another length than those learnt from, are left out.
    """
    df = finite_vectors(df, column).where(F.size(df[column]) == len(model.sums))
    learnt = df.sparkSession.sparkContext.broadcast((model.sums / model.n, model.projection))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = learnt.value
        width = projection.shape[1]
        for batch in batches:
            parts = [(block - mean) @ projection for block in blocks(batch.column(1), len(mean))]
            values = np.concatenate([np.zeros((0, width)), *parts]).ravel()
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * np.int32(width)
            result = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), result], names=["rest", "whitened"])

    kept = [c for c in df.columns if c.lower() != output.lower()]
    packed = df.select(F.struct(*[df[c] for c in kept]).alias("rest"), df[column])
    schema = StructType([StructField("rest", packed.schema["rest"].dataType), StructField("whitened", ArrayType(DoubleType()))])
    return packed.mapInArrow(rows, schema).select("rest.*", F.col("whitened").alias(output))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the covariance of whitened vectors minus the identity, measured on the column ``vector``."""
    width = len(model.variances)
    if not width:
        return 0.0
    found = whiten(vectors, "vector", model).select("whitened")
    mean = total(found, width, lambda block: block.sum(axis=0)) / model.n
    return float(np.abs(centred_covariance(found, model.n, mean) - np.eye(width)).max())
