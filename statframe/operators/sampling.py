"""Repeatable splits, folds and samples.

Splits and folds are keyed: a row's draw is u = (first 8 hex digits of
md5('<seed>:<salt>:<key>')) / 2^32, a uniform number in [0, 1) that depends only on
the key, the seed and the salt.  So copies of a row always land together, reruns
and any repartitioning agree, and the assignment needs no shuffle at all.  Folds use
a different salt than the train/test split, so fold membership is independent of
the split and no fold comes out empty.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def keyed_uniform(key: str | Column, seed: int, salt: str = "") -> Column:
    """Uniform draw in [0, 1) from the key, seed and salt (NULL keys draw from the text 'null')."""
    k = F.col(key) if isinstance(key, str) else key
    parts = [F.lit(str(seed))] + ([F.lit(salt)] if salt else []) + [F.coalesce(k.cast("string"), F.lit("null"))]
    text = F.concat_ws(":", *parts)
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(TWO_POW_32)


def weighted_split(
    df: DataFrame, key: str, weights: dict[str, float], seed: int, salt: str = "", name: str = "split"
) -> DataFrame:
    """Add a ``name`` column naming the split of each row; weights are normalised to sum 1.

    A row goes to the first split whose cumulative weight exceeds its keyed draw.
    """
    total = float(sum(weights.values()))
    if total <= 0:
        raise ValueError("split weights must sum to a positive number")
    u = keyed_uniform(key, seed, salt)
    expr = None
    cum = 0.0
    items = list(weights.items())
    for i, (label, w) in enumerate(items):
        cum += w / total
        if i == len(items) - 1:
            expr = F.lit(label) if expr is None else expr.otherwise(F.lit(label))
        else:
            cond = u < F.lit(cum)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr)


def assign_folds(df: DataFrame, key: str, k: int, seed: int, salt: str = "fold", name: str = "fold") -> DataFrame:
    """Add an integer fold 1..k from an independent keyed draw: fold = floor(u * k) + 1."""
    u = keyed_uniform(key, seed, salt)
    return df.withColumn(name, (F.floor(u * F.lit(k)) + F.lit(1)).cast("int"))


def sample_rows(df: DataFrame, n: int, seed: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    Every row gets an independent random key and the n smallest keys win.  Only rows whose key
    lies below a threshold, chosen so that somewhat more than n are expected, are compared at
    the end: the final step gets about n rows, however many tasks there are.  In the rare
    case that fewer than n lie below it, the threshold is raised.
    """
    seed = random.randrange(1 << 62) if seed is None else seed
    rows = df.count()
    keyed = df.select(*(columns or df.columns), F.rand(seed).alias("_draw"))
    limit = (n + 6 * n**0.5 + 20) / max(1, rows)
    while limit < 1 and df.select(F.rand(seed).alias("_draw")).where(F.col("_draw") < limit).count() < n:
        limit *= 2
    return keyed.where(F.col("_draw") < limit).orderBy("_draw").limit(n).drop("_draw")
