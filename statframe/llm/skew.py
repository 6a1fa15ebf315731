"""Joins in which a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000  # a key with over one in so many rows is hot, so fewer than SHARE keys can be


def join_hot_keys(many: DataFrame, one: DataFrame, keys: list[str], rows: str) -> DataFrame:
    """Inner join of ``many`` with ``one``, which has one row per key and counts the key's rows of ``many`` in ``rows``.

    Hot keys, of which there are less than ``SHARE`` whatever the data, are broadcast, so that
    their rows stay where they are; only the others are shuffled by key.
    """
    total = one.agg(F.sum(rows)).first()[0] or 0
    hot = F.broadcast(one.where(F.col(rows) * SHARE > total))
    cold = one.where(F.col(rows) * SHARE <= total)
    rest = many.join(hot.select(keys), keys, "left_anti").join(cold, keys)
    return many.join(hot, keys).unionByName(rest)
