"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the columns of a one-row frame (a global statistic) to every row of ``df``.

    The row is packed into one struct and read through a single scalar subquery: Spark
    evaluates the one-row aggregate once and inlines the values, so no join or broadcast
    of a table is needed.
    """
    names = list(columns) if columns is not None else one_row.columns
    packed = one_row.select(F.struct(*names).alias("_row")).select("_row").scalar()
    return df.select("*", packed.alias("_row")).select(
        *[c for c in df.columns], *[F.col(f"_row.{c}").alias(c) for c in names]
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (a NULL group is a group).

    The key columns appear once in the result, taken from ``left`` (for a right or
    full join, coalesced from both sides).
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key; use attach_row for a one-row frame")
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        key_cols = [F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
        return joined.select(*key_cols, *rest)
    return joined.drop(*[f"__r_{k}" for k in keys])

