"""Repair of repeated deliveries and of gaps that other rows of a group can fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One whole row per ``key``: the first by ``order``."""
    row = F.min_by(F.struct(*df.columns), F.struct(*order))
    return df.groupBy(F.col(key).alias("_key")).agg(row.alias("_row")).select("_row.*")


def fill_from_group(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Replace each NULL in ``columns`` by the most frequent value of its group, the smallest of equally frequent ones.

    Rows are first counted by group and all ``columns`` together, which leaves few rows where the
    columns hardly vary within a group.  A column without any value in a group stays NULL there.
    """
    alike = df.groupBy(group, *columns).agg(F.count(F.lit(1)).alias("_n"))
    cells = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])
    values = alike.select(group, "_n", F.inline(cells)).where("_value is not null")
    counts = values.groupBy(group, "_column", "_value").agg(F.sum("_n").alias("_n"))
    usual = counts.groupBy(group, "_column").agg(F.min_by("_value", F.struct(-F.col("_n"), F.col("_value"))).alias("_value"))
    wide = usual.groupBy(F.col(group).alias("_group")).agg(*[F.max(F.when(F.col("_column") == c, F.col("_value"))).alias(f"_usual_{c}") for c in columns])
    joined = df.join(wide, df[group] == wide["_group"], "left")
    filled = {c: F.coalesce(df[c], F.col(f"_usual_{c}").cast(df.schema[c].dataType)).alias(c) for c in columns}
    return joined.select(*[filled.get(c, df[c]) for c in df.columns])
