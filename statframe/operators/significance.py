"""Tests of many hypotheses: p-values and the share of false discoveries among them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.operators.running import BUCKET_VALUES, running_totals
from statframe.sources.files import save_and_reload


def normal_p_value(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""

    def tails(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))

    return F.pandas_udf(tails, "double")(z)


def chi_square_p_value(x: float, df: int) -> float | None:
    """Chance that a chi-square variable with ``df`` degrees of freedom exceeds ``x``; None without any."""
    if df < 1:
        return None
    half = max(x, 0.0) / 2
    tail = math.erfc(math.sqrt(half)) if df % 2 else 0.0
    powers = (df % 2 / 2 + k for k in range(df // 2))
    return min(1.0, tail + sum(math.exp(-half) * half**power / math.gamma(power + 1) for power in powers))


def log_odds_ratio(a: Column, total_a: Column, b: Column, total_b: Column) -> tuple[Column, Column]:
    """Log odds ratio of ``a`` of ``total_a`` against ``b`` of ``total_b``, and its z statistic.

    Half a case is added to each of the four counts, so that none is 0.
    """
    cells = [a + 0.5, total_a - a + 0.5, b + 0.5, total_b - b + 0.5]
    ratio = F.ln(cells[0] / cells[1]) - F.ln(cells[2] / cells[3])
    return ratio, ratio / F.sqrt(sum(1 / cell for cell in cells))


def with_q_values(tests: DataFrame, p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Add the smallest false discovery rate at which each test is still a discovery (Benjamini-Hochberg).

    Ranks and the smallest rate from a p-value on are taken per range of p-values and
    carried over from range to range, so no task holds them all.
    """
    counts = tests.groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = save_and_reload(running_totals(counts, [], "_p", ["_n"]), "ranked_p_values")
    total = ranked.agg(F.max("cum__n").alias("total")).scalar()
    rates = ranked.select("_p", F.floor(F.col("seq") / BUCKET_VALUES).alias("_part"), (total * F.col("_p") / F.col("cum__n")).alias("_rate"))
    after = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    later = rates.groupBy("_part").agg(F.min("_rate").alias("_least")).select("_part", F.min("_least").over(after).alias("_later"))
    here = Window.partitionBy("_part").orderBy("_p").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = rates.withColumn("_here", F.min("_rate").over(here)).join(later, "_part")
    return tests.join(found.select(F.col("_p").alias(p), F.least("_here", "_later").alias(q)), p).select(*tests.columns, q)
