"""Standardisation: learn mean and sample sd on one set, apply them to another.

Fitting is one aggregate; applying adds the parameters as scalar subqueries (or, for
per-fold parameters, a join with one row per fold), so nothing is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.common import attach_row


# Most folds accepted for per-fold parameters (one row per fold reaches the Spark driver).
MAX_FOLDS = 1000


def fit_scaler(df: DataFrame, col: str, mean_name: str = "mean", sd_name: str = "sd") -> DataFrame:
    """One row: mean and sample sd of the non-NULL values of ``col``."""
    x = F.col(col).cast("double")
    return df.agg(F.avg(x).alias(mean_name), F.stddev_samp(x).alias(sd_name))


def scaled(value: str, mean: str, sd: str):
    """(value - mean) / sd; NULL when the value or sd is NULL or sd is 0."""
    return F.try_divide(F.col(value).cast("double") - F.col(mean), F.col(sd))


def apply_scaler(df: DataFrame, params: DataFrame, col: str, out: str, mean_name: str = "mean", sd_name: str = "sd") -> DataFrame:
    """Add ``out`` = standardised ``col`` using a one-row parameter frame from ``fit_scaler``."""
    with_params = attach_row(df, params, [mean_name, sd_name])
    return with_params.withColumn(out, scaled(col, mean_name, sd_name)).drop(mean_name, sd_name)


def fold_complement_scaler(df: DataFrame, col: str, fold: str = "fold") -> DataFrame:
    """Per fold v: mean and sample sd of ``col`` over the rows of every other fold.

    One aggregation gives each fold's count, mean and centred sum of squares (one row
    per fold reaches the Spark driver).  Each fold's complement is combined from the other
    folds' moments with the pairwise update of Chan et al., which is exact and
    numerically stable.  Returns (fold, mean, sd); sd is NULL with fewer than two values.
    """
    x = F.col(col).cast("double")
    moments = (
        df.groupBy(fold)
        .agg(F.count(x).alias("n"), F.avg(x).alias("m"), (F.var_pop(x) * F.count(x)).alias("s"))
        .limit(MAX_FOLDS + 1)
        .collect()
    )
    if len(moments) > MAX_FOLDS:
        raise ValueError(f"more than {MAX_FOLDS} folds")
    rows = []
    for target in moments:
        n, mean, m2 = 0, 0.0, 0.0
        for other in moments:
            if other[fold] == target[fold] or not other["n"]:
                continue
            nb, mb, sb = other["n"], other["m"], other["s"]
            total = n + nb
            delta = mb - mean
            mean = mean + delta * nb / total
            m2 = m2 + sb + delta * delta * n * nb / total
            n = total
        sd = math.sqrt(m2 / (n - 1)) if n >= 2 else None
        rows.append((target[fold], mean if n > 0 else None, sd))
    field = df.schema[fold].dataType.simpleString()
    return df.sparkSession.createDataFrame(rows, f"{fold} {field}, mean double, sd double")
