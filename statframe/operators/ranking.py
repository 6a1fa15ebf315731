"""Exact ROC curves, AUC and threshold metrics for binary scores, with no binning.

Scores are first counted per (group, distinct score) into positives and negatives —
a map-side-combined shuffle whose size is the number of distinct scores — and that
table is checkpointed once, since the running sums and totals read it several times.  Running
sums in falling score order come from bucketed windows (``running_totals``), so even
millions of distinct scores never meet in one task.  Tied scores form one point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.common import attach_row, join_null_safe
from statframe.operators.running import running_totals
from statframe.session import cut_lineage


def _score_counts(df: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    y = F.col(label).cast("double")
    return (
        df.where(F.col(score).isNotNull() & y.isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("_score"))
        .agg(
            F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("bigint").alias("_pos"),
            F.sum(F.when(y == 1.0, 0).otherwise(1)).cast("bigint").alias("_neg"),
        )
    )


def _ranked(df: DataFrame, by: Sequence[str], score: str, label: str, buckets: int | None) -> DataFrame:
    by = list(by)
    # one row per distinct score, read four times below: computed and written once
    counts = cut_lineage(_score_counts(df, by, score, label))
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    cum = running_totals(counts, by, "_score", ["_pos", "_neg"], descending=True, buckets=buckets)
    return join_null_safe(cum, totals, by) if by else attach_row(cum, totals)


def roc_curve(
    df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Exact ROC points per group: (by..., point, threshold, fpr, tpr).

    Point 0 is (0, 0) with a NULL threshold; point i > 0 is the i-th distinct score in
    falling order, with tpr / fpr the share of positives / negatives scoring at least
    it.  The last point is (1, 1).  Groups lacking either class give no rows.
    """
    by = list(by)
    ranked = _ranked(df, by, score, label, buckets).where((F.col("_P") > 0) & (F.col("_N") > 0))
    points = ranked.select(
        *by,
        F.col("seq").cast("int").alias("point"),
        F.col("_score").alias("threshold"),
        (F.col("cum__neg") / F.col("_N")).alias("fpr"),
        (F.col("cum__pos") / F.col("_P")).alias("tpr"),
    )
    starts = ranked.where(F.col("seq") == 1).select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return starts.unionByName(points)


def auc_score(
    df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Exact area under the ROC curve per group: (by..., n_scored, auc).

    The trapezoid area equals the chance that a random positive outscores a random
    negative, ties counting one half: the sum over distinct scores of
    neg * (positives strictly above + pos / 2), divided by P * N.  NULL when a class is absent.
    """
    by = list(by)
    ranked = _ranked(df, by, score, label, buckets)
    above = F.col("cum__pos") - F.col("_pos")
    term = F.col("_neg").cast("double") * (above.cast("double") + F.col("_pos").cast("double") / F.lit(2.0))
    # without groups there is one row also when nothing was scored
    out = ranked.groupBy(*by).agg(F.sum(term).alias("_area"), F.max("_P").alias("_P"), F.max("_N").alias("_N"))
    return out.select(
        *by,
        F.coalesce(F.col("_P") + F.col("_N"), F.lit(0)).cast("bigint").alias("n_scored"),
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_area") / (F.col("_P").cast("double") * F.col("_N"))).alias("auc"),
    )


def threshold_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision, recall and F1 of 0/1 predictions for the positive class.

    One aggregation of the confusion counts; a ratio with a zero denominator is NULL.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    agg = df.where(y.isNotNull() & p.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(p == y, 1).otherwise(0)).alias("_hit"),
        F.sum(F.when((p == 1.0) & (y == 1.0), 1).otherwise(0)).alias("_tp"),
        F.sum(F.when(p == 1.0, 1).otherwise(0)).alias("_pp"),
        F.sum(F.when(y == 1.0, 1).otherwise(0)).alias("_ap"),
    )
    precision = F.try_divide(F.col("_tp").cast("double"), F.col("_pp"))
    recall = F.try_divide(F.col("_tp").cast("double"), F.col("_ap"))
    out = agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("_hit").cast("double"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    return out.withColumn(
        "f1",
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )
