"""Exact and approximate percentiles.

Exact percentiles use linear interpolation between order statistics:
with n sorted non-NULL values v[0..n-1] and h = p * (n - 1), the result is
v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]).

The exact path never holds a group's values in one buffer or task: it counts per (group,
value) and ranks the counts with bucketed running totals.  Approximate percentiles use Spark's mergeable quantile
sketch, whose size is fixed by the accuracy whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.common import attach_row, join_null_safe
from statframe.operators.running import running_totals
from statframe.session import cut_lineage


def exact_percentiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    value_name: str = "value",
    buckets: int | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of ``col`` per group.

    Returns (by..., p, n, value_name): one row per group present in ``df`` (NULL keys
    included) and per p; n counts the non-NULL values and the value is NULL when n = 0.
    Values are counted per group and ranked with running totals in ranges, whose number follows
    that of the distinct values unless ``buckets`` fixes it.
    """
    by, probs = list(by), [float(p) for p in probs]
    x = F.col(col).cast("double")
    groups = df.groupBy(*by).agg(F.count(x).alias("n"))
    counts = df.where(x.isNotNull()).groupBy(*by, x.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt"))
    # read three times by the running totals: computed and written once
    counts = cut_lineage(counts)
    cum = running_totals(counts, by, "_v", ["_cnt"], buckets=buckets)
    cum = join_null_safe(cum, groups, by) if by else attach_row(cum, groups)
    before = F.col("cum__cnt") - F.col("_cnt")

    def covers(k):
        return (before <= k) & (k < F.col("cum__cnt"))

    hits, picks = [], []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("n") - F.lit(1)).cast("double")
        lo, hi = covers(F.floor(h)), covers(F.ceil(h))
        hits += [lo, hi]
        picks += [F.max(F.when(lo, F.col("_v"))).alias(f"_lo{i}"), F.max(F.when(hi, F.col("_v"))).alias(f"_hi{i}")]
    any_hit = hits[0]
    for c in hits[1:]:
        any_hit = any_hit | c
    chosen = cum.where(any_hit).groupBy(*by).agg(*picks)
    if by:
        per_group = join_null_safe(groups, chosen, by, how="left")
    else:
        per_group = attach_row(groups, chosen)
    rows = []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("n") - F.lit(1)).cast("double")
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        value = F.when(F.col("n") > 0, lo + (h - F.floor(h)) * (hi - lo))
        rows.append(F.struct(F.lit(p).alias("p"), value.alias(value_name)))
    return per_group.select(*by, "n", F.inline(F.array(*rows))).select(*by, "p", "n", value_name)


def approx_percentiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    relative_error: float = 0.001,
    value_name: str = "value",
) -> DataFrame:
    """Approximate percentiles: each result is an observed value whose rank lies within
    ``relative_error * n`` of ``p * n``.

    Uses ``percentile_approx`` with accuracy 1 / relative_error (a Greenwald-Khanna
    sketch merged across partitions), so memory per group is bounded however many
    rows or how skewed the groups are.  Returns (by..., p, n_rows, m, value_name) with
    n_rows the group's rows and m its non-NULL values.
    """
    by = list(by)
    accuracy = max(1, int(round(1.0 / relative_error)))
    x = F.col(col).cast("double")
    probs = [float(p) for p in probs]
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(x).alias("m"),
        F.percentile_approx(x, probs, accuracy).alias("_vals"),
    )
    pairs = F.transform(
        F.array(*[F.lit(p) for p in probs]),
        lambda p, i: F.struct(p.alias("p"), F.col("_vals")[i].alias("v")),
    )
    return agg.select(*by, "n_rows", "m", F.inline(pairs)).select(
        *by, "p", "n_rows", "m", F.col("v").alias(value_name)
    )
