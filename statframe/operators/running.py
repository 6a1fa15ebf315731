"""Running totals in a global order without putting the whole order in one task.

A plain ``sum(...).over(Window.orderBy(x))`` moves every row to a single partition.
Instead the ordered values are cut into range buckets (cut points from an approximate
quantile sketch), each bucket gets its own window, and per-bucket totals become
offsets through a small window over one row per bucket.  The number of buckets follows
the largest group, so that a task never holds more than about ``BUCKET_VALUES`` values of it.  The input is
expected to be aggregated already (one row per group and order value), so its size is
the number of distinct values, not the number of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statframe.operators.common import attach_row, join_null_safe

BUCKET_VALUES = 100_000


def bucket_count(df: DataFrame, by: Sequence[str], values: int = BUCKET_VALUES) -> int:
    """Range buckets that the largest group of ``df`` needs for about ``values`` rows in each."""
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-largest // values))


def bucket_of(value: Column, cuts: Column, buckets: int, descending: bool) -> Column:
    """How many of the sorted ``cuts`` lie before ``value`` in the wanted order, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])

    def narrowed(found: Column, step: Column) -> Column:
        probe = found + step
        cut = F.get(cuts, probe - 1)
        return F.when((probe <= F.size(cuts)) & (cut <= value), probe).otherwise(found)

    below = F.aggregate(steps, F.lit(0), narrowed)
    return F.size(cuts) - below if descending else below


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of each ``c``) and ``seq`` (1-based position).

    ``df`` must hold at most one row per (``by``, ``order_col``) value, with no NULL
    order values.  Groups in ``by`` are independent; NULL group keys form a group.
    ``buckets`` fixes the number of ranges instead of deriving it.
    """
    by = list(by)
    buckets = buckets or bucket_count(df, by)
    value = F.col(order_col)
    if buckets == 1:
        keyed = df.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = df.groupBy(*by).agg(F.percentile_approx(order_col, probs, max(10_000, 20 * buckets)).alias("_cuts"))
        keyed = join_null_safe(df, cuts, by) if by else attach_row(df, cuts)
        keyed = keyed.withColumn("_bucket", bucket_of(value, F.col("_cuts"), buckets, descending)).drop("_cuts")

    order = value.desc() if descending else value.asc()
    local_w = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = keyed.select(
        "*",
        F.row_number().over(Window.partitionBy(*by, "_bucket").orderBy(order)).alias("_seq_local"),
        *[F.sum(c).over(local_w).alias(f"_local_{c}") for c in sum_cols],
    )

    if buckets == 1:
        return local.select(*df.columns, F.col("_seq_local").alias("seq"), *[F.col(f"_local_{c}").alias(f"cum_{c}") for c in sum_cols])

    per_bucket = keyed.groupBy(*by, "_bucket").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols]
    )
    before_w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_rows").over(before_w), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(before_w), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    joined = join_null_safe(local, offsets, [*by, "_bucket"])
    return joined.select(
        *[c for c in df.columns],
        (F.col("_seq_local") + F.col("_off_rows")).alias("seq"),
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )

