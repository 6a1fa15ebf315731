"""Histogram and raster data: bounded count tables behind charts.

Bins start at the minimum and are closed on the left; the maximum falls in the last
bin.  The minimum and maximum come from one aggregate that reaches the binning pass
as a single scalar subquery; every later expression reads them from columns, so the
input is scanned twice in all.  The binning pass is a map-side-combined ``groupBy``
whose output has at most one row per bin.  NULLs are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin_index(x: Column, lo: Column, width: Column, bins: Column) -> Column:
    raw = F.floor(F.try_divide(x - lo, width))
    # width 0 (a constant column) puts every value in bin 0
    return F.least(F.coalesce(raw, F.lit(0)), bins - F.lit(1)).cast("int")


def _with_bounds(vals: DataFrame, cols: list[str]) -> DataFrame:
    """Add min and max of each column in ``cols`` as ``_lo_<c>``/``_hi_<c>`` (one scalar subquery)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    bounds = vals.agg(F.struct(*aggs).alias("_b")).select("_b").scalar()
    return vals.select("*", bounds.alias("_b")).select(
        "*", *[F.col(f"_b.{a}").alias(a) for c in cols for a in (f"_lo_{c}", f"_hi_{c}")]
    ).drop("_b")


def histogram_bins(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max: (bin, bin_start, bin_end, n).

    A constant column gives one bin with bin_start = bin_end = the value.
    """
    vals = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    framed = _with_bounds(vals, ["_x"])
    width = (F.col("_hi__x") - F.col("_lo__x")) / F.lit(float(bins))
    counted = (
        framed.select(_bin_index(F.col("_x"), F.col("_lo__x"), width, F.lit(bins)).alias("bin"), "_lo__x", width.alias("_w"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.first("_lo__x").alias("_lo"), F.first("_w").alias("_w"))
    )
    return counted.select(
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + F.lit(1)) * F.col("_w")).alias("bin_end"),
        "n",
    )


def histogram_width(df: DataFrame, col: str, width: float) -> DataFrame:
    """Counts in bins of a fixed ``width`` starting at the minimum: (bin, bin_start, bin_end, n).

    The number of bins is max(1, ceil((max - min) / width)); the maximum goes to the last.
    """
    vals = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    framed = _with_bounds(vals, ["_x"])
    w = F.lit(float(width))
    nbins = F.greatest(F.lit(1), F.ceil((F.col("_hi__x") - F.col("_lo__x")) / w))
    counted = (
        framed.select(_bin_index(F.col("_x"), F.col("_lo__x"), w, nbins).alias("bin"), "_lo__x")
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"), F.first("_lo__x").alias("_lo"))
    )
    return counted.select(
        "bin",
        (F.col("_lo") + F.col("bin") * w).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * w + w).alias("bin_end"),
        "n",
    )


def raster_counts(df: DataFrame, x_col: str, y_col: str, resolution: int = 16) -> DataFrame:
    """Counts on a ``resolution`` x ``resolution`` grid over rows where both values are present.

    Returns (<x>_bin, <y>_bin, <x>_start, <y>_start, n) for non-empty cells; each axis
    is binned between its own min and max, and a constant axis puts everything in bin 0.
    """
    vals = df.select(F.col(x_col).cast("double").alias("_x"), F.col(y_col).cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    framed = _with_bounds(vals, ["_x", "_y"])
    res = F.lit(float(resolution))
    xw = (F.col("_hi__x") - F.col("_lo__x")) / res
    yw = (F.col("_hi__y") - F.col("_lo__y")) / res
    counted = (
        framed.select(
            _bin_index(F.col("_x"), F.col("_lo__x"), xw, F.lit(resolution)).alias(f"{x_col}_bin"),
            _bin_index(F.col("_y"), F.col("_lo__y"), yw, F.lit(resolution)).alias(f"{y_col}_bin"),
            "_lo__x", "_lo__y", xw.alias("_xw"), yw.alias("_yw"),
        )
        .groupBy(f"{x_col}_bin", f"{y_col}_bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("_lo__x").alias("_xlo"), F.first("_lo__y").alias("_ylo"),
            F.first("_xw").alias("_xw"), F.first("_yw").alias("_yw"),
        )
    )
    return counted.select(
        f"{x_col}_bin",
        f"{y_col}_bin",
        (F.col("_xlo") + F.col(f"{x_col}_bin") * F.col("_xw")).alias(f"{x_col}_start"),
        (F.col("_ylo") + F.col(f"{y_col}_bin") * F.col("_yw")).alias(f"{y_col}_start"),
        "n",
    )
