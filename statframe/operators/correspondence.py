"""Correspondence analysis of a two-way contingency table.

With cell shares p_ij and margins r_i, c_j the analysis decomposes the standardised residuals
S[i, j] = (p_ij - r_i c_j) / sqrt(r_i c_j) = U Sigma V'.  One variable may have any number of
levels; the other, with fewer, has one vector slot per level.  Spark reduces the levels of the
first to a triangular factor (a QR decomposition merged over the partitions), which is as small as
the second variable.  Its singular values and V are those of S.  The coordinates
D_r^-1/2 S V are then computed where the levels lie, and those of the second variable are
D_c^-1/2 V Sigma, on axes 1 .. min(I, J) - 1.  The axis inertias s_k^2 sum to chi-square / n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.sources.files import save_and_reload


# Largest number of levels of the variable that has fewer of them.
MAX_LEVELS = 2000


def contingency_counts(long: DataFrame, row: str, col: str, count: str = "count") -> DataFrame:
    """(row, col, n): cell counts, one row per non-empty cell (an aggregation of at most I x J rows)."""
    return long.groupBy(row, col).agg(F.sum(count).cast("double").alias("n")).where(F.col("n") > 0)


def correspondence_coordinates(
    spark: SparkSession, long: DataFrame, row: str, col: str, count: str = "count", sign_by: str = "col"
) -> DataFrame:
    """(variable, level, dim, coord, inertia) for every level of both variables on each axis.

    Cells without a count or with a NULL level don't take part, so all-zero rows and columns never
    appear.  On each axis the signs are flipped so that the ``sign_by`` variable's coordinate of
    largest absolute value is positive.
    """
    schema = "variable string, level string, dim int, coord double, inertia double"
    cells = save_and_reload(contingency_counts(long, row, col, count).dropna(), "contingency_cells")
    sizes = cells.agg(F.countDistinct(row).alias("rows"), F.countDistinct(col).alias("cols")).first()
    many, few = (row, col) if sizes["cols"] <= sizes["rows"] else (col, row)
    slots = min(sizes["rows"], sizes["cols"])
    if slots > MAX_LEVELS:
        raise ValueError(f"both variables have more than {MAX_LEVELS} levels")
    if slots < 2:
        return spark.createDataFrame([], schema)

    totals = sorted((r[few], r["total"]) for r in cells.groupBy(few).agg(F.sum("n").alias("total")).collect())
    levels = [level for level, _ in totals]
    n = sum(total for _, total in totals)
    root = np.sqrt([total / n for _, total in totals])
    profiles = save_and_reload(_scaled_profiles(spark, cells, many, few, dict(zip(levels, root.tolist()))), "level_profiles")

    rows = profiles.select(array_to_vector(F.transform("profile", lambda x: x * F.sqrt(F.col("total") / n))).alias("row"))
    factor = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "row")).tallSkinnyQR().R.toArray()
    # taking the trivial axis out leaves the factor of the residuals
    _, singular, axes = np.linalg.svd(factor - np.outer(factor @ root, root))
    singular, axes = singular[: slots - 1], axes[: slots - 1].T

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(np.stack(batch) @ axes - root @ axes))

    coords = profiles.select(F.lit(many).alias("variable"), F.col(many).cast("string").alias("level"), F.pandas_udf(project, "array<double>")("profile").alias("coords"))
    small = spark.createDataFrame(
        [(few, str(level), at.tolist()) for level, at in zip(levels, axes * singular / root[:, None])],
        "variable string, level string, coords array<double>",
    )
    every = save_and_reload(coords.unionByName(small), "level_coordinates").select("variable", "level", F.posexplode("coords").alias("axis", "coord"))
    # of coordinates that are equal but for rounding the first level's decides
    farthest = F.min_by(F.signum("coord"), F.struct(-F.round(F.abs("coord"), 9), F.col("level")))
    signs = every.where(F.col("variable") == (col if sign_by == "col" else row)).groupBy("axis").agg(farthest.alias("sign"))
    inertia = spark.createDataFrame([(k, float(s * s)) for k, s in enumerate(singular)], "axis int, inertia double")
    flipped = F.when(F.col("sign") < 0, -F.col("coord")).otherwise(F.col("coord"))
    return every.join(signs.join(inertia, "axis"), "axis").select(
        "variable", "level", (F.col("axis") + 1).alias("dim"), flipped.alias("coord"), "inertia"
    )


def _scaled_profiles(spark: SparkSession, cells: DataFrame, many: str, few: str, roots: dict[str, float]) -> DataFrame:
    """(many, total, profile): per level its shares of the other variable's levels, each over the root of that level's share."""
    slots = spark.createDataFrame([(level, slot, root) for slot, (level, root) in enumerate(roots.items())], [few, "slot", "root"])
    entry = F.struct(F.col("slot").cast("int"), F.col("n") / F.col("root"))
    level = cells.join(F.broadcast(slots), few).groupBy(many).agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(entry)).alias("filled"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(len(roots) - 1)), lambda slot: F.coalesce(F.try_element_at("filled", slot), F.lit(0.0)) / F.col("total"))
    return level.select(many, "total", dense.alias("profile"))
