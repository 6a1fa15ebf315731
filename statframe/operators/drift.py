"""How far new rows have moved from the rows a model learned from, input by input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statframe.operators.running import running_totals


def tenth_cuts(df: DataFrame, column: str) -> list[float]:
    """The distinct values at which a tenth, two tenths, ... nine tenths of the non-NULL values are reached."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    total = counts.agg(F.sum("count")).first()[0]
    if not total:
        return []
    reached = running_totals(counts, [], column, ["count"])
    cuts = reached.agg(*[F.min(F.when(F.col("cum_count") * 10 >= tenth * total, F.col(column))) for tenth in range(1, 10)])
    return sorted(set(cuts.first()))


def _band(column: str, cuts: Sequence[float]) -> Column:
    """How many cuts lie below the value, as text; NULL stays NULL."""
    below = sum((F.col(column) > cut).cast("int") for cut in cuts) if cuts else F.col(column) * 0
    return below.cast("string")


def input_drift(old: DataFrame, new: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """(input, bands, psi, unseen): population stability index of every input.

    Each text value is a band; numbers fall into bands between the tenths of the old rows, and
    NULL is a band, too.  ``unseen`` counts the new rows whose text no old row has.  Half a row is added to
    each band, so that a band without rows on one side has a finite part in the index.
    """
    bands = [F.struct(F.lit(c).alias("input"), F.col(c).cast("string").alias("band"), F.lit(True).alias("is_text")) for c in texts]
    bands += [F.struct(F.lit(c).alias("input"), _band(c, tenth_cuts(old, c)).alias("band"), F.lit(False).alias("is_text")) for c in numbers]
    sides = [df.select(F.lit(side).alias("is_new"), F.inline(F.array(*bands))) for side, df in enumerate((old, new))]
    counts = sides[0].unionByName(sides[1]).groupBy("input", "band", "is_text").agg(
        F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new")
    )
    totals = counts.groupBy("input").agg(F.count(F.lit(1)).alias("bands"), F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    was, now = ((F.col(side) + 0.5) / (F.col(f"all_{side}") + 0.5 * F.col("bands")) for side in ("old", "new"))
    return counts.join(totals, "input").groupBy("input").agg(
        F.first("bands").cast("int").alias("bands"),
        F.sum((now - was) * F.ln(now / was)).alias("psi"),
        F.sum(F.when(F.col("is_text") & (F.col("old") == 0), F.col("new")).otherwise(0)).alias("unseen"),
    )
