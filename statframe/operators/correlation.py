"""Pearson correlations that skip NULLs correctly and never fail on constant columns.

For a pair (x, y) over the rows where both are present, r = Cxy / sqrt(Mx * My) with
centred sums of squares Mx, My and co-moment Cxy.  Rows are split in two:

- rows with every column present (usually nearly all of them) give per-column means
  and centred sums of squares from one aggregation, then the co-moments of every pair
  from a second aggregation of products of mean-centred values — one multiply-add
  per pair and row, in generated code;
- rows with at least one NULL are unpivoted into one (pair, x, y) row per pair through
  ``stack`` and aggregated with Spark's ``regr_*`` aggregates, which skip incomplete pairs.

The two parts are merged per pair with the exact pairwise update of Chan et al.  A column
is constant if its smallest and largest value over the pair's rows are equal; r is then
NULL, as it is for fewer than two complete pairs.  Only the per-pair
moments (a few numbers per pair) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def complete_moments(df: DataFrame, cols: list[str]):
    """(n, means, M2 per column, co-moment matrix, (min, max) per column) over rows with every column present.

    Counts, means and centred sums of squares come from one aggregation (exactly 0 for a
    constant column); co-moments come from sums of products of mean-centred values.
    """
    complete = df.dropna(how="any", subset=cols)
    k = len(cols)
    stats = complete.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[(F.var_pop(c) * F.count(c)).alias(f"s{i}") for i, c in enumerate(cols)],
        *[F.struct(F.min(c), F.max(c)).alias(f"r{i}") for i, c in enumerate(cols)],
    ).first()
    ranges = [tuple(stats[f"r{i}"]) for i in range(k)]
    n = int(stats["n"])
    zeros = [[0.0] * k for _ in range(k)]
    if n == 0:
        return 0, [0.0] * k, [0.0] * k, zeros, ranges
    mean = [float(stats[f"m{i}"]) for i in range(k)]
    m2 = [float(stats[f"s{i}"] or 0.0) for i in range(k)]
    if n < 2:
        return n, mean, m2, zeros, ranges
    centred = complete.select(*[(F.col(c) - F.lit(m)).alias(f"c{i}") for i, (c, m) in enumerate(zip(cols, mean))])
    pairs = list(combinations(range(k), 2))
    sums = centred.agg(*[F.sum(F.col(f"c{a}") * F.col(f"c{b}")).alias(f"p{a}_{b}") for a, b in pairs]).first()
    co = [[0.0] * k for _ in range(k)]
    for a in range(k):
        co[a][a] = m2[a]
    for a, b in pairs:
        if m2[a] > 0 and m2[b] > 0:
            co[a][b] = co[b][a] = float(sums[f"p{a}_{b}"])
    return n, mean, m2, co, ranges


def _incomplete_part(df: DataFrame, cols: list[str], pairs: list[tuple[int, int]]) -> dict:
    """Per pair (n, mean_x, mean_y, Mx, My, Cxy) over rows with some NULL but both values present."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    args = ", ".join(f"{i}, {_quote(cols[a])}, {_quote(cols[b])}" for i, (a, b) in enumerate(pairs))
    long = df.where(any_null).select(F.expr(f"stack({len(pairs)}, {args}) AS (_pair, _x, _y)"))
    rows = long.groupBy("_pair").agg(
        F.regr_count("_y", "_x").alias("n"),
        F.regr_avgx("_y", "_x").alias("mx"),
        F.regr_avgy("_y", "_x").alias("my"),
        F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"),
        F.regr_sxy("_y", "_x").alias("sxy"),
        *[f(F.when(F.col("_x").isNotNull() & F.col("_y").isNotNull(), F.col(c))).alias(f"{n}{c}") for n, f in (("lo", F.min), ("hi", F.max)) for c in ("_x", "_y")],
    ).collect()
    return {r["_pair"]: r for r in rows if r["n"]}


def _merged(complete, part, a: int, b: int):
    """Merge the complete-row moments of (a, b) with one pair's incomplete-row moments."""
    n1, mean, m2, co, _ = complete
    n1, mx1, my1, sxx1, syy1, sxy1 = n1, mean[a], mean[b], m2[a], m2[b], co[a][b]
    if part is None:
        return n1, sxx1, syy1, sxy1
    n2, mx2, my2 = part["n"], part["mx"], part["my"]
    sxx2, syy2, sxy2 = part["sxx"] or 0.0, part["syy"] or 0.0, part["sxy"] or 0.0
    if n1 == 0:
        return n2, sxx2, syy2, sxy2
    n = n1 + n2
    dx, dy = mx2 - mx1, my2 - my1
    w = n1 * n2 / n
    return n, sxx1 + sxx2 + dx * dx * w, syy1 + syy2 + dy * dy * w, sxy1 + sxy2 + dx * dy * w


def _constant(complete, part, a: int, b: int) -> bool:
    """Whether either column of a pair has one value only over the pair's rows."""
    for i, name in ((a, "_x"), (b, "_y")):
        values = [*complete[4][i], *([part[f"lo{name}"], part[f"hi{name}"]] if part else [])]
        if len({v for v in values if v is not None}) < 2:
            return True
    return False


def _r(n: int, sxx: float, syy: float, sxy: float):
    if n < 2 or sxx <= 0 or syy <= 0:
        return None
    return sxy / math.sqrt(sxx * syy)


def pairwise_correlation(df: DataFrame, cols: Sequence[str], include_diagonal: bool = False) -> DataFrame:
    """(x, y, n, r) for every ordered pair of different columns, each pair over its own complete rows.

    Each unordered pair is computed once and mirrored, so r(x, y) = r(y, x) exactly.
    With ``include_diagonal`` the pairs (x, x) are added: r is 1, or NULL for a constant column.
    """
    cols = list(cols)
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    index_pairs = list(combinations(range(len(cols)), 2))
    if include_diagonal:
        index_pairs += [(i, i) for i in range(len(cols))]
    complete = complete_moments(typed, cols)
    parts = _incomplete_part(typed, cols, index_pairs)
    rows = []
    for i, (a, b) in enumerate(index_pairs):
        n, sxx, syy, sxy = _merged(complete, parts.get(i), a, b)
        r = None if _constant(complete, parts.get(i), a, b) else _r(n, sxx, syy, sxy)
        if a == b and r is not None:
            r = 1.0
        rows.append((cols[a], cols[b], int(n), r))
        if a != b:
            rows.append((cols[b], cols[a], int(n), r))
    return df.sparkSession.createDataFrame(rows, "x string, y string, n bigint, r double")


def complete_case_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlation matrix as (x, y, r) over the rows where every column is present, diagonal included."""
    cols = list(cols)
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    complete = complete_moments(typed, cols)
    n, _, m2, co, _ = complete
    rows = []
    for a in range(len(cols)):
        for b in range(len(cols)):
            r = None if _constant(complete, None, a, b) else _r(n, m2[a], m2[b], co[a][b])
            if a == b and r is not None:
                r = 1.0
            rows.append((cols[a], cols[b], r))
    return df.sparkSession.createDataFrame(rows, "x string, y string, r double")


def lower_triangle(pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep each unordered pair once: rows where x comes after y in ``cols`` order."""
    order = F.array(*[F.lit(c) for c in cols])
    return pairs.where(F.array_position(order, F.col("x")) > F.array_position(order, F.col("y")))
