import numpy as np
import pytest

from statframe.operators.correlation import complete_case_correlation, lower_triangle, pairwise_correlation


def brute(rows, a, b):
    pairs = [(r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None]
    if len(pairs) < 2:
        return len(pairs), None
    x = np.array([p[0] for p in pairs])
    y = np.array([p[1] for p in pairs])
    if x.std() == 0 or y.std() == 0:
        return len(pairs), None
    return len(pairs), float(np.corrcoef(x, y)[0, 1])


def test_pairwise_skips_nulls_and_constant_columns(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        x = float(rng.normal())
        y = None if i % 7 == 0 else 2 * x + float(rng.normal())
        z = None if i % 5 == 0 else float(rng.normal())
        rows.append({"x": x, "y": y, "z": z, "k": 3.0, "w": None if i > 0 else 1.0})
    df = spark.createDataFrame(rows, "x double, y double, z double, k double, w double")
    cols = ["x", "y", "z", "k", "w"]
    got = {(r.x, r.y): (r.n, r.r) for r in pairwise_correlation(df, cols).collect()}
    assert len(got) == 20
    for (a, b), (n, r) in got.items():
        en, er = brute(rows, a, b)
        assert n == en
        assert (r is None and er is None) or r == pytest.approx(er, abs=1e-9)
        assert got[(b, a)] == (n, r)


def test_complete_case_matrix_and_triangle(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, None), (3.0, 5.9, 5.0), (4.0, 8.2, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.x, r.y): r.r for r in complete_case_correlation(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    kept = [r for r in rows if None not in r]
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(float(np.corrcoef([r[0] for r in kept], [r[1] for r in kept])[0, 1]))
    tri = lower_triangle(pairwise_correlation(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert sorted((r.x, r.y) for r in tri) == [("b", "a"), ("c", "a"), ("c", "b")]


def test_constant_fraction_over_complete_and_incomplete_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(0.1, float(rng.normal()), None if i % 3 else 1.0 * i) for i in range(300)]
    df = spark.createDataFrame(rows, "k double, x double, y double")
    found = {(r.x, r.y): r.r for r in pairwise_correlation(df, ["k", "x", "y"]).collect()}
    assert found[("k", "x")] is None and found[("x", "k")] is None and found[("k", "y")] is None
    assert found[("x", "y")] is not None
