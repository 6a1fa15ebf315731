import numpy as np
import pytest

from statframe.operators.correspondence import correspondence_coordinates


def test_correspondence_matches_direct_svd(spark):
    table = {("a", "x"): 30, ("a", "y"): 5, ("a", "z"): 2, ("b", "x"): 4, ("b", "y"): 25, ("b", "z"): 8,
             ("c", "x"): 3, ("c", "y"): 6, ("c", "z"): 20, ("d", "x"): 10, ("d", "y"): 10, ("d", "z"): 10}
    long = spark.createDataFrame([(r, c, n) for (r, c), n in table.items()], "r string, c string, count long")
    out = correspondence_coordinates(spark, long, "r", "c").collect()
    N = np.array([[table[(r, c)] for c in "xyz"] for r in "abcd"], dtype=float)
    n = N.sum()
    E = np.outer(N.sum(1), N.sum(0)) / n
    chi2 = ((N - E) ** 2 / E).sum()
    inertia = {r.dim: r.inertia for r in out}
    assert sorted(inertia) == [1, 2]
    assert sum(inertia.values()) == pytest.approx(chi2 / n)
    r = N.sum(1) / n
    for level, i in zip("abcd", range(4)):
        coords = [x.coord for x in out if x.variable == "r" and x.level == level]
        P = N / n
        profile = P[i] / r[i]
        c = P.sum(0)
        dist2 = (((profile - c) ** 2) / c).sum()
        assert sum(v * v for v in coords) == pytest.approx(dist2)
    for k in (1, 2):
        col = [x.coord for x in out if x.variable == "c" and x.dim == k]
        assert col[int(np.argmax(np.abs(col)))] > 0


def direct_correspondence(N):
    P = N / N.sum()
    r, c = P.sum(1), P.sum(0)
    U, s, Vt = np.linalg.svd((P - np.outer(r, c)) / np.sqrt(np.outer(r, c)), full_matrices=False)
    k = min(N.shape) - 1
    rows, cols = (U * s / np.sqrt(r)[:, None])[:, :k], (Vt.T * s / np.sqrt(c)[:, None])[:, :k]
    sign = np.sign(cols[np.argmax(np.abs(cols), axis=0), range(k)])
    return rows * sign, cols * sign, s[:k] ** 2


@pytest.mark.parametrize("shape", [(5000, 10), (6, 40)])
def test_correspondence_of_many_levels(spark, shape):
    N = np.random.default_rng(5).poisson(np.linspace(0.5, 4, shape[1]), shape).astype(float)
    N[:, 0] += 1
    N[0] += 1
    N[: shape[0] // 3, 1] += 4
    cells = [(f"r{i:04}", f"c{j:04}", int(N[i, j])) for i in range(shape[0]) for j in range(shape[1])]
    long = spark.createDataFrame(cells, "r string, c string, count long")
    found = {(x.variable, int(x.level[1:]), x.dim): x for x in correspondence_coordinates(spark, long, "r", "c").collect()}
    rows, cols, inertia = direct_correspondence(N)
    assert len(found) == sum(shape) * (min(shape) - 1)
    for (variable, level, dim), x in found.items():
        assert x.coord == pytest.approx((rows if variable == "r" else cols)[level, dim - 1], abs=1e-8)
        assert x.inertia == pytest.approx(inertia[dim - 1], rel=1e-9)


def test_correspondence_of_independent_variables_lies_at_the_origin(spark):
    long = spark.createDataFrame([(r, c, a * b) for r, a in zip("abc", (1, 2, 3)) for c, b in zip("xyz", (2, 5, 1))], "r string, c string, count long")
    found = correspondence_coordinates(spark, long, "r", "c").collect()
    assert len(found) == 12 and all(abs(x.coord) < 1e-9 and x.inertia < 1e-18 for x in found)


def test_correspondence_single_level_has_no_axes(spark):
    long = spark.createDataFrame([("a", "x", 3), ("a", "y", 2)], "r string, c string, count long")
    assert correspondence_coordinates(spark, long, "r", "c").count() == 0
