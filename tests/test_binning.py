import math

from statframe.operators.binning import histogram_bins, histogram_width, raster_counts


def test_histogram_bins_edges_and_total(spark):
    vals = [0.0, 1.0, 2.5, 5.0, 7.5, 10.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = {r.bin: r for r in histogram_bins(df, "x", 4).collect()}
    assert sum(r.n for r in out.values()) == 7
    assert out[3].n == 3  # 7.5 on the left edge of the last bin, and the maximum twice
    assert out[1].n == 1 and out[1].bin_start == 2.5 and out[1].bin_end == 5.0
    assert out[0].n == 2


def test_histogram_constant_and_width(spark):
    df = spark.createDataFrame([(4.0,), (4.0,), (None,)], "x double")
    out = histogram_bins(df, "x", 30).collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.n) for r in out] == [(0, 4.0, 4.0, 2)]
    w = spark.createDataFrame([(v,) for v in [10.0, 12.9, 13.0, 19.0, 37.0]], "x double")
    got = {r.bin: (r.bin_start, r.bin_end, r.n) for r in histogram_width(w, "x", 3.0).collect()}
    nbins = max(1, math.ceil((37.0 - 10.0) / 3.0))
    assert got[0] == (10.0, 13.0, 2)
    assert got[1] == (13.0, 16.0, 1)
    assert got[nbins - 1][2] == 1
    assert sum(v[2] for v in got.values()) == 5


def test_raster_counts(spark):
    rows = [(float(i), float(i % 5)) for i in range(33)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    out = raster_counts(df, "a", "b", 4).collect()
    assert sum(r.n for r in out) == 33
    assert max(r.a_bin for r in out) == 3 and max(r.b_bin for r in out) == 3
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    cells = raster_counts(const, "a", "b", 16).collect()
    assert {r.a_bin for r in cells} == {0}
