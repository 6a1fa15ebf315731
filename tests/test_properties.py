"""Property checks on generated inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from statframe.operators.binning import histogram_bins, histogram_width

values = st.lists(
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(values, st.integers(min_value=1, max_value=40))
def test_bin_counts_sum_to_non_null_rows(spark, vals, bins):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "x double")
    present = [v for v in vals if v is not None]
    out = histogram_bins(df, "x", bins).collect()
    assert sum(r.n for r in out) == len(present)
    assert all(0 <= r.bin < bins for r in out)
    if present:
        width = histogram_width(df, "x", 2.5).collect()
        assert sum(r.n for r in width) == len(present)
        assert min(r.bin_start for r in width) == min(float(v) for v in present)
