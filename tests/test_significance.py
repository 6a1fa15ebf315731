import math

import pytest

from statframe.operators import significance
from statframe.operators.significance import chi_square_p_value, with_q_values


def test_chi_square_tail_equals_table_values():
    # upper 5% and 1% points of the chi-square distribution
    for df, five, one in [(1, 3.8415, 6.6349), (2, 5.9915, 9.2103), (3, 7.8147, 11.3449), (6, 12.5916, 16.8119), (7, 14.0671, 18.4753)]:
        assert chi_square_p_value(five, df) == pytest.approx(0.05, abs=1e-5)
        assert chi_square_p_value(one, df) == pytest.approx(0.01, abs=1e-5)
    assert chi_square_p_value(-1e-9, 2) == 1 and chi_square_p_value(1.0, 0) is None


@pytest.mark.parametrize("part", [2, 100_000])
def test_q_values_equal_the_definition(spark, monkeypatch, part):
    monkeypatch.setattr(significance, "BUCKET_VALUES", part)
    p = [0.001, 0.2, 0.03, 0.03, 0.9, 0.04, 0.5, 0.011, 1.0, 0.0]
    found = with_q_values(spark.createDataFrame(list(enumerate(p)), "id int, p_value double")).collect()
    rate = {x: len(p) * x / sum(y <= x for y in p) for x in p}
    assert len(found) == len(p)
    for row in found:
        assert row.q_value == pytest.approx(min(rate[x] for x in p if x >= row.p_value))


def test_q_values_of_no_tests(spark):
    assert with_q_values(spark.createDataFrame([], "id int, p_value double")).count() == 0
