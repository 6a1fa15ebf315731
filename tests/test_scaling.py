import random
import statistics

import pytest

from statframe.operators.scaling import apply_scaler, fit_scaler, fold_complement_scaler


def test_fit_and_apply(spark):
    df = spark.createDataFrame([(1, 20), (2, 30), (3, None), (4, 40)], "id long, age int")
    params = fit_scaler(df, "age", "m", "s")
    out = {r.id: r.z for r in apply_scaler(df, params, "age", "z", "m", "s").collect()}
    assert out[3] is None
    assert out[1] == pytest.approx((20 - 30) / statistics.stdev([20, 30, 40]))
    one = spark.createDataFrame([(1, 20)], "id long, age int")
    assert apply_scaler(one, fit_scaler(one, "age", "m", "s"), "age", "z", "m", "s").first().z is None


def test_fold_complement_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 5), rnd.choice([None, rnd.randint(18, 110)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "fold int, age int")
    got = {r.fold: (r.mean, r.sd) for r in fold_complement_scaler(df, "age").collect()}
    for f in range(1, 6):
        others = [a for ff, a in rows if ff != f and a is not None]
        assert got[f][0] == pytest.approx(statistics.mean(others))
        assert got[f][1] == pytest.approx(statistics.stdev(others))
