import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.models import ols_influence
from statframe.plans import cars, modelling


def test_influence_equals_the_hat_matrix(spark, odd):
    columns = ", ".join(cars.MEASURES)
    rows = duckdb.sql(f"SELECT test_id, batch_file, {columns} FROM '{odd}/car_tests.parquet'").fetchall()
    rows = [r for r in rows if None not in r]
    X = np.array([[1.0, *r[3:]] for r in rows], dtype=float)
    y = np.array([r[2] for r in rows], dtype=float)
    q, _ = np.linalg.qr(X)
    leverage, fitted = (q**2).sum(1), q @ (q.T @ y)
    n, p = X.shape
    standard = (y - fitted) / np.sqrt(((y - fitted) ** 2).sum() / (n - p) * (1 - leverage))
    expected = {(r[0], r[1]): x for r, x in zip(rows, zip(fitted, leverage, standard, standard**2 * leverage / (p * (1 - leverage))))}
    found = cars.mpg_linreg_influence(spark, odd).collect()
    assert len(found) == n
    assert sum(r.leverage for r in found) == pytest.approx(p)
    for r in found:
        assert (r.fitted, r.leverage, r.std_residual, r.cooks_distance) == pytest.approx(expected[r.test_id, r.batch_file], rel=1e-6, abs=1e-9)


def test_influence_without_freedom_or_rows(spark):
    rows = spark.createDataFrame([(1, 1.0, 2.0, 2.0), (2, 2.0, 3.0, 3.0), (3, 3.0, 9.0, 9.0), (4, 4.0, 2.0, 2.0)], "id int, y double, a double, copy double")
    found = {r.id: r for r in ols_influence(rows, "y", ["a", "copy"], ["id"]).collect()}
    assert sum(r.leverage for r in found.values()) == pytest.approx(2)  # the copy adds nothing
    assert all(r.std_residual is not None for r in found.values())
    two = ols_influence(rows.where("id < 3"), "y", ["a"], ["id"]).collect()
    assert [(r.std_residual, r.cooks_distance) for r in two] == [(None, None)] * 2
    assert ols_influence(rows.where("id > 9"), "y", ["a"], ["id"]).count() == 0


def test_input_tests_find_the_input_that_matters(spark, small, monkeypatch):
    # made-up members: only drinking goes with the label, and everybody has the same sex
    rows = spark.range(600).select(
        F.col("id").alias("profile_id"), (F.col("id") % 7 / 7.0).alias("scaled_age"), F.lit("f").alias("sex"),
        F.when(F.col("id") % 2 == 0, "often").otherwise("rarely").alias("drinks"),
        F.when(F.col("id") % 3 == 0, "never").otherwise("often").alias("drugs"), (F.col("id") % 11).cast("int").alias("essay_length"),
        F.lit(2).alias("fold"), F.when(F.col("id") % 5 == 0, 1 - F.col("id") % 2).otherwise(F.col("id") % 2).cast("int").alias("not_working"),
    )
    monkeypatch.setattr(modelling, "model_input", lambda *_: rows)
    found = {r.input: r for r in modelling.not_working_input_tests(spark, small).collect()}
    assert list(found) == modelling.MODEL_TERMS
    assert found["drinks"].df == 1 and found["drinks"].p_value < 1e-12
    assert (found["sex"].df, found["sex"].lrt, found["sex"].p_value) == (0, 0, None)
    assert all(found[name].p_value > 0.05 for name in ("scaled_age", "drugs", "essay_length"))
    # without drinks hardly anything tells the halves apart
    assert found["drinks"].deviance == pytest.approx(2 * 600 * np.log(2), rel=0.01)
