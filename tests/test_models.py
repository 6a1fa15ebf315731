import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.operators.models import (
    INTERCEPT,
    glm_terms,
    logistic_coefficients,
    logistic_fit,
    logistic_scores,
    mlp_fit,
    mlp_scores,
    ols_fit,
    ols_terms,
)
from statframe.operators.ranking import auc_score


def test_ols_matches_normal_equations(spark):
    rng = np.random.default_rng(0)
    n = 300
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 3
    y = 1.5 + 2.0 * x1 - 0.5 * x2 + rng.normal(size=n)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, x1 double, x2 double")
    fit = ols_fit(df, "y", ["x1", "x2"])
    got = {r.term: r for r in ols_terms(spark, fit).collect()}
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    s2 = resid @ resid / (n - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    for i, name in enumerate([INTERCEPT, "x1", "x2"]):
        assert got[name].estimate == pytest.approx(beta[i], rel=1e-8)
        assert got[name].std_error == pytest.approx(se[i], rel=1e-6)
        assert got[name].t_value == pytest.approx(beta[i] / se[i], rel=1e-6)
        assert 0.0 <= got[name].p_value <= 1.0
    assert fit.model.summary.r2 == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))


def test_ols_dummy_codes_rarest_level(spark):
    rows = [("cyl_4", 30.0 + i % 3) for i in range(20)] + [("cyl_6", 20.0 + i % 2) for i in range(12)] + [("cyl_8", 15.0) for _ in range(5)]
    df = spark.createDataFrame(rows, "cyl string, mpg double")
    fit = ols_fit(df, "mpg", ["cyl"])
    got = {r.term: r.estimate for r in ols_terms(spark, fit).collect()}
    assert set(got) == {INTERCEPT, "cyl_cyl_4", "cyl_cyl_6"}
    assert got[INTERCEPT] == pytest.approx(15.0)
    assert got["cyl_cyl_4"] == pytest.approx(np.mean([30.0 + i % 3 for i in range(20)]) - 15.0)


def _levels_frame(spark, counts):
    rows = []
    i = 0
    for level, (n, k) in counts.items():
        for j in range(n):
            rows.append((i, level, 1 if j < k else 0))
            i += 1
    return spark.createDataFrame(rows, "id long, c string, y int")


def test_logistic_one_categorical_predictor_log_odds(spark):
    counts = {"a": (400, 100), "b": (250, 150), "c": (120, 30)}
    df = _levels_frame(spark, counts)
    fit = logistic_fit(df, "y", ["c"])
    est = {r.term: r.estimate for r in logistic_coefficients(spark, fit).collect()}
    logit = {k: math.log(v[1] / (v[0] - v[1])) for k, v in counts.items()}
    assert est[INTERCEPT] == pytest.approx(logit["c"], abs=1e-8)
    assert est["c_a"] == pytest.approx(logit["a"] - logit["c"], abs=1e-8)
    assert est["c_b"] == pytest.approx(logit["b"] - logit["c"], abs=1e-8)
    terms = {r.term: r for r in glm_terms(spark, fit).collect()}
    k, n = counts["c"][1], counts["c"][0]
    assert terms[INTERCEPT].std_error == pytest.approx(math.sqrt(1 / k + 1 / (n - k)), rel=1e-6)
    t = terms["c_a"]
    assert t.conf_low == pytest.approx(t.estimate - 1.96 * t.std_error)
    scored = logistic_scores(fit, df, keep=["id"]).groupBy("label").agg(F.count("*")).count()
    assert scored == 2


def test_logistic_survives_separated_level(spark):
    counts = {"a": (200, 60), "b": (150, 90), "c": (30, 0), "d": (20, 5)}
    df = _levels_frame(spark, counts)
    fit = logistic_fit(df, "y", ["c"])
    est = {r.term: r.estimate for r in logistic_coefficients(spark, fit).collect()}
    logit = {k: math.log(v[1] / (v[0] - v[1])) for k, v in counts.items() if v[1] > 0}
    assert est[INTERCEPT] == pytest.approx(logit["d"], abs=1e-6)
    assert est["c_a"] == pytest.approx(logit["a"] - logit["d"], abs=1e-6)


def test_unseen_level_is_dropped_when_scoring(spark):
    train = _levels_frame(spark, {"a": (50, 10), "b": (40, 30)})
    test = spark.createDataFrame([(1, "a", 1), (2, "zzz", 0), (3, None, 0)], "id long, c string, y int")
    fit = logistic_fit(train, "y", ["c"])
    assert [r.id for r in logistic_scores(fit, test, keep=["id"]).collect()] == [1]


def test_mlp_learns_separable_data(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        x = float(rng.normal())
        rows.append((i, x, "p" if x > 0 else "q", int(x > 0)))
    df = spark.createDataFrame(rows, "id long, x double, g string, y int")
    fit = mlp_fit(df, "y", ["x", "g"], hidden=(8, 8), seed=1, max_iter=50)
    auc = auc_score(mlp_scores(fit, df, keep=["id"]), "probability", "label").first().auc
    assert auc > 0.95
