"""Jobs without reference SQL, checked against brute-force versions on the small tables."""

import csv
import io
import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from statframe.plans import cars, modelling, profiles

SCALES = ["small", "odd"]
MEASURES = ["mpg", "cyl", "disp", "hp", "drat", "wt", "qsec", "vs", "am", "gear", "carb"]


def table(folder, name, cols="*"):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{name}.parquet'").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_linreg_terms_and_fit_stats_match_numpy(spark, request, scale):
    folder = request.getfixturevalue(scale)
    data = np.array([r for r in table(folder, "car_tests", ", ".join(MEASURES)) if None not in r], dtype=float)
    y, X = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, p = X.shape
    se = np.sqrt(np.diag(resid @ resid / (n - p) * np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in cars.mpg_linreg_coefficients(spark, folder).collect()}
    for i, name in enumerate(["(Intercept)"] + MEASURES[1:]):
        assert got[name].estimate == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[name].std_error == pytest.approx(se[i], rel=1e-5)
    stats = cars.mpg_linreg_fit_stats(spark, folder).first()
    tss = ((y - y.mean()) ** 2).sum()
    assert stats.n == n
    assert stats.r_squared == pytest.approx(1 - resid @ resid / tss, rel=1e-9)
    assert stats.adj_r_squared == pytest.approx(1 - (1 - stats.r_squared) * (n - 1) / (n - p), rel=1e-9)
    assert stats.rmse == pytest.approx(math.sqrt(resid @ resid / n), rel=1e-9)
    for col, q in [("residual_min", 0), ("residual_q1", 25), ("residual_median", 50), ("residual_q3", 75), ("residual_max", 100)]:
        assert getattr(stats, col) == pytest.approx(np.percentile(resid, q), abs=1e-7)


def test_cyl_label_regression_dummy_codes(spark, small):
    rows = [r for r in table(small, "car_tests", ", ".join(MEASURES)) if None not in r]
    counts = Counter(f"cyl_{r[1]}" for r in rows)
    levels = sorted(counts, key=lambda k: (-counts[k], k))[:-1]
    X = np.array([[1.0] + [float(r[j]) for j in range(2, 11)] + [1.0 if f"cyl_{r[1]}" == lv else 0.0 for lv in levels] for r in rows])
    y = np.array([r[0] for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = {r.term: r.estimate for r in cars.mpg_linreg_cyl_label(spark, small).collect()}
    names = ["(Intercept)"] + MEASURES[2:] + [f"cyl_{lv}" for lv in levels]
    assert set(got) == set(names)
    for name, b in zip(names, beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-8)
    assert spark.catalog.tableExists("cached_cars")


@pytest.mark.parametrize("scale", SCALES)
def test_samples_are_submultisets(spark, request, scale):
    folder = request.getfixturevalue(scale)
    pool = Counter(table(folder, "car_tests", "hp, mpg"))
    got = [tuple(r) for r in cars.hp_mpg_sample(spark, folder).collect()]
    assert len(got) == min(100, sum(pool.values()))
    assert not Counter(got) - pool
    prof = spark.read.parquet(f"{folder}/profiles.parquet")
    sample = profiles.profile_csv_sample(spark, folder)
    assert sample.columns == prof.columns and sample.schema == prof.schema
    assert sample.count() == min(1000, prof.count())
    assert sample.exceptAll(prof).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_nested_hp_round_trip(spark, request, scale):
    folder = request.getfixturevalue(scale)
    nested = cars.cyl_nested_hp(spark, folder).collect()
    flat = Counter((r.cyl, x.hp) for r in nested for x in r.data)
    assert flat == Counter(table(folder, "car_tests", "cyl, hp"))
    assert all(r.n == len(r.data) for r in nested)


def test_grid_predictions_full_join(spark, small):
    line = cars.mpg_hp_linreg(spark, small).first()
    observed = Counter(table(small, "car_tests", "hp, mpg"))
    grid = {(250.0 + 10 * i, line.intercept + line.slope * (250.0 + 10 * i)) for i in range(1, 11)}
    got = Counter(tuple(r) for r in cars.mpg_hp_grid_predictions(spark, small).collect())
    expected = observed + Counter(g for g in grid if g not in observed)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles_rank_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    vals = sorted(v for (v,) in table(folder, "car_tests", "mpg") if v is not None)
    n = len(vals)
    for r in cars.mpg_quartiles_approx(spark, folder).collect():
        below = sum(1 for x in vals if x < r.mpg_percentile)
        at_most = sum(1 for x in vals if x <= r.mpg_percentile)
        assert below <= r.p * n + 0.001 * n and at_most >= r.p * n - 0.001 * n
    by_model = {}
    for m, v in table(folder, "car_tests", "model, mpg"):
        by_model.setdefault(m, []).append(v)
    for r in cars.mpg_median_by_model_approx(spark, folder).collect():
        v = [x for x in by_model[r.model] if x is not None]
        assert r.n == len(by_model[r.model]) and r.m == len(v)
        if v:
            assert sum(1 for x in v if x < r.mpg_median) <= 0.51 * len(v)
            assert sum(1 for x in v if x <= r.mpg_median) >= 0.49 * len(v)


def _python_ingest(folder):
    valid, rejected = [], []
    for name, body in table(folder, "profile_exports", "file_name, body"):
        recs = list(csv.reader(io.StringIO(body, newline="")))
        open_tail = body.count('"') % 2 == 1
        for no, rec in enumerate(recs[1:], start=1):
            last = no == len(recs) - 1
            if len(rec) != 32 or (last and open_tail):
                rejected.append((name, no, "field_count"))
            elif not rec[0].lstrip("-").isdigit():
                rejected.append((name, no, "bad_id"))
            elif rec[1] and not rec[1].lstrip("-").isdigit():
                rejected.append((name, no, "bad_age"))
            else:
                valid.append(rec[0])
    return valid, rejected


def test_preview_shows_first_rows(spark, small):
    prev = {r.column_name: r for r in profiles.profile_preview(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/profiles.parquet")
    assert [prev[c].position for c in raw.columns] == list(range(1, len(raw.columns) + 1))
    first = sorted(table(small, "profiles", "profile_id, age, last_online"), key=lambda r: r[0])[:5]
    assert prev["profile_id"].sample == ", ".join(str(r[0]) for r in first)
    assert prev["age"].sample == ", ".join("NA" if r[1] is None else str(r[1]) for r in first)
    assert prev["last_online"].data_type == "timestamp"
    assert prev["last_online"].sample.split(", ")[0] == first[0][2].astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def _irls(X, y, iters=25):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-X @ beta))
        w = mu * (1 - mu)
        beta = beta + np.linalg.solve(X.T @ (X * w[:, None]) + 1e-12 * np.eye(X.shape[1]), X.T @ (y - mu))
    return beta


@pytest.mark.parametrize("scale", SCALES)
def test_fold1_logistic_matches_numpy_irls(spark, request, scale):
    folder = request.getfixturevalue(scale)
    design = modelling.formula_design_matrix(spark, folder).collect()
    X = np.array([[1.0] + list(r.features) for r in design])
    y = np.array([r.label for r in design])
    separated = {j for j in range(1, X.shape[1]) if set(X[:, j]) <= {0.0, 1.0} and len(set(y[X[:, j] == 1])) <= 1}
    got = np.array([r.estimate for r in modelling.logreg_fold1_coefficients(spark, folder).collect()])
    beta, longer = _irls(X, y), _irls(X, y, iters=40)

    def loglik(b):
        eta = X @ b
        return float(np.sum(y * eta - np.logaddexp(0, eta)))

    if separated or np.max(np.abs(beta - longer)) > 1e-6:
        # no finite maximum: the fit must still reach the likelihood's supremum
        assert loglik(got) == pytest.approx(loglik(longer), abs=1e-3)
    else:
        assert list(got) == pytest.approx(list(beta), abs=1e-5)


@pytest.mark.parametrize("scale", SCALES)
def test_cross_validation_laws(spark, request, scale):
    folder = request.getfixturevalue(scale)
    cv = modelling.logreg_cross_validation(spark, folder).collect()
    assert sorted(r.resample for r in cv) == [f"Fold{i:02d}" for i in range(1, 11)]
    for r in cv:
        assert r.auc is None or 0.0 <= r.auc <= 1.0
    curves = modelling.cv_roc_curves(spark, folder).collect()
    for fold in {r.resample for r in curves}:
        pts = sorted((r.point, r.fpr, r.tpr) for r in curves if r.resample == fold)
        assert pts[0][1:] == (0.0, 0.0) and pts[-1][1:] == (1.0, 1.0)
        assert all(a[1] <= b[1] and a[2] <= b[2] for a, b in zip(pts, pts[1:]))
    mean = modelling.cv_mean_auc(spark, folder).first()
    aucs = [r.auc for r in cv if r.auc is not None]
    assert mean.folds == len(aucs)
    if aucs:
        assert mean.mean_auc == pytest.approx(sum(aucs) / len(aucs))


def test_design_matrix_blocks(spark, small):
    rows = modelling.formula_design_matrix(spark, small).collect()
    assert rows and all(len(r.features) == len(rows[0].features) for r in rows)
    indicator = [r.features[1:-1] for r in rows]
    assert all(set(v) <= {0.0, 1.0} for v in indicator)


def test_feature_table_columns(spark, small):
    df = profiles.profile_feature_table(spark, small)
    assert df.columns[-11:] == [
        "scaled_age", "ethnicity_asian", "ethnicity_middleeastern", "ethnicity_black", "ethnicity_nativeamerican",
        "ethnicity_indian", "ethnicity_pacificislander", "ethnicity_hispaniclatin", "ethnicity_white",
        "ethnicity_other", "essay_length",
    ]
    assert df.count() == profiles.training_rows(spark, small).count()


def test_mlp_auc_in_range(spark, small):
    r = modelling.mlp_fold1_auc(spark, small).first()
    assert r.auc is None or 0.0 <= r.auc <= 1.0


def test_income_by_location_adds_up(spark, small):
    overall = {r.column_name: r for r in profiles.describe_age_income(spark, small).collect()}["income"]
    rows = profiles.profile_income_by_location(spark, small).collect()
    assert sum(r["count"] for r in rows) == overall["count"]
    assert sum(r["mean"] * r["count"] for r in rows if r["count"]) / overall["count"] == pytest.approx(overall["mean"])
    assert all(r["stddev"] is None for r in rows if r["count"] < 2)


def test_copies_and_resent_files(spark, small):
    from collections import Counter

    raw = cars.cars(spark, small, ["batch_file", "test_id"]).collect()
    seen = Counter((r.batch_file, r.test_id) for r in raw)
    rows = cars.car_tests_dedup_counts(spark, small).collect()
    assert sum(r.n for r in rows) == len(raw)
    assert sum(r.copies for r in rows) == len(raw) - len(seen)
    assert sum(r.resent_rows for r in rows) == sum(f.endswith("_resent.csv") for f, _ in seen)
    assert sum(r.resent_files for r in rows) == len({f for f, _ in seen if f.endswith("_resent.csv")})


def test_mean_roc_curve_rises_to_one(spark, data_dir):
    rows = sorted(modelling.cv_mean_roc_curve(spark, f"{data_dir}/sf0.01").collect(), key=lambda r: r.step)
    assert [r.step for r in rows] == list(range(101)) and len({r.folds for r in rows}) == 1
    if rows[0].folds:
        tpr = [r.tpr_mean for r in rows]
        assert tpr[-1] == pytest.approx(1.0) and all(a <= b + 1e-9 for a, b in zip(tpr, tpr[1:]))


def test_kept_car_table_has_every_row_and_answers_follow_the_table(spark, small, tmp_dir):
    cars.mpg_linreg_cyl_label(spark, small)
    table = spark.read.parquet(f"{small}/car_tests.parquet")
    assert spark.table("cached_cars").count() == table.count()
    spark.catalog.uncacheTable("cached_cars")
    table.limit(400).write.parquet(f"{tmp_dir}/car_tests.parquet")
    before = cars.mpg_linreg_fit_stats(spark, tmp_dir).first().n
    table.write.mode("append").parquet(f"{tmp_dir}/car_tests.parquet")
    assert cars.mpg_linreg_fit_stats(spark, tmp_dir).first().n > before


def test_quality_on_both_sets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {r.data_set: r for r in modelling.test_set_evaluation(spark, folder).collect()}
    splits = Counter(r.split for r in profiles.profile_train_test_split(spark, folder).collect())
    assert {k: r.n_rows for k, r in found.items()} == splits
    assert all(0 < r.n_scored <= r.n_rows and 0 < r.accuracy <= 1 for r in found.values())
    assert found["training"].auc > 0.6
