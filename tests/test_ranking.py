import random

import pytest

from statframe.operators.ranking import auc_score, roc_curve, threshold_metrics
from statframe.plans.modelling import CURVE_STEPS, fold_results


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def brute_roc(pairs):
    P = sum(1 for _, y in pairs if y == 1)
    N = len(pairs) - P
    pts = [(0.0, 0.0)]
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, y in pairs if y == 1 and s >= t)
        fp = sum(1 for s, y in pairs if y == 0 and s >= t)
        pts.append((fp / N, tp / P))
    return pts


def test_exact_roc_and_auc_with_ties(spark):
    rnd = random.Random(5)
    pairs = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(700)]
    df = spark.createDataFrame(pairs, "score double, label int")
    pts = [(r.fpr, r.tpr) for r in roc_curve(df).orderBy("point").collect()]
    expected = brute_roc(pairs)
    assert len(pts) == len(expected)
    for (fx, tx), (fe, te) in zip(pts, expected):
        assert fx == pytest.approx(fe) and tx == pytest.approx(te)
    auc = auc_score(df).first().auc
    assert auc == pytest.approx(brute_auc(pairs))
    trap = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert auc == pytest.approx(trap)


def test_roc_by_group_perfect_reversed_and_one_class(spark):
    rows = [("perfect", float(i), int(i >= 5)) for i in range(10)]
    rows += [("reversed", float(i), int(i < 5)) for i in range(10)]
    rows += [("one", float(i), 1) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    auc = {r.g: r.auc for r in auc_score(df, by=["g"]).collect()}
    assert auc == {"perfect": 1.0, "reversed": 0.0, "one": None}
    roc = roc_curve(df, by=["g"]).collect()
    assert {r.g for r in roc} == {"perfect", "reversed"}
    last = max((r for r in roc if r.g == "perfect"), key=lambda r: r.point)
    assert (last.fpr, last.tpr) == (1.0, 1.0)


def test_threshold_metrics(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (1, 1)], "prediction int, label int")
    m = threshold_metrics(df).first()
    assert (m.n, m.accuracy, m.precision, m.recall) == (5, 0.6, pytest.approx(2 / 3), pytest.approx(2 / 3))
    none = threshold_metrics(spark.createDataFrame([(0, 0)], "prediction int, label int")).first()
    assert none.precision is None and none.recall is None and none.f1 is None


def test_auc_of_nothing_is_one_row(spark):
    found = auc_score(spark.createDataFrame([], "score double, label int")).collect()
    assert [(r.n_scored, r.auc) for r in found] == [(0, None)]


def test_fold_results_keep_every_steps_neighbours(spark):
    """Made-up scores: the mean curve from the nested points equals one from all points."""
    rng = random.Random(7)
    rows = []
    for fold in range(1, 4):
        for _ in range(400 * fold):
            label = int(rng.random() < 0.3)
            rows.append((fold, round(rng.gauss(label, 1.0), rng.choice([1, 6])), label))
    scores = spark.createDataFrame([*rows, (4, 0.5, 1)], "fold int, probability double, label int")
    results = {r.fold: r for r in fold_results(scores).collect()}
    assert sorted(results) == [1, 2, 3]
    curves = {}
    for r in roc_curve(scores, "probability", "label", by=["fold"]).collect():
        curves.setdefault(r.fold, []).append((r.fpr, r.tpr))
    for fold, points in curves.items():
        nested = [(p.fpr, p.low, p.high) for p in results[fold].curve]
        assert nested == sorted(nested) and len(nested) <= 2 * (CURVE_STEPS + 1)
        for step in range(CURVE_STEPS + 1):
            at = step / CURVE_STEPS
            assert max(p for p in nested if p[0] <= at)[::2] == max(p for p in points if p[0] <= at)
            assert min(p for p in nested if p[0] >= at)[:2] == min(p for p in points if p[0] >= at)
        positive = [s for f, s, y in rows if f == fold and y]
        negative = [s for f, s, y in rows if f == fold and not y]
        wins = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
        assert abs(results[fold].auc - wins / len(positive) / len(negative)) < 1e-12
