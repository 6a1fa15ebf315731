import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statframe.operators.sampling import assign_folds, keyed_uniform, sample_rows, weighted_split


def test_split_is_keyed_complete_and_stable(spark):
    ids = spark.range(0, 5000).select(F.col("id").alias("k"))
    dup = ids.unionByName(ids.where(F.col("k") % 50 == 0))
    a = weighted_split(dup, "k", {"training": 0.8, "testing": 0.2}, 42)
    b = weighted_split(dup.repartition(13), "k", {"training": 0.8, "testing": 0.2}, 42)
    ra = sorted((r.k, r.split) for r in a.collect())
    rb = sorted((r.k, r.split) for r in b.collect())
    assert ra == rb
    assert len(ra) == dup.count()
    per_key = {}
    for k, s in ra:
        per_key.setdefault(k, set()).add(s)
    assert all(len(v) == 1 for v in per_key.values())
    n = len(ra)
    share = sum(1 for _, s in ra if s == "training") / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n) + 0.002


def test_folds_independent_of_split(spark):
    ids = spark.range(0, 20000).select(F.col("id").alias("k"))
    train = weighted_split(ids, "k", {"training": 0.8, "testing": 0.2}, 42).where("split = 'training'")
    folds = assign_folds(train, "k", 10, 42).groupBy("fold").count().collect()
    m = sum(r["count"] for r in folds)
    assert sorted(r.fold for r in folds) == list(range(1, 11))
    for r in folds:
        assert abs(r["count"] / m - 0.1) <= 3 * math.sqrt(0.09 / m) + 0.002


def test_keyed_uniform_range(spark):
    u = spark.range(0, 2000).select(keyed_uniform("id", 42).alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0.0 <= u[0] and u[1] < 1.0


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=60), st.integers(min_value=0, max_value=80))
def test_sample_rows_exact_size_and_submultiset(spark, rows, n):
    data = [(i % 7, float(i % 3)) for i in range(rows)]
    df = spark.createDataFrame(data, "a long, b double") if data else spark.createDataFrame([], "a long, b double")
    got = [tuple(r) for r in sample_rows(df, n, seed=1).collect()]
    assert len(got) == min(n, rows)
    pool = list(data)
    for r in got:
        pool.remove(r)


def test_sample_of_most_rows_and_of_few(spark):
    rows = spark.range(1000)
    for n in (0, 1, 5, 900, 1000, 2000):
        found = [r.id for r in sample_rows(rows, n, seed=9).collect()]
        assert len(found) == len(set(found)) == min(n, 1000)
