import numpy as np

from statframe.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_order_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((900, 24)) * rng.uniform(0.5, 2, (900, 1))).astype(np.float32)
    vectors[5] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=10, index_rows=400, query_rows=50).collect()
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for q in range(0, 900, 10):
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(abs(r.score - exact[q, r.vec_id]) < 1e-9 and r.vec_id != q for r in rows)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-exact[q, i], i))[:10]
        hits += len({r.vec_id for r in rows} & {*best})
    assert hits >= 0.9 * 900


def test_unusable_vectors_few_rows_and_empty_table(spark):
    rows = [
        (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (1, [2.0, 0.0]), (8, []), (9, [2.0, 0.0]),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(table, table.where("vec_id < 1"), k=5).collect())
    assert found == [(0, 1, 1, 2.0), (0, 2, 9, 2.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0
