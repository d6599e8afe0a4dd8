"""Vector searches against brute force, on small made-up vectors."""

import numpy as np

from estatetrack.llm import hilbert_neighbours, inner_products


def _table(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)


def test_searches_equal_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = np.round(random.normal(size=(300, 8)) * 20)
    vectors[50:60] = vectors[0]  # repeated rows tie
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = _table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd)
    asked = table.where("id % 20 = 0")
    found = {}
    for r in inner_products.largest_products(asked, table, k=5, head_rows=40).collect():
        found[r.query_id, r.rank] = (r.vec_id, r.score)
    for q in range(0, 300, 20):
        products = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -products)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, products[i]) for i in order]
    hits = 0
    for r in hilbert_neighbours.nearest(asked, table, k=5).collect():
        away = np.linalg.norm(vectors - vectors[r.query_id], axis=1)
        away[r.query_id] = np.inf
        hits += r.vec_id in np.lexsort((np.arange(300), away))[:5]
    assert hits >= 0.9 * 15 * 5


def test_recall_with_the_usual_settings(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    table = _table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    hits = 0
    for r in hilbert_neighbours.nearest(table.where("id % 40 = 0"), table).collect():
        away = np.linalg.norm(vectors - vectors[r.query_id], axis=1)
        away[r.query_id] = np.inf
        hits += r.score <= np.sort(away)[9] + 1e-9
    assert hits >= 0.9 * 100 * 10


def test_few_or_no_rows(spark):
    one = _table(spark, [(0, [1.0, 2.0]), (20, [0.0, 1.0])])
    assert inner_products.largest_products(one, one).count() == 2
    assert hilbert_neighbours.nearest(one, one).count() == 2
    none = one.where("false")
    assert inner_products.largest_products(none, none).count() == hilbert_neighbours.nearest(none, none).count() == 0
