import numpy as np
from pyspark.sql import functions as F

from usagegauge.llm import neighbours


def test_the_curve_visits_every_cell_next_to_the_last():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_recall_against_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((1500, 12))
    vectors[5] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2001, [0.0] * 12, 0), (2002, [float("nan")] * 12, 0), (2003, [1.0], 0), (0, rows[0][1], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_neighbours(df, F.col("id") % 20 == 0, k=10, block_vectors=100).toPandas()
    hits = 0
    for q in range(0, 1500, 20):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        own = found[found["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], products[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.argsort(-products)[:10].tolist()))
    assert hits >= 0.9 * 750


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(df, F.col("id") % 20 == 0).count() == 0


def test_vectors_below_a_known_bound_are_not_reported():
    vectors = np.random.default_rng(3).standard_normal((300, 6))
    ids = np.arange(300)
    best = neighbours._best(ids[:5], vectors[:5], ids, vectors, 10)
    bounds = best["scores"].map(lambda s: s[3]).to_numpy()  # the fourth best of each query
    found = neighbours._best(ids[:5], vectors[:5], ids, vectors, 10, bounds)
    assert [f.tolist() for f in found["ids"]] == [b[:4].tolist() for b in best["ids"]]
