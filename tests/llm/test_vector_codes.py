import math

import numpy as np

from usagegauge.llm import vector_codes


def codes_one_by_one(vectors, parts, entries, rounds):
    """Codebooks and codes in plain integers."""
    width = len(vectors[0]) // parts
    cut = [[tuple(math.floor(4096 * x) for x in v[p * width:(p + 1) * width]) for p in range(parts)] for v in vectors]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut[e][p] for e in range(min(entries, len(cut)))] for p in range(parts)]
    near = lambda v, p: min(range(len(books[p])), key=lambda e: (apart(v[p], books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            own = [near(v, p) for v in cut]
            books[p] = [tuple(sum(v[p][i] for v, o in zip(cut, own) if o == e) // own.count(e) for i in range(width))
                        if e in own else books[p][e] for e in range(len(books[p]))]
    codes = [[near(v, p) for p in range(parts)] for v in cut]
    return books, codes, [sum(apart(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]


def test_equals_plain_integers(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((300, 16)).astype(np.float32).tolist()
    vectors[7], vectors[9] = vectors[3], [0.0] * 16
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    odd = [(400, None, 0), (401, [None] * 16, 0), (402, [float("inf")] * 16, 0), (-1, [float("nan")] * 16, 0), (403, [1.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, error int").repartition(4)
    coded, codebooks = vector_codes.compress_vectors(df.drop("error"))
    books, codes, errors = codes_one_by_one(vectors, 8, 16, 6)
    assert codebooks.tolist() == [[list(e) for e in b] for b in books]
    found = coded.orderBy("vec_id").collect()
    assert [(r["vec_id"], r["codes"], r["error"]) for r in found] == list(zip(range(300), codes, errors))


def test_products_of_large_integers():
    random = np.random.default_rng(1)
    a, b = random.integers(-2**29, 2**29, (20, 8)), random.integers(-2**29, 2**29, (30, 8))
    assert (vector_codes.exact_products(a, b).astype(object) == a.astype(object) @ b.astype(object).T).all()


def test_few_and_huge_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, -1e30, 0.5]), (2, [0.0, 1.0, 2.0])], "vec_id long, embedding array<double>")
    coded, codebooks = vector_codes.compress_vectors(df)
    assert codebooks.shape == (8, 2, 1)
    assert [r["error"] for r in coded.collect()] == [0, 0]


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(df)[0].count() == 0
