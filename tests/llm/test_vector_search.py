import math

import numpy as np

from swapkit.llm import vector_search
from swapkit.llm.vector_search import top_inner_products


def expected(rows, is_query, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, usable):
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_matches_a_comparison_with_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    rows += [(2000, None), (2010, [1.0, None, 2.0, 3.0]), (2020, [math.nan] * 4), (2030, [math.inf, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = top_inner_products(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0, 10)


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (100, [2.0]), (3, [-1.0])], "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
    assert [(r.query_id, r.vec_id) for r in found.orderBy("query_id", "rank").collect()] == [(0, 100), (0, 3), (100, 0), (100, 3)]
    empty = vectors.limit(0)
    assert top_inner_products(empty, empty).isEmpty()
