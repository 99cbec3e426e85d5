"""Exact search against scoring all pairs."""

import numpy as np
import pytest

from brandpulse.llm import vector_search


@pytest.mark.parametrize("scale, shard_rows", [(8, 64), (8, 8192), (1 << 22, 100)])
def test_same_as_all_pairs(spark, scale, shard_rows):
    rng = np.random.default_rng(3)
    rows = [[int(x) for x in rng.normal(0, scale, 16)] for _ in range(300)]
    rows[40:90] = [rows[40]] * 50  # ties
    rows[7], rows[8], rows[9] = [0] * 16, [5], []
    table = [(i * 3 - 50, r, "x") for i, r in enumerate(rows)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = {}
    for q, a, _ in table:
        if q % 5 == 0:
            for rank, (s, i) in enumerate(sorted((-score(a, b), i) for i, b, _ in table if i != q)[:20], 1):
                expected[q, rank] = (i, -s)
    vectors = spark.createDataFrame([*table, (None, [1], "x"), (9999, None, "x")], "vec_id long, vector array<long>, score string")
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 5 = 0"), shard_rows=shard_rows)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()} == expected


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_inner_products(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert vector_search.top_inner_products(vectors.limit(0), vectors).count() == 0
    assert vector_search.top_inner_products(vectors, vectors.limit(0)).count() == 0
