import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import vector_search


def by_hand(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_results_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 60, (6, 12))
    vectors = {i: ((centres[i % 6] + rng.normal(0, 9, 12)).astype(int) * scale).tolist() for i in range(500)}
    for i in range(100, 250):
        vectors[i] = vectors[100]
    rows = [(i, v, 0) for i, v in vectors.items()] + [(900, None, 0), (901, [1, None], 0), (None, [1, 2], 0)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>, ring int")
    got = vector_search.nearest(docs, F.col("vec_id") % 7 == 0)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(vectors, [i for i in vectors if i % 7 == 0], 5)


def test_bounds_hold_and_leave_rings_out():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(c, 1, (200, 4)) for c in (-40, 0, 40)])
    pivots = vector_search.choose_pivots(x, 3)
    far = vector_search._distances(x, pivots)
    near = far.argmin(axis=1)
    rings = {"pivot": np.arange(3), "inner": np.array([far[near == p, p].min() for p in range(3)]),
             "outer": np.array([far[near == p, p].max() for p in range(3)]),
             "norm": np.array([np.sqrt((x[near == p] ** 2).sum(axis=1)).max() for p in range(3)])}
    limit = vector_search.bounds(x, pivots, rings)
    for p in range(3):
        assert (x @ x[near == p].T <= limit[:, p:p + 1]).all()
    assert (limit.min(axis=1) < (x ** 2).sum(axis=1)).mean() > 0.5


def test_few_or_no_vectors(spark):
    docs = spark.createDataFrame([(0, [3, 4]), (1, [1])], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in vector_search.nearest(docs, F.lit(True)).collect())
    assert got == [(0, 1, 1, 3), (1, 1, 0, 3)]
    assert vector_search.nearest(docs.limit(0), F.lit(True)).count() == 0


def test_groups_hold_a_bounded_number_of_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 50)
    chosen = spark.range(1000).select(F.col("id").alias("query"), F.array("id").alias("vector"), F.lit(3).alias("ring"))
    index = spark.range(60).select(F.array("id").alias("vector"), F.array("id").alias("ids"), (F.col("id") % 2 + 3).cast("int").alias("ring"))
    groups = (vector_search._deal(chosen, index, F.lit(2)).groupBy("ring", "block", "part")
              .agg(F.count("query").alias("asks"), F.count("ids").alias("stored")).collect())
    assert {(r.ring, r.block, r.part) for r in groups} == {(3, b, p) for b in range(2) for p in range(20)}
    assert max(r.asks for r in groups) < 100 and sum(r.asks for r in groups) == 2 * 1000
    assert sum(r.stored for r in groups) == 20 * 30
