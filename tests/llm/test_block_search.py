"""Pruned search against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from biocatalog.llm import block_search as B
from biocatalog.llm.vectors import scaled

SCHEMA = "vec_id bigint, embedding array<float>, score int, row string"


def _expected(ids, x, is_query, count=10):
    out = []
    for q in np.flatnonzero(is_query):
        scores = x @ x[q]
        others = [(-int(scores[i]), ids[i]) for i in range(len(ids)) if i != q]
        out += [(ids[q], rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("portion_bytes", [32 << 20, 3000])
def test_best_vectors_are_those_of_all_pairs(spark, monkeypatch, portion_bytes):
    """Clusters, a vector repeated 90 times, repeated ids, and few queries a pass."""
    monkeypatch.setattr(B, "PORTION_BYTES", portion_bytes)
    monkeypatch.setattr(B, "RANGE_ROWS", 100)
    random = np.random.default_rng(2)
    points = np.repeat(random.standard_normal((8, 12)), 50, axis=0) + 0.1 * random.standard_normal((400, 12))
    points[100:190] = points[100]
    points = points.astype(np.float32)
    ids = [i if i < 395 else 7 for i in range(400)]
    rows = [(i, [float(c) for c in p], 1, "r") for i, p in zip(ids, points)]
    odd = [(500, None, 1, "r"), (600, [None] * 12, 1, "r"), (700, [float("nan")] * 12, 1, "r"), (800, [1.0], 1, "r"), (None, rows[0][1], 1, "r")]
    vectors = scaled(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), "vec_id", 1024)
    found = B.most_similar(vectors, F.col("vec_id") % 7 == 0).collect()
    x = np.floor(1024 * points.astype(float)).astype(np.int64)
    assert sorted(map(tuple, found)) == _expected(ids, x, np.array(ids) % 7 == 0)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1, "r"), (1, [3.0, -4.0], 1, "r")], SCHEMA)
    assert [tuple(r) for r in B.most_similar(scaled(table, "vec_id", 2), F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, -20), (1, 1, 0, -20)]
    assert B.most_similar(scaled(table.limit(0), "vec_id", 2), F.lit(True)).collect() == []
    assert B.most_similar(scaled(table, "vec_id", 2), F.lit(False)).collect() == []


def test_blocks_below_the_kth_score_are_not_scored():
    """One cluster lies along the query, the others far from it."""
    random = np.random.default_rng(4)
    centres = np.array([[1000 if i >> bit & 1 else -1000 for bit in range(4)] * 4 for i in range(16)])
    x = np.repeat(centres, 64, axis=0) + random.integers(-5, 5, (1024, 16))
    x = x[B.neighbours_together(x)]
    ids = np.arange(1024)
    documents = B._Range(ids.tobytes(), ids.tobytes(), x.tobytes(), 16)
    scored = []
    whole = documents.scores
    documents.scores = lambda places, query: scored.extend(places) or whole(places, query)
    none = np.zeros(0, np.int64)
    found = documents.search(x[0], 0, documents.bounds(x[:1])[0], (none, none), 10)
    assert list(found[0]) == sorted((x[1:] @ x[0]).tolist(), reverse=True)[:10]
    assert len(scored) == B.FIRST_BLOCKS * B.BLOCK_ROWS


def test_large_numbers_are_exact():
    x = np.array([[2**30, 1], [2**30, 3], [-(2**30), 5]])
    ids = np.arange(3)
    documents = B._Range(ids.tobytes(), ids.tobytes(), x.tobytes(), 2)
    assert documents.scores(ids, np.array([2**29, 1])).tolist() == [2**59 + 1, 2**59 + 3, 5 - 2**59]
    with pytest.raises(OverflowError):
        documents.scores(ids, np.array([2**40, 1]))
