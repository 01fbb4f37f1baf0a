from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenflow.llm import vector_search as vs


@pytest.mark.parametrize("blocks", [16, 10_000])
def test_equals_brute_force(spark, monkeypatch, blocks):
    """Ties, equal vectors, shorter and unusable ones, with one or many blocks."""
    monkeypatch.setattr(vs, "VECTOR_BLOCK", blocks)
    monkeypatch.setattr(vs, "QUERY_BLOCK", blocks)
    random = np.random.default_rng(3)
    vectors = [random.normal(0, 0.1, 8).tolist() for _ in range(150)] + [[0.5] * 8] * 30 + [[1e6, -1.0], [], [0.1]]
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    odd = [None, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [rows[3], (None, vectors[0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    table = table.select("vec_id", vs.whole_components(F.col("embedding")).alias("vector"))
    got = sorted(tuple(r) for r in vs.top_k(table, F.col("vec_id") % 10 == 0, k=5).collect())

    whole = np.zeros((len(vectors), 8), dtype=np.int64)
    for i, v in enumerate(vectors):
        whole[i, : len(v)] = np.floor(64 * np.array(v))
    expected = []
    for q in range(0, len(vectors), 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(vectors)) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == expected


def test_fewer_vectors_than_asked(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vs.top_k(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert vs.top_k(table.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert vs.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
