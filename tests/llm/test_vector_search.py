"""Results against scoring every vector, with ties, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from legwise.llm import vector_search as v

SCHEMA = "vec_id long, embedding array<float>"


def test_matches_scoring_every_vector(spark, monkeypatch):
    monkeypatch.setattr(v, "SHELF_VECTORS", 150)
    monkeypatch.setattr(v, "BATCH_QUERIES", 20)
    monkeypatch.setattr(v, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:180] = vectors[100]  # many ties
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], SCHEMA)
    got = [tuple(r) for r in v.top_k(table, F.col("vec_id") % 5 == 0, 7).orderBy("query_id", "rank").collect()]
    whole, want = np.floor(64 * vectors.astype(float)).astype(int), []
    for q in range(0, 400, 5):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert got == want


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [nan, 1.0]), (3, [1.0, None]), (4, [float("inf"), 0.0]), (None, [1.0, 1.0]),
            (5, [1.0]), (6, []), (7, [-1.0, 0.5])]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    found = v.top_k(table, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(5, 4096), (6, 0), (7, 0)]
    assert v.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
