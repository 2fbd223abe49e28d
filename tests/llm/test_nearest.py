"""Neighbours against a brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clearbook.llm.nearest import nearest_neighbours, paired_blocks


def brute(vectors, query, k=20):
    scores = {i: float(np.dot(v, vectors[query])) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 24))
    points = {i: (centres[i % 8] + 0.6 * rng.normal(size=24)) * rng.uniform(0.5, 2) for i in range(3_000)}
    points[0] *= 10 / np.linalg.norm(points[0]) * 3
    points |= {i: points[0] for i in range(3_000, 3_400)}           # a hot vector
    odd = [(5_000, None), (5_020, [0.0] * 24), (5_040, [float("nan")] * 24), (5_060, [None] * 24),
           (None, [1.0] * 24), (5_080, [float("inf")] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in points.items()] + odd,
                                  "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - float(np.dot(points[r.query_id], points[r.vec_id]))) < 1e-9
    assert set(found) == {i for i in points if i % 20 == 0}
    recall = np.mean([len(set(found[q]) & set(brute(points, q))) / 20 for q in found])
    assert recall == 1
    assert found[0] == list(range(3_000, 3_020))
    assert found[3_000] == [0, *range(3_001, 3_020)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [0.0, 1.0])],
                                  "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in rows) == [
        (0, 1, 1), (0, 2, 20), (20, 1, 1), (20, 2, 0)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_true_neighbours_are_found_in_a_large_table(spark):
    points = np.random.default_rng(7).normal(size=(60_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(60_000), "embedding": points.tolist()}),
                                  "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 1_500 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 60_000, 1_500))
    for query, got in found.items():
        scores = points @ points[query]
        scores[query] = -2
        assert got == np.argsort(-scores)[:20].tolist()


def test_a_cluster_of_close_vectors_is_spread_over_all_blocks(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(6_000, 16))
    points[::3] = points[0] + 1e-6 * rng.normal(size=(2_000, 16))
    table = spark.createDataFrame(pd.DataFrame({"id": range(6_000), "vector": points.tolist()}),
                                  "id long, vector array<double>")
    groups = (paired_blocks(table, table.where("id % 20 = 0"), 10, 3).groupBy("block", "query_block")
              .agg(F.count_if(~F.col("query")).alias("vectors"), F.count_if("query").alias("queries"))
              .collect())
    assert len(groups) == 30
    assert max(g.vectors for g in groups) < 750 and max(g.queries for g in groups) < 150
