"""Nearest neighbours by inner product: every query meets every vector, block by block.

Vectors and queries are dealt at random into blocks of bounded size. Each pair of
a query block and a vector block is one group: a matrix product finds the best
vectors of the block for each query, and the best of all blocks are merged. The
answer is exact at every table size, and a cluster of close vectors is spread over
all blocks like any others.

Embeddings in many dimensions lie almost equally far from each other. An index by
hashes would have to look at a large share of the table to find the true
neighbours, one row at a time, which costs more than the products do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Numbers in a block of vectors or queries at most, on average, and blocks of vectors at least.
BLOCK_NUMBERS = 4_000_000
BLOCKS = 24


def best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  wanted: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its number, and the ids and scores of its ``wanted`` best vectors."""
    step = max(1, BLOCK_NUMBERS // len(vectors))
    # Products of matrices round differently from row to row; what could be among the best is scored again.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), step):
        for q, rough in enumerate(queries[start:start + step] @ vectors.T, start):
            near = np.arange(len(vectors))
            if wanted < len(vectors):
                near = np.flatnonzero(~(rough < np.partition(rough, -wanted)[-wanted] - slack[q]))
            score = (vectors[near] * queries[q]).sum(1)
            best = np.lexsort((ids[near], -score))[:wanted]
            yield q, ids[near[best]], score[best]


def paired_blocks(vectors: DataFrame, queries: DataFrame, blocks: int, query_blocks: int) -> DataFrame:
    """``id, vector, query, block, query_block``: each query block beside each vector block."""
    def dealt(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (vectors.select("id", "vector", F.lit(False).alias("query"), dealt(blocks).alias("block"),
                           every(query_blocks).alias("query_block"))
            .union(queries.select("id", "vector", F.lit(True), every(blocks), dealt(query_blocks))))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors per query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Nearest first, ties to the smaller ``vec_id``. Vectors that are
    NULL, zero, or hold NULL or non-finite components take no part; all others
    have one dimension. Equal vectors are searched once, and only the ``k + 1``
    smallest ids among them can be neighbours, so hot vectors cost no more than others.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)) & ~F.isnan(x)) \
        & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"))
    equal = Window.partitionBy("vector").orderBy("vec_id")
    members = (rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)
               .drop("place"))
    asked = rows.where(is_query).groupBy("vector").agg(F.min("vec_id").alias("search_id"))
    size, questions = rows.agg(F.coalesce(F.sum(F.size("vector").cast("long")), F.lit(0)), F.coalesce(
        F.sum(F.when(is_query, F.size("vector").cast("long"))), F.lit(0))).first()

    def search(group: pd.DataFrame) -> pd.DataFrame:
        query = group["query"].to_numpy(bool)
        ids, found = group["id"].to_numpy(), []
        if query.any() and not query.all():
            matrix = np.array(group["vector"].tolist(), float)
            asking = ids[query]
            found = [(np.full(len(near), asking[q]), near, score) for q, near, score in best_in_block(
                matrix[query], matrix[~query], ids[~query], k + 1)]
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("search_id", "vec_id", "score"), columns)))

    hits = (paired_blocks(members.withColumnRenamed("vec_id", "id"),
                          asked.withColumnRenamed("search_id", "id"),
                          max(BLOCKS, math.ceil(size / BLOCK_NUMBERS)),
                          max(1, math.ceil(questions / BLOCK_NUMBERS)))
            .groupBy("block", "query_block")
            .applyInPandas(search, "search_id long, vec_id long, score double"))
    best = Window.partitionBy("search_id").orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    answers = (queries.join(asked, "vector").select("query_id", "search_id").join(hits, "search_id")
               .where("query_id != vec_id"))
    rank = Window.partitionBy("query_id").orderBy("place")
    return (answers.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth row of the ``embeddings`` table."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"),
                              F.col("vec_id") % 20 == 0)
