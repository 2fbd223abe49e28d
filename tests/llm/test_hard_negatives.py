"""Mined negatives against plain multiplication of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clearbook.llm import hard_negatives as mining


def brute(rows):
    points = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in points:
        if anchor % 100:
            continue
        scored = sorted(((-sum(map(int.__mul__, vector, v)), i, other == label)
                         for i, other, v in points if i != anchor))
        for p_score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -s) for s, i, same in scored if not same and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            out += [(anchor, positive, rank, i, -p_score, s) for rank, (i, s) in enumerate(fits[:10], 1)]
    return sorted(out)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 20), st.integers(0, 40), st.integers(0, 2**32 - 1))
def test_looked_up_scores_are_inner_products(width, bits, seed):
    rng = np.random.default_rng(seed)
    anchors, rows = (rng.integers(-2**b, 2**b, (n, width)) for n, b in ((5, 8), (7, bits)))
    assert (mining.scores(mining.subset_sums(anchors), mining.bit_planes(rows)) == rows @ anchors.T).all()


@pytest.mark.parametrize("chunk", [8_000_000, 60])
def test_equals_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(mining, "CHUNK_NUMBERS", chunk)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12)) / 3
    rows = [(i, (centres[i % 4] + rng.normal(size=12) / 8).tolist(), int(rng.integers(5))) for i in range(1_200)]
    rows += [(i, rows[8][1], i % 3) for i in range(1_200, 1_260)]          # copies tie
    rows += [(1_300, None, 1), (1_400, [math.nan] * 12, 1), (1_500, [None] * 12, 1), (1_600, rows[0][1], None),
             (None, rows[0][1], 1), (1_700, [0.0] * 12, 77), (1_800, rows[1][1], 78)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = mining.hard_negatives(table.repartition(6), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_empty_and_single(spark):
    table = spark.createDataFrame([(0, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert mining.hard_negatives(table, F.col("vec_id") % 100 == 0).count() == 0
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
