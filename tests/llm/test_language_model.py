"""Text probabilities: baseline by hand, and what makes the model a distribution."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearbook.llm import language_model
from clearbook.llm.language_model import SYMBOLS, resolve_escapes, score_texts


def test_every_context_predicts_something_for_certain():
    rng = np.random.default_rng(1)
    counts = np.zeros(SYMBOLS**4)
    counts[rng.integers(0, SYMBOLS**4, 5_000)] = rng.integers(1, 9, 5_000)
    counts[:SYMBOLS] = 1                       # a context after which every symbol was seen
    chance = 10.0 ** resolve_escapes(counts).reshape(-1, SYMBOLS)
    assert np.allclose(chance.sum(1), 1, atol=1e-4)


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_scores_against_counts_by_hand(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(2)
    words = ["stone", "Stone", "river", "under", "a", "é", "quiet"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "zebra \n\t xylophone"), (None, "river")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = {r.doc_id: r for r in score_texts(documents, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False)))
           .collect()}
    fold = {i: [w.lower() if w.isascii() else w for w in (t or "").split()] + ["\n"] for i, t in rows}
    counts = Counter(w for i, ws in fold.items() if i is None or i % 3 != 1 for w in ws)
    total = sum(counts.values())
    assert set(got) == set(fold)
    for i, ws in fold.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert abs(got[i].base_score - base) < 1e-6
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].score < 0
    assert got[1].score / got[1].n_tokens > got[202].score / got[202].n_tokens
    assert score_texts(documents.limit(0), F.lit(False)).count() == 0


def test_rare_bytes_are_predicted_from_their_context(spark):
    common = " ".join("".join(chr(c) for c in range(33, 127)) for _ in range(3))
    texts = [common] * 3 + ["x\u00e9"] * 9 + ["y\u00e8"] * 9 + ["\u00e9m"] * 9 + ["\u00e8n"] * 9
    asked = ["x\u00e9", "x\u00e8", "y\u00e8", "y\u00e9", "\u00e9m", "\u00e9n", "\u00e8n", "\u00e8m"]
    documents = spark.createDataFrame(list(enumerate(asked + texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(documents, F.col("doc_id") < len(asked)).collect()}
    assert all(score[i] > score[i + 1] + 0.5 for i in range(0, len(asked), 2))


def test_every_byte_has_symbols_of_its_own():
    symbols = language_model.byte_symbols(np.arange(256))
    assert len({tuple(pair) for pair in symbols.tolist()}) == 256
    assert symbols.max() < language_model.END and ((symbols[:, 0] < language_model.LEADS) == (symbols[:, 1] < 0)).all()


def test_rows_of_one_id_are_scored_by_themselves(spark):
    texts = ["a b", "a b", "c d e", None, "a"]
    documents = spark.createDataFrame([(i, t) for i, t in zip((None, 1, 1, None, 2), texts)], "doc_id long, text string")
    got = score_texts(documents, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 3), (1, 3), (1, 4), (2, 2)]
    assert len({r.score for r in got if r.n_tokens == 3}) == 1
