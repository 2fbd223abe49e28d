"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clearbook.llm import near_dedup
from clearbook.llm.near_dedup import (connected_components, drop_near_copies, near_duplicates,
                                      similarity_sketch)


def shingles(text, n):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split(" ")
    words = [w for w in " ".join(words).replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(texts, n, percent):
    sets, root = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))]


def edited_texts(seed=4):
    # Made-up words; copies of a few texts with more and more of them replaced.
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one", "One", "two words", "two  words", "É", "é", "tail " * 3_000]
    for base in range(4):
        text = rng.choices(words, k=rng.randrange(60, 200))
        for copy in range(40):
            new = [rng.choice(words) if rng.random() < copy / 900 else w for w in text]
            texts.append(" ".join(new))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("slice_size", [1_500, 10])
def test_groups_match_all_pairs(spark, monkeypatch, slice_size):
    monkeypatch.setattr(near_dedup, "SLICE", slice_size)
    texts = edited_texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates(documents, shingle=3, percent=85).collect()
    assert sorted(map(tuple, got)) == expected(texts, 3, 85)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 1_500).astype(np.uint64)
    a, b = similarity_sketch(pool[:1_000]), similarity_sketch(pool[500:])
    assert abs((a == b).mean() - 1 / 3) < 0.12
    assert (similarity_sketch(pool[:1]) != 2**64 - 1).all()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_dropping_keeps_columns_and_handles_odd_rows(spark):
    rows = [(1, "a b c d e f", 5), (2, "A b c d e f", None), (None, "a b c d e f", 1), (3, None, 1),
            (4, "", 1), (None, "unlike anything else", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3, 4]
    assert drop_near_copies(documents.limit(0)).count() == 0


def test_dropping_spares_other_texts_of_a_repeated_id(spark):
    rows = [(1, "a b c d e f", 5), (2, "a b c d e f", 5), (2, "nothing like the others at all", 5), (3, "A B c d e f", 5)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, gone int")).collect()
    assert {r.doc_id for r in kept} == {1, 2}
    assert "nothing like the others at all" in {r.text for r in kept}
