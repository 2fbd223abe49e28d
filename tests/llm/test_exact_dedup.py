"""Exact duplicates against a dictionary of texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from clearbook.llm.exact_dedup import drop_exact_copies, exact_duplicates

TEXTS = ["Same", "same", "SAME", None, "", "é", "É", "other", "x" * 100_000, "X" * 100_000] + ["hot"] * 200


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault("".join(c.lower() if c < "\x80" else c for c in text or ""), []).append(i)
    return sorted((i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids)


def test_largest_id_of_equal_texts_stays(spark):
    rows = list(enumerate(TEXTS))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = exact_duplicates(documents, salts=3).drop("digest").collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_colliding_digests_never_join_different_texts(spark):
    rows = list(enumerate(TEXTS))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    weak = exact_duplicates(documents, digest=lambda text: F.length(text) % 3)
    assert sorted(map(tuple, weak.drop("digest").collect())) == expected(rows)


def test_dropping_copies_keeps_all_columns_and_one_row(spark):
    rows = [(1, "a", "x"), (2, "A", "y"), (2, "A", "y"), (None, "a", "z"), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = drop_exact_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "A", "y"), (3, None, None)]


def test_no_distinct_text_is_lost(spark):
    for rows in ([(None, "a"), (None, "b"), (None, "c"), (None, "C")], [(1, "x"), (1, "y")],
                 [(1, "a"), (2, "A"), (1, "unique text")]):
        documents = spark.createDataFrame([(*r, True, 1) for r in rows], "doc_id long, text string, gone boolean, row int")
        kept = drop_exact_copies(documents)
        assert kept.columns == documents.columns
        assert sorted(r.text.lower() for r in kept.collect()) == sorted({t.lower() for _, t in rows})


def test_empty_table(spark):
    assert drop_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
