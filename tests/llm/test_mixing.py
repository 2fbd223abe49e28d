"""Token budgets and prefixes of the source mix, checked by hand and by recounting."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clearbook.llm.mixing import epoch_order, mix_sources, source_budgets


def budgets(spark, leaves, budget, weights=None, epochs=1):
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
    rows = source_budgets(table, F.lit(budget), weights or {}, epochs).collect()
    return {(r.domain, r.lang, r.source): round(r.budget, 6) for r in rows}


def test_shortage_goes_to_siblings_before_other_branches(spark):
    leaves = [("a", "en", "s", 10), ("a", "en", "t", 500), ("a", "de", "s", 500), ("b", "en", "s", 500)]
    # a and b get 200 each, en and de 100 each; s lacks 40 of its 50, which t supplies.
    assert budgets(spark, leaves, 400) == {
        ("a", "en", "s"): 10, ("a", "en", "t"): 90, ("a", "de", "s"): 100, ("b", "en", "s"): 200}
    # With t short as well, the language de steps in before domain b.
    leaves[1] = ("a", "en", "t", 20)
    assert budgets(spark, leaves, 400) == {
        ("a", "en", "s"): 10, ("a", "en", "t"): 20, ("a", "de", "s"): 170, ("b", "en", "s"): 200}


def test_weights_zero_weights_and_excess_budget(spark):
    leaves = [("a", "en", "s", 100), ("a", "en", "t", 100), ("a", "en", "u", 100)]
    got = budgets(spark, leaves, 90, {"source": {"s": 2.0, "u": 0.0}})
    assert got == {("a", "en", "s"): 60, ("a", "en", "t"): 30, ("a", "en", "u"): 0}
    assert set(budgets(spark, leaves, 1_000).values()) == {100}


@pytest.mark.parametrize("share,epochs", [(0.3, 1), (0.9, 2), (1.0, 1)])
def test_sources_deliver_their_budget_and_no_epoch_repeats_a_document(spark, share, epochs):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 30), rng.choice(["en", "de", None]),
             rng.choice(["hot", "hot", "hot", "s1", None]), 7) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    mix = mix_sources(documents, share=share, max_epochs=epochs).collect()
    assert len({(r.doc_id, r.epoch) for r in mix}) == len(mix)
    assert max(r.epoch for r in mix) <= epochs
    total = sum(r[1].count("w") for r in rows)
    used = sum(r.n_tokens for r in mix)
    assert share * total - 1 <= used <= share * total + 6 * 30
    counts = defaultdict(set)
    for r in mix:
        counts[r.lang, r.source, r.epoch].add(r.doc_id)
    for (lang, source, epoch), ids in counts.items():
        if epoch > 1:       # a second epoch starts only after the first is complete
            assert counts[lang, source, 1] == {r[0] for r in rows if (r[2], r[3]) == (lang, source)}
            assert ids <= counts[lang, source, 1]


@pytest.mark.parametrize("share", [0.4, 0.8])
def test_each_source_delivers_the_prefix_of_its_last_epoch(spark, share):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 9), "en", rng.choice(["a", "a", "b"])) for i in range(700)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = mix_sources(documents, share=share, max_epochs=2, seed=5).collect()
    places = {(r.doc_id, e): r[f"e{e}"] % 2**64 for r in documents.select("doc_id", *[
        epoch_order(5, F.lit(e), F.col("doc_id"), F.col("text")).alias(f"e{e}") for e in (1, 2)]).collect() for e in (1, 2)}
    budget = budgets(spark, [("short_form", "en", s, sum(r[1].count("w") for r in rows if r[3] == s)) for s in "ab"],
                     share * sum(r[1].count("w") for r in rows), epochs=2)
    for source in "ab":
        docs = [r for r in rows if r[3] == source]
        tokens = sum(r[1].count("w") for r in docs)
        rest = budget["short_form", "en", source]
        expected = set()
        for epoch in (1, 2):
            for doc in sorted(docs, key=lambda r: places[r[0], epoch]):
                if rest > 1e-6 * tokens:
                    expected.add((doc[0], epoch))
                    rest -= doc[1].count("w")
            if epoch == 1 and rest > 0:
                rest = budget["short_form", "en", source] - tokens
        assert {(r.doc_id, r.epoch) for r in mix if r.source == source} == expected


def test_empty_and_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, None, None, None), (1, "", "en", "s"), (1, "", "en", "s")], schema)
    assert mix_sources(odd, share=1.0).count() == 3
