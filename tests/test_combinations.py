"""Combinations of untagged documents against trying every subset."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

from clearbook.operators.combinations import fewest_documents

SCHEMA = "merchant_account string, order_ref string, open_amount decimal(38,2), transaction_id long, " \
         "worth decimal(38,2), known long"


def brute(target, documents):
    for size in range(1, 5):
        hits = [sorted(i for i, _ in some) for some in itertools.combinations(documents, size)
                if sum(w for _, w in some) == target]
        if hits:
            return min(hits)
    return None


def test_fewest_documents_against_all_subsets(spark):
    rng = random.Random(4)
    rows, expected = [], {}
    for order in range(150):
        documents = [(rng.randrange(10**6), Decimal(rng.choice([-7, 3, 11, 20, 45, 45, 81, 160]))) for _ in
                     range(rng.randrange(1, 8))]
        documents = list(dict(documents).items())
        target = Decimal(rng.randrange(1, 250))
        rows += [("M", f"OR{order}", target, i, w, len(documents)) for i, w in documents]
        ids = brute(target, documents)
        if ids:
            expected[f"OR{order}"] = (target, len(ids), ids)
    assert {n for _, n, _ in expected.values()} == {1, 2, 3, 4}
    got = fewest_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.order_ref: (r.open_amount, r.documents, r.transaction_ids) for r in got} == expected
    assert len(got) == len(expected)


def test_no_candidates(spark):
    assert fewest_documents(spark.createDataFrame([], SCHEMA)).count() == 0
