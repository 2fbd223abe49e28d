"""Ledger corrections against a difference-by-difference assignment in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from clearbook.operators.corrections import assign_documents
from clearbook.plans.corrections import ledger_correction_run
from clearbook.plans.ledger_checks import ALL_BATCHES_DIFFERENCES_SQL

CAUSES = ["unbatched", "credit_note", "untagged"]


def one_by_one(differences, documents):
    """Difference (merchant, batch, order, date) -> document, chosen strictly in turn."""
    offers, taken = defaultdict(list), {}
    for doc in documents:
        offers[doc[2]].append(doc)
    for merchant, batch, ref, day, amount in sorted(
            differences, key=lambda d: (d[3] is None, d[3] or dt.date.min, d[0], d[1])):
        fits = [(CAUSES.index(cause), t) for t, m, _, date, cause, base, foreign in offers[ref]
                if t not in taken.values() and amount == (base if merchant == "KestrelAmericasUSD" else foreign)
                and (cause != "unbatched" or (m == merchant and day is not None and date == day))]
        if fits:
            taken[merchant, batch, ref, day] = min(fits)[1]
    return taken


def test_contested_documents_go_to_the_first_in_turn(spark):
    """Documents worth one amount to the dollar account and another to the rest, wanted by both."""
    days = [dt.date(2020, 1, d) for d in range(1, 9)]
    usd, eur = "KestrelAmericasUSD", "KestrelEUR"
    differences = [(m, 7, "OR1", days[i], Decimal(a)) for i, (m, a) in enumerate(
        [(eur, 10), (usd, 12), (usd, 12), (eur, 10), (usd, 12), (eur, 10), (eur, 10)])]
    differences += [(eur, 8, "OR1", days[0], Decimal(10)), (eur, 8, "OR2", None, Decimal(5)),
                    (eur, 9, "OR2", days[1], Decimal(5))]
    documents = [(i, None, "OR1", None, "untagged", Decimal(12), Decimal(10)) for i in (1, 2, 3, 4)]
    documents += [(5, None, "OR1", None, "credit_note", Decimal(12), Decimal(11)),
                  (6, None, "OR1", None, "credit_note", Decimal(13), Decimal(10)),
                  (7, eur, "OR1", days[0], "unbatched", Decimal(1), Decimal(10)),
                  (8, None, "OR2", None, "untagged", None, Decimal(5))]
    rows = spark.createDataFrame(
        [(*d[:4], d[4], None) for d in differences],
        "merchant_account string, batch_number int, settlement_ref string, settlement_date date, "
        "settlement_amount decimal(28,2), ledger_amount decimal(28,2)")
    offered = spark.createDataFrame(
        documents, "transaction_id long, merchant_account string, settlement_ref string, "
        "settlement_date date, cause string, base decimal(38,2), foreign decimal(38,2)")
    got = {tuple(r)[:4]: r.transaction_id for r in assign_documents(rows, offered).collect()}
    assert got == one_by_one(differences, documents)
    assert len(got) == 8
