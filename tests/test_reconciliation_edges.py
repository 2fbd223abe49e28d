"""Hand-built edge cases of the batch reports: truncation, NULLs, repeats, case."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from clearbook.operators import ledger as L
from clearbook.operators import reconcile as R
from clearbook.sources.schemas import (LEDGER_ACCOUNTS, LEDGER_DOCS, LEDGER_LINES,
                                       SETTLEMENT_LINES, SUBSIDIARIES)

M, B = "KestrelEUR", 7
D0 = dt.date(2020, 1, 6)
SCOPE = L.Scope(M, B)


def _settle(ref, gross, day=D0, merchant=M, batch=B, psp=None):
    g = None if gross is None else Decimal(gross)
    return (psp or f"p-{ref}-{gross}-{day}", merchant, batch, ref, day, None, "Settled", "EUR", g,
            "card", None, "f.csv", dt.datetime(2020, 1, 8))


class Ledger:
    """Builds made-up ledger documents and lines for one test."""

    def __init__(self):
        self.docs, self.lines = [], []
        self.next_id = 1

    def doc(self, ref, day, postings, state="tagged", kind="Payment", merchant=M, batch=B):
        tid = self.next_id
        self.next_id += 1
        m, b = {"tagged": (merchant, batch), "unbatched": (merchant, None),
                "untagged": (None, None)}[state]
        self.docs.append((tid, ref, day, kind, b, m, "EUR", None, dt.datetime(2020, 1, 9)))
        for i, (account, value) in enumerate(postings, start=1):
            v = None if value is None else Decimal(value)
            self.lines.append((tid, i, account, 1, v, v))
        return tid

    def frames(self, spark):
        accounts = spark.createDataFrame(
            [(1, 315700, "clearing", "asset"), (2, 315710, "clearing", "asset"),
             (6, 311000, "holding", "asset"), (9, 120000, "receivables", "asset")],
            LEDGER_ACCOUNTS)
        subs = spark.createDataFrame([(1, "Kestrel EU", "EUR", 1)], SUBSIDIARIES)
        return L.enrich_ledger(spark.createDataFrame(self.lines, LEDGER_LINES),
                               spark.createDataFrame(self.docs, LEDGER_DOCS), accounts, subs)


def _settlements(spark, rows):
    return spark.createDataFrame(rows, SETTLEMENT_LINES)


def test_only_the_ledger_side_is_truncated(spark):
    led = Ledger()
    led.doc("A", D0, [(1, "100.60")])
    led.doc("B", D0, [(1, "100.60")])
    s = _settlements(spark, [_settle("A", "100.00"), _settle("B", "100.60")])
    ledger = led.frames(spark)
    truncated = {r.settlement_ref for r in R.amount_mismatches(s, ledger, SCOPE).collect()}
    exact = {r.settlement_ref for r in R.amount_mismatches(s, ledger, SCOPE, truncate=False).collect()}
    assert truncated == {"B"} and exact == {"A"}


def test_truncation_toward_zero_and_wide_totals(spark):
    led = Ledger()
    led.doc("N", D0, [(1, "-10.60")])
    led.doc("H", D0, [(1, "0.60"), (2, "0.60")])
    led.doc("W", D0, [(1, "3000000000.00")])
    got = {r.order_ref: r.amount for r in L.ledger_totals(led.frames(spark), SCOPE).collect()}
    assert got == {"N": -10, "H": 1, "W": 3000000000}


def test_null_keys_and_amounts_in_the_comparisons(spark):
    led = Ledger()
    led.doc(None, D0, [(1, "5.00")])
    led.doc("LONLY", D0, [(1, None)])
    led.doc("FACE", D0, [(1, "8.00")])
    s = _settlements(spark, [_settle(None, "5.00"), _settle("FACE", None)])
    ledger = led.frames(spark)
    full = R.compare_full(s, ledger, SCOPE).collect()
    unmatched_nulls = [r for r in full if r.settlement_ref is None and r.ledger_ref is None]
    assert len(unmatched_nulls) == 2
    rows = R.mismatched_or_missing(s, ledger, SCOPE).collect()
    mm = {(r.settlement_ref, r.ledger_ref) for r in rows}
    # Ledger-only key with a NULL total survives; the NULL settlement total facing 8 does not.
    assert (None, "LONLY") in mm and ("FACE", "FACE") not in mm
    # The settlement side of the NULL reference has no ledger total and stays; the
    # ledger side of it has a total and drops.
    nulls = [r for r in rows if r.settlement_ref is None and r.ledger_ref is None]
    assert [(r.settlement_amount, r.ledger_amount) for r in nulls] == [(Decimal("5.00"), None)]


def test_multiplicity_of_untagged_postings_per_mismatched_date(spark):
    d1 = D0 + dt.timedelta(days=1)
    led = Ledger()
    led.doc("X", D0, [(1, "90.00")])
    led.doc("X", d1, [(1, "40.00")])
    untagged = led.doc("X", D0 + dt.timedelta(days=4), [(6, "2.00")], state="untagged")
    led.doc("X", None, [(6, "3.00")], state="untagged")
    s = _settlements(spark, [_settle("X", "100.00"), _settle("X", "50.00", day=d1)])
    ledger = led.frames(spark)
    rows = R.trace_mismatches(s, ledger, SCOPE).collect()
    assert [r.transaction_id for r in rows] == [untagged, untagged]
    assert [r.transaction_id for r in R.trace_mismatches(s, ledger, SCOPE, dedupe=True).collect()] \
        == [untagged]
    raw = R.untagged_lines_for_orders(s, ledger, SCOPE).collect()
    assert len(raw) == 2 and any(r.tran_date is None for r in raw)


def test_equal_totals_with_an_untagged_posting_trace_nothing(spark):
    led = Ledger()
    led.doc("E", D0, [(1, "100.60")])
    led.doc("E", D0, [(6, "1.00")], state="untagged")
    s = _settlements(spark, [_settle("E", "100.60")])
    ledger = led.frames(spark)
    assert [r.settlement_ref for r in R.amount_mismatches(s, ledger, SCOPE).collect()] == ["E"]
    assert R.trace_mismatches(s, ledger, SCOPE).count() == 0


def test_split_payment_is_flagged_line_by_line(spark):
    led = Ledger()
    led.doc("S", D0, [(1, "60.00"), (2, "40.00")])
    s = _settlements(spark, [_settle("S", "100.00"), _settle("S", "100.00", psp="again")])
    ledger = led.frames(spark)
    assert R.amount_mismatches(s, ledger, SCOPE, truncate=False).count() == 1
    # Two settlement lines, each paired with two differing ledger lines.
    assert R.line_discrepancies(s, ledger, SCOPE).count() == 4


def test_null_gross_differs_only_from_a_null_measure(spark):
    led = Ledger()
    led.doc("K", D0, [(1, "10.00"), (2, "20.00")])
    led.doc("N", D0, [(1, None), (2, None), (1, "5.00")])
    s = _settlements(spark, [_settle("K", None), _settle("N", None), _settle("none", None),
                             _settle("N", "5.00")])
    got = [(r.order_ref, r.amount) for r in R.line_discrepancies(s, led.frames(spark), SCOPE).collect()]
    assert sorted(got, key=str) == sorted(
        [("N", None)] * 2 + [("none", None)] + [("N", Decimal("5.00"))] * 2, key=str)


def test_refund_with_cents_never_matches_a_truncated_credit_note(spark):
    led = Ledger()
    led.doc("R", D0, [(1, "30.00")])
    led.doc("R", D0 + dt.timedelta(days=3), [(6, "-10.50")], state="untagged", kind="Credit Note")
    led.doc("Q", D0, [(1, "30.00")])
    note = led.doc("Q", D0 + dt.timedelta(days=3), [(6, "-10.00")], state="untagged",
                   kind="Credit Note")
    other = led.doc("Q", D0 + dt.timedelta(days=3), [(6, "9.00")], state="untagged")
    s = _settlements(spark, [_settle("R", "30.00"), _settle("R", "-10.50", psp="r2"),
                             _settle("Q", "30.00"), _settle("Q", "-10.00", psp="q2")])
    got = [r.transaction_id for r in R.match_credit_notes(s, led.frames(spark), SCOPE).collect()]
    assert got == [note, other]


def test_case_and_spaces_count_in_keys(spark):
    led = Ledger()
    led.doc("r1", D0, [(1, "5.00")])
    led.doc("R2 ", D0, [(1, "5.00")])
    s = _settlements(spark, [_settle("R1", "5.00"), _settle("R2", "5.00")])
    full = R.compare_full(s, led.frames(spark), SCOPE).collect()
    assert all(r.settlement_ref is None or r.ledger_ref is None for r in full)
    assert len(full) == 4


def test_unbatched_postings_sit_on_batch_keys_without_repeats(spark):
    led = Ledger()
    hit = led.doc("U", D0, [(1, "5.00"), (1, "6.00")], state="unbatched")
    led.doc("U", D0 + dt.timedelta(days=1), [(1, "5.00")], state="unbatched")
    led.doc("U", D0, [(1, "5.00")], state="unbatched", merchant="KestrelGBP")
    s = _settlements(spark, [_settle("U", "11.00"), _settle("U", "11.00", psp="dup")])
    rows = R.unbatched_postings(s, led.frames(spark), SCOPE).collect()
    assert [(r.transaction_id, r.amount) for r in rows] == [(hit, 11)]
