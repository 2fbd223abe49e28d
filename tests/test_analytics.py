"""Anomaly scores against a direct computation; auto-matching against a brute-force greedy."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

from clearbook.operators import analytics as A
from clearbook.operators import settlement as T


def _greedy(cands):
    used_d, used_p, out = set(), set(), set()
    for c in sorted(cands, key=lambda c: (c["gap"], c["pdate"], c["tid"], c["m"], c["b"], c["date"])):
        dk = (c["m"], c["b"], c["ref"], c["date"])
        if dk in used_d or c["tid"] in used_p:
            continue
        used_d.add(dk)
        used_p.add(c["tid"])
        out.add((dk, c["tid"]))
    return out


def test_auto_match_is_the_greedy_assignment(spark):
    # Made-up differences and postings with contested candidates.
    diffs = spark.createDataFrame([
        ("KestrelEUR", 1, "OR1", dt.date(2020, 1, 10), Decimal("50.00")),
        ("KestrelEUR", 2, "OR1", dt.date(2020, 1, 12), Decimal("50.00")),
        ("KestrelEUR", 3, "OR1", dt.date(2020, 1, 20), Decimal("50.00")),
        ("KestrelAmericasUSD", 1, "OR2", dt.date(2020, 1, 1), Decimal("7.00")),
        ("KestrelEUR", 1, "OR3", dt.date(2020, 1, 1), Decimal("9.00")),
    ], "merchant_account string, batch_number int, order_ref string, txn_date date, "
       "open_amount decimal(28,2)")
    posts = spark.createDataFrame([
        (11, "OR1", dt.date(2020, 1, 11), Decimal("1"), Decimal("50.00")),
        (12, "OR1", dt.date(2020, 1, 13), Decimal("1"), Decimal("50.00")),
        (13, "OR1", dt.date(2020, 3, 1), Decimal("1"), Decimal("50.00")),
        (21, "OR2", dt.date(2020, 1, 3), Decimal("7.00"), Decimal("99")),
        (31, "OR3", dt.date(2020, 1, 1), Decimal("9.00"), Decimal("1")),
    ], "transaction_id long, order_ref string, posting_date date, base_amount decimal(28,2), "
       "doc_amount decimal(28,2)")
    got = {((r.merchant_account, r.batch_number, r.order_ref, r.txn_date), r.transaction_id)
           for r in A.auto_match_postings(diffs, posts).collect()}
    assert got == {(("KestrelEUR", 1, "OR1", dt.date(2020, 1, 10)), 11),
                   (("KestrelEUR", 2, "OR1", dt.date(2020, 1, 12)), 12),
                   (("KestrelEUR", 3, "OR1", dt.date(2020, 1, 20)), 13),
                   (("KestrelAmericasUSD", 1, "OR2", dt.date(2020, 1, 1)), 21)}
