"""Settlement, whole-ledger and sales checks against plain SQL and exact answers."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from clearbook.operators import chains as C
from clearbook.operators import settlement as T
from clearbook.plans import ledger_checks as lc
from clearbook.plans import sales as sl
from clearbook.plans import settlement as st
from clearbook.sources.schemas import SETTLEMENT_LINES
from table_checks import assert_matches_sql, duck_for, tables_dir

CASES = [
    (st, "settlement_report_ingest"), (st, "settlement_quarantine"),
    (st, "late_settlement_lines"), (st, "settlement_lifecycle_chains"),
    (st, "refunds_exceeding_payment"), (st, "paid_orders_without_settlement"),
    (st, "payment_amount_check"),
    (lc, "all_batches_summary"), (lc, "all_batches_differences"),
    (lc, "ledger_without_settlement"), (lc, "duplicate_ledger_postings"),
    (lc, "date_shifted_postings"), (lc, "split_postings"), (lc, "untagged_backlog"),
    (lc, "ledger_changes_since"),
    (sl, "sales_order_quarantine"), (sl, "order_lines_distinct"),
    (st, "chargeback_rates"), (lc, "ledger_lines_in_usd"),
    (lc, "open_difference_revaluation"), (lc, "difference_combinations"),
    (st, "chargeback_reserve"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_check_matches_sql(spark, root, duck, module, name):
    assert_matches_sql(getattr(module, name)(spark, root), duck,
                       getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_check_matches_sql_on_odd_rows(spark, module, name):
    path = tables_dir("sf0.001").replace("sf0.001", "odd")
    assert_matches_sql(getattr(module, name)(spark, path), duck_for(path),
                       getattr(module, name.upper() + "_SQL"))


def test_summary_laws(spark, root):
    rows = lc.all_batches_summary(spark, root).collect()
    assert rows
    for r in rows:
        assert r.settlement_keys == r.equal_keys + r.differing_keys + r.settlement_only
        assert r.ledger_keys == r.equal_keys + r.differing_keys + r.ledger_only


def test_ingest_and_quarantine_partition_every_psp_ref(spark, root):
    cur = st.settlement_report_ingest(spark, root).select("psp_ref")
    bad = st.settlement_quarantine(spark, root).select("psp_ref")
    both = cur.unionByName(bad)
    assert both.count() == both.distinct().count()
    raw = spark.read.parquet(f"{root}/settlement_lines.parquet").select("psp_ref").distinct()
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0


def test_ingest_is_independent_of_row_order_and_repeats(spark, root):
    raw = spark.read.parquet(f"{root}/settlement_lines.parquet")
    shuffled = raw.unionByName(raw).repartition(7)
    a = T.curated(raw)
    b = T.curated(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _chains_by_hand(links):
    parent = dict(links)
    out = {}
    for start in parent:
        seen, cur, depth = {start}, start, 0
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                out[start] = (None, None, False)
                break
            seen.add(cur)
        else:
            out[start] = (cur, depth, parent[cur] is None)
    return out


def test_chain_resolution_against_brute_force(spark):
    # Made-up references: long chains, a dangling pointer, a cycle and a tail into it.
    links = [(f"p{i}", f"p{i - 1}" if i else None) for i in range(40)]
    links += [("x1", "gone"), ("x2", "x1"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"),
              ("t1", "c2"), ("solo", None)]
    df = spark.createDataFrame(links, "psp_ref string, original_ref string")
    got = {r.psp_ref: (r.root_ref, r.depth, r.root_found) for r in C.resolve_chains(df).collect()}
    assert got == _chains_by_hand(links)


def test_audit_sample_size_and_reproducibility(spark, root):
    a = st.settlement_audit_sample(spark, root)
    b = st.settlement_audit_sample(spark, root)
    assert a.exceptAll(b).count() == 0
    per_batch = {(r[0], r[1]): r[2] for r in a.groupBy("merchant_account", "batch_number")
                 .count().collect()}
    deliveries = T.latest_delivery(spark.read.parquet(f"{root}/settlement_lines.parquet"))
    sizes = {(r[0], r[1]): r[2] for r in deliveries.groupBy("merchant_account", "batch_number")
             .count().collect()}
    assert per_batch == {k: min(20, n) for k, n in sizes.items()}
    small_a = st.settlement_audit_sample(spark, root, seed=7, k=2)
    small_b = st.settlement_audit_sample(spark, root, seed=8, k=2)
    assert small_a.count() == small_b.count()
    assert small_b.exceptAll(small_a).count() > 0


def test_monthly_buyer_estimates_within_bounds(spark, root, duck):
    exact = {(r[0], r[1]): r[2] for r in duck.execute(sl.EXACT_MONTHLY_BUYERS_SQL).fetchall()}
    got = {(r.month_start, r.country): r.buyers
           for r in sl.approx_monthly_buyers(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_order_value_quantiles_within_rank_error(spark, root, duck):
    values = defaultdict(list)
    for cur, v in duck.execute(sl.EXACT_ORDER_VALUES_SQL).fetchall():
        values[cur].append(v)
    got = {r.currency: r for r in sl.approx_order_value_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for cur, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cur].orders == n
        for q, v in ((0.5, got[cur].p50), (0.9, got[cur].p90), (0.99, got[cur].p99)):
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert lo < hi, f"{v} is not an order value of {cur}"
            target = q * n
            assert min(abs(r - target) for r in (lo, hi - 1, (lo + hi) // 2)) <= 0.01 * n + 1


def test_frequent_products_bounds(spark, root, duck):
    shares = duck.execute(sl.EXACT_PRODUCT_SHARES_SQL).fetchall()
    total = sum(r[2] for r in shares)
    got = {r.product_id: r.lines for r in sl.approx_frequent_products(spark, root).collect()}
    for pid, _, lines, share in shares:
        if share >= 0.01:
            assert pid in got
        if pid in got:
            assert share >= 0.009
            assert abs(got[pid] - lines) <= 0.001 * total


def test_ledger_sync_job_windows_compose(spark, root, tmp_path):
    full = spark.read.parquet(f"{root}/ledger_docs.parquet")
    t1 = dt.datetime(2020, 9, 30, tzinfo=dt.timezone.utc)
    copy = str(tmp_path / "copy")
    first = lc.ledger_sync_job(spark, root, copy, until=t1)
    second = lc.ledger_sync_job(spark, root, copy)
    assert (first["version"], second["version"]) == (1, 2)
    result = spark.read.parquet(f"{copy}/v2")
    assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0
    mid = spark.read.parquet(f"{copy}/v1")
    expect = full.where(full.last_modified <= t1)
    assert mid.exceptAll(expect).count() == 0 and expect.exceptAll(mid).count() == 0


def test_late_lines_use_first_delivery(spark):
    rows = [("a", "M", 1, "OR1", dt.date(2019, 1, 1), None, "Settled", "EUR", Decimal("1"),
             "card", None, "f1.csv", dt.datetime(2019, 1, 20, 23, 0)),
            ("a", "M", 1, "OR1", dt.date(2019, 1, 1), None, "Settled", "EUR", Decimal("1"),
             "card", None, "f1_v2.csv", dt.datetime(2019, 3, 1))]
    df = spark.createDataFrame(rows, SETTLEMENT_LINES)
    out = T.late_lines(df).collect()
    assert [(r.first_loaded, r.lag_days) for r in out] == [(dt.date(2019, 1, 20), 19)]
