"""Reports of the month-end close against plain SQL, on clean and on odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from clearbook.plans import month_end as P
from table_checks import assert_matches_sql, duck_for, tables_dir

NAMES = ["open_difference_aging", "monthly_trial_balance", "settlement_fee_reconciliation",
         "order_to_cash_match", "all_batches_difference_causes"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name, tables):
    path = tables_dir(tables)
    assert_matches_sql(getattr(P, name)(spark, path), duck_for(path), getattr(P, name.upper() + "_SQL"))


def test_close_run_keeps_month_ends_apart_and_replaces_its_own(spark, root, tmp_path):
    out = str(tmp_path / "close")
    november = P.month_end_close_run(spark, root, dt.date(2019, 11, 30), out).collect()
    first = P.month_end_close_run(spark, root, out_dir=out).collect()
    again = P.month_end_close_run(spark, root, out_dir=out).collect()
    assert first == again and {r.report for r in first} == {
        "open_difference_aging", "monthly_trial_balance", "untagged_backlog",
        "settlement_fee_reconciliation"}
    for month_end, counts in (("2019-11-30", november), ("2019-12-31", first)):
        for report, rows in counts:
            assert spark.read.parquet(f"{out}/month_end={month_end}/{report}").count() == rows
    aged = spark.read.parquet(f"{out}/month_end=2019-12-31/open_difference_aging")
    assert {r.month_end for r in aged.collect()} == {dt.date(2019, 12, 31)}
