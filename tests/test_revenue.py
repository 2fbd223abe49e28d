"""Revenue reports against plain SQL, published figures and hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearbook.operators import revenue as V
from clearbook.plans import revenue as rv
from table_checks import assert_matches_sql, duck_for, tables_dir

NAMES = ["paid_sales", "paid_sales_in_usd", "revenue_period_totals", "yoy_revenue_h1",
         "yoy_revenue_all_regions", "constant_currency_growth", "monthly_revenue_usd",
         "revenue_by_product_family", "revenue_subtotals", "net_card_revenue",
         "revenue_as_known_on", "revenue_asof_rates", "top_buyers_by_revenue", "sales_without_rate"]

PCT_TOL = 1e-9


@pytest.mark.parametrize("name", NAMES)
def test_revenue_matches_sql(spark, root, duck, name):
    tol = PCT_TOL if name.startswith("yoy") else 1e-6
    assert_matches_sql(getattr(rv, name)(spark, root), duck, getattr(rv, name.upper() + "_SQL"),
                       rel=1e-9, abs_tol=tol)


@pytest.mark.parametrize("name", ["revenue_subtotals", "net_card_revenue", "yoy_revenue_h1", "monthly_revenue_usd", "revenue_asof_rates",
                                  "revenue_as_known_on", "sales_without_rate"])
def test_revenue_matches_sql_on_odd_rows(spark, name):
    path = tables_dir("sf0.001").replace("sf0.001", "odd")
    tol = PCT_TOL if name.startswith("yoy") else 1e-6
    assert_matches_sql(getattr(rv, name)(spark, path), duck_for(path),
                       getattr(rv, name.upper() + "_SQL"), rel=1e-9, abs_tol=tol)


def _totals(spark, rows):
    schema = ("country string, usd_base decimal(38,15), usd_current decimal(38,15), "
              "local_base decimal(28,2), local_current decimal(28,2)")
    return spark.createDataFrame(rows, schema)


def test_growth_formulas_match_published_report_values(spark):
    rows = [("Germany", Decimal("54028060.4"), Decimal("50600462.9"),
             Decimal("44604403"), Decimal("44788808")),
            ("New Zealand", Decimal("944465"), Decimal("964099"),
             Decimal("944465"), Decimal("964099"))]
    out = {r.country: r for r in V.yoy_report(_totals(spark, rows)).collect()}
    assert out["Germany"].yoy_usd_pct == -6.34 and out["Germany"].yoy_local_pct == 0.41
    assert out["New Zealand"].yoy_usd_pct == 2.08 and out["New Zealand"].yoy_local_pct == 2.08


def test_usd_growth_uses_unfloored_denominator_and_null_on_zero(spark):
    rows = [("A", Decimal("10.90"), Decimal("21.10"), Decimal("1"), Decimal("2")),
            ("B", Decimal("0"), Decimal("5"), Decimal("0"), Decimal("5")),
            ("C", Decimal("7"), Decimal("0"), Decimal("7"), Decimal("0"))]
    out = {r.country: r for r in V.yoy_report(_totals(spark, rows)).collect()}
    assert (out["A"].usd_base, out["A"].usd_current, out["A"].yoy_usd_pct) == (10, 21, 100.92)
    assert out["B"].yoy_usd_pct is None and out["B"].yoy_local_pct is None
    assert out["C"].yoy_usd_pct == -100.0


def test_same_day_conversion_drops_zero_and_repeats_duplicates(spark):
    sales = spark.createDataFrame(
        [(1, dt.date(2019, 1, 2), "EUR", Decimal("10.00")),
         (2, dt.date(2019, 1, 3), "EUR", Decimal("10.00")),
         (3, dt.date(2019, 1, 4), "EUR", Decimal("10.00")),
         (4, dt.date(2019, 1, 2), "eur", Decimal("10.00"))],
        "order_id long, exec_date date, currency string, amount_total decimal(18,2)")
    rates = spark.createDataFrame(
        [(dt.date(2019, 1, 2), "EUR", Decimal("0.5")),
         (dt.date(2019, 1, 3), "EUR", Decimal("0")),
         (dt.date(2019, 1, 4), "EUR", Decimal("0.8")),
         (dt.date(2019, 1, 4), "EUR", Decimal("0.8"))],
        "rate_date date, currency string, rate decimal(12,6)")
    out = sorted((r.order_id, r.usd)
                 for r in V.same_day_raw_rates(sales, rates).collect())
    assert out == [(1, 20.0), (3, 12.5), (3, 12.5)]


def test_asof_rate_uses_latest_earlier_day_and_last_rate_beyond_history(spark):
    lines = spark.createDataFrame(
        [(1, dt.date(2019, 1, 1)), (2, dt.date(2019, 1, 5)), (3, dt.date(2019, 3, 1)),
         (4, dt.date(2018, 12, 1))],
        "order_id long, exec_date date").withColumn("cur", F.lit("EUR"))
    clean = spark.createDataFrame(
        [(dt.date(2019, 1, 1), "EUR", Decimal("0.5")), (dt.date(2019, 1, 3), "EUR", Decimal("0.6"))],
        "rate_date date, currency string, rate decimal(12,6)")
    got = {r.order_id: r.rate for r in V.with_asof_rate(lines, clean, F.col("cur")).collect()}
    assert got == {1: Decimal("0.500000"), 2: Decimal("0.600000"), 3: Decimal("0.600000"),
                   4: None}


def test_date_periods_reach_the_scan(spark, root):
    plan = rv.paid_sales(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "exec_date" in plan.split("PushedFilters")[1][:400]
