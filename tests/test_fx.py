"""Exchange-rate tables against plain SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearbook.operators import fx as X
from clearbook.plans import fx
from table_checks import assert_matches_sql, duck_for, tables_dir

NAMES = ["fx_rates_clean", "fx_rates_quarantine", "fx_rate_conflicts", "month_end_rates",
         "mom_rate_change", "mom_rate_change_all_years", "fx_rates_filled", "fx_rate_gaps",
         "fx_cross_rates"]


@pytest.mark.parametrize("name", NAMES)
def test_fx_matches_sql(spark, root, duck, name):
    assert_matches_sql(getattr(fx, name)(spark, root), duck, getattr(fx, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["fx_rates_clean", "mom_rate_change", "fx_rate_gaps"])
def test_fx_matches_sql_on_odd_rows(spark, name):
    path = tables_dir("sf0.001").replace("sf0.001", "odd")
    assert_matches_sql(getattr(fx, name)(spark, path), duck_for(path),
                       getattr(fx, name.upper() + "_SQL"))


RATE_SCHEMA = "rate_date date, currency string, rate decimal(12,6), published_at timestamp, source string"


def _rates(spark, rows):
    return spark.createDataFrame(rows, RATE_SCHEMA)


def test_month_end_breaks_ties_by_largest_rate_and_restarts_each_year(spark):
    t = dt.datetime(2019, 1, 1)
    rows = [
        (dt.date(2018, 12, 31), "EUR", Decimal("0.5"), t, "daily_feed"),
        (dt.date(2019, 1, 31), "EUR", Decimal("0.8"), t, "daily_feed"),
        (dt.date(2019, 1, 31), "EUR", Decimal("0.9"), t, "manual_correction"),
        (dt.date(2019, 3, 29), "EUR", Decimal("0.99"), t, "daily_feed"),
        (dt.date(2019, 3, 30), "EUR", None, t, "daily_feed"),
        (dt.date(2019, 1, 31), "USD", Decimal("1"), t, "daily_feed"),
    ]
    out = X.mom_change(X.month_end_rates(_rates(spark, rows), 2019)).collect()
    assert [(r.month_start_date.month, r.end_of_month_rate, r.prev_month_rate, r.mom_change_pct)
            for r in out] == [(1, Decimal("0.900000"), None, None),
                              (3, None, Decimal("0.900000"), None)]


def test_change_rounds_half_away_from_zero(spark):
    t = dt.datetime(2019, 1, 1)
    rows = [(dt.date(2019, 1, 31), "GBP", Decimal("0.776157"), t, "daily_feed"),
            (dt.date(2019, 2, 28), "GBP", Decimal("0.776043"), t, "daily_feed"),
            (dt.date(2019, 3, 31), "GBP", Decimal("0.800000"), t, "daily_feed"),
            (dt.date(2019, 4, 30), "GBP", Decimal("0.804000"), t, "daily_feed")]
    out = X.mom_change(X.month_end_rates(_rates(spark, rows), 2019)).collect()
    # -0.0147 rounds to -0.01; 0.5 exactly stays 0.5.
    assert [r.mom_change_pct for r in out] == [None, -0.01, 3.09, 0.5]


def test_clean_prefers_latest_publication_and_skips_unusable(spark):
    rows = [(dt.date(2019, 1, 2), "EUR", Decimal("0.8"), dt.datetime(2019, 1, 2, 9), "daily_feed"),
            (dt.date(2019, 1, 2), "EUR", Decimal("0.7"), dt.datetime(2019, 1, 3, 9), "manual_correction"),
            (dt.date(2019, 1, 3), "EUR", Decimal("0"), dt.datetime(2019, 1, 3, 9), "daily_feed"),
            (dt.date(2019, 1, 4), "EUR", None, dt.datetime(2019, 1, 4, 9), "daily_feed")]
    out = X.clean_rates(_rates(spark, rows)).collect()
    assert [(r.rate_date, r.rate, r.source) for r in out] == [
        (dt.date(2019, 1, 2), Decimal("0.700000"), "manual_correction")]


def test_filled_calendar_law_and_gaps(spark, root):
    clean = fx.fx_rates_clean(spark, root)
    filled = fx.fx_rates_filled(spark, root)
    unfilled = filled.where("NOT filled").select("currency", "rate_date", "rate")
    assert unfilled.exceptAll(clean.select("currency", "rate_date", "rate")).count() == 0
    assert clean.select("currency", "rate_date", "rate").exceptAll(unfilled).count() == 0
    gap_days = fx.fx_rate_gaps(spark, root).groupBy().sum("days").collect()[0][0] or 0
    assert gap_days == filled.where("filled").count()


def test_cross_rate_laws(spark, root):
    cross = fx.fx_cross_rates(spark, root)
    a, b = cross.alias("a"), cross.alias("b")
    back = a.join(b, (F.col("a.rate_date") == F.col("b.rate_date"))
                  & (F.col("a.from_currency") == F.col("b.to_currency"))
                  & (F.col("a.to_currency") == F.col("b.from_currency")))
    worst = back.select(F.max(F.abs(F.col("a.cross_rate") * F.col("b.cross_rate") - 1))).first()[0]
    assert worst < 1e-9
    clean = fx.fx_rates_clean(spark, root)
    from_usd = cross.where("from_currency = 'USD'").join(
        clean.withColumnRenamed("currency", "to_currency"), ["rate_date", "to_currency"])
    assert from_usd.where(F.abs(F.col("cross_rate") - F.col("rate").cast("double")) > 1e-12).count() == 0
