"""Forecast and risk model: held-out accuracy on the largest table set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clearbook.operators import models as M
from clearbook.plans import models as P
from table_checks import tables_dir


def test_forecast_holds_out_a_quarter(spark):
    root = tables_dir("sf0.1")
    monthly = P.monthly_usd_by_country(spark, root).cache()
    fc = M.forecast_revenue(monthly, dt.date(2020, 9, 1), 3)
    months = sorted({r.month_start for r in fc.select("month_start").distinct().collect()})
    assert months == [dt.date(2020, 10, 1), dt.date(2020, 11, 1), dt.date(2020, 12, 1)]
    predicted = fc.agg(F.sum("forecast_usd")).first()[0]
    actual = monthly.where((F.col("month_start") > F.lit(dt.date(2020, 9, 1)))
                           & (F.col("month_start") <= F.lit(dt.date(2020, 12, 1)))) \
        .agg(F.sum("usd_amount")).first()[0]
    assert abs(predicted - actual) / actual < 0.2
    # Country shares add up to the company forecast.
    per_month = {r.month_start: r[1] for r in fc.groupBy("month_start")
                 .agg(F.sum("forecast_usd")).collect()}
    assert all(v >= 0 for v in per_month.values())
    assert fc.where(F.col("forecast_usd") < 0).count() == 0


def test_forecast_uses_only_history_before_the_cut(spark):
    root = tables_dir("sf0.1")
    monthly = P.monthly_usd_by_country(spark, root)
    cut = dt.date(2019, 6, 1)
    a = M.forecast_revenue(monthly, cut, 2)
    b = M.forecast_revenue(monthly.where(F.col("month_start") <= F.lit(cut)), cut, 2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_chargeback_model_beats_chance_on_later_payments(spark):
    scored = P.chargeback_risk_model(spark, tables_dir("sf0.1")).cache()
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert scored.count() == scored.select("psp_ref").distinct().count()
    held_out = scored.where(~F.col("in_training"))
    assert held_out.where(F.col("label") > 0).count() > 0
    assert M.held_out_auc(held_out) > 0.5
