"""Revenue forecast and chargeback risk scores.

Functions of ``(spark, root, ...)`` read the tables under ``root``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.operators import fx as X
from clearbook.operators import models as M
from clearbook.operators import revenue as V
from clearbook.operators import settlement as T
from clearbook.session import checkpoint_root, staged
from clearbook.sources.tables import Tables


def monthly_usd_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    paid = V.paid_lines(t.order_lines, t.sales_orders)
    return M.monthly_country_revenue(paid, t.buyers, t.countries, X.clean_rates(t.fx_rates))


def revenue_forecast(spark: SparkSession, root: str, last_month: dt.date | None = None,
                     horizon: int = 3) -> DataFrame:
    """USD revenue forecast per country for the ``horizon`` months after ``last_month``.

    ``last_month`` defaults to the latest month with paid sales. The monthly
    country table (countries x months, whatever the sales volume) is
    checkpointed once under ``spark.checkpoint.dir``, since the fit, the
    seasonal index and the shares each read it; otherwise every read would
    rescan and rejoin the sales tables.
    """
    checkpoint_root(spark)
    monthly = monthly_usd_by_country(spark, root).checkpoint()
    if last_month is None:
        last_month = monthly.agg(F.max("month_start")).first()[0]
    if last_month is None:      # no sales at all: nothing to carry on
        return M.forecast_revenue(monthly, dt.date(1970, 1, 1), horizon).limit(0)
    return M.forecast_revenue(monthly, last_month, horizon)


def chargeback_risk_model(spark: SparkSession, root: str,
                          train_before: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Chargeback risk of every settled card payment, from a model trained on
    payments booked before ``train_before``; ``in_training`` marks those.

    The joined payments are written once, since every stage of the fit reads them.
    Without earlier payments there is no model, and the risk is NULL.
    """
    t = Tables(spark, root)
    data = staged(M.chargeback_training_set(T.latest_delivery(t.settlement_lines), t.sales_orders,
                                            t.order_lines, t.buyers), "risk-payments")
    train = data.where(F.col("txn_date") < F.lit(train_before))
    if train.isEmpty():
        scored = data.withColumn("risk_score", F.lit(None).cast("double"))
    else:
        scored = M.score_payments(M.fit_chargeback_model(train), data)
    return scored.select("psp_ref", "order_id", "txn_date", "risk_score", "label",
                         (F.col("txn_date") < F.lit(train_before)).alias("in_training"))
