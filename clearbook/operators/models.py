"""Forecasting and risk scoring with Spark's own aggregates and MLlib.

* ``monthly_country_revenue`` / ``forecast_revenue`` - a least-squares trend
  and a month-of-year seasonal index fitted to the company's monthly total,
  split over countries by their recent shares; the fit uses only grouped sums
  over the monthly table.
* ``chargeback_training_set`` / ``fit_chargeback_model`` - settled card
  payments with order, buyer and payment features, labelled by whether a
  chargeback later referred to them, and a class-weighted logistic regression
  trained with MLlib (distributed gradient steps over the partitions).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearbook.functions.columns import month_start
from clearbook.operators.revenue import usd_of, with_asof_rate
from clearbook.operators.settlement import order_id_from_ref


def _month_index(d) -> F.Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def monthly_country_revenue(paid: DataFrame, buyers: DataFrame, countries: DataFrame,
                            clean: DataFrame) -> DataFrame:
    """USD revenue per country and month, each line at its as-of rate."""
    geo = buyers.select("buyer_id", "country_id").join(
        countries.select("country_id", F.col("country_name").alias("country")), "country_id")
    lines = with_asof_rate(paid.join(geo, "buyer_id"), clean, F.col("clean_currency"))
    usd = usd_of(F.coalesce(F.col("amount_total"), F.lit(0)), F.col("rate"))
    return (lines.where(F.col("rate").isNotNull())
            .groupBy("country", month_start(F.col("exec_date")).alias("month_start"))
            .agg(F.sum(usd).alias("usd_amount")))


def forecast_revenue(monthly: DataFrame, last_month: dt.date, horizon: int = 3,
                     trend_months: int = 24, share_months: int = 12) -> DataFrame:
    """Forecast ``horizon`` months after ``last_month`` per country.

    Only months up to ``last_month`` are used. The company-wide monthly total
    gets a least-squares trend ``a + b*t`` over the last ``trend_months``
    months and a month-of-year seasonal index (mean ratio of actual to trend
    over the whole history); each country receives its share of the total
    over the last ``share_months`` months. Small, noisy countries thus borrow
    the shape of the whole business instead of extrapolating their own noise.
    Everything is a grouped sum over the monthly table.
    """
    last_t = last_month.year * 12 + last_month.month - 1
    hist = (monthly.where(F.col("month_start") <= F.lit(last_month))
            .withColumn("t", _month_index(F.col("month_start"))))
    total = hist.groupBy("t", "month_start").agg(F.sum("usd_amount").alias("y"))
    fit = (total.where(F.col("t") > last_t - trend_months).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("t").cast("double").alias("st"),
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"))
        .withColumn("_den", F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
        .withColumn("slope", F.when(F.col("_den") != 0,
                                    (F.col("n") * F.col("sty") - F.col("st") * F.col("sy"))
                                    / F.col("_den")).otherwise(F.lit(0.0)))
        .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")))
    # One-row results enter the per-row expressions as scalar subqueries.
    slope, intercept = fit.select("slope").scalar(), fit.select("intercept").scalar()
    fitted = fit.select(F.col("n").cast("int")).scalar()
    trend = intercept + slope * F.col("t")
    season = (total.where(trend > 0)
              .groupBy(F.month("month_start").alias("moy"))
              .agg(F.avg(F.col("y") / trend).alias("season")))
    recent = hist.where(F.col("t") > last_t - share_months)
    everything = recent.agg(F.sum("usd_amount")).scalar()
    shares = recent.groupBy("country").agg(
        F.try_divide(F.sum("usd_amount"), everything).alias("share"))
    spark = monthly.sparkSession
    months = (spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
              .withColumn("t", F.lit(last_t) + F.col("step"))
              .withColumn("month_start", F.make_date((F.col("t") / 12).cast("int"),
                                                     (F.col("t") % 12 + 1).cast("int"), F.lit(1)))
              .withColumn("moy", F.month("month_start"))
              .join(season, "moy", "left")
              .select("step", "month_start",
                      F.greatest(F.lit(0.0), trend * F.coalesce(F.col("season"), F.lit(1.0)))
                      .alias("_total")))
    per_country = shares.select("country", "share",
                                F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return (per_country.join(months, "step")
            .select("country", "month_start",
                    (F.col("_total") * F.coalesce(F.col("share"), F.lit(0.0))).alias("forecast_usd"),
                    fitted.alias("fitted_months")))


CATEGORICAL = ["channel", "buyer_type", "payment_method", "currency"]
NUMERIC = ["log_order_value", "order_lines", "max_quantity", "buyer_age_days"]


def chargeback_training_set(deliveries: DataFrame, orders: DataFrame, lines: DataFrame,
                            buyers: DataFrame) -> DataFrame:
    """One row per settled card payment with features and the chargeback label.

    The label is whether any chargeback line refers to the payment. Order
    values are summed per order after cutting the lines to paid orders that
    have a payment.
    """
    payments = (deliveries.where(F.col("record_type") == "Settled")
                .select("psp_ref", "txn_date", "payment_method", "currency",
                        order_id_from_ref(F.col("order_ref")).alias("order_id"))
                .where(F.col("order_id").isNotNull()))
    charged = (deliveries.where((F.col("record_type") == "Chargeback")
                                & F.col("original_ref").isNotNull())
               .select(F.col("original_ref").alias("psp_ref")).distinct()
               .withColumn("label", F.lit(1.0)))
    paid = orders.where(F.col("is_paid")).select("order_id", "buyer_id", "exec_date", "channel")
    order_stats = (lines.join(payments.select("order_id"), "order_id", "left_semi")
                   .groupBy("order_id")
                   .agg(F.sum("amount_total").cast("double").alias("order_value"),
                        F.count(F.lit(1)).cast("double").alias("order_lines"),
                        F.max("quantity").cast("double").alias("max_quantity")))
    return (payments.join(paid, "order_id")
            .join(order_stats, "order_id", "left")
            .join(buyers.select("buyer_id", "buyer_type",
                                F.col("created_at").alias("_buyer_since")), "buyer_id", "left")
            .join(charged, "psp_ref", "left")
            .select("psp_ref", "order_id", "txn_date", "channel", "buyer_type",
                    "payment_method", "currency",
                    F.log1p(F.greatest(F.coalesce(F.col("order_value"), F.lit(0.0)), F.lit(0.0)))
                    .alias("log_order_value"),
                    F.coalesce(F.col("order_lines"), F.lit(0.0)).alias("order_lines"),
                    F.coalesce(F.col("max_quantity"), F.lit(0.0)).alias("max_quantity"),
                    F.coalesce(F.datediff(F.col("exec_date"), F.to_date("_buyer_since")),
                               F.lit(0)).cast("double").alias("buyer_age_days"),
                    F.coalesce(F.col("label"), F.lit(0.0)).alias("label")))


def fit_chargeback_model(train: DataFrame, max_iter: int = 25) -> PipelineModel:
    """Class-weighted logistic regression on one-hot categories and numeric features."""
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    weight = (1.0 - positives) / positives if positives > 0 else 1.0
    weighted = train.withColumn("weight", F.when(F.col("label") > 0, F.lit(weight))
                                .otherwise(F.lit(1.0)))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=max_iter, regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(
        weighted.fillna("unknown", subset=CATEGORICAL))


def score_payments(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """Chargeback risk (probability of the positive class) per payment."""
    scored = model.transform(payments.fillna("unknown", subset=CATEGORICAL))
    return scored.withColumn("risk_score", vector_to_array("probability")[1])


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``risk_score`` against ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)
