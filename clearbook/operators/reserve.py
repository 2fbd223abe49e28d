"""Chargebacks still to be expected, from how earlier months developed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chargeback_reserve(deliveries: DataFrame, month_end: dt.date) -> DataFrame:
    """Reserve per merchant account and month of payment, as of ``month_end``.

    A chargeback's age is the number of calendar months since its payment's. The rate
    of an age is what was charged back at that age, divided by the payments of all
    months that are old enough to show it. A month's reserve is its payments times
    the rates of the ages that are still ahead of it.

    ``deliveries`` has one row per settlement line. Chargebacks whose payment isn't
    known are left out, reversals are ignored, and a NULL gross counts as 0.
    """
    lines = deliveries.where(F.col("txn_date") <= F.lit(month_end)).select(
        "psp_ref", "merchant_account", "original_ref", "record_type",
        (F.year("txn_date") * 12 + F.month("txn_date")).alias("month"),
        F.trunc("txn_date", "month").alias("booking_month"), F.coalesce("gross", F.lit(0)).alias("gross"))
    payments = lines.where(F.col("record_type") == "Settled").drop("original_ref", "record_type")
    back = (lines.where(F.col("record_type") == "Chargeback")
            .select(F.col("original_ref").alias("psp_ref"), F.col("month").alias("back_month"),
                    (-F.col("gross")).alias("charged")))
    by_age = (back.join(payments, "psp_ref")
              .groupBy("merchant_account", "booking_month",
                       F.greatest(F.col("back_month") - F.col("month"), F.lit(0)).alias("age"))
              .agg(F.sum("charged").alias("charged")))
    # From here on: a few rows per merchant account, month and age.
    now = month_end.year * 12 + month_end.month
    months = (payments.groupBy("merchant_account", "booking_month", (F.lit(now) - F.col("month")).alias("reached"))
              .agg(F.sum("gross").alias("payments")))
    ages = by_age.groupBy("merchant_account", "age").agg(F.sum("charged").alias("charged"))
    old_enough = months.select("merchant_account", "reached", "payments")
    rates = (ages.join(old_enough, "merchant_account").where(F.col("reached") >= F.col("age"))
             .groupBy("merchant_account", "age", "charged").agg(F.sum("payments").alias("base"))
             .select("merchant_account", "age", F.coalesce(F.try_divide(
                 F.col("charged").cast("double"), F.col("base").cast("double")), F.lit(0.0)).alias("rate")))
    ahead = (months.join(rates, "merchant_account").where(F.col("age") > F.col("reached"))
             .groupBy("merchant_account", "booking_month").agg(F.sum("rate").alias("rate")))
    charged = by_age.groupBy("merchant_account", "booking_month").agg(F.sum("charged").alias("charged_back"))
    keys = ["merchant_account", "booking_month"]
    return (months.join(charged, keys, "left").join(ahead, keys, "left").select(
        *keys, F.col("payments").cast("decimal(28,2)").alias("payments"),
        F.coalesce("charged_back", F.lit(0)).cast("decimal(28,2)").alias("charged_back"),
        (F.col("payments").cast("double") * F.coalesce("rate", F.lit(0.0))).alias("reserve")))
