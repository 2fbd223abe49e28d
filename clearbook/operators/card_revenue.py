"""Card revenue after refunds, chargebacks and processor fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearbook.functions.columns import month_start
from clearbook.operators.revenue import usd_of, with_asof_rate
from clearbook.operators.settlement import latest_delivery, latest_fees, order_id_from_ref

#: Record types of settlement lines by the column in which their gross counts.
RECORDS = {"paid": ["Settled"], "refunded": ["Refunded"],
           "charged_back": ["Chargeback", "ChargebackReversed"]}


def net_card_revenue(settlements: DataFrame, fees: DataFrame, orders: DataFrame, buyers: DataFrame,
                     countries: DataFrame, clean: DataFrame) -> DataFrame:
    """US dollars paid, refunded, charged back and charged as fees, per country and month.

    Every line and fee counts as last delivered. A fee takes the month and order of
    its settlement line; fees without a line are left out. Amounts without a rate on
    or before their day add nothing. Lines whose order or country isn't known have a
    NULL country. Amounts are summed per order and month before they meet the
    orders, so the many lines without an order reference are few rows by then.
    """
    lines = latest_delivery(settlements).select(
        "psp_ref", order_id_from_ref(F.upper(F.trim("order_ref"))).alias("order_id"),
        F.col("txn_date").alias("exec_date"), "record_type", "currency", "gross")
    charged = latest_fees(fees).select("psp_ref", "currency", "fee_amount").join(
        lines.select("psp_ref", "order_id", "exec_date"), "psp_ref")
    kind = F.coalesce(*[F.when(F.col("record_type").isin(types), name) for name, types in RECORDS.items()])
    amounts = lines.select("order_id", "exec_date", "currency", kind.alias("kind"), F.col("gross").alias("amount")) \
        .unionByName(charged.select("order_id", "exec_date", "currency", F.lit("fees").alias("kind"),
                                    F.col("fee_amount").alias("amount")))
    kinds = [*RECORDS, "fees"]
    per_order = (with_asof_rate(amounts, clean, F.col("currency"))
                 .groupBy("order_id", month_start(F.col("exec_date")).alias("month_start"))
                 .agg(*[F.sum(F.when(F.col("kind") == k, usd_of(F.col("amount"), F.col("rate")))).alias(k)
                        for k in kinds]))
    places = (orders.select("order_id", "buyer_id").join(buyers.select("buyer_id", "country_id"), "buyer_id")
              .join(countries.select("country_id", F.col("country_name").alias("country")), "country_id")
              .select("order_id", "country"))
    totals = per_order.join(places, "order_id", "left").groupBy("country", "month_start").agg(
        *[F.coalesce(F.sum(k), F.lit(0.0)).alias(k) for k in kinds])
    return totals.withColumn("net", F.col("paid") + F.col("refunded") + F.col("charged_back") - F.col("fees"))
