"""Month-end close: aged differences, account balances, fees and causes of differences.

Every report reduces its lines to the report's grain first. Months without new
lines come from the row of the month before, so no calendar table is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearbook.operators.ledger import (CLEARING_ACCOUNTS, HOLDING_ACCOUNTS, USD_MERCHANT,
                                        measure_for_line, untagged)
from clearbook.operators.settlement import latest_delivery, latest_fees, order_ref_for

#: Ledger account on which processor fees belong.
FEE_ACCOUNT = 640100
TOTAL = "decimal(38,2)"


def _months(first: Column, last: Column) -> Column:
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def _or_zero(amount: str | Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def open_amount() -> Column:
    """Settlement minus ledger total of a difference; a missing side counts as zero."""
    return (_or_zero("settlement_amount") - _or_zero("ledger_amount")).cast(TOTAL)


def age_differences(differences: DataFrame) -> DataFrame:
    """Open differences per merchant account, month end and age bucket.

    A difference counts at every month end from its own date on; one without
    a date counts at all of them as 'undated'. The month range is that of all
    differences. Differences are summed per day before they spread over months.
    """
    daily = (differences.select("merchant_account", F.coalesce("settlement_date", "ledger_date")
                                .alias("day"), open_amount().alias("open"))
             .groupBy("merchant_account", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("open").alias("open"),
                  F.sum(F.abs("open")).alias("size")))
    overall = Window.partitionBy()          # over one row per merchant account and day
    months = _months(F.trunc(F.coalesce("day", F.min("day").over(overall)), "month"),
                     F.trunc(F.max("day").over(overall), "month"))
    spread = (daily.withColumn("months", months).withColumn("month", F.explode("months"))
              .withColumn("month_end", F.last_day("month")))
    age = F.datediff("month_end", "day")
    bucket = (F.when(age.isNull(), "undated").when(age <= 30, "0-30").when(age <= 60, "31-60")
              .when(age <= 90, "61-90").otherwise("91+"))
    return spread.groupBy("merchant_account", "month_end", bucket.alias("age_bucket")).agg(
        F.sum("n").alias("differences"), F.sum("open").cast(TOTAL).alias("open_amount"),
        F.sum("size").cast(TOTAL).alias("open_amount_abs"))


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance per account and month.

    Each subsidiary's account has a row for every month from its first line to
    the ledger's last month. Lines without a date form one more row per account,
    without balances.
    """
    account = ["subsidiary_id", "account_number"]
    monthly = ledger.groupBy(*account, F.trunc("tran_date", "month").alias("month")).agg(
        _or_zero(F.sum(F.when(F.col("amount") > 0, F.col("amount")))).alias("debits"),
        _or_zero(-F.sum(F.when(F.col("amount") < 0, F.col("amount")))).alias("credits"))
    pair = Window.partitionBy(*account, F.col("month").isNull())
    until = F.coalesce(F.add_months(F.lead("month").over(pair.orderBy("month")), -1),
                       F.max("month").over(Window.partitionBy()))   # over monthly totals
    spread = monthly.withColumn("until", until).select(
        "*", F.explode_outer(_months(F.col("month"), F.col("until"))).alias("month_start"))
    moved = F.col("month").eqNullSafe(F.col("month_start"))
    rows = spread.select(*account, "month", "month_start", *[
        _or_zero(F.when(moved, F.col(side))).alias(side) for side in ("debits", "credits")])
    change = F.col("debits") - F.col("credits")
    closing = F.when(F.col("month").isNotNull(), F.sum(change).over(
        pair.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.withColumn("closing_balance", closing.cast(TOTAL)).select(
        *account, "month_start", (F.col("closing_balance") - change).cast(TOTAL)
        .alias("opening_balance"), "debits", "credits", "closing_balance")


def reconcile_fees(fees: DataFrame, postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fees charged and fees posted per merchant batch, with their difference and a status.

    A fee delivered again counts once, as last delivered. Postings count on the
    fee account only, and only with a merchant account and a batch.
    """
    batch = ["merchant_account", "batch_number"]
    none = F.lit(None).cast("decimal(18,2)")
    charged = (latest_fees(fees)
               .select(*batch, F.lit(True).alias("fee"), F.col("fee_amount").alias("charged"),
                       none.alias("posted")))
    posted = (postings.where(F.col("merchant_account").isNotNull()
                             & F.col("batch_number").isNotNull())
              .join(accounts.where(F.col("account_number") == FEE_ACCOUNT), "account_id", "left_semi")
              .select(*batch, F.lit(False).alias("fee"), none.alias("charged"),
                      measure_for_line().alias("posted")))
    totals = charged.unionByName(posted).groupBy(*batch).agg(
        F.coalesce(F.sum("charged"), F.lit(0)).cast("decimal(28,2)").alias("fees_charged"),
        F.coalesce(F.sum("posted"), F.lit(0)).cast("decimal(28,2)").alias("fees_posted"),
        F.count_if("fee").alias("charged_count"), F.count_if(~F.col("fee")).alias("posted_count"))
    difference = (F.col("fees_charged") - F.col("fees_posted")).cast(TOTAL)
    status = (F.when(F.col("posted_count") == 0, "not_posted")
              .when(F.col("charged_count") == 0, "not_charged")
              .when(difference == 0, "equal").otherwise("different"))
    return totals.select(*batch, "fees_charged", "fees_posted", difference.alias("difference"),
                         "charged_count", "posted_count", status.alias("status"))


def follow_orders(orders: DataFrame, lines: DataFrame, settlements: DataFrame,
                  ledger: DataFrame) -> DataFrame:
    """What each paid order was worth, what was paid, returned and posted, and a status.

    All four sides are summed per order before they meet. References match
    whatever their case and surrounding spaces.
    """
    reference = F.upper(F.trim("order_ref")).alias("ref")
    money = "decimal(28,2)"
    worth = lines.distinct().groupBy("order_id").agg(
        F.sum("amount_total").cast(money).alias("order_total"))
    settled = F.col("record_type").eqNullSafe("Settled")
    cash = (latest_delivery(settlements).where(F.col("order_ref").isNotNull())
            .groupBy(reference).agg(
                F.sum(F.when(settled, F.col("gross"))).cast(money).alias("paid"),
                F.sum(F.when(~settled, F.col("gross"))).cast(money).alias("returned"),
                F.lit(True).alias("in_cash")))
    booked = (ledger.where(F.col("order_ref").isNotNull() & F.col("account_number").isin(
                  [*CLEARING_ACCOUNTS, *HOLDING_ACCOUNTS]))
              .groupBy(reference).agg(F.sum("amount_foreign").cast(money).alias("posted"),
                                      F.lit(True).alias("in_ledger")))
    matched = ((F.col("paid") == F.col("order_total"))
               & (F.col("paid") + F.coalesce("returned", F.lit(0)) == F.col("posted")))
    status = (F.when(F.col("in_cash").isNull() & F.col("in_ledger").isNull(), "open")
              .when(F.col("in_ledger").isNull(), "not_posted")
              .when(F.col("in_cash").isNull(), "not_settled")
              .when(matched, "matched").otherwise("different"))
    return (orders.where("is_paid").select("order_id", order_ref_for(F.col("order_id")).alias("ref"))
            .join(worth, "order_id", "left").join(cash, "ref", "left").join(booked, "ref", "left")
            .select("order_id", "order_total", "paid", "returned", "posted", status.alias("status")))


def explain_differences(differences: DataFrame, ledger: DataFrame) -> DataFrame:
    """The misposted ledger document, if any, whose amount explains each difference.

    Documents are reduced to the smallest id per order, amount and kind, so the
    joins never repeat a difference.
    """
    unbatched = (ledger.where(F.col("merchant_account").isNotNull() & F.col("batch_number").isNull()
                              & F.col("account_number").isin(list(CLEARING_ACCOUNTS)))
                 .groupBy("transaction_id", "merchant_account", F.col("order_ref").alias("settlement_ref"),
                          F.col("tran_date").alias("settlement_date"))
                 .agg(F.sum(measure_for_line()).cast(TOTAL).alias("open_amount"))
                 .groupBy("merchant_account", "settlement_ref", "settlement_date", "open_amount")
                 .agg(F.min("transaction_id").alias("unbatched")))
    credit_note = F.col("transaction_type").eqNullSafe("Credit Note")
    parked = (untagged(ledger)
              .groupBy("transaction_id", F.col("order_ref").alias("settlement_ref"), "transaction_type")
              .agg(F.sum("amount").cast(TOTAL).alias("base"),
                   F.sum("amount_foreign").cast(TOTAL).alias("foreign"))
              .select("*", F.explode(F.create_map(F.lit(True), "base", F.lit(False), "foreign"))
                      .alias("in_usd", "open_amount"))
              .groupBy("settlement_ref", "in_usd", "open_amount")
              .agg(F.min(F.when(credit_note, F.col("transaction_id"))).alias("credit_note"),
                   F.min(F.when(~credit_note, F.col("transaction_id"))).alias("untagged")))
    found = (differences.withColumn("open_amount", open_amount())
             .withColumn("in_usd", F.col("merchant_account").eqNullSafe(USD_MERCHANT))
             .join(unbatched, ["merchant_account", "settlement_ref", "settlement_date", "open_amount"],
                   "left")
             .join(parked, ["settlement_ref", "in_usd", "open_amount"], "left"))
    both = F.col("settlement_ref").isNotNull() & F.col("ledger_ref").isNotNull()
    cause = (F.when(F.col("unbatched").isNotNull(), "unbatched")
             .when(F.col("credit_note").isNotNull(), "credit_note")
             .when(F.col("untagged").isNotNull(), "untagged")
             .when(both, "amount_differs")
             .when(F.col("settlement_date").isNotNull(), "not_in_ledger").otherwise("not_settled"))
    return found.select(
        "merchant_account", "batch_number", "settlement_ref", "settlement_date", "ledger_ref",
        "ledger_date", "open_amount", cause.alias("cause"),
        F.coalesce("unbatched", "credit_note", "untagged").alias("transaction_id"))
