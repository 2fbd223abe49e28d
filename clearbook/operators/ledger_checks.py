"""Whole-history ledger checks: every batch at once, duplicates, shifts and backlog.

These run over the full ledger rather than one batch. Each aggregates to its
report grain before any join, so shuffles carry one row per key; the joins
are equi-joins on those keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearbook.functions.columns import month_start
from clearbook.operators.joins import anti_join_keeping_null_keys
from clearbook.operators.ledger import (CLEARING_ACCOUNTS, HOLDING_ACCOUNTS, POSTING_KEYS,
                                        measure_currency_for_line, measure_for_line,
                                        posting_rows, untagged)
from clearbook.operators.revenue import usd_of, with_asof_rate

BATCH_KEYS = ["merchant_account", "batch_number"]


def _clearing(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("account_number").isin(list(CLEARING_ACCOUNTS)))


def all_batches_comparison(settlements: DataFrame, ledger: DataFrame,
                           by_currency: bool = False) -> DataFrame:
    """Settlement and tagged ledger totals of every batch and key, fully matched.

    With ``by_currency`` the currency (the settlement lines', the ledger
    measure's) is one more key column, so amounts in different currencies never
    net, and the output carries it as ``currency``. See ``match_totals``.
    """
    s_cur = [F.col("currency")] if by_currency else []
    l_cur = [measure_currency_for_line().alias("currency")] if by_currency else []
    settled = settlements.groupBy(*BATCH_KEYS, "order_ref", "txn_date", *s_cur) \
        .agg(F.sum("gross").alias("amount"))
    posted = (_clearing(ledger)
              .where(F.col("merchant_account").isNotNull() & F.col("batch_number").isNotNull())
              .groupBy(*BATCH_KEYS, "order_ref", F.col("tran_date").alias("txn_date"), *l_cur)
              .agg(F.sum(measure_for_line()).alias("amount")))
    return match_totals(settled, posted)


def match_totals(settled: DataFrame, posted: DataFrame) -> DataFrame:
    """Totals per merchant, batch, order and date from both sides, fully matched.

    Both frames have these four keys, an optional ``currency`` as a fifth, and
    ``amount``. Keys pair when all of them are equal (NULL never pairs). Amounts
    are compared exactly. Adds ``status``: 'equal', 'differing',
    'settlement_only' or 'ledger_only'.
    """
    keys = [c for c in settled.columns if c != "amount"]
    s = settled.select(F.struct(*keys).alias("s"), F.col("amount").alias("settlement_amount"),
                       *[F.col(k).alias(f"s_{k}") for k in keys])
    le = posted.select(F.struct(*keys).alias("l"), F.col("amount").alias("ledger_amount"),
                       *[F.col(k).alias(f"l_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"s_{k}") == F.col(f"l_{k}"))
    joined = s.join(le, cond, "full")
    in_s, in_l = F.col("s").isNotNull(), F.col("l").isNotNull()
    status = (F.when(in_s & in_l & (F.col("settlement_amount") == F.col("ledger_amount")), "equal")
              .when(in_s & in_l, "differing").when(in_s, "settlement_only").otherwise("ledger_only"))

    def side(k: str) -> Column:
        return F.when(in_s, F.col(f"s_{k}")).otherwise(F.col(f"l_{k}")).alias(k)
    return joined.select(
        side("merchant_account"), side("batch_number"),
        F.col("s_order_ref").alias("settlement_ref"), F.col("s_txn_date").alias("settlement_date"),
        "settlement_amount", F.col("l_order_ref").alias("ledger_ref"),
        F.col("l_txn_date").alias("ledger_date"), "ledger_amount", status.alias("status"),
        *[side(k) for k in keys if k == "currency"])


def all_batches_differences(comparison: DataFrame) -> DataFrame:
    """Every key whose totals are not both present and equal, from either side."""
    return comparison.where(F.col("status") != "equal").select(
        "merchant_account", "batch_number", "settlement_ref", "settlement_date",
        "settlement_amount", "ledger_ref", "ledger_date", "ledger_amount")


def all_batches_summary(comparison: DataFrame) -> DataFrame:
    """One status row per merchant account and batch."""
    def n(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1)))
    in_s = F.col("status").isin("equal", "differing", "settlement_only")
    in_l = F.col("status").isin("equal", "differing", "ledger_only")
    return comparison.groupBy(*BATCH_KEYS).agg(
        F.count(F.when(in_s, F.lit(1))).alias("settlement_keys"),
        F.count(F.when(in_l, F.lit(1))).alias("ledger_keys"),
        n("equal").alias("equal_keys"),
        n("differing").alias("differing_keys"),
        n("settlement_only").alias("settlement_only"),
        n("ledger_only").alias("ledger_only"),
        F.sum(F.when(in_s, F.col("settlement_amount"))).cast("decimal(38,2)")
        .alias("settlement_gross"),
        F.sum(F.when(in_l, F.col("ledger_amount"))).cast("decimal(38,2)").alias("ledger_total"))


def ledger_without_settlement(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Merchant clearing postings with no settlement line of that order on that day."""
    lines = _clearing(ledger).where(F.col("merchant_account").isNotNull())
    postings = posting_rows(lines, measure_for_line())
    reported = settlements.select("merchant_account", "order_ref", "txn_date")
    return (anti_join_keeping_null_keys(postings, reported,
                                        ["merchant_account", "order_ref", "txn_date"])
            .select(*POSTING_KEYS, "amount")
            .orderBy("transaction_id", "account_id", "subsidiary_id"))


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Orders posted more than once: same order, date, type and document amount."""
    accounts = list(CLEARING_ACCOUNTS) + list(HOLDING_ACCOUNTS)
    docs = (ledger.where(F.col("account_number").isin(accounts)
                         & F.col("order_ref").isNotNull() & F.col("tran_date").isNotNull())
            .groupBy("transaction_id", "order_ref", "tran_date", "transaction_type")
            .agg(F.sum("amount_foreign").alias("doc_amount")))
    return (docs.groupBy("order_ref", "tran_date", "transaction_type", "doc_amount")
            .agg(F.count(F.lit(1)).alias("doc_count"),
                 F.sort_array(F.collect_list("transaction_id")).alias("transaction_ids"))
            .where(F.col("doc_count") >= 2))


def date_shifted_postings(settlements: DataFrame, ledger: DataFrame,
                          window_days: int = 7) -> DataFrame:
    """Settlement keys without a same-day posting, matched to postings of the same
    order and amount up to ``window_days`` days apart.

    The match is an equi-join on merchant, order and amount with a date-range
    condition, so only same-order, same-amount candidates ever meet.
    """
    # A NULL order or date can never pair, so such keys are dropped up front.
    known = F.col("order_ref").isNotNull() & F.col("txn_date").isNotNull()
    s = (settlements.where(known).groupBy("merchant_account", "order_ref", "txn_date")
         .agg(F.sum("gross").alias("amount")))
    p = (_clearing(ledger).where(F.col("merchant_account").isNotNull()
                                 & F.col("order_ref").isNotNull() & F.col("tran_date").isNotNull())
         .groupBy("merchant_account", "order_ref", F.col("tran_date").alias("txn_date"))
         .agg(F.sum(measure_for_line()).alias("amount")))
    unmatched = s.join(p.select("merchant_account", "order_ref", "txn_date"),
                       ["merchant_account", "order_ref", "txn_date"], "left_anti")
    a = unmatched.where(F.col("amount").isNotNull()).alias("a")
    b = p.where(F.col("amount").isNotNull()).alias("b")
    shift = F.datediff(F.col("b.txn_date"), F.col("a.txn_date"))
    cond = ((F.col("a.merchant_account") == F.col("b.merchant_account"))
            & (F.col("a.order_ref") == F.col("b.order_ref"))
            & (F.col("a.amount") == F.col("b.amount"))
            & (F.abs(shift) >= 1) & (F.abs(shift) <= window_days))
    return a.join(b, cond).select(
        F.col("a.merchant_account").alias("merchant_account"),
        F.col("a.order_ref").alias("order_ref"),
        F.col("a.txn_date").alias("settlement_date"),
        F.col("b.txn_date").alias("ledger_date"),
        F.col("a.amount").alias("amount"),
        shift.cast("int").alias("day_shift"))


def split_postings(ledger: DataFrame) -> DataFrame:
    """Documents whose payment is spread over two or more clearing lines."""
    return (_clearing(ledger)
            .groupBy("transaction_id", "order_ref", "tran_date", "merchant_account")
            .agg(F.count(F.lit(1)).alias("clearing_lines"),
                 F.sum("amount_foreign").alias("clearing_total"))
            .where(F.col("clearing_lines") >= 2))


def untagged_backlog(ledger: DataFrame) -> DataFrame:
    """Monthly untagged holding-account volume per subsidiary, in base currency."""
    return (untagged(ledger)
            .groupBy("subsidiary_id", month_start(F.col("tran_date")).alias("month_start"),
                     "subsidiary_name")
            .agg(F.count_distinct("transaction_id").alias("documents"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").alias("amount"))
            .select("subsidiary_id", "month_start", "subsidiary_name", "documents", "lines",
                    "amount"))


def changes_since(docs: DataFrame, after: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Documents with ``after < last_modified <= until``, all columns unchanged.

    Without ``until`` the window is open-ended, which equals ending at the
    latest ``last_modified`` present.
    """
    cond = F.col("last_modified") > F.lit(after)
    if until is not None:
        cond = cond & (F.col("last_modified") <= F.lit(until))
    return docs.where(cond)


def _open_amount() -> Column:
    status = F.col("status")
    return (F.when(status == "settlement_only", F.col("settlement_amount"))
            .when(status == "ledger_only", -F.col("ledger_amount"))
            .otherwise(F.col("settlement_amount") - F.col("ledger_amount")))


def revalue_open_differences(comparison: DataFrame, clean: DataFrame) -> DataFrame:
    """Month-end revaluation of the open differences of every batch, in US dollars.

    ``comparison`` is ``all_batches_comparison(..., by_currency=True)``. A key
    that is not 'equal' is open; its amount is the settlement total minus the
    ledger total (a missing side counts as nothing) in its currency. It is
    booked in the month of its date at the clean rate of the latest day on or
    before that date. For each merchant account and currency, every month end
    from the first booked month to the last gets the running count of open
    keys, the running open amount, its dollar value as booked, its value at the
    month-end rate and the difference of the two: the unrealised currency gain
    (negative for a loss).

    Keys without a date have no month and are left out. Keys with a NULL
    total on a present side, or no rate on or before their date, count in
    ``unvalued_keys`` and add no amount. The comparison is read once and
    reduced to one row per account, currency and month; months without new
    keys are generated from the preceding month's row, and the running sums
    are windows partitioned by account and currency over those small rows.
    """
    keys = ["merchant_account", "currency"]
    booked = with_asof_rate(
        comparison.where(F.col("status") != "equal").select(
            *keys, F.coalesce("settlement_date", "ledger_date").alias("exec_date"),
            _open_amount().alias("open_amount"))
        .where(F.col("exec_date").isNotNull()),
        clean, F.col("currency"))
    valued = F.col("open_amount").isNotNull() & F.col("rate").isNotNull()
    monthly = booked.groupBy(*keys, F.trunc("exec_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(~valued, F.lit(1))).alias("unvalued"),
        F.sum(F.when(valued, F.col("open_amount"))).alias("amount"),
        F.sum(F.when(valued, usd_of(F.col("open_amount"), F.col("rate")))).alias("usd"))
    in_order = Window.partitionBy(*keys).orderBy("month")
    last_month = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    spread = monthly.withColumn("_until", last_month).select(
        "*", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_m"))

    def booked_here(c: str, zero: Column) -> Column:
        return F.when(F.col("_m") == F.col("month"), F.coalesce(F.col(c), zero)).otherwise(zero)
    upto = Window.partitionBy(*keys).orderBy("_m") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = spread.select(
        *keys, F.last_day("_m").alias("exec_date"),
        F.sum(booked_here("keys", F.lit(0))).over(upto).alias("open_keys"),
        F.sum(booked_here("unvalued", F.lit(0))).over(upto).alias("unvalued_keys"),
        F.sum(booked_here("amount", F.lit(0))).over(upto).cast("decimal(38,2)").alias("open_amount"),
        F.sum(booked_here("usd", F.lit(0.0))).over(upto).alias("booked_usd"))
    revalued = usd_of(F.col("open_amount"), F.col("rate"))
    return with_asof_rate(running, clean, F.col("currency")).select(
        *keys, F.col("exec_date").alias("month_end"), "open_keys", "unvalued_keys",
        "open_amount", "booked_usd", F.col("rate").alias("month_end_rate"),
        revalued.alias("revalued_usd"), (revalued - F.col("booked_usd")).alias("fx_gain_usd"))
