"""Ledger corrections: misposted documents given to the open differences they explain.

A document without a batch number, or parked untagged in the holding account, may
equal several open differences of its order. Here it corrects one of them. The
differences of an order choose in turn: the earliest settlement date first, then the
smallest merchant account and batch.

No order's rows are gathered for that. Among differences and documents of equal order
and amount, the n-th difference takes the n-th document, which is an equi-join on the rank.
Only an untagged document can be claimed twice, since it has one amount for the dollar
account and another for the rest. Then all claims before the order's first lost one stand,
and the others are made again without the documents that are gone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearbook.operators.ledger import CLEARING_ACCOUNTS, HOLDING_ACCOUNTS, USD_MERCHANT
from clearbook.operators.ledger_checks import BATCH_KEYS, all_batches_differences, match_totals
from clearbook.operators.month_end import TOTAL, open_amount
from clearbook.session import staged

CORRECTION = [*BATCH_KEYS, "settlement_ref", "settlement_date", "open_amount", "cause", "transaction_id"]


def misposted_documents(ledger: DataFrame) -> DataFrame:
    """Documents with unbatched or untagged lines, their total in both currencies and ``cause``.

    ``cause`` is 'unbatched' (the merchant account is known), 'credit_note' or 'untagged'.
    """
    known = F.col("merchant_account").isNotNull()
    account = F.col("account_number")
    cause = (F.when(known, "unbatched")
             .when(F.col("transaction_type").eqNullSafe("Credit Note"), "credit_note").otherwise("untagged"))
    return (ledger.where(F.col("batch_number").isNull() & F.col("order_ref").isNotNull()
                         & F.when(known, account.isin(list(CLEARING_ACCOUNTS)))
                         .otherwise(account.isin(list(HOLDING_ACCOUNTS))))
            .groupBy("transaction_id", "merchant_account", F.col("order_ref").alias("settlement_ref"),
                     F.col("tran_date").alias("settlement_date"), cause.alias("cause"))
            .agg(F.sum("amount").cast(TOTAL).alias("base"),
                 F.sum("amount_foreign").cast(TOTAL).alias("foreign")))


def _claims(differences: DataFrame, documents: DataFrame, equal: list[str], how: str) -> DataFrame:
    """Each difference beside the document of the same rank among those with ``equal`` columns."""
    asking = Window.partitionBy(*equal).orderBy("turn")
    offered = Window.partitionBy(*equal).orderBy("cause", "transaction_id")     # credit notes first
    documents = documents.select(*equal, "cause", "transaction_id", F.row_number().over(offered).alias("place"))
    return (differences.withColumn("place", F.row_number().over(asking))
            .join(documents, [*equal, "place"], how).drop("place"))


def assign_documents(differences: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per corrected difference, with the document that corrects it.

    ``differences`` are rows of ``all_batches_differences``, ``documents`` those of
    ``misposted_documents``. A difference takes the smallest ``transaction_id`` left of
    the first cause that has any; differences without a date choose last.
    """
    turn = Window.partitionBy("settlement_ref").orderBy(F.asc_nulls_last("settlement_date"), *BATCH_KEYS)
    in_turn = (differences.where(F.col("settlement_ref").isNotNull())
               .select(*BATCH_KEYS, "settlement_ref", "settlement_date", open_amount().alias("open_amount"),
                       F.col("merchant_account").eqNullSafe(USD_MERCHANT).alias("in_usd"),
                       F.row_number().over(turn).alias("turn")))
    unbatched = documents.where("cause = 'unbatched'").withColumn(
        "open_amount", F.when(F.col("merchant_account") == USD_MERCHANT, F.col("base"))
        .otherwise(F.col("foreign")))
    first = staged(_claims(in_turn, unbatched, ["merchant_account", "settlement_ref", "settlement_date",
                                                "open_amount"], "left"), "unbatched-claims")
    taken = [first.where(F.col("transaction_id").isNotNull()).select(*CORRECTION)]
    left = first.where(F.col("transaction_id").isNull()).drop("cause", "transaction_id")
    parked = (documents.where("cause != 'unbatched'")
              .select("settlement_ref", "cause", "transaction_id", F.explode(F.create_map(
                  F.lit(True), "base", F.lit(False), "foreign")).alias("in_usd", "open_amount")))
    lost = F.row_number().over(Window.partitionBy("transaction_id").orderBy("turn")) > 1
    while True:
        claims = _claims(left, parked, ["settlement_ref", "in_usd", "open_amount"], "inner")
        claims = staged(claims.withColumn("lost", lost).withColumn(
            "first_lost", F.min(F.when(F.col("lost"), F.col("turn")))
            .over(Window.partitionBy("settlement_ref"))), "untagged-claims")
        again = F.col("turn") >= F.col("first_lost")
        stand = claims.where(F.col("first_lost").isNull() | ~again).select(*CORRECTION)
        taken.append(stand)
        left = claims.where(again).drop("cause", "transaction_id", "lost", "first_lost")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, taken)
        parked = parked.join(stand.select("transaction_id"), "transaction_id", "left_anti")


def differences_after(open_keys: DataFrame, corrections: DataFrame) -> DataFrame:
    """The differences that ``all_batches_differences`` lists once the corrections are posted.

    ``open_keys`` are the rows of ``all_batches_comparison`` that aren't equal.
    Corrections touch no other key, so equal ones needn't be compared again.
    """
    def side(name: str, other: str) -> DataFrame:
        return open_keys.where(F.col("status") != f"{other}_only").select(
            *BATCH_KEYS, F.col(f"{name}_ref").alias("order_ref"), F.col(f"{name}_date").alias("txn_date"),
            F.col(f"{name}_amount").cast(TOTAL).alias("amount"))
    posted = side("ledger", "settlement").unionByName(corrections.select(
        *BATCH_KEYS, F.col("settlement_ref").alias("order_ref"), F.col("settlement_date").alias("txn_date"),
        F.col("open_amount").alias("amount")))
    totals = posted.groupBy(*BATCH_KEYS, "order_ref", "txn_date").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    return all_batches_differences(match_totals(side("settlement", "ledger"), totals))


def correction_summary(before: DataFrame, corrections: DataFrame, after: DataFrame) -> DataFrame:
    """Per merchant batch: differences, corrected and remaining ones, and open amounts before and after."""
    def rows(frame: DataFrame, step: str, amount) -> DataFrame:
        return frame.select(*BATCH_KEYS, F.lit(step).alias("step"), F.abs(amount).alias("size"))

    def count(step: str):
        return F.count_if(F.col("step") == step)

    def total(step: str):
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("size"))), F.lit(0)).cast(TOTAL)
    return (rows(before, "before", open_amount())
            .unionByName(rows(corrections, "corrected", F.col("open_amount")))
            .unionByName(rows(after, "after", open_amount()))
            .groupBy(*BATCH_KEYS)
            .agg(count("before").alias("differences"), count("corrected").alias("corrected"),
                 count("after").alias("remaining"), total("before").alias("open_before"),
                 total("after").alias("open_after")))
