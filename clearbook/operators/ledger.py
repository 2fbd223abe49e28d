"""The joined ledger and the totals that reconciliation compares.

A *ledger line* is a posting line joined to its document header, its account
and its subsidiary; lines missing any of the three drop out. A line's *state*
says how it is tagged to settlement batches:

* ``tagged``    - the document names the merchant account and the batch, and
  the line posts to a clearing account;
* ``unbatched`` - the merchant is named but the batch number is missing, on a
  clearing account;
* ``untagged``  - neither merchant nor batch, on the holding account for
  unallocated receipts.

The *measure* is ``amount`` (subsidiary base currency) for the US dollar
merchant account and ``amount_foreign`` (document currency) for the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clearbook.functions.columns import truncate_to_long
from clearbook.sources.schemas import LEDGER_ACCOUNTS, LEDGER_DOCS, LEDGER_LINES, SUBSIDIARIES

#: Clearing accounts that card settlements post to.
CLEARING_ACCOUNTS = (315700, 315710, 315720, 315820, 548201)
#: Holding account for unallocated receipts.
HOLDING_ACCOUNTS = (311000,)
#: Merchant account whose ledger measure is the base-currency ``amount``.
USD_MERCHANT = "KestrelAmericasUSD"

LINE_COLUMNS = ["transaction_id", "line_id", "account_id", "subsidiary_id", "amount",
                "amount_foreign"]
DOC_COLUMNS = ["order_ref", "tran_date", "transaction_type", "batch_number",
               "merchant_account", "currency", "memo", "last_modified"]
ACCOUNT_COLUMNS = ["account_number", "account_name", "account_type"]
SUBSIDIARY_COLUMNS = ["subsidiary_name", "base_currency", "country_id"]
ENRICHED_COLUMNS = LINE_COLUMNS + DOC_COLUMNS + ACCOUNT_COLUMNS + SUBSIDIARY_COLUMNS

ENRICHED_SCHEMA = StructType([
    field for name in ENRICHED_COLUMNS for field in
    {f.name: f for table in (SUBSIDIARIES, LEDGER_ACCOUNTS, LEDGER_DOCS, LEDGER_LINES) for f in table}.values()
    if field.name == name])

POSTING_KEYS = ["order_ref", "txn_date", "transaction_id", "batch_number", "merchant_account",
                "account_id", "subsidiary_id"]


@dataclass(frozen=True)
class Scope:
    """One merchant account and settlement batch, plus the account lists."""

    merchant: str
    batch: int | None = None
    clearing_accounts: Sequence[int] = CLEARING_ACCOUNTS
    holding_accounts: Sequence[int] = HOLDING_ACCOUNTS

    @property
    def measure(self) -> str:
        return "amount" if self.merchant == USD_MERCHANT else "amount_foreign"


def measure_for_line() -> Column:
    """Per-line measure when a plan covers every merchant at once."""
    return F.when(F.col("merchant_account") == F.lit(USD_MERCHANT), F.col("amount")) \
        .otherwise(F.col("amount_foreign"))


def measure_currency_for_line() -> Column:
    """Currency of ``measure_for_line``: the base currency for the US dollar
    merchant account, the document currency otherwise."""
    return F.when(F.col("merchant_account") == F.lit(USD_MERCHANT), F.col("base_currency")) \
        .otherwise(F.col("currency"))


def enrich_ledger(lines: DataFrame, docs: DataFrame, accounts: DataFrame,
                  subsidiaries: DataFrame) -> DataFrame:
    """Ledger lines with header, account and subsidiary columns, each key once.

    Inner joins, so orphan lines drop. Header, account and subsidiary keys are
    unique, so no line repeats. Lines and headers are both large and meet in a
    shuffle join on ``transaction_id``; accounts and subsidiaries are small
    dimensions that Spark broadcasts under its size threshold. Filters applied
    to the result are pushed below these joins into the scans.
    """
    return (lines
            .join(docs, "transaction_id")
            .join(accounts, "account_id")
            .join(subsidiaries, "subsidiary_id")
            .select(*ENRICHED_COLUMNS))


def tagged(ledger: DataFrame, scope: Scope) -> DataFrame:
    """Clearing-account lines tagged to the scope's merchant and batch."""
    return ledger.where(
        (F.col("merchant_account") == F.lit(scope.merchant))
        & (F.col("batch_number") == F.lit(scope.batch))
        & F.col("account_number").isin(list(scope.clearing_accounts)))


def unbatched(ledger: DataFrame, scope: Scope) -> DataFrame:
    """Clearing-account lines of the merchant with no batch number."""
    return ledger.where(
        (F.col("merchant_account") == F.lit(scope.merchant))
        & F.col("batch_number").isNull()
        & F.col("account_number").isin(list(scope.clearing_accounts)))


def untagged(ledger: DataFrame, holding_accounts: Sequence[int] = HOLDING_ACCOUNTS) -> DataFrame:
    """Holding-account lines with neither merchant nor batch."""
    return ledger.where(
        F.col("merchant_account").isNull()
        & F.col("batch_number").isNull()
        & F.col("account_number").isin(list(holding_accounts)))


def lines_in_state(ledger: DataFrame, scope: Scope, state: str) -> DataFrame:
    if state == "tagged":
        return tagged(ledger, scope)
    if state == "unbatched":
        return unbatched(ledger, scope)
    if state == "untagged":
        return untagged(ledger, scope.holding_accounts)
    raise ValueError(f"unknown line state: {state!r}")


def settlement_totals(settlements: DataFrame, merchant: str, batch: int) -> DataFrame:
    """Gross per match key ``(order_ref, txn_date)`` for one merchant batch.

    Rows count as loaded (repeats and re-deliveries included); the sum is
    never truncated. A partial aggregate runs before the shuffle, so a hot key
    (say, many lines without an order reference) costs one row per task.
    """
    return (settlements
            .where((F.col("merchant_account") == F.lit(merchant))
                   & (F.col("batch_number") == F.lit(batch)))
            .groupBy("order_ref", "txn_date")
            .agg(F.sum("gross").alias("amount")))


def ledger_totals(ledger: DataFrame, scope: Scope, state: str = "tagged",
                  truncate: bool = True) -> DataFrame:
    """Measure per match key over lines in ``state``; truncated toward zero by default."""
    total = F.sum(scope.measure)
    if truncate:
        total = truncate_to_long(total)
    return (lines_in_state(ledger, scope, state)
            .groupBy(F.col("order_ref"), F.col("tran_date").alias("txn_date"))
            .agg(total.alias("amount")))


def posting_rows(lines: DataFrame, measure: str | Column) -> DataFrame:
    """Group lines into posting rows: order, date, document, batch, merchant,
    account and subsidiary, with the measure summed and truncated."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return (lines
            .withColumn("txn_date", F.col("tran_date"))
            .groupBy(*POSTING_KEYS)
            .agg(truncate_to_long(F.sum(m)).alias("amount")))


def posting_totals(ledger: DataFrame, scope: Scope, state: str = "untagged") -> DataFrame:
    """Posting rows over untagged or unbatched lines."""
    if state not in ("untagged", "unbatched"):
        raise ValueError("state must be 'untagged' or 'unbatched'")
    return posting_rows(lines_in_state(ledger, scope, state), scope.measure)


def credit_note_totals(ledger: DataFrame, scope: Scope,
                       types: Sequence[str] = ("Credit Note",)) -> DataFrame:
    """Truncated untagged total per order, date and document type, for ``types``."""
    return (untagged(ledger, scope.holding_accounts)
            .where(F.col("transaction_type").isin(list(types)))
            .groupBy(F.col("order_ref"), F.col("tran_date").alias("txn_date"),
                     F.col("transaction_type"))
            .agg(truncate_to_long(F.sum(scope.measure)).alias("amount")))


def ledger_line_orphans(lines: DataFrame, docs: DataFrame, accounts: DataFrame,
                        subsidiaries: DataFrame) -> DataFrame:
    """Lines that ``enrich_ledger`` drops, with the first missing reference.

    Each dimension contributes only its (unique) key and a marker, so the
    left joins neither repeat lines nor carry wide columns through the shuffle.
    """
    doc_keys = docs.select("transaction_id", F.lit(True).alias("_has_doc")).distinct()
    acc_keys = accounts.select("account_id", F.lit(True).alias("_has_acc")).distinct()
    sub_keys = subsidiaries.select("subsidiary_id", F.lit(True).alias("_has_sub")).distinct()
    joined = (lines
              .join(doc_keys, "transaction_id", "left")
              .join(acc_keys, "account_id", "left")
              .join(sub_keys, "subsidiary_id", "left"))
    reason = (F.when(F.col("_has_doc").isNull(), F.lit("unknown_document"))
              .when(F.col("_has_acc").isNull(), F.lit("unknown_account"))
              .when(F.col("_has_sub").isNull(), F.lit("unknown_subsidiary")))
    return (joined
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*LINE_COLUMNS, "reason"))
