"""Open differences of every merchant batch, kept current from two streams.

Settlement report files and ledger edits arrive independently. Each stream keeps
the versions of its rows in Spark's state store, one settlement line or ledger
document per key. When the latest version of a row changes, the old one's amounts
are taken back and the new one's added. These changes, summed per match key, go to
a change log, one folder per stream and micro-batch.

The differences table is the sum of both logs. Sums don't depend on order, so it
doesn't matter which stream runs ahead or how the streams are cut. A micro-batch
that is repeated after a stop replaces its own folder, and a file that is read
twice changes no latest version. ``compact`` adds the logs up to a base table, so
that readers need only the changes after it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType)

from clearbook.operators.ledger import CLEARING_ACCOUNTS, measure_for_line
from clearbook.operators.ledger_checks import all_batches_differences, match_totals
from clearbook.sources.files import path_exists, read_text, replace_text
from clearbook.streaming.versions import latest_version_changes

KEYS = ["merchant_account", "batch_number", "order_ref", "txn_date"]
#: Changes to a match key's total: its amount, the amounts known, and the rows.
CHANGES = StructType([
    StructField("merchant_account", StringType()), StructField("batch_number", IntegerType()),
    StructField("order_ref", StringType()), StructField("txn_date", DateType()),
    StructField("amount", DecimalType(38, 2)), StructField("known", LongType()), StructField("rows", LongType())])
SETTLED, POSTED = "settlement", "ledger"


def _summed(rows: DataFrame, amount: Column) -> DataFrame:
    """Signed rows as changes per match key; what cancels out is left out."""
    return (rows.groupBy(*KEYS).agg(
        F.coalesce(F.sum(amount * F.col("sign")), F.lit(0)).cast("decimal(38,2)").alias("amount"),
        F.coalesce(F.sum(F.when(amount.isNotNull(), F.col("sign"))), F.lit(0)).alias("known"),
        F.sum("sign").alias("rows"))
        .where((F.col("amount") != 0) | (F.col("known") != 0) | (F.col("rows") != 0)))


def _log_stream(changes: DataFrame, summed: Callable[[DataFrame], DataFrame], path: str, side: str,
                checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        summed(batch).write.mode("overwrite").parquet(f"{path}/changes/side={side}/batch={batch_id}")

    return (changes.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def settlement_changes_stream(settlements: DataFrame, path: str, checkpoint: str):
    """Log how arriving report files change the settled totals."""
    changes = latest_version_changes(settlements, "psp_ref", ["loaded_at", "report_file"], [*KEYS, "gross"])
    return _log_stream(changes, lambda rows: _summed(rows.select("row.*", "sign"), F.col("gross")),
                       path, SETTLED, checkpoint)


def ledger_changes_stream(docs: DataFrame, lines: DataFrame, accounts: DataFrame, subsidiaries: DataFrame,
                          path: str, checkpoint: str):
    """Log how arriving ledger edits change the posted totals.

    A document comes with its posting lines, which edits don't change. Only documents
    tagged to a merchant and batch count, with their lines on clearing accounts.
    """
    clearing = (lines.join(accounts.where(F.col("account_number").isin(list(CLEARING_ACCOUNTS)))
                           .select("account_id"), "account_id")
                .join(subsidiaries.select("subsidiary_id"), "subsidiary_id")
                .select("transaction_id", "amount", "amount_foreign"))

    def summed(rows: DataFrame) -> DataFrame:
        tagged = rows.select("transaction_id", "row.*", "sign").withColumnRenamed("tran_date", "txn_date").where(
            F.col("merchant_account").isNotNull() & F.col("batch_number").isNotNull())
        return _summed(tagged.join(clearing, "transaction_id"), measure_for_line())

    changes = latest_version_changes(docs, "transaction_id", ["last_modified"],
                                     ["merchant_account", "batch_number", "order_ref", "tran_date"])
    return _log_stream(changes, summed, path, POSTED, checkpoint)


def _marker(spark: SparkSession, path: str) -> dict:
    text = read_text(spark, f"{path}/compacted.json")
    return json.loads(text) if text else {"base": None, SETTLED: -1, POSTED: -1}


def _totals(spark: SparkSession, path: str, side: str, marker: dict, until: int | None = None) -> DataFrame:
    """Current totals of one side: the base table and the changes after it, up to batch ``until``."""
    out = spark.createDataFrame([], CHANGES)
    if marker["base"]:
        out = out.union(spark.read.schema(CHANGES).parquet(f"{path}/base/{marker['base']}/side={side}"))
    if path_exists(spark, f"{path}/changes/side={side}"):
        log = spark.read.schema(StructType([*CHANGES.fields, StructField("batch", LongType())])) \
            .parquet(f"{path}/changes/side={side}").where(F.col("batch") > marker[side])
        out = out.union((log if until is None else log.where(F.col("batch") <= until)).drop("batch"))
    return (out.groupBy(*KEYS).agg(F.sum("amount").cast("decimal(38,2)").alias("amount"),
                                   F.sum("known").alias("known"), F.sum("rows").alias("rows"))
            .where(F.col("rows") != 0))


def compact(spark: SparkSession, path: str) -> None:
    """Add both logs up to a new base table. Run it while no stream writes, such as between runs."""
    marker = _marker(spark, path)
    new = {"base": uuid.uuid4().hex}
    for side in (SETTLED, POSTED):
        folder = f"{path}/changes/side={side}"
        last = spark.read.schema(StructType([StructField("batch", LongType())])).parquet(folder) \
            .agg(F.max("batch")).first()[0] if path_exists(spark, folder) else None
        new[side] = marker[side] if last is None else max(last, marker[side])
        _totals(spark, path, side, marker, new[side]).write.parquet(f"{path}/base/{new['base']}/side={side}")
    replace_text(spark, f"{path}/compacted.json", json.dumps(new))


def open_differences(spark: SparkSession, path: str) -> DataFrame:
    """The differences table as of the last committed micro-batch of each stream.

    A key whose totals are equal has no row. Columns are those of the batch report
    ``all_batches_differences``.
    """
    marker = _marker(spark, path)
    amount = F.when(F.col("known") > 0, F.col("amount").cast("decimal(28,2)")).alias("amount")
    settled, posted = (_totals(spark, path, side, marker).select(*KEYS, amount) for side in (SETTLED, POSTED))
    return all_batches_differences(match_totals(settled, posted))
