"""Rate, order and ledger feeds as streams.

* ``latest_rate_stream`` - the current usable rate per currency, as a
  streaming max over ``(rate_date, published_at, rate)``; Spark keeps one
  state row per currency.
* ``hourly_intake_stream`` - orders per hour of entry, with distinct buyers,
  paid orders and order lines; late-entered orders update the hour they were
  entered in (no cutoff, so no watermark).
* ``untagged_documents_stream`` - the documents currently sitting untagged in
  the holding account; each ledger edit re-decides its document.

Each writes a small result table through ``VersionedTable`` so a restart
from the checkpoint neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

from clearbook.operators.ledger import HOLDING_ACCOUNTS
from clearbook.sources.schemas import FX_RATES, LEDGER_DOCS, SALES_ORDERS
from clearbook.streaming.sink import VersionedTable, run_to_end

LATEST_RATE_SCHEMA = StructType([
    StructField("currency", StringType()),
    StructField("rate_date", DateType()),
    StructField("rate", DecimalType(12, 6)),
    StructField("published_at", TimestampType()),
])

HOURLY_SCHEMA = StructType([
    StructField("hour_start", TimestampType()),
    StructField("orders", LongType()),
    StructField("buyers", LongType()),
    StructField("paid_orders", LongType()),
    StructField("lines", LongType()),
])

UNTAGGED_SCHEMA = StructType([
    StructField("transaction_id", LongType()),
    StructField("order_ref", StringType()),
    StructField("tran_date", DateType()),
    StructField("transaction_type", StringType()),
    StructField("untagged_amount", DecimalType(28, 2)),
    StructField("last_modified", TimestampType()),
])


def table_stream(spark: SparkSession, schema: StructType, folder: str, pattern: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _upsert(table: VersionedTable, keys: list[str]):
    """foreachBatch body: replace the rows of the keys present in the batch."""
    def apply(changed: DataFrame, batch_id: int) -> None:
        m = table.marker()
        if m is not None and m["batch_id"] >= batch_id:
            return
        current = table.read()
        kept = current.join(changed.select(*keys).distinct(), keys, "left_anti")
        table.commit(batch_id, kept.unionByName(changed.select(*table.schema.fieldNames())))
    return apply


def latest_rate_stream(rates: DataFrame, table_path: str, checkpoint: str):
    """Keep the clean row of each currency's latest usable day."""
    spark = rates.sparkSession
    best = (rates.where(F.col("rate").isNotNull() & (F.col("rate") > 0))
            .groupBy("currency")
            .agg(F.max(F.struct("rate_date", "published_at", "rate")).alias("_b"))
            .select("currency", "_b.rate_date", "_b.rate", "_b.published_at"))
    table = VersionedTable(spark, table_path, LATEST_RATE_SCHEMA)
    return (best.writeStream.outputMode("update").foreachBatch(_upsert(table, ["currency"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_intake_stream(orders: DataFrame, lines: DataFrame, table_path: str, checkpoint: str):
    """Count orders per hour of entry as the order feed arrives.

    Lines per order come from the static line table, summed per order and
    joined to each micro-batch of orders. Distinct buyers per hour come from
    a de-duplicated (hour, buyer) branch of the same stream; both branches
    meet in one streaming aggregation by hour.
    """
    spark = orders.sparkSession
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    seconds = F.unix_seconds("created_at")        # hours of UTC in every session time zone
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start")
    facts = (orders.join(per_order, "order_id", "left")
             .select(hour, F.lit(1).cast("long").alias("orders"), F.lit(0).cast("long")
                     .alias("buyers"),
                     F.when(F.col("is_paid"), 1).otherwise(0).cast("long").alias("paid_orders"),
                     F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines")))
    firsts = (orders.select(hour, "buyer_id").dropDuplicates(["hour_start", "buyer_id"])
              .select("hour_start", F.lit(0).cast("long").alias("orders"),
                      F.when(F.col("buyer_id").isNotNull(), 1).otherwise(0).cast("long")
                      .alias("buyers"),
                      F.lit(0).cast("long").alias("paid_orders"),
                      F.lit(0).cast("long").alias("lines")))
    hourly = facts.unionByName(firsts).groupBy("hour_start").agg(
        F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"),
        F.sum("paid_orders").alias("paid_orders"), F.sum("lines").alias("lines"))
    table = VersionedTable(spark, table_path, HOURLY_SCHEMA)
    return (hourly.writeStream.outputMode("update").foreachBatch(_upsert(table, ["hour_start"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def untagged_documents_stream(docs: DataFrame, lines: DataFrame, accounts: DataFrame,
                              subsidiaries: DataFrame, table_path: str, checkpoint: str):
    """Maintain the documents with untagged holding-account lines as edits arrive.

    A streaming max over ``last_modified`` keeps each document's latest
    version; every micro-batch re-decides the changed documents against the
    static posting lines (joined to accounts and subsidiaries), so an edit
    that tags a document removes it from the table.
    """
    spark = docs.sparkSession
    latest = (docs.groupBy("transaction_id")
              .agg(F.max(F.struct("last_modified", "order_ref", "tran_date", "transaction_type",
                                  "batch_number", "merchant_account")).alias("_d"))
              .select("transaction_id", "_d.*"))
    holding = (lines.join(accounts.where(F.col("account_number").isin(list(HOLDING_ACCOUNTS)))
                          .select("account_id"), "account_id")
               .join(subsidiaries.select("subsidiary_id"), "subsidiary_id")
               .select("transaction_id", "amount"))
    table = VersionedTable(spark, table_path, UNTAGGED_SCHEMA)

    def apply(changed: DataFrame, batch_id: int) -> None:
        m = table.marker()
        if m is not None and m["batch_id"] >= batch_id:
            return
        untagged_now = (changed.where(F.col("merchant_account").isNull()
                                      & F.col("batch_number").isNull())
                        .join(holding, "transaction_id")
                        .groupBy("transaction_id", "order_ref", "tran_date", "transaction_type",
                                 "last_modified")
                        .agg(F.sum("amount").cast("decimal(28,2)").alias("untagged_amount")))
        kept = table.read().join(changed.select("transaction_id"), "transaction_id", "left_anti")
        table.commit(batch_id, kept.unionByName(untagged_now.select(*UNTAGGED_SCHEMA.fieldNames())))

    return (latest.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_result(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return VersionedTable(spark, table_path, schema).read()


__all__ = ["FX_RATES", "LEDGER_DOCS", "SALES_ORDERS", "hourly_intake_stream",
           "latest_rate_stream", "read_result", "run_to_end", "table_stream",
           "untagged_documents_stream"]
