"""Settlement report files as a stream.

Three jobs read the processor's report files as they land:

* ``batch_totals_stream`` keeps lines, gross and NULL-gross counts per
  merchant batch current. Spark's state store keeps the deliveries of every
  ``psp_ref``; when a later delivery arrives the job takes the old line back and
  adds the new one, and the per-batch totals absorb those changes. A second delivery therefore replaces
  rather than adds, and a replayed file changes nothing.
* ``curated_log_stream`` appends each micro-batch's chosen deliveries to a log
  partitioned by micro-batch id; the curated table is the latest delivery per
  ``psp_ref`` over the log, so restarts and replays leave it unchanged.
* ``late_rows_stream`` routes rows whose booking date lies more than the
  allowed lateness behind the event time seen in earlier files to a late-row
  table; on-time rows continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType)

from clearbook.operators import settlement as T
from clearbook.sources.files import path_exists
from clearbook.sources.schemas import SETTLEMENT_LINES
from clearbook.streaming.sink import VersionedTable, run_to_end
from clearbook.streaming.versions import latest_version_changes

#: Changes to the totals, and the totals themselves, per batch and load time (in
#: microseconds), so that a line that leaves a batch also takes its load time along.
TOTALS_SCHEMA = StructType([
    StructField("merchant_account", StringType()),
    StructField("batch_number", IntegerType()),
    StructField("loaded_us", LongType()),
    StructField("lines", LongType()),
    StructField("gross_cents", LongType()),
    StructField("gross_lines", LongType()),
    StructField("null_gross_lines", LongType()),
])
TOTALS_KEYS = TOTALS_SCHEMA.fieldNames()[:3]


def report_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Settlement report files under ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SETTLEMENT_LINES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def delivery_changes(stream: DataFrame) -> DataFrame:
    """Lines that join or leave the totals as the chosen delivery of a ``psp_ref`` changes."""
    keyed = stream.select("psp_ref", "merchant_account", "batch_number", "report_file",
                          F.coalesce(F.unix_micros("loaded_at"), F.lit(0)).alias("loaded_us"),
                          (F.col("gross") * F.lit(100)).cast("long").alias("gross_cents"))
    changes = latest_version_changes(keyed, "psp_ref", ["loaded_us", "report_file"],
                                     ["merchant_account", "batch_number", "gross_cents"])
    sign, known = F.col("sign").cast("long"), F.col("row.gross_cents").isNotNull()
    return changes.select(
        "row.merchant_account", "row.batch_number", "row.loaded_us", sign.alias("lines"),
        (F.col("row.gross_cents") * sign).alias("gross_cents"), F.when(known, sign).otherwise(0).alias("gross_lines"),
        F.when(known, 0).otherwise(sign).alias("null_gross_lines"))


def _merge_totals(current: DataFrame, changes: DataFrame) -> DataFrame:
    return current.unionByName(changes).groupBy(*TOTALS_KEYS).agg(
        *[F.sum(c).alias(c) for c in TOTALS_SCHEMA.fieldNames()[3:]]).where(F.col("lines") != 0)


def batch_totals_stream(stream: DataFrame, table_path: str, checkpoint: str):
    """Start the running batch-totals query; returns the streaming query handle."""
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path, TOTALS_SCHEMA)

    def apply(changes: DataFrame, batch_id: int) -> None:
        if table.marker() is not None and table.marker()["batch_id"] >= batch_id:
            return
        table.commit(batch_id, _merge_totals(table.read(), changes))

    return (delivery_changes(stream).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).outputMode("update")
            .trigger(availableNow=True).start())


def batch_totals_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The running totals in report form."""
    t = VersionedTable(spark, table_path, TOTALS_SCHEMA).read()
    gross = F.when(F.sum("gross_lines") > 0,
                   (F.sum("gross_cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)"))
    return t.groupBy("merchant_account", "batch_number").agg(
        F.sum("lines").alias("lines"), gross.alias("gross"),
        F.sum("null_gross_lines").alias("null_gross_lines"),
        F.timestamp_micros(F.nullif(F.max("loaded_us"), F.lit(0))).alias("last_loaded_at"))


def run_batch_totals(spark: SparkSession, folder: str, pattern: str | None, table_path: str,
                     checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(batch_totals_stream(report_stream(spark, folder, pattern, files_per_trigger),
                                   table_path, checkpoint))
    return batch_totals_view(spark, table_path)


LOG_SCHEMA = StructType(SETTLEMENT_LINES.fields + [StructField("batch_id", LongType())])


def curated_log_stream(stream: DataFrame, log_path: str, checkpoint: str):
    """Append each micro-batch's chosen deliveries to the delivery log.

    The log is partitioned by micro-batch id and each partition is
    overwritten, not appended, so a replayed micro-batch rewrites the same rows.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        (T.latest_delivery(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def curated_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest delivery per psp_ref over the whole log: the merged settlement table."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], SETTLEMENT_LINES)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return T.latest_delivery(log.drop("batch_id"))


def run_curated_merge(spark: SparkSession, folder: str, pattern: str | None, log_path: str,
                      checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(curated_log_stream(report_stream(spark, folder, pattern, files_per_trigger),
                                  log_path, checkpoint))
    return curated_from_log(spark, log_path)


def write_merged(merged: DataFrame, path: str) -> DataFrame:
    """Write valid rows to ``table=curated`` and the others to ``table=quarantine``.

    One pass writes both folders of ``path``; quarantined rows carry the first
    rule they break. Returns the rows of both tables.
    """
    table = F.when(F.col("reason").isNull(), "curated").otherwise("quarantine")
    (T.with_validation(merged).withColumn("table", table)
     .write.mode("overwrite").partitionBy("table").parquet(path))
    return merged.sparkSession.read.schema(
        StructType([*SETTLEMENT_LINES.fields, StructField("reason", StringType()),
                    StructField("table", StringType())])).parquet(path).drop("reason", "table")


LATE_SCHEMA = StructType([
    StructField("psp_ref", StringType()),
    StructField("report_file", StringType()),
    StructField("txn_date", DateType()),
    StructField("watermark", DateType()),
])

_EVENT_TIME = StructType([StructField("max_txn_date", DateType())])


def late_rows_stream(stream: DataFrame, late_path: str, on_time_path: str, state_path: str,
                     checkpoint: str, lateness_days: int = 30):
    """Split each micro-batch into late and on-time rows against the watermark.

    The watermark in force for a report file is the latest booking date of all
    files before it, in this or an earlier micro-batch, minus ``lateness_days``;
    rows of one file never move it for each other. Late rows are appended to
    their own table, on-time rows to the table that feeds the batch totals.
    """
    spark = stream.sparkSession
    seen = VersionedTable(spark, state_path, _EVENT_TIME)

    def apply(batch: DataFrame, batch_id: int) -> None:
        m = seen.marker()
        if m is not None and m["batch_id"] >= batch_id:
            return
        prev = seen.read().first()
        latest = prev["max_txn_date"] if prev else None
        tagged = (T.with_watermark(batch, lateness_days, latest).withColumn("_late", T.is_late())
                  .withColumn("batch_id", F.lit(batch_id).cast("long")))
        (tagged.where("_late").select(*LATE_SCHEMA.fieldNames(), "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(late_path))
        (tagged.where("NOT _late").drop("_late", "watermark")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(on_time_path))
        newest = batch.agg(F.max("txn_date").alias("m")).first()["m"]
        top = max([d for d in (latest, newest) if d is not None], default=None)
        seen.commit(batch_id, spark.createDataFrame([(top,)], _EVENT_TIME))

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_late_rows(spark: SparkSession, folder: str, pattern: str | None, work: str,
                  lateness_days: int = 30) -> DataFrame:
    """Route late rows to ``<work>/late`` and total the others; returns the late rows.

    On-time rows pass through ``<work>/on_time`` into the running batch totals in
    ``<work>/totals``.
    """
    late, on_time = f"{work}/late", f"{work}/on_time"
    run_to_end(late_rows_stream(report_stream(spark, folder, pattern), late, on_time,
                                f"{work}/seen", f"{work}/checkpoint", lateness_days))
    if not path_exists(spark, late):
        return spark.createDataFrame([], LATE_SCHEMA)
    rows = spark.readStream.schema(LOG_SCHEMA).parquet(on_time).drop("batch_id")
    run_to_end(batch_totals_stream(rows, f"{work}/totals", f"{work}/totals-checkpoint"))
    return spark.read.schema(StructType([*LATE_SCHEMA.fields, StructField("batch_id", LongType())])) \
        .parquet(late).drop("batch_id")
