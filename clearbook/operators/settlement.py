"""Settlement report hygiene: delivery choice, validation and line analytics.

Processor report files can arrive twice (a later ``_v2`` delivery of the same
lines) and single rows can be loaded twice. The *chosen delivery* of a
``psp_ref`` is its row with the latest ``loaded_at``, then the greatest
``report_file``; exact repeats collapse into it. It is picked with a row
number over ``psp_ref``, which costs one shuffle keyed by ``psp_ref``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clearbook.functions.columns import utc_date
from clearbook.sources.schemas import SETTLEMENT_LINES

SETTLEMENT_COLUMNS = SETTLEMENT_LINES.fieldNames()
#: Record types a valid settlement line may carry.
RECORD_TYPES = ("Settled", "Refunded", "Chargeback", "ChargebackReversed")


def _rule_checks() -> list[tuple[str, Column]]:
    """Validation rules in the order they are checked; the first failure is the reason."""
    return [
        ("null_order_ref", F.col("order_ref").isNull()),
        ("null_gross", F.col("gross").isNull()),
        ("null_txn_date", F.col("txn_date").isNull()),
        ("null_batch", F.col("batch_number").isNull()),
        ("bad_record_type", ~F.coalesce(F.col("record_type").isin(list(RECORD_TYPES)),
                                        F.lit(False))),
    ]


def _first(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """The first row of each window partition: the one with none before it.

    Filtering on a row number would make every task sort its whole share of the
    input before the shuffle, to drop the few later deliveries early.
    """
    return (rows.withColumn("_before", F.lag(F.lit(1)).over(order))
            .where(F.col("_before").isNull()).drop("_before"))


def latest_delivery(settlements: DataFrame) -> DataFrame:
    """One row per ``psp_ref``: its latest delivery (loaded_at, then report_file).

    One shuffle keyed by ``psp_ref`` and a sort within each partition; a key
    has only a handful of deliveries, and rows tied on both ordering columns
    are exact copies, so whichever is kept is the same row.
    """
    w = Window.partitionBy("psp_ref").orderBy(F.col("loaded_at").desc_nulls_last(),
                                              F.col("report_file").desc_nulls_last())
    return _first(settlements, w).select(*SETTLEMENT_COLUMNS)


def latest_fees(fees: DataFrame) -> DataFrame:
    """One row per ``fee_id``: its latest delivery (loaded_at, then report_file)."""
    last = Window.partitionBy("fee_id").orderBy(F.col("loaded_at").desc_nulls_last(),
                                                F.col("report_file").desc_nulls_last())
    return _first(fees, last)


def with_validation(deliveries: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule the row breaks, NULL for a valid row."""
    reason = None
    for name, failed in _rule_checks():
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return deliveries.withColumn("reason", reason)


def curated(settlements: DataFrame) -> DataFrame:
    """Chosen deliveries that pass validation, columns unchanged."""
    return with_validation(latest_delivery(settlements)) \
        .where(F.col("reason").isNull()).select(*SETTLEMENT_COLUMNS)


def quarantine(settlements: DataFrame) -> DataFrame:
    """Chosen deliveries that fail validation, with the first failing rule."""
    return with_validation(latest_delivery(settlements)) \
        .where(F.col("reason").isNotNull()).select(*SETTLEMENT_COLUMNS, "reason")


def late_lines(settlements: DataFrame, days: int = 14) -> DataFrame:
    """Lines first reported more than ``days`` after their booking date.

    The first report of a ``psp_ref`` is its row with the earliest
    ``loaded_at``, then the greatest ``report_file``.
    """
    w = Window.partitionBy("psp_ref").orderBy(F.col("loaded_at").asc_nulls_last(),
                                              F.col("report_file").desc_nulls_last())
    firsts = settlements.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    first_loaded = utc_date(F.col("loaded_at"))
    lag = F.datediff(first_loaded, F.col("txn_date"))
    return (firsts.where(F.col("txn_date").isNotNull() & (lag > days))
            .select("psp_ref", "merchant_account", "batch_number", "record_type", "txn_date",
                    first_loaded.alias("first_loaded"), lag.alias("lag_days")))


def refunds_exceeding(deliveries: DataFrame) -> DataFrame:
    """Payments whose refunds together return more than was paid."""
    payments = deliveries.where((F.col("record_type") == "Settled") & F.col("gross").isNotNull()) \
        .select("psp_ref", "order_ref", "gross")
    refunds = (deliveries
               .where((F.col("record_type") == "Refunded") & F.col("gross").isNotNull()
                      & F.col("original_ref").isNotNull())
               .groupBy(F.col("original_ref").alias("psp_ref"))
               .agg((-F.sum("gross")).alias("refunded"),
                    F.count(F.lit(1)).alias("refund_count")))
    return (payments.join(refunds, "psp_ref")
            .where(F.col("refunded") > F.col("gross"))
            .select("psp_ref", "order_ref", "gross", "refunded", "refund_count"))


def audit_sample(deliveries: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``k`` lines per merchant batch, drawn uniformly without replacement.

    Each line gets a pseudo-random key from a hash of its ``psp_ref`` and the
    seed; the ``k`` smallest keys of a batch form the sample. The rank filter
    lets Spark keep at most ``k`` rows per batch inside every task before the
    shuffle, so even a batch holding a third of all lines sends only ``k``
    rows per task onward. Same seed and input, same sample.
    """
    w = Window.partitionBy("merchant_account", "batch_number") \
        .orderBy(F.xxhash64(F.lit(seed), F.col("psp_ref")), F.col("psp_ref"))
    return (deliveries.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") <= k)
            .select("psp_ref", "merchant_account", "batch_number", "order_ref", "txn_date",
                    "gross", "record_type", "report_file", "loaded_at"))


def batch_running_totals(deliveries: DataFrame) -> DataFrame:
    """Lines, gross, NULL-gross lines and latest load per merchant batch."""
    return deliveries.groupBy("merchant_account", "batch_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("gross").alias("gross"),
        F.count(F.when(F.col("gross").isNull(), F.lit(1))).alias("null_gross_lines"),
        F.max("loaded_at").alias("last_loaded_at"))


def order_ref_for(order_id: Column) -> Column:
    """The shop's order reference: 'OR' followed by the order id's digits."""
    return F.concat(F.lit("OR"), order_id.cast("string"))


def order_id_from_ref(order_ref: Column) -> Column:
    """Order id of an 'OR' + digits reference; NULL for anything else."""
    digits = F.regexp_extract(order_ref, r"^OR([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def with_watermark(settlements: DataFrame, lateness_days: int = 30,
                   latest: dt.date | None = None) -> DataFrame:
    """Every row with the ``watermark`` in force before its report file.

    Files are taken in order of their earliest ``loaded_at``, then name. The
    watermark is the latest booking date of all earlier files, or ``latest`` of
    those read before, minus ``lateness_days``. The running maximum runs over the
    per-file summary (one row per report file), and the rows meet their file's
    watermark in an equi-join.
    """
    files = settlements.groupBy("report_file").agg(
        F.min("loaded_at").alias("_first_loaded"), F.max("txn_date").alias("_max_txn"))
    earlier = Window.orderBy("_first_loaded", "report_file") \
        .rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("_max_txn").over(earlier), F.lit(latest).cast("date"))
    marks = files.select("report_file", F.date_sub(seen, lateness_days).alias("watermark"))
    return settlements.join(marks, "report_file", "left")


def is_late() -> Column:
    """Whether a row with a watermark was booked before it."""
    return F.coalesce(F.col("txn_date") < F.col("watermark"), F.lit(False))


def late_rows(settlements: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Rows that a watermarked stream of report files would find too late."""
    return (with_watermark(settlements, lateness_days).where(is_late())
            .select("psp_ref", "report_file", "txn_date", "watermark"))


def chargeback_rates(deliveries: DataFrame) -> DataFrame:
    """Monthly share of settled payments that received a chargeback.

    Per merchant account, month of the payment's booking date and payment
    method: settled payments, payments with at least one chargeback line
    referring to them, payments whose chargeback was reversed, and the rate.
    Chargebacks are attached with a semi-join on the payment reference, so a
    payment counts once however many chargeback lines it has.
    """
    payments = deliveries.where(F.col("record_type") == "Settled").select(
        "psp_ref", "merchant_account", "payment_method",
        F.trunc("txn_date", "month").alias("month_start"))
    chargebacks = deliveries.where(F.col("record_type") == "Chargeback") \
        .select(F.col("psp_ref").alias("_cb_ref"), F.col("original_ref").alias("psp_ref"))
    reversed_refs = deliveries.where(F.col("record_type") == "ChargebackReversed") \
        .select(F.col("original_ref").alias("_cb_ref"))
    charged = chargebacks.select("psp_ref").distinct().withColumn("_charged", F.lit(1))
    reversed_payments = (chargebacks.join(reversed_refs, "_cb_ref", "left_semi")
                         .select("psp_ref").distinct().withColumn("_reversed", F.lit(1)))
    marked = (payments.join(charged, "psp_ref", "left")
              .join(reversed_payments, "psp_ref", "left"))
    return (marked.groupBy("merchant_account", "month_start", "payment_method")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count("_charged").alias("charged_back"),
                 F.count("_reversed").alias("reversed"))
            .withColumn("chargeback_rate",
                        F.col("charged_back").cast("double") / F.col("payments").cast("double")))
