"""Scoring and matching on top of the reconciliation tables.

* ``batch_anomalies`` - z-scores of each settlement batch's size, gross and
  difference rate against the same merchant's preceding batches.
* ``auto_match_postings`` - one-to-one assignment of untagged holding-account
  postings to open settlement differences of the same order and amount,
  nearest dates first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearbook.operators.ledger import USD_MERCHANT, untagged
from clearbook.session import checkpoint_root

BATCH_METRICS = ("lines", "gross", "difference_rate")


def batch_profile(deliveries: DataFrame, summary: DataFrame) -> DataFrame:
    """Per merchant batch: chosen lines, their gross and the share of keys that differ."""
    size = deliveries.groupBy("merchant_account", "batch_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("gross").cast("double").alias("gross"))
    keys = summary.select(
        "merchant_account", "batch_number",
        F.try_divide((F.col("differing_keys") + F.col("settlement_only")
                      + F.col("ledger_only")).cast("double"),
                     (F.col("settlement_keys") + F.col("ledger_only")).cast("double"))
        .alias("difference_rate"))
    return size.join(keys, ["merchant_account", "batch_number"], "full")


def batch_anomalies(profile: DataFrame, history: int = 26, threshold: float = 3.0,
                    min_history: int = 8) -> DataFrame:
    """Score each batch against the merchant's previous ``history`` batches.

    For every metric the score is ``(x - mean) / stddev`` over the preceding
    batches of the same merchant (the batch itself excluded). A batch is
    flagged when any score's magnitude exceeds ``threshold`` and at least
    ``min_history`` earlier batches exist. The window runs over the per-batch
    profile (one row per batch), so it stays small at any data volume.
    """
    w = (Window.partitionBy("merchant_account").orderBy("batch_number")
         .rowsBetween(-history, -1))
    scored = profile.withColumn("history_batches", F.count(F.lit(1)).over(w))
    reasons = []
    for m in BATCH_METRICS:
        mean, sd = F.avg(m).over(w), F.stddev_samp(m).over(w)
        z = F.when(sd > 0, (F.col(m) - mean) / sd)
        scored = scored.withColumn(f"z_{m}", z)
        hit = (F.col("history_batches") >= min_history) & (F.abs(F.col(f"z_{m}")) > threshold)
        reasons.append(F.when(hit, F.lit(m)))
    scored = scored.withColumn("reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
    return scored.select("merchant_account", "batch_number", *BATCH_METRICS,
                         *[f"z_{m}" for m in BATCH_METRICS], "history_batches",
                         (F.size("reasons") > 0).alias("anomalous"), "reasons")


def open_differences(comparison: DataFrame) -> DataFrame:
    """Settlement keys still missing money in the ledger: the open gap per key."""
    gap = F.col("settlement_amount") - F.coalesce(F.col("ledger_amount"), F.lit(0))
    return (comparison.where(F.col("status").isin("differing", "settlement_only")
                             & F.col("settlement_amount").isNotNull())
            .select("merchant_account", "batch_number",
                    F.col("settlement_ref").alias("order_ref"),
                    F.col("settlement_date").alias("txn_date"),
                    gap.cast("decimal(28,2)").alias("open_amount"))
            .where(F.col("open_amount") != 0))


def untagged_postings_both_measures(ledger: DataFrame) -> DataFrame:
    """Untagged posting rows per document with both measures summed (not truncated)."""
    return (untagged(ledger).where(F.col("order_ref").isNotNull() & F.col("tran_date").isNotNull())
            .groupBy("transaction_id", "order_ref", F.col("tran_date").alias("posting_date"))
            .agg(F.sum("amount").alias("base_amount"),
                 F.sum("amount_foreign").alias("doc_amount")))


def auto_match_postings(differences: DataFrame, postings: DataFrame) -> DataFrame:
    """Assign postings to differences one to one: same order and amount, nearest date.

    Candidates meet in equi-joins on order and amount, so only plausible
    pairs are ever formed. The assignment is the greedy one in order of date distance (ties: earlier
    posting, lower document id, then the difference key): each round accepts
    every candidate pair that is the best choice of both its difference and
    its posting, then removes both from play. The greedy pass would accept
    each such pair too (nothing better touches either side), and the best
    remaining pair is always among them, so the rounds end with exactly the
    greedy assignment. Each round's remaining candidates are checkpointed.
    """
    checkpoint_root(differences.sparkSession)
    d = differences.select("merchant_account", "batch_number", "order_ref", "txn_date",
                           "open_amount")
    p = postings.select("transaction_id", "order_ref", "posting_date", "base_amount",
                        "doc_amount")
    # The posting measure follows the difference's merchant, so US dollar and
    # other differences meet the postings in two equi-joins on (order, amount):
    # only same-amount pairs are ever formed, even for an order with many lines.
    usd = F.col("merchant_account") == F.lit(USD_MERCHANT)
    by_base = d.where(usd).join(
        p.withColumnRenamed("base_amount", "posting_amount").drop("doc_amount"),
        (d["order_ref"] == p["order_ref"]) & (d["open_amount"] == F.col("posting_amount")))
    by_doc = d.where(~usd | F.col("merchant_account").isNull()).join(
        p.withColumnRenamed("doc_amount", "posting_amount").drop("base_amount"),
        (d["order_ref"] == p["order_ref"]) & (d["open_amount"] == F.col("posting_amount")))
    cols = [d["merchant_account"], d["batch_number"], d["order_ref"], d["txn_date"],
            d["open_amount"], F.col("transaction_id"), F.col("posting_date"),
            F.col("posting_amount")]
    candidates = (by_base.select(*cols).unionByName(by_doc.select(*cols))
                  .withColumn("day_gap", F.abs(F.datediff("posting_date", "txn_date"))))
    diff_key = ["merchant_account", "batch_number", "order_ref", "txn_date"]
    order: list[Column] = [F.col("day_gap"), F.col("posting_date"), F.col("transaction_id"),
                           F.col("merchant_account"), F.col("batch_number"), F.col("txn_date")]
    remaining = candidates.checkpoint()
    matched_parts: list[DataFrame] = []
    while not remaining.isEmpty():
        ranked = (remaining
                  .withColumn("_by_diff", F.row_number().over(Window.partitionBy(*diff_key)
                                                              .orderBy(*order)))
                  .withColumn("_by_post", F.row_number().over(Window.partitionBy("transaction_id")
                                                              .orderBy(*order))))
        accepted = ranked.where((F.col("_by_diff") == 1) & (F.col("_by_post") == 1)) \
            .drop("_by_diff", "_by_post").checkpoint()
        matched_parts.append(accepted)
        taken = accepted.select(*[F.col(k).alias(f"_t_{k}") for k in diff_key])
        same_key = None
        for k in diff_key:
            c = F.col(k).eqNullSafe(F.col(f"_t_{k}"))
            same_key = c if same_key is None else same_key & c
        remaining = (remaining
                     .join(taken, same_key, "left_anti")
                     .join(accepted.select("transaction_id"), "transaction_id", "left_anti")
                     .checkpoint())
    if not matched_parts:
        return candidates.where(F.lit(False)).select(
            *diff_key, "open_amount", "transaction_id", "posting_date", "posting_amount",
            "day_gap")
    out = matched_parts[0]
    for part in matched_parts[1:]:
        out = out.unionByName(part)
    return out.select(*diff_key, "open_amount", "transaction_id", "posting_date",
                      "posting_amount", "day_gap")
