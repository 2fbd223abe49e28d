"""Batch anomaly scores and automatic matching of untagged postings.

Functions of ``(spark, root, ...)`` read the tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearbook.operators import analytics as A
from clearbook.operators import ledger_checks as K
from clearbook.operators import settlement as T
from clearbook.plans.reconciliation import ledger_table
from clearbook.sources.tables import Tables


def batch_anomaly_scores(spark: SparkSession, root: str, history: int = 26,
                         threshold: float = 3.0) -> DataFrame:
    """Settlement batches whose size, gross or difference rate stand out from the
    merchant's preceding batches."""
    t = Tables(spark, root)
    summary = K.all_batches_summary(K.all_batches_comparison(t.settlement_lines, ledger_table(t)))
    profile = A.batch_profile(T.latest_delivery(t.settlement_lines), summary)
    return A.batch_anomalies(profile, history, threshold)


def posting_auto_match(spark: SparkSession, root: str) -> DataFrame:
    """Untagged postings assigned one to one to open settlement differences."""
    t = Tables(spark, root)
    ledger = ledger_table(t)
    differences = A.open_differences(K.all_batches_comparison(t.settlement_lines, ledger))
    return A.auto_match_postings(differences, A.untagged_postings_both_measures(ledger))
