"""The run that corrects misposted ledger documents and reconciles every batch again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.operators import corrections as C
from clearbook.operators.ledger_checks import all_batches_comparison, all_batches_differences
from clearbook.plans.publish import publish
from clearbook.plans.reconciliation import ledger_table
from clearbook.session import output_root, staged
from clearbook.sources.tables import Tables


def ledger_correction_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tag the documents that explain open differences; one row per merchant batch with a difference.

    Writes ``corrections`` (every taken document with the merchant account, batch
    number and date it should carry) and ``differences`` (what stays open) under
    ``out_dir``, by default a new folder for each run. The ledger itself isn't changed.
    """
    base = (out_dir or f"{output_root(spark)}/ledger-corrections/run-{uuid.uuid4().hex[:12]}").rstrip("/")
    t = Tables(spark, root)
    ledger = ledger_table(t)
    open_keys = staged(all_batches_comparison(t.settlement_lines, ledger)
                       .where(F.col("status") != "equal"), "open-keys")
    before = all_batches_differences(open_keys)
    documents = staged(C.misposted_documents(ledger), "misposted-documents")
    corrections = publish(C.assign_documents(before, documents), f"{base}/corrections")
    after = publish(C.differences_after(open_keys, corrections), f"{base}/differences")
    return C.correction_summary(before, corrections, after)
