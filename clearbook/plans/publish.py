"""Published tables: each query's rows written where reports and jobs read them.

The functions here run a query, write its result with overwrite (so a rerun
replaces it) and return the table read back from storage. Tables land under
``out_dir``, or a new ``<output root>/<name>/run-<id>`` (see ``clearbook.session.output_root``).
"""

from __future__ import annotations

import datetime as dt
import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clearbook.operators import settlement as T
from clearbook.operators.reconcile import by_ledger_amount, by_settlement_ref
from clearbook.plans import fx, ledger_checks, reconciliation, reports, revenue, sales
from clearbook.session import output_root, work_folder
from clearbook.sources.report_csv import export_report_csv, read_report_csv
from clearbook.sources.tables import read_table


def _target(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir``, or a new folder for this run, so that earlier results stay readable."""
    return (out_dir or f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}").rstrip("/")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _batch_report(name: str, fn, in_order: Callable[[DataFrame], DataFrame] | None = None):
    defaults = inspect.signature(fn).parameters

    def run(spark: SparkSession, root: str, merchant: str | None = None, batch: int | None = None,
            out_dir: str | None = None) -> DataFrame:
        m = merchant if merchant is not None else defaults["merchant"].default
        b = batch if batch is not None else defaults["batch"].default
        folder = f"{_target(spark, 'reconciliation', out_dir)}/merchant_account={m}/batch_number={b}"
        table = publish(fn(spark, root, m, b), f"{folder}/{name}")
        return in_order(table) if in_order else table
    run.__name__ = name
    run.__doc__ = f"{fn.__doc__.strip()} Written per merchant and batch."
    return run


batch_amount_mismatches = _batch_report("batch_amount_mismatches",
                                        reconciliation.batch_amount_mismatches,
                                        by_settlement_ref)
batch_mismatched_or_missing = _batch_report("batch_mismatched_or_missing",
                                            reconciliation.batch_mismatched_or_missing,
                                            by_ledger_amount)
batch_full_comparison = _batch_report("batch_full_comparison",
                                      reconciliation.batch_full_comparison, by_settlement_ref)
untagged_lines_for_batch_orders = _batch_report("untagged_lines_for_batch_orders",
                                                reconciliation.untagged_lines_for_batch_orders)


def ledger_lines_enriched(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The joined ledger, written once as the shared table (one folder per merchant account)."""
    path = reconciliation.write_ledger_table(spark, root, _target(spark, "ledger", out_dir))
    return reconciliation.shared_ledger(spark, path)


def fx_rates_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned rate table, written and read back."""
    return publish(fx.fx_rates_clean(spark, root), _target(spark, "fx_rates_clean", out_dir))


def order_lines_distinct(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The clean line table, written and read back."""
    return publish(sales.order_lines_distinct(spark, root),
                   _target(spark, "order_lines_clean", out_dir))


def sales_order_quarantine(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """The order quarantine table, written and read back."""
    return publish(sales.sales_order_quarantine(spark, root),
                   _target(spark, "sales_order_quarantine", out_dir))


def _settlement_tables(spark: SparkSession, root: str, out_dir: str | None) -> dict[str, str]:
    from clearbook.plans.settlement import settlement_ingest_job
    return settlement_ingest_job(spark, root, _target(spark, "settlement", out_dir))


def settlement_report_ingest(spark: SparkSession, root: str,
                             out_dir: str | None = None) -> DataFrame:
    """The curated settlement table written by the ingest job (quarantine beside it)."""
    paths = _settlement_tables(spark, root, out_dir)
    return spark.read.parquet(paths["curated"]).select(*T.SETTLEMENT_COLUMNS)


def settlement_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table written beside the curated settlement table."""
    paths = _settlement_tables(spark, root, out_dir)
    return spark.read.parquet(paths["quarantine"]).select(*T.SETTLEMENT_COLUMNS, "reason")


def all_batches_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The status table of every merchant batch, written and read back."""
    return publish(ledger_checks.all_batches_summary(spark, root),
                   f"{_target(spark, 'all_batches', out_dir)}/summary")


def all_batches_differences(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Every differing key, written with one folder per merchant account."""
    return publish(ledger_checks.all_batches_differences(spark, root),
                   f"{_target(spark, 'all_batches', out_dir)}/differences", ["merchant_account"])


def yoy_revenue_all_regions(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """The all-regions growth report, written partitioned by region."""
    df = revenue.yoy_revenue_all_regions(spark, root)
    return publish(df, _target(spark, "yoy_revenue_all_regions", out_dir), ["region"])


def _exported(spark: SparkSession, name: str, report: DataFrame, out_dir: str | None) -> DataFrame:
    folder = _target(spark, "reports", out_dir)
    order = reports.report_order(name)
    path = export_report_csv(report, folder, name, order)
    return read_report_csv(spark, path, report.schema).orderBy(*order)


def yoy_revenue_h1(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The first-half growth report, exported as CSV and read back from the file."""
    return _exported(spark, "yoy_revenue_h1", revenue.yoy_revenue_h1(spark, root), out_dir)


def mom_rate_change(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The month-over-month rate report, exported as CSV and read back from the file."""
    return _exported(spark, "mom_rate_change", fx.mom_rate_change(spark, root), out_dir)


def ledger_changes_since(spark: SparkSession, root: str,
                         after: dt.datetime = ledger_checks.DEFAULT_CHANGES_AFTER,
                         copy_dir: str | None = None) -> DataFrame:
    """Documents edited after ``after``, upserted into a reporting copy.

    A fresh copy (under the work folder unless ``copy_dir`` is given) is
    seeded with the documents up to ``after``; the extract up to the latest
    edit is written, applied, and returned as written.
    """
    target = copy_dir or work_folder(spark, "ledger-copy")
    marker = ledger_checks.ledger_sync_job(spark, root, target, initial_after=after)
    return spark.read.schema(read_table(spark, root, "ledger_docs").schema) \
        .parquet(marker["extract"])
