"""Streaming jobs run over the table folder, and their final results.

Each function of ``(spark, root)`` streams the named table file(s) under
``root`` through the corresponding Structured Streaming job to the end
(``availableNow``), with its checkpoint and result table in a fresh folder
under the session's checkpoint root, and returns the final result table.
In production the same jobs read a landing folder of new files and are
restarted from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearbook.plans.ledger_checks import DELIVERED_DIFFERENCES_SQL
from clearbook.session import work_folder
from clearbook.sources.schemas import FX_RATES, LEDGER_DOCS, SALES_ORDERS, SETTLEMENT_LINES
from clearbook.sources.tables import Tables, read_table, stream_location
from clearbook.streaming import differences as D
from clearbook.streaming import feeds
from clearbook.streaming import settlement as SS
from clearbook.streaming.sink import run_to_end


def settlement_stream_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant batch: lines, gross, NULL-gross lines and latest load."""
    w = work_folder(spark, "settlement-totals")
    return SS.run_batch_totals(spark, *stream_location(spark, root, "settlement_lines"), f"{w}/totals",
                               f"{w}/checkpoint")


def settlement_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """The settlement table merged file by file, later deliveries replacing earlier ones.

    Valid rows are written to the curated table, the others to the quarantine;
    the result holds both.
    """
    w = work_folder(spark, "settlement-merge")
    merged = SS.run_curated_merge(spark, *stream_location(spark, root, "settlement_lines"),
                                  f"{w}/log", f"{w}/checkpoint")
    return SS.write_merged(merged, f"{w}/merged")


def settlement_late_rows_stream(spark: SparkSession, root: str,
                                lateness_days: int = 30) -> DataFrame:
    """Rows that arrive too far behind the report files before theirs, kept apart.

    The other rows go on to the running batch totals.
    """
    return SS.run_late_rows(spark, *stream_location(spark, root, "settlement_lines"),
                            work_folder(spark, "late-rows"), lateness_days)


def fx_latest_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current usable rate per currency after the whole rate feed."""
    w = work_folder(spark, "latest-rate")
    stream = feeds.table_stream(spark, FX_RATES, *stream_location(spark, root, "fx_rates"))
    run_to_end(feeds.latest_rate_stream(stream, f"{w}/table", f"{w}/checkpoint"))
    return feeds.read_result(spark, f"{w}/table", feeds.LATEST_RATE_SCHEMA)


def order_intake_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers, paid orders and lines per hour of entry."""
    w = work_folder(spark, "hourly-intake")
    stream = feeds.table_stream(spark, SALES_ORDERS, *stream_location(spark, root, "sales_orders"))
    lines = read_table(spark, root, "order_lines")
    run_to_end(feeds.hourly_intake_stream(stream, lines, f"{w}/table", f"{w}/checkpoint"))
    return feeds.read_result(spark, f"{w}/table", feeds.HOURLY_SCHEMA)


def ledger_change_stream_untagged(spark: SparkSession, root: str) -> DataFrame:
    """Documents currently sitting untagged in the holding account."""
    w = work_folder(spark, "untagged-docs")
    t = Tables(spark, root)
    stream = feeds.table_stream(spark, LEDGER_DOCS, *stream_location(spark, root, "ledger_docs"))
    run_to_end(feeds.untagged_documents_stream(stream, t.ledger_lines, t.ledger_accounts,
                                               t.subsidiaries, f"{w}/table", f"{w}/checkpoint"))
    return feeds.read_result(spark, f"{w}/table", feeds.UNTAGGED_SCHEMA)


def live_batch_differences(spark: SparkSession, root: str) -> DataFrame:
    """Open differences of every batch after both feeds, read side by side, have ended."""
    w = work_folder(spark, "live-differences")
    t = Tables(spark, root)
    settlements = feeds.table_stream(spark, SETTLEMENT_LINES, *stream_location(spark, root, "settlement_lines"))
    docs = feeds.table_stream(spark, LEDGER_DOCS, *stream_location(spark, root, "ledger_docs"))
    for query in [D.settlement_changes_stream(settlements, f"{w}/table", f"{w}/settlement-checkpoint"),
                  D.ledger_changes_stream(docs, t.ledger_lines, t.ledger_accounts, t.subsidiaries,
                                          f"{w}/table", f"{w}/ledger-checkpoint")]:
        run_to_end(query)
    return D.open_differences(spark, f"{w}/table")


# Final results stated in plain SQL over the whole tables.

LIVE_BATCH_DIFFERENCES_SQL = DELIVERED_DIFFERENCES_SQL

_DELIVERIES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY psp_ref
                               ORDER BY loaded_at DESC, report_file DESC) AS rn
  FROM settlement_lines) WHERE rn = 1
"""

SETTLEMENT_STREAM_BATCH_TOTALS_SQL = f"""
SELECT merchant_account, batch_number, count(*) AS lines,
       CAST(SUM(gross) AS DECIMAL(28, 2)) AS gross,
       count(*) FILTER (WHERE gross IS NULL) AS null_gross_lines,
       max(loaded_at) AS last_loaded_at
FROM ({_DELIVERIES}) d GROUP BY merchant_account, batch_number
"""

SETTLEMENT_INCREMENTAL_MERGE_SQL = f"""
SELECT psp_ref, merchant_account, batch_number, order_ref, txn_date, created_at, record_type,
       currency, gross, payment_method, original_ref, report_file, loaded_at
FROM ({_DELIVERIES}) d
"""

SETTLEMENT_LATE_ROWS_STREAM_SQL = """
WITH f AS (SELECT report_file, min(loaded_at) AS first_loaded, max(txn_date) AS max_txn
           FROM settlement_lines GROUP BY report_file),
m AS (SELECT report_file,
             CAST(max(max_txn) OVER (ORDER BY first_loaded, report_file
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 30 DAY AS DATE) AS watermark
      FROM f)
SELECT s.psp_ref, s.report_file, s.txn_date, m.watermark
FROM settlement_lines s JOIN m ON m.report_file = s.report_file
WHERE s.txn_date IS NOT NULL AND s.txn_date < m.watermark
"""

FX_LATEST_RATE_STREAM_SQL = """
SELECT currency, rate_date, rate, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY currency
                               ORDER BY rate_date DESC, published_at DESC, rate DESC) AS rn
  FROM fx_rates WHERE rate IS NOT NULL AND rate > 0) WHERE rn = 1
"""

ORDER_INTAKE_HOURLY_STREAM_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT date_trunc('hour', o.created_at) AS hour_start, count(*) AS orders,
       count(DISTINCT o.buyer_id) AS buyers, count(*) FILTER (WHERE o.is_paid) AS paid_orders,
       COALESCE(SUM(l.n), 0) AS lines
FROM sales_orders o LEFT JOIN l ON l.order_id = o.order_id
GROUP BY 1
"""

LEDGER_CHANGE_STREAM_UNTAGGED_SQL = """
SELECT d.transaction_id, d.order_ref, d.tran_date, d.transaction_type,
       CAST(SUM(l.amount) AS DECIMAL(28, 2)) AS untagged_amount, d.last_modified
FROM ledger_lines l
JOIN ledger_docs d ON d.transaction_id = l.transaction_id
JOIN ledger_accounts a ON a.account_id = l.account_id
JOIN subsidiaries s ON s.subsidiary_id = l.subsidiary_id
WHERE d.merchant_account IS NULL AND d.batch_number IS NULL AND a.account_number = 311000
GROUP BY d.transaction_id, d.order_ref, d.tran_date, d.transaction_type, d.last_modified
"""
