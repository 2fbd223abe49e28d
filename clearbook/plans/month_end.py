"""Reports of the month-end close, and the run that writes them for one month end.

Functions of ``(spark, root)`` read the tables under ``root``; the ``*_SQL``
constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.operators import month_end as M
from clearbook.plans.ledger_checks import (ALL_BATCHES_DIFFERENCES_SQL, all_batches_differences,
                                           untagged_backlog)
from clearbook.plans.reconciliation import LEDGER_LINES_ENRICHED_SQL, ledger_table
from clearbook.session import output_root
from clearbook.sources.tables import Tables


def open_difference_aging(spark: SparkSession, root: str) -> DataFrame:
    """Open settlement differences by age at every month end."""
    return M.age_differences(all_batches_differences(spark, root))


def monthly_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balances and movements of every ledger account per subsidiary and month."""
    return M.trial_balance(ledger_table(Tables(spark, root)))


def settlement_fee_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Processor fees of every batch against the fee postings in the ledger."""
    t = Tables(spark, root)
    return M.reconcile_fees(t.settlement_fees, t.fee_postings, t.ledger_accounts)


def order_to_cash_match(spark: SparkSession, root: str) -> DataFrame:
    """Every paid order followed from the shop through the processor to the ledger."""
    t = Tables(spark, root)
    return M.follow_orders(t.sales_orders, t.order_lines, t.settlement_lines, ledger_table(t))


def all_batches_difference_causes(spark: SparkSession, root: str) -> DataFrame:
    """The likely cause of every open difference, with the document to correct."""
    return M.explain_differences(all_batches_differences(spark, root),
                                 ledger_table(Tables(spark, root)))


def month_end_close_run(spark: SparkSession, root: str,
                        month_end: dt.date = dt.date(2019, 12, 31),
                        out_dir: str | None = None) -> DataFrame:
    """Write the four close reports of one month end; one row per report with its row count.

    Reports land under ``<out_dir>/month_end=<date>/<report>``. A rerun into the
    same folder replaces those of its month end and leaves the others alone.
    Without ``out_dir`` every run gets a new folder.
    """
    base = (out_dir or f"{output_root(spark)}/month-end/run-{uuid.uuid4().hex[:12]}").rstrip("/")
    first = month_end.replace(day=1)
    reports = {
        "open_difference_aging": open_difference_aging(spark, root)
        .where(F.col("month_end") == F.lit(month_end)),
        "monthly_trial_balance": monthly_trial_balance(spark, root)
        .where(F.col("month_start") == F.lit(first)),
        "untagged_backlog": untagged_backlog(spark, root)
        .where(F.col("month_start").isNull() | (F.col("month_start") <= F.lit(month_end))),
        "settlement_fee_reconciliation": settlement_fee_reconciliation(spark, root),
    }
    written = []
    for name, report in reports.items():
        path = f"{base}/month_end={month_end}/{name}"
        report.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "report string, rows bigint")


_LEDGER = f"ledger AS ({LEDGER_LINES_ENRICHED_SQL})"
_CLEARING = "315700, 315710, 315720, 315820, 548201"
_OPEN = "COALESCE(settlement_amount, 0) - COALESCE(ledger_amount, 0)"

OPEN_DIFFERENCE_AGING_SQL = f"""
WITH d AS (SELECT merchant_account, COALESCE(settlement_date, ledger_date) AS day, {_OPEN} AS amount
           FROM ({ALL_BATCHES_DIFFERENCES_SQL})),
m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(day)),
                                                  date_trunc('month', max(day)),
                                                  INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM d)
SELECT merchant_account, month_end,
       CASE WHEN day IS NULL THEN 'undated' WHEN month_end - day <= 30 THEN '0-30'
            WHEN month_end - day <= 60 THEN '31-60' WHEN month_end - day <= 90 THEN '61-90'
            ELSE '91+' END AS age_bucket,
       count(*) AS differences, SUM(amount) AS open_amount, SUM(abs(amount)) AS open_amount_abs
FROM d JOIN m ON day IS NULL OR day <= month_end GROUP BY ALL
"""

MONTHLY_TRIAL_BALANCE_SQL = f"""
WITH {_LEDGER},
p AS (SELECT subsidiary_id, account_number, min(tran_date) AS lo,
             (SELECT max(tran_date) FROM ledger) AS hi
      FROM ledger WHERE tran_date IS NOT NULL GROUP BY ALL),
m AS (SELECT subsidiary_id, account_number,
             CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                         INTERVAL 1 MONTH)) AS DATE) AS month_start FROM p),
t AS (SELECT m.*,
             COALESCE(SUM(amount) FILTER (WHERE tran_date < month_start), 0) AS opening,
             COALESCE(SUM(amount) FILTER (WHERE tran_date >= month_start AND amount > 0), 0) AS debits,
             COALESCE(-SUM(amount) FILTER (WHERE tran_date >= month_start AND amount < 0), 0) AS credits
      FROM m LEFT JOIN ledger l ON l.subsidiary_id = m.subsidiary_id
        AND l.account_number = m.account_number AND tran_date < month_start + INTERVAL 1 MONTH
      GROUP BY ALL)
SELECT *, opening + debits - credits AS closing_balance FROM t
UNION ALL
SELECT subsidiary_id, account_number, NULL, NULL,
       COALESCE(SUM(amount) FILTER (WHERE amount > 0), 0),
       COALESCE(-SUM(amount) FILTER (WHERE amount < 0), 0), NULL
FROM ledger WHERE tran_date IS NULL GROUP BY ALL
"""

SETTLEMENT_FEE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT merchant_account, batch_number, SUM(fee_amount) AS total, count(*) AS n FROM (
             SELECT *, row_number() OVER (PARTITION BY fee_id
                                          ORDER BY loaded_at DESC, report_file DESC) AS rn
             FROM settlement_fees) WHERE rn = 1 GROUP BY ALL),
p AS (SELECT merchant_account, batch_number, count(*) AS n,
             SUM(CASE WHEN merchant_account = 'KestrelAmericasUSD' THEN amount
                      ELSE amount_foreign END) AS total
      FROM fee_postings JOIN ledger_accounts USING (account_id)
      WHERE account_number = {M.FEE_ACCOUNT} AND merchant_account IS NOT NULL
        AND batch_number IS NOT NULL GROUP BY ALL),
j AS (SELECT merchant_account, batch_number, COALESCE(f.total, 0) AS charged,
             COALESCE(p.total, 0) AS posted, COALESCE(f.n, 0) AS cn, COALESCE(p.n, 0) AS pn
      FROM f FULL JOIN p USING (merchant_account, batch_number))
SELECT merchant_account, batch_number, charged, posted, charged - posted, cn, pn,
       CASE WHEN pn = 0 THEN 'not_posted' WHEN cn = 0 THEN 'not_charged'
            WHEN charged = posted THEN 'equal' ELSE 'different' END FROM j
"""

ORDER_TO_CASH_MATCH_SQL = f"""
WITH {_LEDGER},
w AS (SELECT order_id, SUM(amount_total) AS total FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
s AS (SELECT upper(trim(order_ref)) AS ref, SUM(gross) FILTER (WHERE record_type = 'Settled') AS paid,
             SUM(gross) FILTER (WHERE record_type IS DISTINCT FROM 'Settled') AS returned, 1 AS here
      FROM (SELECT *, row_number() OVER (PARTITION BY psp_ref
                                         ORDER BY loaded_at DESC, report_file DESC) AS rn
            FROM settlement_lines) WHERE rn = 1 GROUP BY 1),
l AS (SELECT upper(trim(order_ref)) AS ref, SUM(amount_foreign) AS posted, 1 AS here
      FROM ledger WHERE account_number IN ({_CLEARING}, 311000) GROUP BY 1)
SELECT o.order_id, w.total, s.paid, s.returned, l.posted,
       CASE WHEN s.here IS NULL AND l.here IS NULL THEN 'open' WHEN l.here IS NULL THEN 'not_posted'
            WHEN s.here IS NULL THEN 'not_settled'
            WHEN paid = total AND paid + COALESCE(returned, 0) = posted THEN 'matched'
            ELSE 'different' END
FROM sales_orders o LEFT JOIN w ON w.order_id = o.order_id
LEFT JOIN s ON s.ref = 'OR' || o.order_id LEFT JOIN l ON l.ref = 'OR' || o.order_id
WHERE o.is_paid
"""

ALL_BATCHES_DIFFERENCE_CAUSES_SQL = f"""
WITH {_LEDGER},
d AS (SELECT row_number() OVER () AS id, *, {_OPEN} AS open_amount FROM ({ALL_BATCHES_DIFFERENCES_SQL})),
q AS (SELECT d.id, l.transaction_id, d.open_amount,
             CASE WHEN l.merchant_account IS NOT NULL THEN 1
                  WHEN l.transaction_type = 'Credit Note' THEN 2 ELSE 3 END AS kind,
             SUM(CASE WHEN d.merchant_account = 'KestrelAmericasUSD' THEN l.amount
                      ELSE l.amount_foreign END) AS total
      FROM d JOIN ledger l ON l.order_ref = d.settlement_ref AND l.batch_number IS NULL
       AND (l.merchant_account = d.merchant_account AND l.tran_date = d.settlement_date
            AND l.account_number IN ({_CLEARING})
            OR l.merchant_account IS NULL AND l.account_number = 311000)
      GROUP BY ALL),
b AS (SELECT id, min(struct_pack(kind := kind, doc := transaction_id)) AS best
      FROM q WHERE total = open_amount GROUP BY id)
SELECT merchant_account, batch_number, settlement_ref, settlement_date, ledger_ref, ledger_date,
       open_amount,
       CASE WHEN best.kind = 1 THEN 'unbatched' WHEN best.kind = 2 THEN 'credit_note'
            WHEN best.kind = 3 THEN 'untagged'
            WHEN settlement_ref IS NOT NULL AND ledger_ref IS NOT NULL THEN 'amount_differs'
            WHEN settlement_date IS NOT NULL THEN 'not_in_ledger' ELSE 'not_settled' END,
       best.doc
FROM d LEFT JOIN b ON b.id = d.id
"""
