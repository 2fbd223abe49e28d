"""Whole-history ledger checks and the incremental ledger extract.

Functions of ``(spark, root, ...)`` read the tables under ``root``.
``all_batches_job`` writes the status and difference tables;
``ledger_sync_job`` keeps a reporting copy of the ledger headers current.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.operators import combinations as C
from clearbook.operators import fx as X
from clearbook.operators import ledger_checks as K
from clearbook.operators import revenue as V
from clearbook.operators.copies import copy_differences
from clearbook.operators.settlement import latest_delivery
from clearbook.plans.reconciliation import LEDGER_LINES_ENRICHED_SQL, ledger_table
from clearbook.session import staged
from clearbook.sources.files import read_text, replace_text
from clearbook.sources.tables import Tables, read_table


def _comparison(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return K.all_batches_comparison(t.settlement_lines, ledger_table(t))


def all_batches_summary(spark: SparkSession, root: str) -> DataFrame:
    """One reconciliation status row per merchant account and batch."""
    return K.all_batches_summary(_comparison(spark, root))


def all_batches_differences(spark: SparkSession, root: str) -> DataFrame:
    """Every differing or one-sided key of every batch."""
    return K.all_batches_differences(_comparison(spark, root))


def all_batches_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the status table and the differences, one folder per merchant account.

    The full comparison is written once to a staging table and both outputs
    are derived from it, so the ledger is joined and aggregated once.
    """
    out = out_dir.rstrip("/")
    staged = f"{out}/_comparison"
    _comparison(spark, root).write.mode("overwrite").parquet(staged)
    comparison = spark.read.parquet(staged)
    paths = {"summary": f"{out}/summary", "differences": f"{out}/differences"}
    K.all_batches_summary(comparison).write.mode("overwrite").parquet(paths["summary"])
    K.all_batches_differences(comparison).hint("rebalance", "merchant_account") \
        .write.mode("overwrite").partitionBy("merchant_account").parquet(paths["differences"])
    return paths


def ledger_without_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Merchant clearing postings that no settlement line reports."""
    t = Tables(spark, root)
    return K.ledger_without_settlement(t.settlement_lines, ledger_table(t))


def duplicate_ledger_postings(spark: SparkSession, root: str) -> DataFrame:
    """Orders posted by several documents with the same date, type and amount."""
    return K.duplicate_postings(ledger_table(Tables(spark, root)))


def date_shifted_postings(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Settlement keys matched to same-order, same-amount postings a few days apart."""
    t = Tables(spark, root)
    return K.date_shifted_postings(t.settlement_lines, ledger_table(t), window_days)


def split_postings(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose payment spreads over several clearing lines."""
    return K.split_postings(ledger_table(Tables(spark, root)))


def untagged_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Monthly untagged holding-account volume per subsidiary."""
    return K.untagged_backlog(ledger_table(Tables(spark, root)))


def ledger_lines_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Every joined ledger line with its base-currency amount in US dollars.

    Each line converts at the clean rate of its subsidiary's base currency on
    the latest rate day on or before the document date, so the whole group
    can be reported in one currency. Lines without a date or an earlier rate
    keep a NULL rate and dollar amount.
    """
    t = Tables(spark, root)
    lines = ledger_table(t).select("transaction_id", "line_id", "subsidiary_id",
                                   "base_currency", F.col("tran_date").alias("exec_date"),
                                   "amount")
    converted = V.with_asof_rate(lines, X.clean_rates(t.fx_rates), F.col("base_currency"))
    return converted.select("transaction_id", "line_id", "subsidiary_id", "base_currency",
                            F.col("exec_date").alias("tran_date"), "amount", "rate",
                            V.usd_of(F.col("amount"), F.col("rate")).alias("amount_usd"))


def open_difference_revaluation(spark: SparkSession, root: str) -> DataFrame:
    """Open settlement differences of every batch revalued at each month end.

    Per merchant account, currency and month end: the running open amount,
    its dollar value at the booking-date rates and at the month-end rate, and
    the unrealised currency gain or loss that the clearing accounts carry.
    """
    t = Tables(spark, root)
    comparison = K.all_batches_comparison(t.settlement_lines, ledger_table(t), by_currency=True)
    return K.revalue_open_differences(comparison, X.clean_rates(t.fx_rates))


def difference_combinations(spark: SparkSession, root: str) -> DataFrame:
    """For every order with an open difference: the fewest untagged documents that make it up."""
    t = Tables(spark, root)
    ledger = ledger_table(t)
    differences = C.open_order_amounts(latest_delivery(t.settlement_lines), ledger)
    return C.fewest_documents(staged(C.candidate_documents(ledger, differences), "combination-candidates"))


DEFAULT_CHANGES_AFTER = dt.datetime(2020, 6, 30, tzinfo=dt.timezone.utc)


def ledger_changes_since(spark: SparkSession, root: str,
                         after: dt.datetime = DEFAULT_CHANGES_AFTER,
                         until: dt.datetime | None = None) -> DataFrame:
    """Ledger documents edited in ``(after, until]``; open-ended by default."""
    return K.changes_since(read_table(spark, root, "ledger_docs"), after, until)


def ledger_sync_job(spark: SparkSession, root: str, copy_dir: str,
                    initial_after: dt.datetime = DEFAULT_CHANGES_AFTER,
                    until: dt.datetime | None = None) -> dict[str, object]:
    """Upsert the documents edited since the last run into a reporting copy.

    The copy lives in numbered versions under ``copy_dir``; a small JSON
    marker written after each version records the version, the upper bound
    of the window it covers and where that window's extract was written, so a
    restart continues from that bound.
    A run that dies before writing its marker leaves the previous version
    current and is simply repeated. The first run seeds the copy with the
    documents edited up to ``initial_after``.
    """
    out = copy_dir.rstrip("/")
    docs = read_table(spark, root, "ledger_docs")
    text = read_text(spark, f"{out}/sync_state.json")
    state = json.loads(text) if text else None
    if state is None:
        version, after = 0, initial_after
        current = docs.where(F.col("last_modified") <= F.lit(after))
    else:
        version, after = state["version"], dt.datetime.fromisoformat(state["until"])
        current = spark.read.parquet(f"{out}/v{version}")
    latest = docs.agg(F.unix_micros(F.max("last_modified"))).first()[0]
    bound = until or (after if latest is None else
                      dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest))
    if bound.tzinfo is None:
        bound = bound.replace(tzinfo=dt.timezone.utc)
    nxt = version + 1
    # The extract is written first, so the merge reads a fixed set of rows.
    extract_path = f"{out}/extracts/v{nxt}"
    K.changes_since(docs, after, bound).write.mode("overwrite").parquet(extract_path)
    extract = spark.read.parquet(extract_path)
    merged = current.join(extract.select("transaction_id"), "transaction_id", "left_anti") \
        .unionByName(extract)
    merged.write.mode("overwrite").parquet(f"{out}/v{nxt}")
    marker = {"version": nxt, "until": bound.isoformat(), "extract": extract_path}
    replace_text(spark, f"{out}/sync_state.json", json.dumps(marker))
    return marker


def ledger_copy_check(spark: SparkSession, root: str, copy_dir: str) -> DataFrame:
    """Documents that are missing, extra or changed in the copy kept by ``ledger_sync_job``."""
    docs = read_table(spark, root, "ledger_docs")
    version = json.loads(read_text(spark, f"{copy_dir.rstrip('/')}/sync_state.json"))["version"]
    copy = spark.read.schema(docs.schema).parquet(f"{copy_dir.rstrip('/')}/v{version}")
    return copy_differences(docs, copy, "transaction_id")


_LEDGER = f"ledger AS ({LEDGER_LINES_ENRICHED_SQL})"
_CLEARING = "account_number IN (315700, 315710, 315720, 315820, 548201)"
_MEASURE = "CASE WHEN merchant_account = 'KestrelAmericasUSD' THEN amount ELSE amount_foreign END"

_ALL_BATCHES_FROM = f"""
WITH {_LEDGER},
s AS (SELECT merchant_account, batch_number, order_ref, txn_date, SUM(gross) AS amount
      FROM %s GROUP BY ALL),
l AS (SELECT merchant_account, batch_number, order_ref, tran_date, SUM({_MEASURE}) AS amount
      FROM ledger WHERE merchant_account IS NOT NULL AND batch_number IS NOT NULL AND {_CLEARING}
      GROUP BY ALL),
j AS (SELECT s.merchant_account AS sm, s.batch_number AS sb, s.order_ref AS settlement_ref,
             s.txn_date AS settlement_date, s.amount AS settlement_amount,
             l.merchant_account AS lm, l.batch_number AS lb, l.order_ref AS ledger_ref,
             l.tran_date AS ledger_date, l.amount AS ledger_amount,
             s.present IS NOT NULL AS in_s, l.present IS NOT NULL AS in_l
      FROM (SELECT *, true AS present FROM s) s
      FULL OUTER JOIN (SELECT *, true AS present FROM l) l ON s.merchant_account = l.merchant_account
        AND s.batch_number = l.batch_number AND s.order_ref = l.order_ref
        AND s.txn_date = l.tran_date),
c AS (SELECT CASE WHEN in_s THEN sm ELSE lm END AS merchant_account,
             CASE WHEN in_s THEN sb ELSE lb END AS batch_number, *,
             CASE WHEN in_s AND in_l AND settlement_amount = ledger_amount THEN 'equal'
                  WHEN in_s AND in_l THEN 'differing'
                  WHEN in_s THEN 'settlement_only' ELSE 'ledger_only' END AS status
      FROM j)
"""
_ALL_BATCHES = _ALL_BATCHES_FROM % "settlement_lines"
_DIFFERENCES = """
SELECT merchant_account, batch_number, settlement_ref, settlement_date, settlement_amount,
       ledger_ref, ledger_date, ledger_amount FROM c WHERE status <> 'equal'
"""

ALL_BATCHES_DIFFERENCES_SQL = _ALL_BATCHES + _DIFFERENCES

#: The same over the latest delivery of every settlement line.
DELIVERED_DIFFERENCES_SQL = _ALL_BATCHES_FROM % """
     (SELECT * FROM settlement_lines
      QUALIFY row_number() OVER (PARTITION BY psp_ref ORDER BY loaded_at DESC, report_file DESC) = 1)
""" + _DIFFERENCES

ALL_BATCHES_SUMMARY_SQL = _ALL_BATCHES + """
SELECT merchant_account, batch_number,
       count(*) FILTER (WHERE status <> 'ledger_only') AS settlement_keys,
       count(*) FILTER (WHERE status <> 'settlement_only') AS ledger_keys,
       count(*) FILTER (WHERE status = 'equal') AS equal_keys,
       count(*) FILTER (WHERE status = 'differing') AS differing_keys,
       count(*) FILTER (WHERE status = 'settlement_only') AS settlement_only,
       count(*) FILTER (WHERE status = 'ledger_only') AS ledger_only,
       CAST(SUM(settlement_amount) FILTER (WHERE status <> 'ledger_only') AS DECIMAL(38, 2))
         AS settlement_gross,
       CAST(SUM(ledger_amount) FILTER (WHERE status <> 'settlement_only') AS DECIMAL(38, 2))
         AS ledger_total
FROM c GROUP BY merchant_account, batch_number
"""

LEDGER_WITHOUT_SETTLEMENT_SQL = f"""
WITH {_LEDGER}
SELECT order_ref, tran_date AS txn_date, transaction_id, batch_number, merchant_account,
       account_id, subsidiary_id, CAST(trunc(SUM({_MEASURE})) AS BIGINT) AS amount
FROM ledger l WHERE merchant_account IS NOT NULL AND {_CLEARING}
  AND NOT EXISTS (SELECT 1 FROM settlement_lines s WHERE s.merchant_account = l.merchant_account
                  AND s.order_ref = l.order_ref AND s.txn_date = l.tran_date)
GROUP BY order_ref, tran_date, transaction_id, batch_number, merchant_account, account_id,
         subsidiary_id
"""

DUPLICATE_LEDGER_POSTINGS_SQL = f"""
WITH {_LEDGER},
docs AS (SELECT transaction_id, order_ref, tran_date, transaction_type,
                SUM(amount_foreign) AS doc_amount
         FROM ledger WHERE account_number IN (315700, 315710, 315720, 315820, 548201, 311000)
           AND order_ref IS NOT NULL AND tran_date IS NOT NULL
         GROUP BY ALL)
SELECT order_ref, tran_date, transaction_type, doc_amount, count(*) AS doc_count,
       list(transaction_id ORDER BY transaction_id) AS transaction_ids
FROM docs GROUP BY order_ref, tran_date, transaction_type, doc_amount HAVING count(*) >= 2
"""

DATE_SHIFTED_POSTINGS_SQL = f"""
WITH {_LEDGER},
s AS (SELECT merchant_account, order_ref, txn_date, SUM(gross) AS amount FROM settlement_lines
      GROUP BY ALL),
p AS (SELECT merchant_account, order_ref, tran_date, SUM({_MEASURE}) AS amount FROM ledger
      WHERE merchant_account IS NOT NULL AND {_CLEARING} GROUP BY ALL),
u AS (SELECT * FROM s WHERE NOT EXISTS (
        SELECT 1 FROM p WHERE p.merchant_account = s.merchant_account
        AND p.order_ref = s.order_ref AND p.tran_date = s.txn_date))
SELECT u.merchant_account, u.order_ref, u.txn_date AS settlement_date,
       p.tran_date AS ledger_date, u.amount, CAST(p.tran_date - u.txn_date AS INTEGER) AS day_shift
FROM u JOIN p ON p.merchant_account = u.merchant_account AND p.order_ref = u.order_ref
  AND p.amount = u.amount AND abs(p.tran_date - u.txn_date) BETWEEN 1 AND 7
"""

SPLIT_POSTINGS_SQL = f"""
WITH {_LEDGER}
SELECT transaction_id, order_ref, tran_date, merchant_account, count(*) AS clearing_lines,
       SUM(amount_foreign) AS clearing_total
FROM ledger WHERE {_CLEARING} GROUP BY ALL HAVING count(*) >= 2
"""

UNTAGGED_BACKLOG_SQL = f"""
WITH {_LEDGER}
SELECT subsidiary_id, CAST(date_trunc('month', tran_date) AS DATE) AS month_start,
       subsidiary_name, count(DISTINCT transaction_id) AS documents, count(*) AS lines,
       SUM(amount) AS amount
FROM ledger WHERE merchant_account IS NULL AND batch_number IS NULL AND account_number = 311000
GROUP BY ALL
"""

LEDGER_CHANGES_SINCE_SQL = """
SELECT * FROM ledger_docs WHERE last_modified > TIMESTAMPTZ '2020-06-30 00:00:00+00'
"""

LEDGER_LINES_IN_USD_SQL = f"""
WITH {_LEDGER},
r AS (SELECT rate_date, currency, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, rate_date
                                     ORDER BY published_at DESC, rate DESC) AS rn
        FROM fx_rates WHERE rate IS NOT NULL AND rate > 0) WHERE rn = 1)
SELECT l.transaction_id, l.line_id, l.subsidiary_id, l.base_currency, l.tran_date, l.amount,
       x.rate, CAST(l.amount AS DOUBLE) / CAST(x.rate AS DOUBLE) AS amount_usd
FROM ledger l LEFT JOIN LATERAL (
  SELECT r.rate FROM r WHERE r.currency = l.base_currency AND r.rate_date <= l.tran_date
  ORDER BY r.rate_date DESC LIMIT 1) x ON true
"""

_VALUED = "open_amount IS NOT NULL AND rate IS NOT NULL"

OPEN_DIFFERENCE_REVALUATION_SQL = f"""
WITH {_LEDGER},
r AS (SELECT rate_date, currency, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, rate_date
                                     ORDER BY published_at DESC, rate DESC) AS rn
        FROM fx_rates WHERE rate IS NOT NULL AND rate > 0) WHERE rn = 1),
s AS (SELECT merchant_account, batch_number, order_ref, txn_date, currency,
             SUM(gross) AS amount, true AS present
      FROM settlement_lines GROUP BY merchant_account, batch_number, order_ref, txn_date, currency),
l AS (SELECT merchant_account, batch_number, order_ref, tran_date,
             CASE WHEN merchant_account = 'KestrelAmericasUSD' THEN base_currency
                  ELSE currency END AS currency,
             SUM({_MEASURE}) AS amount, true AS present
      FROM ledger WHERE merchant_account IS NOT NULL AND batch_number IS NOT NULL AND {_CLEARING}
      GROUP BY ALL),
d AS (SELECT COALESCE(s.merchant_account, l.merchant_account) AS merchant_account,
             COALESCE(s.currency, l.currency) AS currency,
             COALESCE(s.txn_date, l.tran_date) AS key_date,
             CASE WHEN l.present IS NULL THEN s.amount
                  WHEN s.present IS NULL THEN -l.amount
                  ELSE s.amount - l.amount END AS open_amount
      FROM s FULL OUTER JOIN l ON s.merchant_account = l.merchant_account
        AND s.batch_number = l.batch_number AND s.order_ref = l.order_ref
        AND s.txn_date = l.tran_date AND s.currency = l.currency
      WHERE NOT COALESCE(s.present AND l.present AND s.amount = l.amount, false)),
b AS (SELECT d.*, (SELECT r.rate FROM r WHERE r.currency = d.currency AND r.rate_date <= d.key_date
                   ORDER BY r.rate_date DESC LIMIT 1) AS rate
      FROM d WHERE key_date IS NOT NULL),
m AS (SELECT merchant_account, currency, last_day(key_date) AS month_end, count(*) AS keys,
             count(*) FILTER (WHERE NOT ({_VALUED})) AS unvalued,
             COALESCE(SUM(open_amount) FILTER (WHERE {_VALUED}), 0) AS amount,
             COALESCE(SUM(CAST(open_amount AS DOUBLE) / CAST(rate AS DOUBLE))
                      FILTER (WHERE {_VALUED}), 0) AS usd
      FROM b GROUP BY merchant_account, currency, last_day(key_date)),
cal AS (SELECT merchant_account, currency,
               last_day(CAST(unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                                    CAST(date_trunc('month', t) AS TIMESTAMP),
                                                    INTERVAL 1 MONTH)) AS DATE)) AS month_end
        FROM (SELECT merchant_account, currency, min(month_end) AS f, max(month_end) AS t
              FROM m GROUP BY merchant_account, currency)),
run AS (SELECT c.merchant_account, c.currency, c.month_end,
               SUM(COALESCE(m.keys, 0)) OVER w AS open_keys,
               SUM(COALESCE(m.unvalued, 0)) OVER w AS unvalued_keys,
               CAST(SUM(COALESCE(m.amount, 0)) OVER w AS DECIMAL(38, 2)) AS open_amount,
               SUM(COALESCE(m.usd, 0)) OVER w AS booked_usd
        FROM cal c LEFT JOIN m ON m.merchant_account IS NOT DISTINCT FROM c.merchant_account
          AND m.currency IS NOT DISTINCT FROM c.currency AND m.month_end = c.month_end
        WINDOW w AS (PARTITION BY c.merchant_account, c.currency ORDER BY c.month_end
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run.*, x.rate AS month_end_rate,
       CAST(open_amount AS DOUBLE) / CAST(x.rate AS DOUBLE) AS revalued_usd,
       CAST(open_amount AS DOUBLE) / CAST(x.rate AS DOUBLE) - booked_usd AS fx_gain_usd
FROM run LEFT JOIN LATERAL (
  SELECT r.rate FROM r WHERE r.currency = run.currency AND r.rate_date <= run.month_end
  ORDER BY r.rate_date DESC LIMIT 1) x ON true
"""

DIFFERENCE_COMBINATIONS_SQL = f"""
WITH {_LEDGER},
s AS (SELECT merchant_account, order_ref, COALESCE(SUM(gross), 0) AS settled
      FROM (SELECT *, row_number() OVER (PARTITION BY psp_ref ORDER BY loaded_at DESC, report_file DESC) AS n
            FROM settlement_lines) WHERE n = 1 GROUP BY ALL),
p AS (SELECT merchant_account, order_ref, COALESCE(SUM({_MEASURE}), 0) AS posted
      FROM ledger WHERE batch_number IS NOT NULL AND {_CLEARING} GROUP BY ALL),
o AS (SELECT merchant_account, order_ref, COALESCE(settled, 0) - COALESCE(posted, 0) AS open_amount
      FROM s FULL JOIN p USING (merchant_account, order_ref)
      WHERE merchant_account IS NOT NULL AND order_ref IS NOT NULL
        AND COALESCE(settled, 0) <> COALESCE(posted, 0)),
d AS (SELECT o.merchant_account AS m, o.order_ref AS r, open_amount, transaction_id AS t,
             COALESCE(SUM(CASE WHEN o.merchant_account = 'KestrelAmericasUSD' THEN amount
                               ELSE amount_foreign END), 0) AS v
      FROM o JOIN ledger l ON l.order_ref = o.order_ref
      WHERE l.merchant_account IS NULL AND l.batch_number IS NULL AND account_number = 311000
      GROUP BY ALL),
c AS (SELECT m, r, open_amount, [t] AS ids FROM d WHERE v = open_amount
      UNION ALL
      SELECT a.m, a.r, a.open_amount, [a.t, b.t] FROM d a JOIN d b ON b.m = a.m AND b.r = a.r AND b.t > a.t
      WHERE a.v + b.v = a.open_amount
      UNION ALL
      SELECT a.m, a.r, a.open_amount, [a.t, b.t, c.t] FROM d a JOIN d b ON b.m = a.m AND b.r = a.r AND b.t > a.t
      JOIN d c ON c.m = a.m AND c.r = a.r AND c.t > b.t WHERE a.v + b.v + c.v = a.open_amount
      UNION ALL
      SELECT a.m, a.r, a.open_amount, [a.t, b.t, c.t, e.t] FROM d a
      JOIN d b ON b.m = a.m AND b.r = a.r AND b.t > a.t JOIN d c ON c.m = a.m AND c.r = a.r AND c.t > b.t
      JOIN d e ON e.m = a.m AND e.r = a.r AND e.t > c.t WHERE a.v + b.v + c.v + e.v = a.open_amount)
SELECT m AS merchant_account, r AS order_ref, CAST(open_amount AS DECIMAL(38, 2)) AS open_amount,
       CAST(len(ids) AS INT) AS documents, ids AS transaction_ids
FROM (SELECT *, row_number() OVER (PARTITION BY m, r ORDER BY len(ids), ids) AS n FROM c) WHERE n = 1
"""
