"""Settlement report ingestion, validation and line analytics.

Functions of ``(spark, root, ...)`` read ``settlement_lines`` (and for some,
sales tables) under ``root``. ``settlement_ingest_job`` writes the curated
table and its quarantine side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clearbook.operators import chains as C
from clearbook.operators import reserve as R
from clearbook.operators import sales as S
from clearbook.operators import settlement as T
from clearbook.sources.tables import Tables, read_table


def _settlements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "settlement_lines")


def settlement_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated settlement rows: one valid chosen delivery per psp_ref."""
    return T.curated(_settlements(spark, root))


def settlement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Chosen deliveries that fail validation, with the first broken rule."""
    return T.quarantine(_settlements(spark, root))


def settlement_ingest_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the curated table and the quarantine table under ``out_dir``.

    The chosen deliveries and their validation are computed once and written
    to a staging table; both outputs are filtered from it. Overwrite mode and
    a deterministic delivery choice make a rerun write the same tables.
    """
    out = out_dir.rstrip("/")
    validated = T.with_validation(T.latest_delivery(_settlements(spark, root)))
    staged = f"{out}/_validated"
    validated.write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    paths = {"curated": f"{out}/curated", "quarantine": f"{out}/quarantine"}
    checked.where("reason IS NULL").select(*T.SETTLEMENT_COLUMNS) \
        .write.mode("overwrite").parquet(paths["curated"])
    checked.where("reason IS NOT NULL").write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def late_settlement_lines(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Lines first reported more than ``days`` after their booking date."""
    return T.late_lines(_settlements(spark, root), days)


def settlement_lifecycle_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every line linked to the payment its modification chain starts from."""
    deliveries = T.latest_delivery(_settlements(spark, root))
    return C.resolve_chains(deliveries.select("psp_ref", "original_ref"))


def chargeback_reserve(spark: SparkSession, root: str,
                       month_end: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Chargebacks still to be expected per merchant account and month of payment."""
    return R.chargeback_reserve(T.latest_delivery(_settlements(spark, root)), month_end)


def refunds_exceeding_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose refunds together exceed the amount paid."""
    return T.refunds_exceeding(T.latest_delivery(_settlements(spark, root)))


def settlement_audit_sample(spark: SparkSession, root: str, seed: int = 7, k: int = 20) -> DataFrame:
    """Reproducible random sample of up to ``k`` lines per merchant batch."""
    return T.audit_sample(T.latest_delivery(_settlements(spark, root)), k, seed)


def paid_orders_without_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Paid processor-currency orders missing from every settlement report."""
    t = Tables(spark, root)
    return S.orders_without_settlement(t.sales_orders, t.settlement_lines)


def payment_amount_check(spark: SparkSession, root: str) -> DataFrame:
    """Settled payments whose gross differs from the order's line total."""
    t = Tables(spark, root)
    return S.payment_amount_check(T.latest_delivery(t.settlement_lines), t.sales_orders,
                                  t.order_lines)


def chargeback_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly chargeback rate per merchant account and payment method."""
    return T.chargeback_rates(T.latest_delivery(_settlements(spark, root)))


_DELIVERIES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY psp_ref
                               ORDER BY loaded_at DESC, report_file DESC) AS rn
  FROM settlement_lines) WHERE rn = 1
"""

_REASON = """
CASE WHEN order_ref IS NULL THEN 'null_order_ref'
     WHEN gross IS NULL THEN 'null_gross'
     WHEN txn_date IS NULL THEN 'null_txn_date'
     WHEN batch_number IS NULL THEN 'null_batch'
     WHEN record_type IS NULL
       OR record_type NOT IN ('Settled', 'Refunded', 'Chargeback', 'ChargebackReversed')
       THEN 'bad_record_type' END
"""

SETTLEMENT_REPORT_INGEST_SQL = f"SELECT * FROM ({_DELIVERIES}) d WHERE ({_REASON}) IS NULL"
SETTLEMENT_QUARANTINE_SQL = (f"SELECT *, {_REASON} AS reason FROM ({_DELIVERIES}) d "
                             f"WHERE ({_REASON}) IS NOT NULL")

LATE_SETTLEMENT_LINES_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY psp_ref
                               ORDER BY loaded_at ASC, report_file DESC) AS rn
  FROM settlement_lines)
SELECT psp_ref, merchant_account, batch_number, record_type, txn_date,
       CAST(loaded_at AS DATE) AS first_loaded,
       CAST(CAST(loaded_at AS DATE) - txn_date AS INTEGER) AS lag_days
FROM f WHERE rn = 1 AND txn_date IS NOT NULL AND CAST(loaded_at AS DATE) - txn_date > 14
"""

# Walks the chains one step at a time; 64 steps are far beyond any chain in the data.
SETTLEMENT_LIFECYCLE_CHAINS_SQL = f"""
WITH RECURSIVE d AS ({_DELIVERIES}),
walk(start, cur, depth) AS (
  SELECT psp_ref, psp_ref, 0 FROM d
  UNION ALL
  SELECT w.start, p.psp_ref, w.depth + 1
  FROM walk w JOIN d c ON c.psp_ref = w.cur JOIN d p ON p.psp_ref = c.original_ref
  WHERE w.depth < 64),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start)
SELECT l.start AS psp_ref,
       CASE WHEN l.depth < 64 THEN l.cur END AS root_ref,
       CASE WHEN l.depth < 64 THEN CAST(l.depth AS INTEGER) END AS depth,
       COALESCE(l.depth < 64 AND r.original_ref IS NULL, false) AS root_found
FROM last l JOIN d r ON r.psp_ref = l.cur
"""

REFUNDS_EXCEEDING_PAYMENT_SQL = f"""
WITH d AS ({_DELIVERIES}),
p AS (SELECT psp_ref, order_ref, gross FROM d WHERE record_type = 'Settled' AND gross IS NOT NULL),
r AS (SELECT original_ref, -SUM(gross) AS refunded, count(*) AS refund_count FROM d
      WHERE record_type = 'Refunded' AND gross IS NOT NULL GROUP BY original_ref)
SELECT p.psp_ref, p.order_ref, p.gross, r.refunded, r.refund_count
FROM p JOIN r ON r.original_ref = p.psp_ref WHERE r.refunded > p.gross
"""

PAID_ORDERS_WITHOUT_SETTLEMENT_SQL = """
SELECT order_id, buyer_id, exec_date, upper(trim(currency)) AS currency FROM sales_orders o
WHERE is_paid AND exec_date BETWEEN DATE '2017-01-01' AND DATE '2020-12-31'
  AND upper(trim(currency)) IN ('EUR', 'USD', 'GBP', 'CZK')
  AND NOT EXISTS (SELECT 1 FROM settlement_lines s WHERE s.order_ref = 'OR' || o.order_id)
"""

PAYMENT_AMOUNT_CHECK_SQL = f"""
WITH d AS ({_DELIVERIES}),
p AS (SELECT psp_ref, TRY_CAST(substr(order_ref, 3) AS BIGINT) AS order_id, gross, currency
      FROM d WHERE record_type = 'Settled' AND regexp_full_match(order_ref, 'OR[0-9]+')),
t AS (SELECT order_id, SUM(amount_total) AS order_total FROM order_lines GROUP BY order_id)
SELECT p.psp_ref, p.order_id, p.gross, t.order_total, p.currency
FROM p JOIN sales_orders o ON o.order_id = p.order_id
LEFT JOIN t ON t.order_id = p.order_id
WHERE p.gross IS NULL OR t.order_total IS NULL OR p.gross <> t.order_total
"""

CHARGEBACK_RATES_SQL = f"""
WITH d AS ({_DELIVERIES}),
p AS (SELECT psp_ref, merchant_account, payment_method,
             CAST(date_trunc('month', txn_date) AS DATE) AS month_start
      FROM d WHERE record_type = 'Settled'),
cb AS (SELECT psp_ref AS cb_ref, original_ref FROM d WHERE record_type = 'Chargeback'),
rv AS (SELECT original_ref AS cb_ref FROM d WHERE record_type = 'ChargebackReversed')
SELECT merchant_account, month_start, payment_method, count(*) AS payments,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cb WHERE cb.original_ref = p.psp_ref))
         AS charged_back,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cb JOIN rv ON rv.cb_ref = cb.cb_ref
                                      WHERE cb.original_ref = p.psp_ref)) AS reversed,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM cb WHERE cb.original_ref = p.psp_ref))
            AS DOUBLE) / count(*) AS chargeback_rate
FROM p GROUP BY merchant_account, month_start, payment_method
"""

CHARGEBACK_RESERVE_SQL = f"""
WITH d AS (SELECT *, COALESCE(gross, 0) AS g, year(txn_date) * 12 + month(txn_date) AS m
           FROM ({_DELIVERIES}) WHERE txn_date <= DATE '2019-12-31'),
p AS (SELECT * FROM d WHERE record_type = 'Settled'),
b AS (SELECT p.merchant_account AS a, p.m, greatest(c.m - p.m, 0) AS age, SUM(-c.g) AS charged
      FROM d c JOIN p ON p.psp_ref = c.original_ref WHERE c.record_type = 'Chargeback' GROUP BY ALL),
t AS (SELECT merchant_account AS a, m, CAST(date_trunc('month', txn_date) AS DATE) AS booking_month,
             SUM(g) AS payments, 2019 * 12 + 12 - m AS reached FROM p GROUP BY ALL),
r AS (SELECT a, age, COALESCE((SELECT SUM(charged) FROM b WHERE b.a = x.a AND b.age = x.age)::DOUBLE
                              / NULLIF((SELECT SUM(payments) FROM t WHERE t.a = x.a AND reached >= x.age), 0)::DOUBLE,
                              0) AS rate
      FROM (SELECT DISTINCT a, age FROM b) x)
SELECT a AS merchant_account, booking_month, CAST(payments AS DECIMAL(28, 2)) AS payments,
       CAST(COALESCE((SELECT SUM(charged) FROM b WHERE b.a = t.a AND b.m = t.m), 0) AS DECIMAL(28, 2)) AS charged_back,
       payments::DOUBLE * COALESCE((SELECT SUM(rate) FROM r WHERE r.a = t.a AND r.age > t.reached), 0) AS reserve
FROM t
"""
