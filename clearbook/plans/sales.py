"""Sales data quality and approximate dashboards.

Functions of ``(spark, root, ...)`` read the sales tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearbook.operators import sales as S
from clearbook.session import staged
from clearbook.sources.tables import Tables


def sales_order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Orders that revenue reports cannot use as they stand, with the first problem."""
    t = Tables(spark, root)
    return S.order_quarantine(t.sales_orders, t.buyers)


def order_lines_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with exact repeated rows removed."""
    return S.distinct_lines(Tables(spark, root).order_lines)


def approx_monthly_buyers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month and country."""
    t = Tables(spark, root)
    return S.approx_monthly_buyers(t.sales_orders, t.buyers, t.countries, rsd)


def approx_order_value_quantiles(spark: SparkSession, root: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and upper percentiles of order value per currency."""
    t = Tables(spark, root)
    return S.approx_order_value_quantiles(t.sales_orders, t.order_lines, accuracy)


def order_value_sketches(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Order value percentiles of the last ``months`` months, at every month and per currency.

    The monthly sketches are written once; any range of months can be read from them.
    """
    t = Tables(spark, root)
    return S.rolling_quantiles(staged(S.order_value_sketches(t.sales_orders, t.order_lines),
                                      "order-value-sketches"), months)


def approx_frequent_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least one percent of all order lines."""
    t = Tables(spark, root)
    return S.frequent_products(t.order_lines, t.products, min_share)


SALES_ORDER_QUARANTINE_SQL = """
SELECT o.*, CASE
  WHEN exec_date IS NULL THEN 'null_exec_date'
  WHEN is_paid IS NULL THEN 'null_is_paid'
  WHEN NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = o.buyer_id) THEN 'unknown_buyer'
  WHEN currency <> upper(trim(currency)) THEN 'currency_not_clean'
  WHEN NOT regexp_full_match(upper(trim(currency)), '[A-Z]{3}') THEN 'currency_invalid'
  END AS reason
FROM sales_orders o
WHERE exec_date IS NULL OR is_paid IS NULL
   OR NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = o.buyer_id)
   OR currency <> upper(trim(currency))
   OR NOT regexp_full_match(upper(trim(currency)), '[A-Z]{3}')
"""

ORDER_LINES_DISTINCT_SQL = "SELECT DISTINCT * FROM order_lines"

# The exact counts; the estimates must lie within the allowed error of these.
EXACT_MONTHLY_BUYERS_SQL = """
SELECT CAST(date_trunc('month', o.exec_date) AS DATE) AS month_start, c.country_name AS country,
       count(DISTINCT o.buyer_id) AS buyers
FROM sales_orders o JOIN buyers b ON b.buyer_id = o.buyer_id
JOIN countries c ON c.country_id = b.country_id
WHERE o.exec_date IS NOT NULL GROUP BY 1, 2
"""

EXACT_ORDER_VALUES_SQL = """
SELECT upper(trim(o.currency)) AS currency, v.value
FROM (SELECT order_id, SUM(amount_total) AS value FROM order_lines GROUP BY order_id) v
JOIN sales_orders o ON o.order_id = v.order_id WHERE v.value IS NOT NULL
"""

EXACT_PRODUCT_SHARES_SQL = """
SELECT l.product_id, p.product_name, count(*) AS lines,
       count(*) / SUM(count(*)) OVER () AS share
FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id, p.product_name
"""
