"""Revenue reports in US dollars and local currency.

Functions of ``(spark, root, ...)`` read the sales tables under ``root``. The
``*_SQL`` constants state the same results in plain SQL over the raw tables
(default parameters) for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.functions.columns import bounded_broadcast
from clearbook.operators import card_revenue
from clearbook.operators import fx as X
from clearbook.operators import revenue as V
from clearbook.operators import revenue_history as H
from clearbook.plans.fx import FX_RATES_CLEAN_SQL
from clearbook.sources.tables import Tables

H1 = tuple(range(1, 7))


def _sales(t: Tables, region: str | None, years, months, any_region: bool = False) -> DataFrame:
    return V.sale_lines(t.order_lines, t.sales_orders, t.buyers, t.countries, t.products,
                        region=region, any_region=any_region, years=years, months=months)


def paid_sales(spark: SparkSession, root: str, region: str = "ROW",
               years: Iterable[int] = (2018, 2019), months: Iterable[int] = H1) -> DataFrame:
    """Paid order lines of one region in the same months of the given years."""
    return _sales(Tables(spark, root), region, years, months).select(*V.SALE_COLUMNS)


def _converted(spark: SparkSession, root: str, region: str, years, months) -> DataFrame:
    t = Tables(spark, root)
    return V.same_day_raw_rates(_sales(t, region, years, months), t.fx_rates)


def paid_sales_in_usd(spark: SparkSession, root: str, region: str = "ROW",
                      years: Iterable[int] = (2018, 2019),
                      months: Iterable[int] = H1) -> DataFrame:
    """Paid lines converted to US dollars at every same-day rate row of their currency."""
    return _converted(spark, root, region, years, months).select(
        *V.SALE_COLUMNS, "rate", F.col("usd").alias("amount_usd"))


def revenue_period_totals(spark: SparkSession, root: str, region: str = "ROW",
                          base_year: int = 2018, current_year: int = 2019,
                          months: Iterable[int] = H1) -> DataFrame:
    """Unrounded USD and local revenue per country for two years, side by side."""
    conv = _converted(spark, root, region, (base_year, current_year), months)
    totals = V.period_totals(conv, base_year, current_year)
    return totals.select("country", F.col("usd_base").cast("double").alias("usd_base"),
                         F.col("usd_current").cast("double").alias("usd_current"),
                         F.col("local_base").cast("decimal(28,2)").alias("local_base"),
                         F.col("local_current").cast("decimal(28,2)").alias("local_current"))


def yoy_revenue_h1(spark: SparkSession, root: str, region: str = "ROW", base_year: int = 2018,
                   current_year: int = 2019, months: Iterable[int] = H1) -> DataFrame:
    """First-half revenue per country for two years with growth percentages."""
    conv = _converted(spark, root, region, (base_year, current_year), months)
    report = V.yoy_report(V.period_totals(conv, base_year, current_year))
    return report.orderBy(F.col("yoy_usd_pct").asc_nulls_first(), F.col("country"))


def constant_currency_growth(spark: SparkSession, root: str, region: str = "ROW",
                             base_year: int = 2018, current_year: int = 2019,
                             months: Iterable[int] = H1) -> DataFrame:
    """Revenue growth per country with exchange rates held at the base year's level."""
    sales = _converted(spark, root, region, (base_year, current_year), months)
    clean = X.clean_rates(Tables(spark, root).fx_rates)
    return V.constant_currency_growth(sales, clean, base_year, current_year)


def growth_drivers(spark: SparkSession, root: str, region: str = "ROW", base_year: int = 2018,
                   current_year: int = 2019, months: Iterable[int] = H1) -> DataFrame:
    """Revenue growth per country by volume, product mix, price, currency and product range."""
    sales = _converted(spark, root, region, (base_year, current_year), months)
    return H.growth_drivers(sales, base_year, current_year)


def revenue_as_known_on(spark: SparkSession, root: str, region: str = "ROW",
                        first: dt.date = dt.date(2018, 1, 31),
                        last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Growth as every month's report showed it, beside the same figures by today's knowledge."""
    t = Tables(spark, root)
    sales = V.sale_lines(t.order_lines, t.sales_orders, t.buyers, t.countries, t.products, region=region,
                         years=range(first.year - 1, last.year + 1), order_columns=["created_at"])
    return H.growth_as_known(sales, t.fx_rates, first, last)


def yoy_revenue_all_regions(spark: SparkSession, root: str, first_current: int = 2018,
                            last_current: int = 2020) -> DataFrame:
    """Year-over-year revenue per region and country for consecutive full years."""
    t = Tables(spark, root)
    sales = _sales(t, None, range(first_current - 1, last_current + 1), range(1, 13),
                   any_region=True)
    conv = V.same_day_raw_rates(sales, t.fx_rates)
    totals = V.consecutive_year_totals(conv, first_current, last_current, ["region", "country"])
    return V.yoy_report(totals, ["region", F.col("current_year").cast("int").alias("current_year"),
                                 "country"])


def _paid(t: Tables) -> DataFrame:
    return V.paid_lines(t.order_lines, t.sales_orders)


def monthly_revenue_usd(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid revenue per cleaned currency, local and USD, unconverted lines counted."""
    t = Tables(spark, root)
    return V.monthly_revenue(_paid(t), X.clean_rates(t.fx_rates))


def revenue_asof_rates(spark: SparkSession, root: str) -> DataFrame:
    """Yearly USD revenue per country at the latest rate on or before each day."""
    t = Tables(spark, root)
    return V.revenue_asof(_paid(t), t.buyers, t.countries, X.clean_rates(t.fx_rates))


def revenue_by_product_family(spark: SparkSession, root: str) -> DataFrame:
    """Yearly paid units and USD revenue per product family."""
    t = Tables(spark, root)
    return V.revenue_by_family(_paid(t), t.products, X.clean_rates(t.fx_rates))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue by region, country and product family with all subtotals."""
    t = Tables(spark, root)
    return V.revenue_subtotals(_paid(t), t.buyers, t.countries, t.products, X.clean_rates(t.fx_rates))


def net_card_revenue(spark: SparkSession, root: str) -> DataFrame:
    """What card sales bring in per country and month after refunds, chargebacks and fees."""
    t = Tables(spark, root)
    return card_revenue.net_card_revenue(t.settlement_lines, t.settlement_fees, t.sales_orders, t.buyers,
                                         t.countries, X.clean_rates(t.fx_rates))


def top_buyers_by_revenue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The top ``k`` buyers by paid USD revenue in each year."""
    t = Tables(spark, root)
    return V.top_buyers(_paid(t), t.buyers, X.clean_rates(t.fx_rates), k)


def sales_without_rate(spark: SparkSession, root: str) -> DataFrame:
    """Paid lines (any region, year and month) with no usable same-day rate.

    These are the lines a same-day conversion silently drops. Currency is
    matched as stored, so 'eur' or 'USD ' never finds a rate.
    """
    t = Tables(spark, root)
    sales = _sales(t, None, None, range(1, 13))
    usable = (t.fx_rates.where(F.col("rate").isNotNull() & (F.col("rate") != 0))
              .select(F.col("rate_date").alias("exec_date"), "currency"))
    return sales.join(bounded_broadcast(usable, V.RATE_ROWS_LIMIT), ["exec_date", "currency"],
                      "left_anti") \
        .select("order_id", "line_no", "currency", "exec_date", "amount_total")


# --- The same reports in plain SQL, default parameters ---

_SALES = """
SELECT l.order_id, l.line_no, l.product_id, l.quantity, c.country_name AS country, c.region,
       o.exec_date, o.currency, l.amount_total, o.created_at
FROM order_lines l
JOIN sales_orders o ON l.order_id = o.order_id
JOIN buyers b ON o.buyer_id = b.buyer_id
JOIN countries c ON b.country_id = c.country_id
JOIN products p ON l.product_id = p.product_id
WHERE o.is_paid
"""

_H1_FILTER = ("region = 'ROW' AND year(exec_date) IN (2018, 2019) "
              "AND month(exec_date) BETWEEN 1 AND 6")

PAID_SALES_SQL = f"""
SELECT order_id, product_id, country, exec_date, currency, amount_total
FROM ({_SALES}) s WHERE {_H1_FILTER}
"""

PAID_SALES_IN_USD_SQL = f"""
SELECT s.order_id, s.product_id, s.country, s.exec_date, s.currency, s.amount_total, r.rate,
       CAST(s.amount_total AS DOUBLE) / CAST(r.rate AS DOUBLE) AS amount_usd
FROM ({_SALES}) s JOIN fx_rates r ON r.rate_date = s.exec_date AND r.currency = s.currency
WHERE {_H1_FILTER} AND r.rate IS NOT NULL AND r.rate <> 0
"""

REVENUE_PERIOD_TOTALS_SQL = f"""
SELECT country,
       COALESCE(SUM(CASE WHEN year(exec_date) = 2018 THEN amount_usd ELSE 0 END), 0) AS usd_base,
       COALESCE(SUM(CASE WHEN year(exec_date) = 2019 THEN amount_usd ELSE 0 END), 0) AS usd_current,
       COALESCE(SUM(CASE WHEN year(exec_date) = 2018 THEN amount_total ELSE 0 END), 0) AS local_base,
       COALESCE(SUM(CASE WHEN year(exec_date) = 2019 THEN amount_total ELSE 0 END), 0) AS local_current
FROM ({PAID_SALES_IN_USD_SQL}) u GROUP BY country
"""

CONSTANT_CURRENCY_GROWTH_SQL = f"""
WITH r AS (SELECT currency, month(rate_date) AS m, avg(CAST(rate AS DOUBLE)) AS base_rate
           FROM ({FX_RATES_CLEAN_SQL}) WHERE year(rate_date) = 2018 GROUP BY ALL),
u AS (SELECT country, year(exec_date) AS y, amount_usd,
             COALESCE(CAST(amount_total AS DOUBLE) / base_rate, amount_usd) AS constant
      FROM ({PAID_SALES_IN_USD_SQL}) p
      LEFT JOIN r ON r.currency = p.currency AND r.m = month(p.exec_date)),
t AS (SELECT country, COALESCE(SUM(amount_usd) FILTER (WHERE y = 2018), 0) AS usd_base,
             COALESCE(SUM(amount_usd) FILTER (WHERE y = 2019), 0) AS usd_current,
             COALESCE(SUM(constant) FILTER (WHERE y = 2019), 0) AS usd_constant
      FROM u GROUP BY country)
SELECT *, round((usd_current - usd_base) / NULLIF(usd_base, 0) * 100, 2),
       round((usd_constant - usd_base) / NULLIF(usd_base, 0) * 100, 2) FROM t
"""

YOY_REVENUE_H1_SQL = f"""
SELECT country,
       CAST(floor(usd_base) AS BIGINT) AS usd_base,
       CAST(floor(usd_current) AS BIGINT) AS usd_current,
       local_base, local_current,
       round((floor(usd_current) - floor(usd_base)) / NULLIF(usd_base, 0) * 100, 2) + 0
         AS yoy_usd_pct,
       round(CAST(local_current - local_base AS DOUBLE) / NULLIF(CAST(local_base AS DOUBLE), 0)
             * 100, 2) + 0 AS yoy_local_pct
FROM ({REVENUE_PERIOD_TOTALS_SQL}) t
"""

YOY_REVENUE_ALL_REGIONS_SQL = f"""
WITH u AS (
  SELECT s.region, s.country, year(s.exec_date) AS y,
         CAST(s.amount_total AS DOUBLE) / CAST(r.rate AS DOUBLE) AS usd, s.amount_total
  FROM ({_SALES}) s JOIN fx_rates r ON r.rate_date = s.exec_date AND r.currency = s.currency
  WHERE s.region IS NOT NULL AND r.rate IS NOT NULL AND r.rate <> 0
),
pairs AS (SELECT DISTINCT region, country, y AS cy FROM u WHERE y BETWEEN 2018 AND 2020
          UNION SELECT DISTINCT region, country, y + 1 FROM u WHERE y + 1 BETWEEN 2018 AND 2020),
t AS (
  SELECT p.region, p.cy, p.country,
         COALESCE(SUM(CASE WHEN u.y = p.cy - 1 THEN u.usd END), 0) AS usd_base,
         COALESCE(SUM(CASE WHEN u.y = p.cy THEN u.usd END), 0) AS usd_current,
         COALESCE(SUM(CASE WHEN u.y = p.cy - 1 THEN u.amount_total END), 0) AS local_base,
         COALESCE(SUM(CASE WHEN u.y = p.cy THEN u.amount_total END), 0) AS local_current
  FROM pairs p JOIN u ON u.region = p.region AND u.country = p.country
                     AND u.y IN (p.cy - 1, p.cy)
  GROUP BY p.region, p.cy, p.country)
SELECT region, CAST(cy AS INTEGER) AS current_year, country,
       CAST(floor(usd_base) AS BIGINT) AS usd_base,
       CAST(floor(usd_current) AS BIGINT) AS usd_current,
       CAST(local_base AS DECIMAL(28, 2)) AS local_base,
       CAST(local_current AS DECIMAL(28, 2)) AS local_current,
       round((floor(usd_current) - floor(usd_base)) / NULLIF(usd_base, 0) * 100, 2) + 0
         AS yoy_usd_pct,
       round(CAST(local_current - local_base AS DOUBLE) / NULLIF(CAST(local_base AS DOUBLE), 0)
             * 100, 2) + 0 AS yoy_local_pct
FROM t
"""

_PAID = """
SELECT l.order_id, l.line_no, l.product_id, l.quantity, COALESCE(l.amount_total, 0) AS amount,
       o.buyer_id, o.exec_date, upper(trim(o.currency)) AS currency
FROM order_lines l JOIN sales_orders o ON l.order_id = o.order_id
WHERE o.is_paid AND o.exec_date IS NOT NULL
"""

_CLEAN = """
SELECT rate_date, currency, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, rate_date
                               ORDER BY published_at DESC, rate DESC) AS rn
  FROM fx_rates WHERE rate IS NOT NULL AND rate > 0) WHERE rn = 1
"""

_PAID_SAME_DAY = f"""
SELECT p.*, r.rate FROM ({_PAID}) p
LEFT JOIN ({_CLEAN}) r ON r.currency = p.currency AND r.rate_date = p.exec_date
"""

MONTHLY_REVENUE_USD_SQL = f"""
SELECT CAST(date_trunc('month', exec_date) AS DATE) AS month_start, currency,
       count(*) AS lines, CAST(SUM(amount) AS DECIMAL(28, 2)) AS local_amount,
       COALESCE(SUM(CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE)), 0) AS usd_amount,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted_lines
FROM ({_PAID_SAME_DAY}) x GROUP BY 1, 2
"""

REVENUE_BY_PRODUCT_FAMILY_SQL = f"""
SELECT CAST(year(exec_date) AS INTEGER) AS year, pr.product_family, count(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       COALESCE(SUM(CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE)), 0) AS usd_amount,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted_lines
FROM ({_PAID_SAME_DAY}) x JOIN products pr ON pr.product_id = x.product_id
GROUP BY 1, 2
"""

REVENUE_SUBTOTALS_SQL = f"""
SELECT CAST(year(exec_date) AS INTEGER) AS year, c.region, c.country_name AS country, pr.product_family,
       grouping(c.region) = 1 AS all_regions, grouping(c.country_name) = 1 AS all_countries,
       grouping(pr.product_family) = 1 AS all_families, count(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units,
       COALESCE(SUM(CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE)), 0) AS usd_amount,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted_lines
FROM ({_PAID_SAME_DAY}) x JOIN products pr ON pr.product_id = x.product_id
JOIN buyers b ON b.buyer_id = x.buyer_id JOIN countries c ON c.country_id = b.country_id
GROUP BY GROUPING SETS ((year(exec_date), c.region, c.country_name, pr.product_family),
  (year(exec_date), c.region, c.country_name), (year(exec_date), c.region, pr.product_family),
  (year(exec_date), c.region), (year(exec_date), pr.product_family), (year(exec_date)))
"""

NET_CARD_REVENUE_SQL = f"""
WITH r AS ({_CLEAN}),
s AS (SELECT *, TRY_CAST(regexp_extract(upper(trim(order_ref)), '^OR([0-9]+)$', 1) AS BIGINT) AS order_id
      FROM settlement_lines
      QUALIFY row_number() OVER (PARTITION BY psp_ref ORDER BY loaded_at DESC, report_file DESC) = 1),
f AS (SELECT * FROM settlement_fees
      QUALIFY row_number() OVER (PARTITION BY fee_id ORDER BY loaded_at DESC, report_file DESC) = 1),
a AS (SELECT order_id, txn_date, currency, record_type AS kind, gross AS amount FROM s
      UNION ALL SELECT s.order_id, s.txn_date, f.currency, 'fee', f.fee_amount FROM f JOIN s USING (psp_ref)),
u AS (SELECT a.order_id, txn_date, kind, CAST(amount AS DOUBLE) / CAST(r.rate AS DOUBLE) AS usd
      FROM a ASOF LEFT JOIN r ON r.currency = a.currency AND a.txn_date >= r.rate_date),
t AS (SELECT c.country_name AS country, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
             COALESCE(SUM(usd) FILTER (WHERE kind = 'Settled'), 0) AS paid,
             COALESCE(SUM(usd) FILTER (WHERE kind = 'Refunded'), 0) AS refunded,
             COALESCE(SUM(usd) FILTER (WHERE kind LIKE 'Chargeback%'), 0) AS charged_back,
             COALESCE(SUM(usd) FILTER (WHERE kind = 'fee'), 0) AS fees
      FROM u LEFT JOIN sales_orders o ON o.order_id = u.order_id
      LEFT JOIN buyers b ON b.buyer_id = o.buyer_id LEFT JOIN countries c ON c.country_id = b.country_id
      GROUP BY 1, 2)
SELECT *, paid + refunded + charged_back - fees AS net FROM t
"""

REVENUE_ASOF_RATES_SQL = f"""
WITH p AS (SELECT x.*, c.country_name AS country FROM ({_PAID}) x
           JOIN buyers b ON b.buyer_id = x.buyer_id
           JOIN countries c ON c.country_id = b.country_id),
r AS ({_CLEAN}),
j AS (SELECT p.*, (SELECT r.rate FROM r WHERE r.currency = p.currency
                   AND r.rate_date <= p.exec_date ORDER BY r.rate_date DESC LIMIT 1) AS rate
      FROM p)
SELECT CAST(year(exec_date) AS INTEGER) AS year, country,
       COALESCE(SUM(CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE)), 0) AS usd_amount,
       count(*) AS lines, count(*) FILTER (WHERE rate IS NULL) AS unconverted_lines
FROM j GROUP BY 1, 2
"""

TOP_BUYERS_BY_REVENUE_SQL = f"""
WITH per_buyer AS (
  SELECT CAST(year(exec_date) AS INTEGER) AS year, buyer_id,
         COALESCE(SUM(CAST(amount AS DOUBLE) / CAST(rate AS DOUBLE)), 0) AS usd_amount,
         count(DISTINCT order_id) AS orders
  FROM ({_PAID_SAME_DAY}) x GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY usd_amount DESC, buyer_id)
           AS rank FROM per_buyer)
SELECT r.year, CAST(r.rank AS INTEGER) AS rank, r.buyer_id, b.buyer_type, r.usd_amount, r.orders
FROM ranked r LEFT JOIN buyers b ON b.buyer_id = r.buyer_id WHERE r.rank <= 100
"""

SALES_WITHOUT_RATE_SQL = f"""
SELECT s.order_id, s.line_no, s.currency, s.exec_date, s.amount_total FROM ({_SALES}) s
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.rate_date = s.exec_date
                  AND r.currency = s.currency AND r.rate IS NOT NULL AND r.rate <> 0)
"""

REVENUE_AS_KNOWN_ON_SQL = f"""
WITH s AS (SELECT country, currency, exec_date, amount_total, CAST(created_at AS DATE) AS entered
           FROM ({_SALES}) WHERE region = 'ROW'),
r AS (SELECT rate_date, currency, rate, published_at FROM fx_rates WHERE rate > 0),
k AS (SELECT last_day(CAST(m AS DATE)) AS known_on
      FROM range(DATE '2018-01-01', DATE '2020-12-02', INTERVAL 1 MONTH) t(m)),
known AS (SELECT known_on, rate_date, currency, rate FROM (
            SELECT *, row_number() OVER (PARTITION BY known_on, rate_date, currency
                                         ORDER BY published_at DESC, rate DESC) AS n
            FROM k JOIN r ON CAST(published_at AS DATE) <= known_on) WHERE n = 1),
final AS (SELECT rate_date, currency, rate FROM (
            SELECT *, row_number() OVER (PARTITION BY rate_date, currency
                                         ORDER BY published_at DESC, rate DESC) AS n FROM r) WHERE n = 1),
t AS (SELECT k.known_on, country,
             COALESCE(SUM(s.amount_total / n.rate::DOUBLE)
                      FILTER (WHERE entered <= k.known_on AND year(exec_date) < year(k.known_on)), 0) AS usd_base,
             COALESCE(SUM(s.amount_total / n.rate::DOUBLE)
                      FILTER (WHERE entered <= k.known_on AND year(exec_date) = year(k.known_on)), 0) AS usd_current,
             COALESCE(SUM(s.amount_total / f.rate::DOUBLE)
                      FILTER (WHERE year(exec_date) < year(k.known_on)), 0) AS final_base,
             COALESCE(SUM(s.amount_total / f.rate::DOUBLE)
                      FILTER (WHERE year(exec_date) = year(k.known_on)), 0) AS final_current
      FROM k JOIN s ON year(exec_date) IN (year(k.known_on), year(k.known_on) - 1)
                   AND month(exec_date) <= month(k.known_on)
      JOIN final f ON f.rate_date = s.exec_date AND f.currency = s.currency
      LEFT JOIN known n ON n.known_on = k.known_on AND n.rate_date = s.exec_date AND n.currency = s.currency
      GROUP BY ALL)
SELECT known_on, country, usd_base, usd_current,
       round((usd_current - usd_base) / NULLIF(usd_base, 0) * 100, 2) AS yoy_usd_pct, final_base, final_current,
       round((final_current - final_base) / NULLIF(final_base, 0) * 100, 2) AS final_yoy_pct
FROM t
"""
