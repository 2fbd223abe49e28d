"""Exchange-rate tables and reports.

Functions of ``(spark, root, ...)`` read ``fx_rates`` under ``root``. The
``*_SQL`` constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearbook.operators import fx as X
from clearbook.operators.regimes import rate_regimes
from clearbook.sources.tables import read_table


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates")


def fx_rates_clean(spark: SparkSession, root: str) -> DataFrame:
    """One usable rate per currency and day."""
    return X.clean_rates(_rates(spark, root))


def fx_rates_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable rate rows, once each, with their reason and repeat count."""
    return X.quarantined_rates(_rates(spark, root))


def fx_rate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Currency days with more than one distinct rate."""
    return X.rate_conflicts(_rates(spark, root))


def month_end_rates(spark: SparkSession, root: str, year: int = 2019,
                    exclude: tuple[str, ...] = ("USD",)) -> DataFrame:
    """Month-end rate per non-USD currency for one year."""
    return X.month_end_rates(_rates(spark, root), year, exclude)


def mom_rate_change(spark: SparkSession, root: str, year: int = 2019) -> DataFrame:
    """Month-end rates of one year and their month-over-month change."""
    return X.mom_change(X.month_end_rates(_rates(spark, root), year))


def mom_rate_change_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Month-end rates over the whole history, January comparing with December."""
    return X.mom_change(X.month_end_rates(_rates(spark, root), None))


def fx_rates_filled(spark: SparkSession, root: str) -> DataFrame:
    """Daily calendar per currency with gaps carried forward."""
    return X.filled_calendar(fx_rates_clean(spark, root))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days without a usable rate."""
    return X.rate_gaps(fx_rates_clean(spark, root))


def rate_regime_changes(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady trend and volatility of every currency, and the days between them."""
    return rate_regimes(X.clean_rates(_rates(spark, root)))


def fx_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily cross rates between every ordered pair of currencies."""
    return X.cross_rates(fx_rates_clean(spark, root))


FX_RATES_CLEAN_SQL = """
SELECT rate_date, currency, rate, source, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, rate_date
                               ORDER BY published_at DESC, rate DESC, source DESC) AS rn
  FROM fx_rates WHERE rate IS NOT NULL AND rate > 0) WHERE rn = 1
"""

FX_RATES_QUARANTINE_SQL = """
SELECT rate_date, currency, rate, published_at, source,
       CASE WHEN rate IS NULL THEN 'null_rate' ELSE 'non_positive_rate' END AS reason,
       count(*) AS repeats
FROM fx_rates WHERE rate IS NULL OR rate <= 0
GROUP BY rate_date, currency, rate, published_at, source
"""

FX_RATE_CONFLICTS_SQL = """
SELECT currency, rate_date, count(DISTINCT rate) AS rates, min(rate) AS min_rate,
       max(rate) AS max_rate, list(DISTINCT source ORDER BY source) AS sources,
       CASE WHEN min(rate) = 0 THEN NULL
            ELSE CAST(max(rate) - min(rate) AS DOUBLE) / CAST(min(rate) AS DOUBLE) * 100 END
         AS spread_pct
FROM fx_rates WHERE rate IS NOT NULL
GROUP BY currency, rate_date HAVING count(DISTINCT rate) >= 2
"""


def _month_end_sql(where: str) -> str:
    return f"""
SELECT currency, CAST(date_trunc('month', rate_date) AS DATE) AS month_start_date,
       rate AS end_of_month_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, date_trunc('month', rate_date)
                               ORDER BY rate_date DESC, rate DESC NULLS LAST) AS rn
  FROM fx_rates WHERE {where}) WHERE rn = 1
"""


def _mom_sql(where: str) -> str:
    return f"""
WITH m AS ({_month_end_sql(where)}),
p AS (SELECT *, lag(end_of_month_rate) OVER (PARTITION BY currency
                                               ORDER BY month_start_date) AS prev_month_rate
      FROM m)
SELECT currency, month_start_date, end_of_month_rate, prev_month_rate,
       CASE WHEN prev_month_rate IS NULL OR prev_month_rate = 0 THEN NULL
            ELSE round(CAST(end_of_month_rate - prev_month_rate AS DECIMAL(38, 18)) * 100
                       / prev_month_rate, 2) END AS mom_change_pct
FROM p
"""


MONTH_END_RATES_SQL = _month_end_sql("year(rate_date) = 2019 AND currency <> 'USD'")
MOM_RATE_CHANGE_SQL = _mom_sql("year(rate_date) = 2019 AND currency <> 'USD'")
MOM_RATE_CHANGE_ALL_YEARS_SQL = _mom_sql("currency <> 'USD'")

FX_RATES_FILLED_SQL = f"""
WITH c AS ({FX_RATES_CLEAN_SQL}),
span AS (SELECT currency, min(rate_date) AS lo, max(rate_date) AS hi FROM c GROUP BY currency),
days AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span)
SELECT days.currency, days.d AS rate_date, c.rate, c.rate_date AS rate_source_date,
       c.rate_date <> days.d AS filled
FROM days ASOF JOIN c ON days.currency = c.currency AND days.d >= c.rate_date
"""

FX_RATE_GAPS_SQL = f"""
WITH f AS ({FX_RATES_FILLED_SQL})
SELECT currency, min(rate_date) AS gap_start, max(rate_date) AS gap_end,
       CAST(count(*) AS INTEGER) AS days
FROM f WHERE filled GROUP BY currency, rate_source_date
"""

FX_CROSS_RATES_SQL = f"""
WITH c AS ({FX_RATES_CLEAN_SQL})
SELECT a.rate_date, a.currency AS from_currency, b.currency AS to_currency,
       CAST(b.rate AS DOUBLE) / CAST(a.rate AS DOUBLE) AS cross_rate
FROM c a JOIN c b ON a.rate_date = b.rate_date AND a.currency <> b.currency
"""
