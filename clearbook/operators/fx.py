"""Exchange-rate cleaning, calendars and month-over-month movement.

Rates are units of a currency per one US dollar. The rate table is a
reference table whose size follows currencies x days, not sales volume, so
per-currency windows over it stay small however large the sales are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearbook.functions.columns import month_start

CLEAN_COLUMNS = ["rate_date", "currency", "rate", "source", "published_at"]


def usable(rates: DataFrame) -> DataFrame:
    """Rows whose rate can convert money: not NULL and positive."""
    return rates.where(F.col("rate").isNotNull() & (F.col("rate") > 0))


def clean_rates(rates: DataFrame) -> DataFrame:
    """One usable rate per currency and day: the latest published, then the largest.

    A max over a struct ``(published_at, rate, source)`` picks the row in a
    hash aggregate with a partial step, so manual corrections and repeated
    rows are resolved without a sort. Days without a usable row stay absent.
    """
    best = F.max(F.struct("published_at", "rate", "source")).alias("_best")
    return (usable(rates)
            .groupBy("currency", "rate_date")
            .agg(best)
            .select("rate_date", "currency", "_best.rate", "_best.source", "_best.published_at"))


def quarantined_rates(rates: DataFrame) -> DataFrame:
    """Distinct unusable rows (NULL or non-positive rate) with how often each occurs."""
    reason = F.when(F.col("rate").isNull(), F.lit("null_rate")).otherwise(F.lit("non_positive_rate"))
    return (rates.where(F.col("rate").isNull() | (F.col("rate") <= 0))
            .groupBy("rate_date", "currency", "rate", "published_at", "source")
            .agg(F.count(F.lit(1)).alias("repeats"))
            .select("rate_date", "currency", "rate", "published_at", "source",
                    reason.alias("reason"), "repeats"))


def rate_conflicts(rates: DataFrame) -> DataFrame:
    """Currency days that carry two or more distinct non-NULL rates."""
    spread = F.try_divide((F.col("max_rate") - F.col("min_rate")).cast("double"),
                          F.col("min_rate").cast("double")) * F.lit(100.0)
    return (rates.where(F.col("rate").isNotNull())
            .groupBy("currency", "rate_date")
            .agg(F.count_distinct("rate").alias("rates"),
                 F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"),
                 F.sort_array(F.collect_set("source")).alias("sources"))
            .where(F.col("rates") >= 2)
            .withColumn("spread_pct", F.when(F.col("min_rate") != 0, spread))
            .select("currency", "rate_date", "rates", "min_rate", "max_rate", "sources",
                    "spread_pct"))


def month_end_rates(rates: DataFrame, year: int | None = None,
                    exclude: Sequence[str] = ("USD",)) -> DataFrame:
    """Rate of each month's latest day per currency; the largest rate on ties.

    NULL and zero rates are not skipped, so the result is NULL only when every
    row of that day is NULL. ``year`` restricts to one calendar year with a
    date range that reaches the scan; ``None`` keeps the whole history.
    """
    df = rates
    if year is not None:
        df = df.where((F.col("rate_date") >= F.lit(f"{year}-01-01").cast("date"))
                      & (F.col("rate_date") < F.lit(f"{year + 1}-01-01").cast("date")))
    if exclude:
        df = df.where(~F.col("currency").isin(list(exclude)))
    return (df.where(F.col("rate_date").isNotNull())
            .groupBy("currency", month_start(F.col("rate_date")).alias("month_start_date"))
            .agg(F.max(F.struct("rate_date", "rate")).alias("_last"))
            .select("currency", "month_start_date",
                    F.col("_last.rate").alias("end_of_month_rate")))


def _change_pct(new: Column, old: Column) -> Column:
    # Exact decimal arithmetic, then half-away-from-zero rounding.
    return F.round(F.try_divide(new - old, old) * F.lit(100), 2).cast("double")


def mom_change(month_end: DataFrame) -> DataFrame:
    """Previous present month's rate and the change in percent, per currency.

    The window holds one row per currency and month, so it stays small even
    though it is partitioned by currency only.
    """
    w = Window.partitionBy("currency").orderBy("month_start_date")
    return (month_end
            .withColumn("prev_month_rate", F.lag("end_of_month_rate").over(w))
            .withColumn("mom_change_pct",
                        _change_pct(F.col("end_of_month_rate"), F.col("prev_month_rate")))
            .orderBy("currency", "month_start_date"))


def filled_calendar(clean: DataFrame) -> DataFrame:
    """Every day from a currency's first to last clean day, gaps carried forward.

    The calendar is generated per currency with ``sequence`` and joined to
    the clean rates; a running ``last(..., ignorenulls)`` fills the gaps.
    """
    span = clean.groupBy("currency").agg(F.min("rate_date").alias("_lo"),
                                         F.max("rate_date").alias("_hi"))
    days = span.select("currency",
                       F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))
                       .alias("rate_date"))
    known = clean.select("currency", "rate_date", "rate",
                         F.col("rate_date").alias("_source_date"))
    w = (Window.partitionBy("currency").orderBy("rate_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (days.join(known, ["currency", "rate_date"], "left")
              .withColumn("rate_source_date", F.last("_source_date", ignorenulls=True).over(w))
              .withColumn("rate", F.last("rate", ignorenulls=True).over(w)))
    return filled.select("currency", "rate_date", "rate", "rate_source_date",
                         (F.col("rate_source_date") != F.col("rate_date")).alias("filled"))


def rate_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of days without a clean rate, between a currency's first and last."""
    w = Window.partitionBy("currency").orderBy("rate_date")
    nxt = clean.select("currency", "rate_date").withColumn("_next", F.lead("rate_date").over(w))
    return (nxt.where(F.datediff("_next", "rate_date") > 1)
            .select("currency",
                    F.date_add("rate_date", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    (F.datediff("_next", "rate_date") - 1).alias("days")))


def cross_rates(clean: DataFrame) -> DataFrame:
    """Units of ``to_currency`` per one ``from_currency`` for every pair on each day.

    An equi-join of the clean table with itself on ``rate_date``; each day
    yields currencies x (currencies - 1) rows, which is the output itself.
    """
    a = clean.select("rate_date", F.col("currency").alias("from_currency"),
                     F.col("rate").alias("_from_rate"))
    b = clean.select("rate_date", F.col("currency").alias("to_currency"),
                     F.col("rate").alias("_to_rate"))
    return (a.join(b, "rate_date")
            .where(F.col("from_currency") != F.col("to_currency"))
            .select("rate_date", "from_currency", "to_currency",
                    (F.col("_to_rate") / F.col("_from_rate")).cast("double").alias("cross_rate")))
