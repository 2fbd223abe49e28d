"""Paid sales, currency conversion and revenue reports.

Order lines are the largest table. Plans cut orders to the paid ones in the
requested periods first (date ranges reach the Parquet scan), attach buyers and
countries to the orders, and only then meet the lines, so the lines are
shuffled once. Products, countries and rates are small reference tables that
Spark broadcasts under its size threshold; AQE splits the big reseller's
skewed partition when orders meet buyers.

Local-currency money stays decimal and its sums are exact. A line's dollar
amount is ``amount_total / rate`` in double precision: the ratio has no exact
decimal form anyway, the published dollar figures are floored or rounded from
it, and double arithmetic keeps the conversion inside fixed-width, code-
generated aggregation (wide decimals fall back to arbitrary-precision objects,
measured at more than twice the cost).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearbook.functions.columns import (bounded_broadcast, clean_currency, date_in_periods,
                                         month_start)
from clearbook.operators import fx as X

#: Rate tables (currencies x days) up to this many rows are broadcast to the
#: sales side: all lines of one currency and day share a join key, so a shuffle
#: join would pile a busy day's sales into one task. Larger rate tables fall
#: back to a shuffle join, where AQE splits such hot partitions.
RATE_ROWS_LIMIT = 5_000_000

SALE_COLUMNS = ["order_id", "product_id", "country", "exec_date", "currency", "amount_total"]


def paid_orders(orders: DataFrame, years: Iterable[int] | None = None,
                months: Iterable[int] = range(1, 13)) -> DataFrame:
    """Paid orders, optionally restricted to the given months of the given years."""
    df = orders.where(F.col("is_paid"))
    if years is not None:
        df = df.where(date_in_periods(F.col("exec_date"), years, months))
    return df


def sale_lines(lines: DataFrame, orders: DataFrame, buyers: DataFrame, countries: DataFrame,
               products: DataFrame, region: str | None = None, any_region: bool = False,
               years: Iterable[int] | None = None,
               months: Iterable[int] = range(1, 13),
               order_columns: Iterable[str] = ()) -> DataFrame:
    """Paid order lines with the buyer's country, all joins inner.

    ``region`` keeps one region (a NULL region never matches); ``any_region``
    keeps every non-NULL region; neither keeps all countries. Lines with an
    unknown product, buyer or country drop out. ``order_columns`` are further
    columns of the order to carry along.
    """
    c = countries.select("country_id", F.col("country_name").alias("country"), "region")
    if region is not None:
        c = c.where(F.col("region") == F.lit(region))
    elif any_region:
        c = c.where(F.col("region").isNotNull())
    b = buyers.select("buyer_id", "country_id").join(c, "country_id")
    o = paid_orders(orders, years, months).select("order_id", "buyer_id", "exec_date", "currency",
                                                  *order_columns)
    ob = o.join(b, "buyer_id")
    return (lines.join(ob, "order_id")
            .join(products.select("product_id", "product_family"), "product_id"))


def same_day_raw_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach every raw rate row of the line's currency and day (as stored).

    NULL and zero rates drop the line; repeated rate rows repeat it. Adds
    ``rate`` and the line's dollar amount ``usd``.
    """
    r = (rates.where(F.col("rate").isNotNull() & (F.col("rate") != 0))
         .select(F.col("rate_date").alias("exec_date"), "currency", "rate"))
    return (sales.join(bounded_broadcast(r, RATE_ROWS_LIMIT), ["exec_date", "currency"])
            .withColumn("usd", usd_of(F.col("amount_total"), F.col("rate"))))


def usd_of(amount: Column, rate: Column) -> Column:
    """Dollar value of a local amount at a rate of local units per dollar."""
    return amount.cast("double") / rate.cast("double")


def with_clean_rate(lines: DataFrame, clean: DataFrame, currency: Column) -> DataFrame:
    """Left-attach the clean same-day rate of ``currency`` (``rate`` NULL if none)."""
    r = bounded_broadcast(clean.select(F.col("rate_date").alias("_rate_day"),
                                       F.col("currency").alias("_rate_currency"), "rate"),
                          RATE_ROWS_LIMIT)
    return lines.join(r, (F.col("exec_date") == F.col("_rate_day"))
                      & (currency == F.col("_rate_currency")), "left") \
        .drop("_rate_day", "_rate_currency")


def with_asof_rate(lines: DataFrame, clean: DataFrame, currency: Column) -> DataFrame:
    """Left-attach the clean rate of the latest day on or before ``exec_date``.

    The rate side is expanded to a daily calendar (gaps carried forward) so
    the as-of lookup becomes an equi-join; days after a currency's last clean
    day use that last rate, however old. The calendar's size is currencies x
    days of rate history, independent of sales volume.
    """
    cal = X.filled_calendar(clean).select(F.col("currency").alias("_rate_currency"),
                                          F.col("rate_date").alias("_rate_day"),
                                          F.col("rate").alias("_day_rate"))
    last = (clean.groupBy(F.col("currency").alias("_last_currency"))
            .agg(F.max(F.struct("rate_date", "rate")).alias("_l"))
            .select("_last_currency", F.col("_l.rate_date").alias("_last_day"),
                    F.col("_l.rate").alias("_last_rate")))
    cal = bounded_broadcast(cal, RATE_ROWS_LIMIT)
    last = bounded_broadcast(last, RATE_ROWS_LIMIT)
    joined = (lines
              .join(cal, (currency == F.col("_rate_currency"))
                    & (F.col("exec_date") == F.col("_rate_day")), "left")
              .join(last, currency == F.col("_last_currency"), "left"))
    rate = F.coalesce(F.col("_day_rate"),
                      F.when(F.col("exec_date") > F.col("_last_day"), F.col("_last_rate")))
    return joined.withColumn("rate", rate).drop(
        "_rate_currency", "_rate_day", "_day_rate", "_last_currency", "_last_day", "_last_rate")


def _year_sum(value: str, year_col: Column, year: int) -> Column:
    return F.coalesce(F.sum(F.when(year_col == F.lit(year), F.col(value)).otherwise(F.lit(0))),
                      F.lit(0))


def period_totals(converted: DataFrame, base_year: int, current_year: int,
                  by: Iterable[str] = ("country",)) -> DataFrame:
    """USD and exact local totals for the base and current year, side by side."""
    y = F.year("exec_date")
    return converted.groupBy(*by).agg(
        _year_sum("usd", y, base_year).alias("usd_base"),
        _year_sum("usd", y, current_year).alias("usd_current"),
        _year_sum("amount_total", y, base_year).alias("local_base"),
        _year_sum("amount_total", y, current_year).alias("local_current"))


def _growth(new: Column, old: Column, denominator: Column) -> Column:
    # The difference is exact; the ratio is taken in double, since decimal
    # division at these widths keeps only six digits and rounding those again
    # to cents could move a value across a half cent.
    ratio = F.try_divide((new - old).cast("double"), denominator.cast("double"))
    return F.round(ratio * F.lit(100.0), 2)


def yoy_report(totals: DataFrame, keys: Iterable[str] = ("country",)) -> DataFrame:
    """Floored USD totals, local totals and both growth percentages.

    USD growth divides the difference of the floored totals by the unfloored
    base total; a zero denominator gives NULL. Rounding is half away from zero.
    """
    keys = list(keys)
    usd_base = F.floor(F.col("usd_base")).cast("long")
    usd_cur = F.floor(F.col("usd_current")).cast("long")
    return totals.select(
        *keys,
        usd_base.alias("usd_base"),
        usd_cur.alias("usd_current"),
        F.col("local_base").cast("decimal(28,2)").alias("local_base"),
        F.col("local_current").cast("decimal(28,2)").alias("local_current"),
        _growth(usd_cur.cast("decimal(20,0)"), usd_base.cast("decimal(20,0)"),
                F.col("usd_base")).alias("yoy_usd_pct"),
        _growth(F.col("local_current"), F.col("local_base"),
                F.col("local_base")).alias("yoy_local_pct"))


def constant_currency_growth(converted: DataFrame, clean: DataFrame, base_year: int,
                             current_year: int) -> DataFrame:
    """Growth per country, as reported and at the base year's average monthly rates.

    Sales of the current year are converted again at the mean clean rate that
    their currency had in the same month of the base year; without such a rate
    a line keeps its own dollar amount. One rate row per currency and month.
    """
    rates = (clean.where(F.year("rate_date") == base_year)
             .groupBy("currency", F.month("rate_date").alias("month"))
             .agg(F.avg(F.col("rate").cast("double")).alias("base_rate")))
    year = F.year("exec_date")
    constant = F.coalesce(usd_of(F.col("amount_total"), F.col("base_rate")), F.col("usd"))
    totals = (converted.withColumn("month", F.month("exec_date"))
              .join(rates, ["currency", "month"], "left").withColumn("constant", constant)
              .groupBy("country").agg(
                  _year_sum("usd", year, base_year).alias("usd_base"),
                  _year_sum("usd", year, current_year).alias("usd_current"),
                  _year_sum("constant", year, current_year).alias("usd_constant")))
    base = F.col("usd_base")
    return totals.select(
        "country", "usd_base", "usd_current", "usd_constant",
        _growth(F.col("usd_current"), base, base).alias("yoy_usd_pct"),
        _growth(F.col("usd_constant"), base, base).alias("yoy_constant_pct"))


def consecutive_year_totals(converted: DataFrame, first_current: int, last_current: int,
                            keys: Iterable[str]) -> DataFrame:
    """Base/current totals for every current year in a range, base = year - 1.

    Totals are summed once per key and year; each yearly row then serves as
    the current year of its own pair and the base year of the next, so no
    join is needed.
    """
    keys = list(keys)
    yearly = (converted.groupBy(*keys, F.year("exec_date").alias("_year"))
              .agg(F.sum("usd").alias("_usd"), F.sum("amount_total").alias("_local")))
    roles = F.explode(F.array(
        F.struct(F.col("_year").alias("current_year"), F.lit(True).alias("_is_current")),
        F.struct((F.col("_year") + 1).alias("current_year"), F.lit(False).alias("_is_current"))))
    exploded = (yearly.select(*keys, "_usd", "_local", roles.alias("_r"))
                .select(*keys, "_usd", "_local", "_r.current_year", "_r._is_current")
                .where(F.col("current_year").between(first_current, last_current)))

    def pick(value: str, current: bool) -> Column:
        flag = F.col("_is_current") if current else ~F.col("_is_current")
        return F.coalesce(F.sum(F.when(flag, F.col(value))), F.lit(0))

    return exploded.groupBy(*keys, "current_year").agg(
        pick("_usd", False).alias("usd_base"), pick("_usd", True).alias("usd_current"),
        pick("_local", False).alias("local_base"), pick("_local", True).alias("local_current"))


def paid_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of paid orders with a known execution date, repeats counted."""
    o = orders.where(F.col("is_paid") & F.col("exec_date").isNotNull()) \
        .select("order_id", "buyer_id", "exec_date", "currency")
    return lines.join(o, "order_id").withColumn("clean_currency", clean_currency(F.col("currency")))


def _usd_sum() -> Column:
    rate = F.col("rate")
    amount = F.coalesce(F.col("amount_total"), F.lit(0))
    return F.coalesce(F.sum(F.when(rate.isNotNull(), usd_of(amount, rate))), F.lit(0.0))


def _unconverted() -> Column:
    return F.count(F.when(F.col("rate").isNull(), F.lit(1)))


def monthly_revenue(paid: DataFrame, clean: DataFrame) -> DataFrame:
    """Lines, local and USD revenue per month and cleaned currency."""
    converted = with_clean_rate(paid, clean, F.col("clean_currency"))
    return converted.groupBy(month_start(F.col("exec_date")).alias("month_start"),
                             F.col("clean_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.coalesce(F.col("amount_total"), F.lit(0))), F.lit(0))
        .cast("decimal(28,2)").alias("local_amount"),
        _usd_sum().alias("usd_amount"),
        _unconverted().alias("unconverted_lines"))


def revenue_asof(paid: DataFrame, buyers: DataFrame, countries: DataFrame,
                 clean: DataFrame) -> DataFrame:
    """Yearly USD revenue per country at the latest rate on or before each day."""
    geo = buyers.select("buyer_id", "country_id").join(
        countries.select("country_id", F.col("country_name").alias("country")), "country_id")
    converted = with_asof_rate(paid.join(geo, "buyer_id"), clean, F.col("clean_currency"))
    return converted.groupBy(F.year("exec_date").alias("year"), "country").agg(
        _usd_sum().alias("usd_amount"),
        F.count(F.lit(1)).alias("lines"),
        _unconverted().alias("unconverted_lines"))


def revenue_by_family(paid: DataFrame, products: DataFrame, clean: DataFrame) -> DataFrame:
    """Yearly lines, units and USD revenue per product family."""
    with_family = paid.join(products.select("product_id", "product_family"), "product_id")
    converted = with_clean_rate(with_family, clean, F.col("clean_currency"))
    return converted.groupBy(F.year("exec_date").alias("year"), "product_family").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        _usd_sum().alias("usd_amount"),
        _unconverted().alias("unconverted_lines"))


def revenue_subtotals(paid: DataFrame, buyers: DataFrame, countries: DataFrame, products: DataFrame,
                      clean: DataFrame) -> DataFrame:
    """Yearly lines, units and USD revenue by region, country and product family, with subtotals.

    ``all_regions``, ``all_countries`` and ``all_families`` mark the rows that add up
    over that column, since a region can itself be NULL. Lines are reduced to one row
    per year, country and family first; only those rows are repeated per subtotal.
    """
    place = buyers.select("buyer_id", "country_id").join(
        countries.select("country_id", "region", F.col("country_name").alias("country")), "country_id")
    lines = paid.join(place, "buyer_id").join(products.select("product_id", "product_family"), "product_id")
    names = ["year", "region", "country", "product_family"]
    finest = with_clean_rate(lines, clean, F.col("clean_currency")).groupBy(
        F.year("exec_date").alias("year"), *names[1:]).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        _usd_sum().alias("usd_amount"), _unconverted().alias("unconverted_lines"))
    year, region, country, family = (F.col(name) for name in names)
    sets = [[year, region, country, family], [year, region, country], [year, region, family],
            [year, region], [year, family], [year]]
    return finest.groupingSets(sets, year, region, country, family).agg(
        *[(F.grouping(name) == 1).alias(flag) for name, flag in
          (("region", "all_regions"), ("country", "all_countries"), ("product_family", "all_families"))],
        *[F.sum(total).alias(total) for total in ("lines", "units", "usd_amount", "unconverted_lines")])


def top_buyers(paid: DataFrame, buyers: DataFrame, clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` buyers with the most USD revenue per year.

    Per-(year, buyer) totals come from a partial-then-final aggregate; the
    distinct order count is planned by Spark as a two-level aggregate, so the
    big reseller's many orders spread over tasks. The rank filter lets Spark
    keep only the top ``k`` per year inside each task before the final shuffle.
    """
    converted = with_clean_rate(paid, clean, F.col("clean_currency"))
    per_buyer = converted.groupBy(F.year("exec_date").alias("year"), "buyer_id").agg(
        _usd_sum().alias("usd_amount"),
        F.count_distinct("order_id").alias("orders"))
    w = Window.partitionBy("year").orderBy(F.col("usd_amount").desc(), F.col("buyer_id").asc())
    ranked = per_buyer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.join(buyers.select("buyer_id", "buyer_type"), "buyer_id", "left")
            .select("year", "rank", "buyer_id", "buyer_type", "usd_amount", "orders"))
