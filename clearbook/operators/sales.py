"""Sales-side quality checks, order matching and approximate dashboards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearbook.functions.columns import clean_currency, month_start
from clearbook.operators.settlement import order_id_from_ref, order_ref_for

ORDER_COLUMNS = ["order_id", "buyer_id", "exec_date", "currency", "is_paid", "channel",
                 "created_at"]
#: Billing currencies the card processor settles.
PROCESSOR_CURRENCIES = ("EUR", "USD", "GBP", "CZK")


def order_quarantine(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders a revenue report cannot use as they stand, with the first problem.

    The buyer check is a left join against the buyer keys only; AQE splits
    the big reseller's partition if it is skewed.
    """
    known = buyers.select("buyer_id", F.lit(True).alias("_known")).distinct()
    cleaned = clean_currency(F.col("currency"))
    checks: list[tuple[str, Column]] = [
        ("null_exec_date", F.col("exec_date").isNull()),
        ("null_is_paid", F.col("is_paid").isNull()),
        ("unknown_buyer", F.col("_known").isNull()),
        ("currency_not_clean", F.col("currency") != cleaned),
        ("currency_invalid", ~cleaned.rlike("^[A-Z]{3}$")),
    ]
    reason = None
    for name, failed in checks:
        failed = F.coalesce(failed, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return (orders.join(known, "buyer_id", "left")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*ORDER_COLUMNS, "reason"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed (all columns compared, NULLs equal)."""
    return lines.distinct()


def orders_without_settlement(orders: DataFrame, settlements: DataFrame,
                              first_day: dt.date = dt.date(2017, 1, 1),
                              last_day: dt.date = dt.date(2020, 12, 31),
                              currencies: Sequence[str] = PROCESSOR_CURRENCIES) -> DataFrame:
    """Paid processor-currency orders that no settlement line references.

    Only an exact 'OR' + order id reference counts. The check is an anti-join
    on the reference string, shuffled on both sides by that key.
    """
    cur = clean_currency(F.col("currency"))
    paid = (orders.where(F.col("is_paid") & F.col("exec_date").between(F.lit(first_day),
                                                                       F.lit(last_day)))
            .select("order_id", "buyer_id", "exec_date", cur.alias("currency"))
            .where(F.col("currency").isin(list(currencies)))
            .withColumn("_ref", order_ref_for(F.col("order_id"))))
    refs = settlements.select(F.col("order_ref").alias("_ref")).where(F.col("_ref").isNotNull())
    return paid.join(refs, "_ref", "left_anti").select("order_id", "buyer_id", "exec_date",
                                                       "currency")


def payment_amount_check(deliveries: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Settled payments whose gross differs from their order's line total.

    Order lines are first cut to the orders that have a payment (a semi-join
    on ``order_id``), then summed. They are dealt by order before both: an order has
    few lines, so sums kept while a file is read would hold nearly every order in it.
    """
    payments = (deliveries.where(F.col("record_type") == "Settled")
                .withColumn("order_id", order_id_from_ref(F.col("order_ref")))
                .where(F.col("order_id").isNotNull())
                .join(orders.select("order_id"), "order_id", "left_semi")
                .select("psp_ref", "order_id", "gross", "currency"))
    totals = (lines.select("order_id", "amount_total").repartition("order_id").join(payments.select("order_id"), "order_id", "left_semi")
              .groupBy("order_id").agg(F.sum("amount_total").alias("order_total")))
    return (payments.join(totals, "order_id", "left")
            .where(F.col("gross").isNull() | F.col("order_total").isNull()
                   | (F.col("gross") != F.col("order_total")))
            .select("psp_ref", "order_id", "gross", "order_total", "currency"))


def approx_monthly_buyers(orders: DataFrame, buyers: DataFrame, countries: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per month and country, estimated with HyperLogLog++.

    Each task keeps a fixed-size sketch per group and sketches merge after the
    shuffle, so a country or month holding a third of all orders costs no
    more memory than any other group.
    """
    geo = buyers.select("buyer_id", "country_id").join(
        countries.select("country_id", F.col("country_name").alias("country")), "country_id")
    return (orders.where(F.col("exec_date").isNotNull()).select("buyer_id", "exec_date")
            .join(geo, "buyer_id")
            .groupBy(month_start(F.col("exec_date")).alias("month_start"), "country")
            .agg(F.approx_count_distinct("buyer_id", rsd).alias("buyers")))


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Exact order counts and approximate p50, p90 and p99 order value per currency.

    Order values are summed per order first; per currency the percentiles
    come from mergeable sketches (rank error about 1/``accuracy``), so a
    currency holding most orders still needs only bounded memory.
    """
    values = (lines.groupBy("order_id").agg(F.sum("amount_total").alias("value"))
              .where(F.col("value").isNotNull()))
    per_order = values.join(orders.select("order_id", clean_currency(F.col("currency"))
                                          .alias("currency")), "order_id")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (per_order.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("currency", "orders",
                    F.col("_q")[0].cast("decimal(28,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(28,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(28,2)").alias("p99")))


def order_value_sketches(orders: DataFrame, lines: DataFrame, size: int = 400) -> DataFrame:
    """A mergeable sketch of order values per currency and month, with the number of orders.

    A sketch holds a few thousand bytes, however many orders it sums up; with a
    ``size`` of 400 its quantiles are off by about half a percent of the ranks. Orders
    without a date have a NULL month; orders without a value are left out.
    """
    values = (lines.groupBy("order_id").agg(F.sum("amount_total").cast("double").alias("value"))
              .where(F.col("value").isNotNull()))
    dated = orders.select("order_id", clean_currency(F.col("currency")).alias("currency"),
                          F.trunc("exec_date", "month").alias("month_start"))
    return values.join(dated, "order_id").groupBy("currency", "month_start").agg(
        F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_double("value", size).alias("sketch"))


def rolling_quantiles(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Median and upper percentiles of the ``months`` months up to each month with orders.

    Reads the sketches only: each counts in the months that follow it.
    """
    present = sketches.where("month_start IS NOT NULL").select("currency", "month_start")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spread = (sketches.where("month_start IS NOT NULL").select("*", ahead.alias("later"))
              .withColumn("month_start", F.add_months("month_start", F.col("later"))))
    merged = (spread.join(present, ["currency", "month_start"], "left_semi")
              .groupBy("currency", "month_start")
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("sketch").alias("sketch")))
    return merged.select("currency", "month_start", "orders", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def frequent_products(lines: DataFrame, products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, in one scan.

    Line counts per product come from one aggregate; the grand total is the
    sum of those counts, taken as a scalar subquery over the same aggregate,
    whose shuffle Spark reuses rather than scanning the lines again. Partial
    aggregation keeps the hot bundle product to one row per task. Counts are
    exact, well inside any approximation bound.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    names = products.select("product_id", "product_name")
    return (counts.where(F.col("lines") >= F.lit(min_share) * total)
            .join(names, "product_id", "left")
            .select("product_id", "product_name", "lines"))
