"""Periods between the days on which an exchange rate changes its behaviour.

The daily log changes of a currency are cut into periods of steady trend and
volatility. The cut has the least total cost: per period its fit to a normal
distribution, plus a price for each period. Dynamic programming finds it exactly; a
start that can never again be part of the best cut is dropped on the way, so the work
grows little faster than the number of days. A currency's history is one group: it
has a row per day, however many sales there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shortest period in days, and the price of a period in units of the logarithm of all days.
SHORTEST, PRICE = 20, 4.0
#: Least variance of daily changes, so that days without a change cost no infinite gain.
LEAST_VARIANCE = 1e-10


def period_cost(sums: np.ndarray, squares: np.ndarray, start, end):
    """Cost of the changes from ``start`` to ``end`` (exclusive), by their running sums."""
    n = end - start
    variance = (squares[end] - squares[start]) / n - ((sums[end] - sums[start]) / n) ** 2
    scale = np.maximum(variance, LEAST_VARIANCE)
    return n * (np.log(scale) + variance / scale)


def best_cut(changes: np.ndarray, shortest: int = SHORTEST, price: float = PRICE) -> list[int]:
    """Starts of the periods with the least total cost; the first is 0."""
    n = len(changes)
    sums = np.concatenate([[0.0], np.cumsum(changes)])
    squares = np.concatenate([[0.0], np.cumsum(changes ** 2)])
    toll = price * np.log(max(n, 2))
    best, before, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[0] = 0.0
    starts = np.array([0])
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts = np.append(starts[last[starts] >= end], end - shortest)
        fit = best[starts] + period_cost(sums, squares, starts, end)
        best[end], before[end] = fit.min() + toll, starts[fit.argmin()]
        # From such a start, a cut at this end is never dearer. It can be used ``shortest`` days on.
        beaten = starts[fit >= best[end]]
        last[beaten] = np.minimum(last[beaten], end + shortest - 1)
    cut = [int(before[n])]
    while cut[-1] > 0:
        cut.append(int(before[cut[-1]]))
    return cut[::-1]


def rate_regimes(clean: DataFrame, shortest: int = SHORTEST, price: float = PRICE) -> DataFrame:
    """One row per currency and period of steady trend and volatility.

    ``clean`` has one positive rate per currency and day. ``first_day`` is the day of
    the period's first change, ``changes`` how many there are; ``daily_trend`` and
    ``daily_volatility`` are the mean and standard deviation of the log changes.
    ``is_shift`` marks all periods but a currency's first. Rates that aren't positive are left out.
    """
    days = Window.partitionBy("currency").orderBy("rate_date")
    changes = (clean.where("rate > 0").select(
        "currency", "rate_date", F.log(F.col("rate").cast("double")).alias("level"))
        .withColumn("change", F.col("level") - F.lag("level").over(days)).where("change IS NOT NULL"))

    def periods(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("rate_date", ignore_index=True)
        starts = best_cut(history["change"].to_numpy(), shortest, price)
        rows = []
        for start, end in zip(starts, [*starts[1:], len(history)]):
            part = history[start:end]
            rows.append((part["currency"].iloc[0], part["rate_date"].iloc[0], part["rate_date"].iloc[-1],
                         len(part), part["change"].mean(), part["change"].std(ddof=0), start > 0))
        return pd.DataFrame(rows)

    return changes.select("currency", "rate_date", "change").groupBy("currency").applyInPandas(
        periods, "currency string, first_day date, last_day date, changes long, daily_trend double, "
                 "daily_volatility double, is_shift boolean")
