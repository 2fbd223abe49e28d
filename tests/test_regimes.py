"""Cuts of made-up rate histories against a search over all cuts."""

from __future__ import annotations

import datetime as dt

import numpy as np

from clearbook.operators.regimes import LEAST_VARIANCE, best_cut, rate_regimes


def total_cost(changes, cut, price):
    cost = 0.0
    for start, end in zip(cut, [*cut[1:], len(changes)]):
        variance = changes[start:end].var()
        scale = max(variance, LEAST_VARIANCE)
        cost += (end - start) * (np.log(scale) + variance / scale) + price * np.log(len(changes))
    return cost


def all_cuts(n, shortest, start=0):
    yield [start]
    for following in range(start + shortest, n - shortest + 1):
        for rest in all_cuts(n, shortest, following):
            yield [start, *rest]


def test_the_cut_has_the_least_cost_of_all():
    rng = np.random.default_rng(3)
    several = 0
    for _ in range(60):
        parts = [rng.normal(rng.normal(0, 0.02), rng.choice([0.0, 1e-3, 0.02]), rng.integers(2, 9))
                 for _ in range(3)]
        changes = np.concatenate(parts)
        cut = best_cut(changes, shortest=3, price=0.8)
        least = min(total_cost(changes, c, 0.8) for c in all_cuts(len(changes), 3))
        assert abs(total_cost(changes, cut, 0.8) - least) < 1e-6
        several += len(cut) > 1
    assert several > 20


def test_a_calm_and_a_wild_period_are_told_apart(spark):
    rng = np.random.default_rng(5)
    changes = np.concatenate([rng.normal(0, 0.001, 200), rng.normal(0, 0.02, 100)])
    day = dt.date(2020, 1, 1)
    rows = [("AAA", day + dt.timedelta(i), float(r)) for i, r in enumerate(np.exp(np.cumsum(changes)))]
    rows += [("BBB", day, 1.0), ("CCC", day, 1.0), ("CCC", day + dt.timedelta(1), 1.1), ("DDD", day, None)]
    clean = spark.createDataFrame(rows, "currency string, rate_date date, rate double")
    found = rate_regimes(clean).orderBy("currency", "first_day").collect()
    assert [(r.currency, r.is_shift) for r in found] == [("AAA", False), ("AAA", True), ("CCC", False)]
    assert abs((found[1].first_day - day).days - 200) <= 3
    assert found[1].daily_volatility > 10 * found[0].daily_volatility
    assert rate_regimes(clean.limit(0)).count() == 0
