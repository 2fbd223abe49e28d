"""Growth split into drivers against all 24 orders of changing the factors."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

from clearbook.plans import revenue as rv
from table_checks import tables_dir


def brute(rows):
    """Effects of one country's items: (units, local, usd) in both years."""
    going = [r for r in rows if all(r[y][k] > 0 for y in (0, 1) for k in (0, 1))]
    volume = [sum(r[y][0] for r in going) for y in (0, 1)]

    def dollars(years):
        v, m, p, c = years
        return sum(volume[v] * r[m][0] / volume[m] * r[p][1] / r[p][0] * r[c][2] / r[c][1] for r in going)

    effects = [0.0] * 4
    for order in itertools.permutations(range(4)):
        years = [0] * 4
        for factor in order:
            before = dollars(years)
            years[factor] = 1
            effects[factor] += (dollars(years) - before) / 24
    return effects + [sum(r[1][2] - r[0][2] for r in rows if r not in going)]


def test_effects_equal_the_mean_over_all_orders(spark, duck):
    items = defaultdict(lambda: defaultdict(lambda: [[0.0] * 3, [0.0] * 3]))
    lines = duck.execute(f"""
        SELECT s.country, s.product_id, s.currency, year(s.exec_date) - 2018, s.quantity, s.amount_total,
               s.amount_total / r.rate::DOUBLE
        FROM ({rv._SALES}) s JOIN fx_rates r ON r.rate_date = s.exec_date AND r.currency = s.currency
        WHERE {rv._H1_FILTER} AND r.rate <> 0 AND s.amount_total IS NOT NULL""").fetchall()
    for country, product, currency, year, *values in lines:
        for i, value in enumerate(values):
            items[country][product, currency][year][i] += float(value)
    got = rv.growth_drivers(spark, tables_dir()).collect()
    assert {r.country for r in got} == set(items)
    for r in got:
        rows = list(items[r.country].values())
        want = [sum(i[0][2] for i in rows), sum(i[1][2] for i in rows), *brute(rows)]
        assert all(math.isclose(a, b, abs_tol=0.006) for a, b in zip(r[1:], want)), (r, want)
        assert math.isclose(sum(r[3:]), r.usd_current - r.usd_base, abs_tol=0.05)
    assert any(r.volume_effect for r in got)
