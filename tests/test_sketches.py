"""Order value percentiles from monthly sketches against sorted order values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from clearbook.plans.sales import order_value_sketches


def test_merged_months_are_close_to_the_true_ranks(spark, root, duck):
    values = duck.execute("""
        SELECT upper(trim(currency)), CAST(date_trunc('month', exec_date) AS DATE), CAST(v AS DOUBLE)
        FROM sales_orders JOIN (SELECT order_id, SUM(amount_total) AS v FROM order_lines GROUP BY 1)
        USING (order_id) WHERE v IS NOT NULL AND exec_date IS NOT NULL""").fetchall()
    found = order_value_sketches(spark, root).collect()
    assert {(r.currency, r.month_start) for r in found} == {(c, m) for c, m, _ in values}
    for r in found:
        def age(month):
            return (r.month_start.year - month.year) * 12 + r.month_start.month - month.month
        inside = sorted(v for c, m, v in values if c == r.currency and 0 <= age(m) < 12)
        assert r.orders == len(inside)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = bisect_left(inside, value), bisect_right(inside, value)
            slack = 0.015 * len(inside) + 1
            assert low - slack <= share * len(inside) <= high + slack
