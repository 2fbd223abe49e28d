"""Month-end revaluation of open settlement differences, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from clearbook.operators import ledger_checks as K

COMPARISON = ("merchant_account string, batch_number int, settlement_ref string, "
              "settlement_date date, settlement_amount decimal(28,2), ledger_ref string, "
              "ledger_date date, ledger_amount decimal(28,2), status string, currency string")
RATES = "rate_date date, currency string, rate decimal(12,6)"


def _key(ref, day, s_amount, l_amount, status, merchant="KestrelEUR", currency="EUR"):
    s = None if s_amount is None else Decimal(s_amount)
    a = None if l_amount is None else Decimal(l_amount)
    s_day = day if status != "ledger_only" else None
    l_day = day if status != "settlement_only" else None
    s_ref = ref if status != "ledger_only" else None
    l_ref = ref if status != "settlement_only" else None
    return (merchant, 1, s_ref, s_day, s, l_ref, l_day, a, status, currency)


def test_running_open_amount_and_gain(spark):
    d = dt.date
    comparison = spark.createDataFrame([
        _key("OR1", d(2020, 1, 15), "100.00", None, "settlement_only"),
        _key("OR2", d(2020, 1, 20), "50.00", "30.00", "differing"),
        _key("OR3", d(2020, 1, 20), "70.00", "70.00", "equal"),
        _key("OR4", d(2020, 3, 20), None, "40.00", "ledger_only"),
        _key("OR5", d(2020, 1, 25), None, "12.00", "differing"),       # no settlement total
        _key(None, None, "9.00", None, "settlement_only"),              # no date: left out
        _key("OR7", d(2020, 1, 5), "10.00", None, "settlement_only"),  # before the first rate
        _key("OR8", d(2020, 2, 10), "5.00", None, "settlement_only",
             merchant="KestrelGBP", currency="GBP"),                    # currency without rates
    ], COMPARISON)
    clean = spark.createDataFrame([
        (d(2020, 1, 10), "EUR", Decimal("0.800000")),
        (d(2020, 1, 31), "EUR", Decimal("0.900000")),
        (d(2020, 3, 15), "EUR", Decimal("0.500000")),
        (d(2020, 1, 1), "USD", Decimal("1.000000")),
    ], RATES)
    rows = {(r.merchant_account, r.month_end): r
            for r in K.revalue_open_differences(comparison, clean).collect()}
    assert set(rows) == {("KestrelEUR", d(2020, 1, 31)), ("KestrelEUR", d(2020, 2, 29)),
                         ("KestrelEUR", d(2020, 3, 31)), ("KestrelGBP", d(2020, 2, 29))}

    jan = rows[("KestrelEUR", d(2020, 1, 31))]
    assert (jan.currency, jan.open_keys, jan.unvalued_keys) == ("EUR", 4, 2)
    assert jan.open_amount == Decimal("120.00")
    assert math.isclose(jan.booked_usd, 100 / 0.8 + 20 / 0.8)
    assert jan.month_end_rate == Decimal("0.900000")
    assert math.isclose(jan.revalued_usd, 120 / 0.9)
    assert math.isclose(jan.fx_gain_usd, 120 / 0.9 - 150)

    feb = rows[("KestrelEUR", d(2020, 2, 29))]
    assert (feb.open_keys, feb.unvalued_keys, feb.open_amount) == (4, 2, Decimal("120.00"))
    assert feb.month_end_rate == Decimal("0.900000")
    assert math.isclose(feb.fx_gain_usd, jan.fx_gain_usd)

    mar = rows[("KestrelEUR", d(2020, 3, 31))]
    assert (mar.open_keys, mar.unvalued_keys, mar.open_amount) == (5, 2, Decimal("80.00"))
    assert math.isclose(mar.booked_usd, 150 - 40 / 0.5)
    assert mar.month_end_rate == Decimal("0.500000")
    assert math.isclose(mar.revalued_usd, 80 / 0.5)
    assert math.isclose(mar.fx_gain_usd, 160 - 70)

    gbp = rows[("KestrelGBP", d(2020, 2, 29))]
    assert (gbp.open_keys, gbp.unvalued_keys, gbp.open_amount) == (1, 1, Decimal("0.00"))
    assert gbp.booked_usd == 0.0
    assert gbp.month_end_rate is None and gbp.revalued_usd is None and gbp.fx_gain_usd is None
