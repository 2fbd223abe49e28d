"""Column expressions shared by the operators.

All of them are compositions of built-in functions, so they stay inside
whole-stage code generation and never move rows into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def truncate_to_long(c: Column) -> Column:
    """Truncate a decimal toward zero to a whole number (100.99 -> 100, -100.99 -> -100).

    ``bigint`` rather than ``int`` so that large totals do not overflow.
    """
    return c.cast("long")


def pct_change(new: Column, old: Column, scale: int = 2) -> Column:
    """``round((new - old) / old * 100, scale)`` in double precision.

    NULL when ``old`` is NULL or zero. Spark's ``round`` rounds half away from
    zero.
    """
    ratio = F.try_divide((new - old).cast("double"), old.cast("double"))
    return F.round(ratio * F.lit(100.0), scale)


def month_start(d: Column) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(d, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def clean_currency(c: Column) -> Column:
    """Currency code trimmed of spaces and upper-cased ('eur ' -> 'EUR')."""
    return F.upper(F.trim(c))


def _month_runs(months: Iterable[int]) -> list[tuple[int, int]]:
    """Contiguous runs of month numbers, e.g. [1,2,3,5] -> [(1,3), (5,5)]."""
    ms = sorted(set(int(m) for m in months))
    runs: list[tuple[int, int]] = []
    for m in ms:
        if not 1 <= m <= 12:
            raise ValueError(f"month out of range: {m}")
        if runs and runs[-1][1] == m - 1:
            runs[-1] = (runs[-1][0], m)
        else:
            runs.append((m, m))
    return runs


def date_in_periods(d: Column, years: Iterable[int], months: Iterable[int]) -> Column:
    """``year(d) IN years AND month(d) IN months`` as half-open date ranges.

    Ranges on the bare column reach the Parquet scan as pushed filters (and
    prune row groups by their min/max statistics), which ``year(d) = n`` does
    not. NULL dates never qualify.
    """
    cond = None
    for y in sorted(set(int(v) for v in years)):
        for lo, hi in _month_runs(months):
            start = dt.date(y, lo, 1)
            end = dt.date(y + 1, 1, 1) if hi == 12 else dt.date(y, hi + 1, 1)
            part = (d >= F.lit(start)) & (d < F.lit(end))
            cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def plain_number_string(c: Column) -> Column:
    """Render a number without exponent or grouping ('12345678.9', not '1.23456789E7')."""
    as_text = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(F.instr(as_text, "E") > 0, plain).otherwise(as_text)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven to hold at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the (small, usually
    filtered) side. Beyond the bound the frame is returned unchanged, so the
    join falls back to a shuffle join chosen by Catalyst and AQE.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
