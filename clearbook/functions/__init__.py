"""Reusable column expressions, all built from Spark built-ins."""

from clearbook.functions.columns import (bounded_broadcast, clean_currency,
                                         date_in_periods, month_start,
                                         pct_change, plain_number_string,
                                         truncate_to_long, utc_date)

__all__ = [
    "bounded_broadcast",
    "clean_currency",
    "date_in_periods",
    "month_start",
    "pct_change",
    "plain_number_string",
    "truncate_to_long",
    "utc_date",
]
