"""Declared schemas of the input tables.

Reading with a declared schema (rather than trusting whatever the files say)
fixes column types at the boundary: money is ``decimal(18,2)``, rates are
``decimal(12,6)`` and the match keys are plain dates and strings.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(18, 2)
RATE = DecimalType(12, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SETTLEMENT_LINES = _schema(
    ("psp_ref", StringType()),
    ("merchant_account", StringType()),
    ("batch_number", IntegerType()),
    ("order_ref", StringType()),
    ("txn_date", DateType()),
    ("created_at", TimestampType()),
    ("record_type", StringType()),
    ("currency", StringType()),
    ("gross", MONEY),
    ("payment_method", StringType()),
    ("original_ref", StringType()),
    ("report_file", StringType()),
    ("loaded_at", TimestampType()),
)

LEDGER_DOCS = _schema(
    ("transaction_id", LongType()),
    ("order_ref", StringType()),
    ("tran_date", DateType()),
    ("transaction_type", StringType()),
    ("batch_number", IntegerType()),
    ("merchant_account", StringType()),
    ("currency", StringType()),
    ("memo", StringType()),
    ("last_modified", TimestampType()),
)

LEDGER_LINES = _schema(
    ("transaction_id", LongType()),
    ("line_id", IntegerType()),
    ("account_id", LongType()),
    ("subsidiary_id", LongType()),
    ("amount", MONEY),
    ("amount_foreign", MONEY),
)

LEDGER_ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("account_number", IntegerType()),
    ("account_name", StringType()),
    ("account_type", StringType()),
)

SUBSIDIARIES = _schema(
    ("subsidiary_id", LongType()),
    ("subsidiary_name", StringType()),
    ("base_currency", StringType()),
    ("country_id", LongType()),
)

SALES_ORDERS = _schema(
    ("order_id", LongType()),
    ("buyer_id", LongType()),
    ("exec_date", DateType()),
    ("currency", StringType()),
    ("is_paid", BooleanType()),
    ("channel", StringType()),
    ("created_at", TimestampType()),
)

ORDER_LINES = _schema(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("amount_total", MONEY),
)

BUYERS = _schema(
    ("buyer_id", LongType()),
    ("country_id", LongType()),
    ("buyer_type", StringType()),
    ("created_at", TimestampType()),
)

COUNTRIES = _schema(
    ("country_id", LongType()),
    ("country_name", StringType()),
    ("region", StringType()),
    ("default_currency", StringType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_family", StringType()),
    ("list_price_usd", MONEY),
    ("is_active", BooleanType()),
)

FX_RATES = _schema(
    ("rate_date", DateType()),
    ("currency", StringType()),
    ("rate", RATE),
    ("published_at", TimestampType()),
    ("source", StringType()),
)

SETTLEMENT_FEES = _schema(
    ("fee_id", LongType()),
    ("psp_ref", StringType()),
    ("merchant_account", StringType()),
    ("batch_number", IntegerType()),
    ("fee_type", StringType()),
    ("currency", StringType()),
    ("fee_amount", MONEY),
    ("report_file", StringType()),
    ("loaded_at", TimestampType()),
)

FEE_POSTINGS = _schema(
    ("posting_id", LongType()),
    ("order_ref", StringType()),
    ("posting_date", DateType()),
    ("merchant_account", StringType()),
    ("batch_number", IntegerType()),
    ("account_id", LongType()),
    ("subsidiary_id", LongType()),
    ("currency", StringType()),
    ("amount", MONEY),
    ("amount_foreign", MONEY),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "settlement_lines": SETTLEMENT_LINES,
    "ledger_docs": LEDGER_DOCS,
    "ledger_lines": LEDGER_LINES,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "subsidiaries": SUBSIDIARIES,
    "sales_orders": SALES_ORDERS,
    "order_lines": ORDER_LINES,
    "buyers": BUYERS,
    "countries": COUNTRIES,
    "products": PRODUCTS,
    "fx_rates": FX_RATES,
    "settlement_fees": SETTLEMENT_FEES,
    "fee_postings": FEE_POSTINGS,
}
