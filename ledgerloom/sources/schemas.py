"""Declared schemas of the ledger tables and request inputs.

Every table is read with its declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
QUANTITY = DecimalType(10, 3)
RATE = DecimalType(5, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CATEGORIES = _struct(("id", LongType()), ("name", StringType()), ("description", StringType()))

TAX_RATES = _struct(
    ("id", LongType()), ("name", StringType()), ("rate", RATE), ("description", StringType())
)

STORE_SETTINGS = _struct(
    ("id", LongType()),
    ("store_name", StringType()),
    ("tax_rate", RATE),
    ("currency_symbol", StringType()),
    ("receipt_footer", StringType()),
    ("address", StringType()),
)

PRODUCTS = _struct(
    ("id", LongType()),
    ("sku", StringType()),
    ("name", StringType()),
    ("price", MONEY),
    ("category_id", LongType()),
    ("unit_type", StringType()),
    ("stock_quantity", QUANTITY),
    ("is_active", BooleanType()),
    ("tax_type", StringType()),
)

USERS = _struct(
    ("id", LongType()),
    ("username", StringType()),
    ("full_name", StringType()),
    ("role", StringType()),
    ("is_active", BooleanType()),
)

POS_TRANSACTIONS = _struct(
    ("id", LongType()),
    ("user_id", LongType()),
    ("subtotal", MONEY),
    ("tax_amount", MONEY),
    ("total_amount", MONEY),
    ("payment_method", StringType()),
    ("created_at", TimestampType()),
    ("discount_amount", MONEY),
    ("discount_type", StringType()),
    ("refund_status", StringType()),
)

TRANSACTION_LINES = _struct(
    ("id", LongType()),
    ("transaction_id", LongType()),
    ("product_id", LongType()),
    ("quantity", QUANTITY),
    ("unit_price", MONEY),
    ("line_total", MONEY),
)

HELD_TRANSACTIONS = _struct(
    ("id", LongType()),
    ("cashier_id", LongType()),
    ("cart_data", StringType()),
    ("label", StringType()),
    ("created_at", TimestampType()),
)

CART_EVENTS = _struct(
    ("event_id", LongType()),
    ("cart_id", LongType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("user_id", LongType()),
    ("action", StringType()),
    ("product_id", LongType()),
)

API_REQUESTS = _struct(
    ("request_id", LongType()),
    ("sent_at", TimestampType()),
    ("received_at", TimestampType()),
    ("user_id", LongType()),
    ("route", StringType()),
    ("transaction_id", LongType()),
    ("hold_id", LongType()),
    ("body", StringType()),
)

# The change feed of pos_transactions: each change carries the sale's values after it.
SALE_CHANGES = StructType(
    [
        *_struct(("change_id", LongType()), ("changed_at", TimestampType()), ("op", StringType()), ("transaction_id", LongType())).fields,
        *(f for f in POS_TRANSACTIONS.fields if f.name != "id"),
    ]
)

TABLES: dict[str, StructType] = {
    "sale_changes": SALE_CHANGES,
    "categories": CATEGORIES,
    "tax_rates": TAX_RATES,
    "store_settings": STORE_SETTINGS,
    "products": PRODUCTS,
    "users": USERS,
    "pos_transactions": POS_TRANSACTIONS,
    "transaction_lines": TRANSACTION_LINES,
    "held_transactions": HELD_TRANSACTIONS,
    "cart_events": CART_EVENTS,
    "api_requests": API_REQUESTS,
}

# The eight tables of the ledger proper (the request log and cart events are inputs).
LEDGER_TABLES = (
    "categories",
    "products",
    "store_settings",
    "users",
    "pos_transactions",
    "transaction_lines",
    "tax_rates",
    "held_transactions",
)

# A checkout item after parsing: numbers kept at 9 decimals until pricing narrows them.
PARSED_ITEM = ArrayType(
    _struct(
        ("product_id", LongType()),
        ("quantity", DecimalType(38, 9)),
        ("unit_price", DecimalType(38, 9)),
        ("tax_type", StringType()),
    )
)
