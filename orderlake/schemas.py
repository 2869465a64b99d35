"""Declared schemas and key metadata of the shop tables.

``RAW`` describes the landing tables as the order system exports them (money as
binary floating point).  ``STORED`` is the typed form a load writes: money as
``decimal(18,2)``, discounts as ``decimal(5,2)`` and activity flags as 1/0.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(5, 2)
MONEY_SUM = DecimalType(28, 2)

TABLES = ("customers", "products", "order_headers", "order_items", "payments")


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW: dict[str, StructType] = {
    "customers": _struct(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("address", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip_code", StringType()),
        ("country", StringType()),
        ("date_registered", DateType()),
        ("is_active", BooleanType()),
    ),
    "products": _struct(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("description", StringType()),
        ("price", DoubleType()),
        ("cost", DoubleType()),
        ("stock_quantity", LongType()),
        ("sku", StringType()),
        ("brand", StringType()),
        ("created_date", DateType()),
        ("is_active", BooleanType()),
    ),
    "order_headers": _struct(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_date", TimestampNTZType()),
        ("status", StringType()),
        ("shipping_address", StringType()),
        ("shipping_city", StringType()),
        ("shipping_state", StringType()),
        ("shipping_zip", StringType()),
        ("shipping_country", StringType()),
        ("shipping_cost", DoubleType()),
        ("tax_amount", DoubleType()),
        ("subtotal", DoubleType()),
        ("total_amount", DoubleType()),
    ),
    "order_items": _struct(
        ("item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
        ("unit_price", DoubleType()),
        ("discount", DoubleType()),
        ("subtotal", DoubleType()),
    ),
    "payments": _struct(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("payment_date", TimestampNTZType()),
        ("payment_method", StringType()),
        ("amount", DoubleType()),
        ("status", StringType()),
        ("transaction_id", StringType()),
        ("recorded_at", TimestampNTZType()),
    ),
    "product_exports": _struct(
        ("entry_id", LongType()),
        ("product_id", LongType()),
        ("valid_from", TimestampNTZType()),
        ("price", DoubleType()),
        ("cost", DoubleType()),
    ),
}

# Money columns of each table (stored as decimal(18,2)); discount is a percentage.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": (),
    "products": ("price", "cost"),
    "order_headers": ("shipping_cost", "tax_amount", "subtotal", "total_amount"),
    "order_items": ("unit_price", "subtotal"),
    "payments": ("amount",),
    "product_exports": ("price", "cost"),
}
RATE_COLUMNS: dict[str, tuple[str, ...]] = {"order_items": ("discount",)}
FLAG_COLUMNS: dict[str, tuple[str, ...]] = {"customers": ("is_active",), "products": ("is_active",)}

PRIMARY_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "order_headers": "order_id",
    "order_items": "item_id",
    "payments": "payment_id",
}

# Columns the shop schema declares NOT NULL besides the primary keys, in table order.
REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": ("first_name", "last_name", "email"),
    "products": ("product_name", "price"),
    "order_headers": ("customer_id", "order_date", "total_amount"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price", "subtotal"),
    "payments": ("order_id", "payment_date", "amount"),
}

# Columns declared UNIQUE (NULL allowed any number of times).
UNIQUE: tuple[tuple[str, str], ...] = (("products", "sku"), ("payments", "transaction_id"))

# (relationship, child table, child key, child id column, parent table, parent key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str, str, str], ...] = (
    ("orders->customers", "order_headers", "customer_id", "order_id", "customers", "customer_id"),
    ("items->orders", "order_items", "order_id", "item_id", "order_headers", "order_id"),
    ("items->products", "order_items", "product_id", "item_id", "products", "product_id"),
    ("payments->orders", "payments", "order_id", "payment_id", "order_headers", "order_id"),
)

# Status values the order system defines; anything else is a spelling variant.
ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled", "Returned")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed", "Refunded")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Bank Transfer", "Cash on Delivery")
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Home & Garden",
    "Books",
    "Sports & Outdoors",
    "Toys & Games",
    "Health & Beauty",
    "Automotive",
    "Food & Beverages",
    "Pet Supplies",
)


def stored_type(table: str, column: str, raw_type):
    """Type of ``column`` once loaded: decimals for money and rates, 1/0 for flags."""
    if column in MONEY_COLUMNS.get(table, ()):
        return MONEY
    if column in RATE_COLUMNS.get(table, ()):
        return RATE
    if column in FLAG_COLUMNS.get(table, ()):
        return IntegerType()
    return raw_type


STORED: dict[str, StructType] = {
    table: StructType(
        [StructField(f.name, stored_type(table, f.name, f.dataType), True) for f in schema.fields]
    )
    for table, schema in RAW.items()
}

# Raw tables with money and rates as exact decimals (flags stay boolean): the
# declared schema for reading exported CSV files back without float noise.
TYPED: dict[str, StructType] = {
    table: StructType(
        [
            StructField(
                f.name,
                MONEY if f.name in MONEY_COLUMNS.get(table, ()) else RATE if f.name in RATE_COLUMNS.get(table, ()) else f.dataType,
                True,
            )
            for f in schema.fields
        ]
    )
    for table, schema in RAW.items()
}
