"""Fixed schemas of the stored tables and batches, and the value domains of the business.

Every table is read with its declared schema rather than an inferred one, so an empty or
malformed file can never change a column's type.  Keys are 64-bit, money is exact decimal
rupees with two places, dates are calendar days.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
"""Stored money: DECIMAL(12,2), at most 9,999,999,999.99 in absolute value."""

TOTAL = DecimalType(22, 2)
"""Type of a sum of money columns (Spark widens a decimal(12,2) sum by ten digits)."""

RAW_MONEY = DecimalType(20, 4)
"""Money as typed into an entry batch, before it is rounded to paise."""

MAX_AMOUNT = Decimal("9999999999.99")
"""Largest absolute amount a DECIMAL(12,2) column can hold."""

MIN_PAYMENT = Decimal("0.01")
"""Smallest payment the entry form accepts."""


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _schema(
    ("branch_id", LongType()),
    ("branch_name", StringType()),
    ("branch_admin_name", StringType()),
)

USERS = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("branch_id", LongType()),
    ("role", StringType()),
    ("email", StringType()),
)

SALES = _schema(
    ("sale_id", LongType()),
    ("branch_id", LongType()),
    ("date", DateType()),
    ("name", StringType()),
    ("mobile_number", StringType()),
    ("product_name", StringType()),
    ("gross_sales", MONEY),
    ("status", StringType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("sale_id", LongType()),
    ("payment_date", DateType()),
    ("amount_paid", MONEY),
    ("payment_method", StringType()),
)

PAYMENT_FEED = _schema(
    ("payment_id", LongType()),
    ("sale_id", LongType()),
    ("payment_date", DateType()),
    ("amount_paid", MONEY),
    ("payment_method", StringType()),
    ("arrived_at", TimestampNTZType()),
)

SALE_BATCH = _schema(
    ("row_no", LongType()),
    ("branch_name", StringType()),
    ("date", DateType()),
    ("name", StringType()),
    ("mobile_number", StringType()),
    ("product_name", StringType()),
    ("gross_sales", RAW_MONEY),
    ("status", StringType()),
)

PAYMENT_BATCH = _schema(
    ("row_no", LongType()),
    ("sale_id", LongType()),
    ("payment_date", DateType()),
    ("amount_paid", RAW_MONEY),
    ("payment_method", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "branches": BRANCHES,
    "users": USERS,
    "customer_sales": SALES,
    "payment_splits": PAYMENTS,
    "payment_feed": PAYMENT_FEED,
    "sale_batch": SALE_BATCH,
    "payment_batch": PAYMENT_BATCH,
}

SALE_COLUMNS = [f.name for f in SALES.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]

LEDGER_COLUMNS = [
    "sale_id",
    "branch_id",
    "date",
    "name",
    "mobile_number",
    "product_name",
    "gross_sales",
    "received_amount",
    "pending_amount",
    "status",
]
"""A sale's eight stored columns with its two derived balances before the status."""

LEDGER = _schema(
    *[(f.name, f.dataType) for f in SALES.fields if f.name != "status"],
    ("received_amount", MONEY),
    ("pending_amount", MONEY),
    ("status", StringType()),
)
"""Schema of the ledger, in ``LEDGER_COLUMNS`` order."""

MAINTAINED_LEDGER = _schema(*[(f.name, f.dataType) for f in LEDGER.fields], ("payments_count", LongType()))
"""Schema of the ledger's stored versions: also how many payments each balance counts."""

# Courses offered, in their canonical spelling.
PRODUCTS = ("AI", "DS", "DA", "BA", "FSD", "SQL", "ML")

# Sale status values, stored in lower case.
STATUSES = ("open", "close")

# Accepted payment channels, in their canonical spelling.
PAYMENT_METHODS = ("Cash", "UPI", "Card")

# User roles.
SUPER_ADMIN = "Super Admin"
ADMIN = "Admin"
ROLES = (SUPER_ADMIN, ADMIN)

# Label shown for a user whose branch is missing or unknown.
ALL_BRANCHES_LABEL = "All Branches"

# The dashboard's default period, both ends inclusive.
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2027, 12, 31)

# Who enters and looks, and on which day, unless a job is told otherwise.
HEAD_OFFICE = 1
ENTRY_DAY = dt.date(2028, 1, 15)

# Declared text widths of the operational schema, in characters.
MAX_LENGTHS = {
    "branch_name": 100,
    "branch_admin_name": 100,
    "name": 100,
    "mobile_number": 15,
    "product_name": 30,
    "username": 100,
    "email": 255,
    "payment_method": 50,
}
