"""feeledger: sales and instalment-payment analytics for a chain of training branches.

Course sales are recorded per branch and paid off in instalments.  The library derives what
every sale has received and still owes, answers dashboard questions scoped to the viewing
user, runs a catalogue of revenue and collection reports, audits keys and column rules,
validates and appends batches of new records, and keeps balances current from a payment
feed read as a stream.  Everything is expressed with Spark DataFrames over exact decimals.
"""

from feeledger.schema import (
    BRANCHES,
    LEDGER_COLUMNS,
    PAYMENT_BATCH,
    PAYMENT_FEED,
    PAYMENTS,
    SALE_BATCH,
    SALES,
    USERS,
)

__all__ = [
    "BRANCHES",
    "LEDGER_COLUMNS",
    "PAYMENT_BATCH",
    "PAYMENT_FEED",
    "PAYMENTS",
    "SALE_BATCH",
    "SALES",
    "USERS",
]
