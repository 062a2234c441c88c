"""Shared fixtures: one local Spark session, the data folder, and a hand-written ledger."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from feeledger.schema import BRANCHES, PAYMENT_BATCH, PAYMENTS, SALE_BATCH, SALES, USERS

D = dt.date


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def raw(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feeledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


class Edge:
    """A small hand-written set of tables covering the tricky cases of the business rules."""

    def __init__(self, spark: SparkSession):
        self.branches = spark.createDataFrame(
            [(1, "North", "Manager A"), (2, "South", "Manager B"), (3, "East", "Manager C"), (4, "North", "Manager D")],
            BRANCHES,
        )
        # Accounts are made up for the test.
        self.users = spark.createDataFrame(
            [
                (1, "head_office", None, "Super Admin", "u1@example.com"),
                (2, "north_admin", 1, "Admin", "u2@example.com"),
                (3, "no_branch", None, "Admin", None),
                (4, "no_role", 2, None, None),
                (5, "south_super", 2, "Super Admin", "u5@example.com"),
            ],
            USERS,
        )
        # Students and mobile numbers are made up for the test.
        self.sales = spark.createDataFrame(
            [
                (1, 1, D(2024, 1, 1), "Student A", "9000000001", "DS", money(10000), "open"),
                (2, 1, D(2027, 12, 31), "Student B", "9000000002", "AI", money(20000), "open"),
                (3, 2, D(2023, 12, 31), "Student C", "9000000003", "DS", money(20000), "open"),
                (4, 2, D(2025, 6, 15), "Student D", None, "SQL", money(8000), "close"),
                (5, None, D(2025, 6, 15), "Student E", None, "ML", money(20000), "open"),
                (6, 4, D(2028, 1, 1), "Student F", "9000000006", "BA", money(20000), "close"),
                (7, 2, D(2025, 1, 1), "Student G", "9000000007", "DA", None, "open"),
                (8, 2, None, "Student H", "9000000008", "FSD", money(22000), "open"),
            ],
            SALES,
        )
        self.payments = spark.createDataFrame(
            [
                (1, 1, D(2024, 1, 1), money(3000), "Cash"),
                (2, 1, D(2024, 2, 1), money(2000), "Cash"),
                (3, 3, D(2024, 1, 5), money(15000), "UPI"),
                (4, 3, D(2023, 1, 1), money(5000), "Card"),
                (5, 4, D(2025, 6, 15), money(9000), "Card"),
                (6, 5, D(2025, 7, 1), money("14999.99"), "UPI"),
                (7, 7, D(2025, 1, 2), money(100), "Cash"),
                (8, 8, D(2025, 1, 3), None, "UPI"),
            ],
            PAYMENTS,
        )
        # Submitted names and numbers are made up for the test.
        self.sale_batch = spark.createDataFrame(
            [
                (1, "South", D(2025, 2, 1), "O'Neil", "9000000009", "AI", raw(1500), "Open"),
                (2, "north", D(2025, 2, 1), "Student J", "9000000010", "ml", raw("1.005"), "Close"),
                (3, "South", D(2025, 2, 1), "", "9000000011", "AI", raw(10), "Open"),
                (4, "South", D(2025, 2, 1), "Student K", "", "AI", raw(10), "Open"),
                (5, "South", D(2025, 2, 1), "Student L", "9000000012", "AI", raw(0), "Open"),
                (6, "South", D(2025, 2, 1), "Student M", "9000000013", "XX", raw(10), "Open"),
                (7, "South", D(2025, 2, 1), "Student N", "9000000014", "AI", raw(10), "Pending"),
                (8, "South", D(2025, 2, 1), "Student O", "9000000015", "AI", raw(10000000000), "Open"),
                (9, "West", D(2025, 2, 1), "Student P", "9000000016", "AI", raw(10), "Open"),
                (10, "South", D(2025, 2, 1), "Student Q", "9000000001", "AI", raw(10), "Open"),
                (11, "South", D(2025, 2, 1), "Student R", "9000000009", "AI", raw(10), "Open"),
                (12, "South", None, " ", "9000000012", "AI", raw(10), None),
            ],
            SALE_BATCH,
        )
        self.payment_batch = spark.createDataFrame(
            [
                (1, 2, D(2025, 3, 1), raw(500), "Cash"),
                (2, 3, None, raw("0.01"), "upi"),
                (3, 1, D(2025, 3, 1), raw(0), "Cash"),
                (4, 1, D(2025, 3, 1), raw(10), "Cheque"),
                (5, 1, D(2025, 3, 1), raw(10000000000), "Card"),
                (6, 99, D(2025, 3, 1), raw(10), "Card"),
                (7, 4, D(2025, 3, 1), raw(10), "Card"),
            ],
            PAYMENT_BATCH,
        )

    def write(self, root: str) -> str:
        """Write the tables as ``<root>/<table>.parquet`` datasets."""
        for name, df in [
            ("branches", self.branches),
            ("users", self.users),
            ("customer_sales", self.sales),
            ("payment_splits", self.payments),
            ("sale_batch", self.sale_batch),
            ("payment_batch", self.payment_batch),
        ]:
            df.write.parquet(f"{root}/{name}.parquet")
        return root


@pytest.fixture(scope="session")
def edge(spark) -> Edge:
    return Edge(spark)
