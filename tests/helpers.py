"""Small hand-built change logs for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chronoledger.specs import CUSTOMERS

CUSTOMER_RAW_SCHEMA = (
    "customer_id string, email string, full_name string, plan string, plan_price decimal(10,2), "
    "status string, signup_date string, updated_at string, _change_type string, _loaded_at timestamp_ntz"
)


def batch_ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 2, 0, 0)


def customer(cid, updated, plan="basic", day=1, ct="UPSERT", email="a@x.test", name="Ann", price="29.00",
             status="active", signup="2023-12-01"):
    """One RAW customer change (made-up values)."""
    return (cid, email, name, plan, Decimal(price) if price is not None else None, status, signup, updated, ct, batch_ts(day))


def customer_log(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_RAW_SCHEMA)


SPEC = CUSTOMERS
