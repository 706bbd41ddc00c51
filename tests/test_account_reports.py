"""Reports on accounts.  The small tables are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from chronoledger.plans.account_reports import billing_reconciliation

AS_OF = "2024-07-10"


@pytest.fixture()
def report(spark):
    day, price = dt.date, Decimal("10.00")
    subscriptions = [
        ("A", price, day(2024, 1, 1), day(2024, 4, 1)),
        ("A", price, day(2024, 2, 15), None),
        ("B", None, day(2024, 5, 1), None),
        ("C", price, day(2024, 3, 2), day(2024, 3, 31)),  # in force on no first day of a month
        (None, price, day(2024, 1, 1), None),
    ]
    invoices = [("A", price, day(2024, 2, 9)), ("A", price, day(2024, 3, 9)), ("B", price, day(2024, 5, 31)), ("A", price, day(2024, 7, 1))]
    return billing_reconciliation(
        spark.createDataFrame(subscriptions, "customer_id string, plan_price decimal(10,2), start_date date, end_date date"),
        spark.createDataFrame(invoices, "customer_id string, amount decimal(10,2), due_date date"), AS_OF)


def test_months_between_changes_are_owed_too(report):
    rows = sorted((r.customer_id, r.month.month, r.n_subscriptions, int(r.subscribed), r.n_invoices, int(r.invoiced), int(r.difference)) for r in report.collect())
    assert rows == [
        ("A", 1, 1, 10, 0, 0, -10), ("A", 3, 2, 20, 1, 10, -10), ("A", 4, 1, 10, 0, 0, -10),
        ("A", 5, 1, 10, 0, 0, -10), ("A", 6, 1, 10, 0, 0, -10), ("B", 5, 1, 0, 1, 10, 10),
    ]


def test_months_are_listed_after_the_sums(report):
    """Tasks that sum hold no row for every month of a subscription."""
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(") < plan.index("Aggregate")
