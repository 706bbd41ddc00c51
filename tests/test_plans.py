"""Plan shape: native expressions only, no Cartesian or nested-loop joins, pruned scans."""

import operator
import os
import re

import pytest

from chronoledger.operators.merge import batch_winners
from chronoledger.plans import checks, queries
from chronoledger.plans.warehouse import Warehouse
from chronoledger.sources import tables
from chronoledger.specs import ALL_SPECS, CUSTOMERS, USAGE_EVENTS
from helpers import CUSTOMER_RAW_SCHEMA

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

NAMES = [
    "merge_customers", "merge_customers_guarded", "merge_purchases", "merge_usage_events_dedup", "snapshot_customers",
    "dim_customer", "dim_support_ticket", "fct_purchases", "fct_billing_invoices", "fct_billing_invoices_true_pit",
    "fct_usage_events", "revenue_by_plan_at_purchase", "purchase_plan_comparison", "subscription_roster",
    "usage_by_customer_id", "overview_counts", "customer_history", "recurring_revenue_movements", "plan_retention",
    "customer_accounts", "billing_reconciliation", "ticket_resolution_times",
]

# Published tables are looked at before they are stored, since a stored table's plan is a mere scan.
STORED = {name: operator.attrgetter(name) for name in NAMES if name.startswith(("dim_", "fct_"))} | {
    "merge_customers": lambda wh: wh.customers_state,
    "merge_customers_guarded": lambda wh: wh.state(CUSTOMERS, guard_stale=True),
    "merge_purchases": lambda wh: wh.purchases_state,
    "merge_usage_events_dedup": lambda wh: wh.state(USAGE_EVENTS, dedupe=True),
    "snapshot_customers": lambda wh: wh.customers_history,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_slow_operators(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(STORED[name](Warehouse(spark, root)) if name in STORED else getattr(queries, name)(spark, root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_check_suite_has_no_slow_operators(spark, data_dir):
    plan = _plan(checks.check_suite_job(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(queries.revenue_by_plan_at_purchase(spark, os.path.join(data_dir, "sf0.001")))
    purchase_scans = [line for line in plan.splitlines() if "raw_purchases" in line and "ReadSchema" in line]
    assert purchase_scans
    for line in purchase_scans:
        assert "product_name" not in line and "created_at" not in line


def test_history_windows_are_partitioned(spark, data_dir):
    plan = _plan(Warehouse(spark, os.path.join(data_dir, "sf0.001")).customers_history)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(customer_id" in w for w in windows)


def test_usage_of_a_busy_customer_is_split(spark, data_dir):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = Warehouse(spark, os.path.join(data_dir, "sf0.01")).fct_usage_events
        facts.collect()
        assert "skew=true" in _plan(facts)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_changes_are_shuffled_with_each_column_once(spark):
    plan = _plan(batch_winners(spark.createDataFrame([], CUSTOMER_RAW_SCHEMA), CUSTOMERS))
    [sent] = [line for line in plan.splitlines() if "struct(" in line]
    assert sent.count("full_name#") == 1


def test_a_state_and_a_history_shuffle_their_log_once(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    for df in (wh.customers_state, wh.usage_events_state, wh.customers_history):
        assert _plan(df).count("Exchange") == 1


def test_more_rows_are_checked_in_more_tasks(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    n_rows = {s: Warehouse(spark, root).raw(s).count() for s in ALL_SPECS}
    found = checks.check_unique_job(spark, root)
    n_tasks = found.rdd.getNumPartitions()
    assert n_tasks >= 2 * sum(n_rows.values()) / 50
    assert Warehouse(spark, root).tasks(USAGE_EVENTS) >= n_rows[USAGE_EVENTS] / 50


def test_the_suite_counts_keys_in_more_tasks_too(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    n_rows = sum(Warehouse(spark, root).raw(s).count() for s in ALL_SPECS)
    spread = re.findall(r"hashpartitioning\(model#\d+, value#\d+, (\d+)\)", _plan(checks.check_suite_job(spark, root)))
    assert spread and all(int(n) >= 2 * n_rows / 50 for n in spread)
