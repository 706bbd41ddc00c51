"""Every model and report equals its independent DuckDB formulation over the same tables."""

import os

import pytest

from chronoledger.plans import checks, queries
from chronoledger.plans import sql_equivalents as sql
from compare import assert_same_rows

QUERY_NAMES = [
    "merge_customers", "merge_customers_guarded", "merge_subscriptions", "merge_billing_invoices",
    "merge_payment_methods", "merge_support_tickets", "merge_purchases", "merge_usage_events",
    "merge_usage_events_dedup", "snapshot_customers", "snapshot_subscriptions", "snapshot_payment_methods",
    "snapshot_support_tickets", "close_removed_versions", "stg_customers", "stg_purchases", "stg_subscriptions",
    "stg_billing_invoices", "stg_payment_methods", "stg_usage_events", "stg_support_tickets", "dim_customer",
    "dim_subscription", "dim_support_ticket", "fct_purchases", "fct_billing_invoices",
    "fct_billing_invoices_true_pit", "fct_usage_events", "revenue_by_plan_at_purchase", "overview_counts",
    "plan_distribution", "subscription_status_counts", "active_subscriptions_by_plan", "monthly_collected_revenue",
    "invoice_status_summary", "usage_by_event_type", "usage_by_category", "usage_by_customer",
    "usage_by_customer_id", "monthly_revenue_by_plan", "customer_version_stats", "customer_directory",
    "purchase_plan_comparison", "purchase_plan_drift", "subscription_roster", "customer_history",
    "customer_plan_timeline", "invoice_ledger", "layer_row_counts", "customer_plan_changes", "history_at",
    "churned_customers_by_month", "recurring_revenue_movements", "plan_retention", "customer_accounts",
    "billing_reconciliation", "ticket_resolution_times",
]
CHECK_NAMES = ["check_unique", "check_not_null", "check_accepted_values", "check_relationships", "check_scd2_overlap", "check_suite"]


def _dirs(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql(spark, data_dir, name):
    for root in _dirs(data_dir):
        assert_same_rows(getattr(queries, name)(spark, root), root, getattr(sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", CHECK_NAMES)
def test_check_matches_sql(spark, data_dir, name):
    for root in _dirs(data_dir):
        assert_same_rows(getattr(checks, name + "_job")(spark, root), root, getattr(sql, name.upper() + "_SQL"))


def test_invoice_ledger_order(spark, data_dir):
    rows = queries.invoice_ledger(spark, os.path.join(data_dir, "sf0.001")).collect()
    keys = [((r.due_date is None), -(r.due_date.toordinal() if r.due_date else 0), r.invoice_id) for r in rows]
    assert keys == sorted(keys)
