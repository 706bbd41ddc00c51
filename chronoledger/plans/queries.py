"""Named jobs over a table folder.

Every function here takes ``(spark, root)`` -- a session and the folder holding
the RAW logs and control tables -- and returns the job's result as a
DataFrame.  States, histories and marts are also published under lasting names
(:func:`chronoledger.sources.workspace.store_of`).  Dates are pinned: ``as_of`` 2025-01-01 and ``run_ts``
2025-01-01 02:00:00, the time of the run following the last loaded batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.functions.expressions import normalize_text
from chronoledger.operators.history import close_removed_versions as close_removed
from chronoledger.operators.history import history_of_present
from chronoledger.plans import account_reports, reports
from chronoledger.plans.staging import ticket_columns
from chronoledger.plans.warehouse import Warehouse
from chronoledger.sources.workspace import published
from chronoledger.specs import CUSTOMERS, USAGE_EVENTS

# The customer the history pages show by default: the busiest account.
FEATURED_CUSTOMER = "CUST_000000001"
# The moment that the time-travel view of customers shows by default.
HISTORY_AT = "2024-07-01 00:00:00"


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# -- current state -----------------------------------------------------------
def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).customers_state, root, "state_customers")


def merge_customers_guarded(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).state(CUSTOMERS, guard_stale=True), root, "state_customers_guarded")


def merge_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).subscriptions_state, root, "state_subscriptions")


def merge_billing_invoices(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).invoices_state, root, "state_billing_invoices")


def merge_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).payment_methods_state, root, "state_payment_methods")


def merge_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).support_tickets_state, root, "state_support_tickets")


def merge_purchases(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).purchases_state, root, "state_purchases")


def merge_usage_events(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).usage_events_state, root, "state_usage_events")


def merge_usage_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).state(USAGE_EVENTS, dedupe=True), root, "state_usage_events_dedup")


# -- history -----------------------------------------------------------------
def snapshot_customers(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).customers_history, root, "history_customers")


def snapshot_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).subscriptions_history, root, "history_subscriptions")


def snapshot_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).payment_methods_history, root, "history_payment_methods")


def snapshot_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).support_tickets_history, root, "history_support_tickets")


def close_removed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Customer history once cancelled customers have been removed from the current state: their open versions end at ``run_ts``."""
    wh = _wh(spark, root)
    return close_removed(wh.customers_history, wh.customers_state.where(~F.coalesce(_cancelled(), F.lit(False))), CUSTOMERS, wh.run_ts)


def _cancelled() -> Column:
    return normalize_text("status", "lower") == account_reports.CANCELLED


def snapshot_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """History of the customers who have not cancelled: leaving closes a version, returning opens one."""
    return published(history_of_present(_wh(spark, root).raw(CUSTOMERS), CUSTOMERS, _cancelled()), root, "history_active_customers")


# -- staging -----------------------------------------------------------------
def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_customers


def stg_purchases(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_purchases


def stg_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_subscriptions


def stg_billing_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_billing_invoices


def stg_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_payment_methods


def stg_usage_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_usage_events


def stg_support_tickets(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_support_tickets


# -- marts -------------------------------------------------------------------
def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_customer_table


def dim_subscription(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).dim_subscription, root, "dim_subscription")


def dim_support_ticket(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).dim_support_ticket, root, "dim_support_ticket")


def fct_purchases(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).fct_purchases, root, "fct_purchases")


def fct_billing_invoices(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).fct_billing_invoices, root, "fct_billing_invoices")


def fct_billing_invoices_true_pit(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).fct_billing_invoices_true_pit, root, "fct_billing_invoices_true_pit")


def fct_usage_events(spark: SparkSession, root: str) -> DataFrame:
    return published(_wh(spark, root).fct_usage_events, root, "fct_usage_events")


# -- reports -----------------------------------------------------------------
def revenue_by_plan_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_plan_at_purchase(_wh(spark, root).fct_purchases)


def plan_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.plan_distribution(_wh(spark, root).dim_customer)


def subscription_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.subscription_status_counts(_wh(spark, root).dim_subscription)


def active_subscriptions_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_subscriptions_by_plan(_wh(spark, root).dim_subscription)


def monthly_collected_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_collected_revenue(_wh(spark, root).fct_billing_invoices)


def invoice_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_status_summary(_wh(spark, root).fct_billing_invoices)


def usage_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.usage_by_event_type(_wh(spark, root).fct_usage_events)


def usage_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.usage_by_category(_wh(spark, root).fct_usage_events)


def usage_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return reports.usage_by_customer(_wh(spark, root).fct_usage_events)


def usage_by_customer_id(spark: SparkSession, root: str) -> DataFrame:
    return reports.usage_by_customer_id(_wh(spark, root).fct_usage_events)


def monthly_revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_by_plan(_wh(spark, root).dim_customer)


def customer_version_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_version_stats(_wh(spark, root).dim_customer)


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_directory(_wh(spark, root).dim_customer)


def purchase_plan_comparison(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.purchase_plan_comparison(wh.fct_purchases, wh.dim_customer_table)


def purchase_plan_drift(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.purchase_plan_drift(wh.fct_purchases, wh.dim_customer_table)


def subscription_roster(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.subscription_roster(wh.dim_subscription, wh.dim_customer_table)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_history(_wh(spark, root).dim_customer, FEATURED_CUSTOMER)


def customer_plan_timeline(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.customer_plan_timeline(wh.dim_customer, FEATURED_CUSTOMER, wh.run_ts)


def invoice_ledger(spark: SparkSession, root: str) -> DataFrame:
    return reports.invoice_ledger(_wh(spark, root).fct_billing_invoices)


def overview_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.labelled_counts(
        [
            ("Raw Customers", wh.raw(CUSTOMERS)),
            ("Staging Customers", wh.customers_state),
            ("SCD2 Versions", wh.customers_history),
            ("Purchases", wh.fct_purchases),
            ("Subscriptions", wh.subscriptions_state),
            ("Invoices", wh.invoices_state),
            ("Usage Events", wh.usage_events_state),
            ("Support Tickets", wh.support_tickets_state),
        ]
    )


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.labelled_counts(
        [
            ("RAW.CUSTOMERS", wh.raw(CUSTOMERS)),
            ("STAGING.CUSTOMERS", wh.customers_state),
            ("SNAPSHOTS.DIM_CUSTOMER_SNAPSHOT", wh.customers_history),
            ("MARTS.DIM_CUSTOMER", wh.dim_customer),
            ("MARTS.FCT_PURCHASES", wh.fct_purchases),
            ("MARTS.FCT_BILLING_INVOICES", wh.fct_billing_invoices),
            ("MARTS.FCT_USAGE_EVENTS", wh.fct_usage_events),
        ],
        label_col="layer",
    ).orderBy("layer")


def customer_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every plan change of every customer, with its direction, from the customer history."""
    return reports.customer_plan_changes(_wh(spark, root).dim_customer)


def history_at(spark: SparkSession, root: str) -> DataFrame:
    """Every customer as of the middle of 2024."""
    return reports.history_at(_wh(spark, root).dim_customer, HISTORY_AT)


def churned_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers who cancelled, by month."""
    return reports.churned_customers_by_month(_wh(spark, root).dim_customer)


# -- accounts over time --------------------------------------------------------
def recurring_revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    """New, expanded, contracted and churned monthly revenue."""
    wh = _wh(spark, root)
    return account_reports.recurring_revenue_movements(wh.dim_customer, wh.as_of)


def plan_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many stays on each plan last."""
    wh = _wh(spark, root)
    return account_reports.plan_retention(wh.dim_customer, wh.as_of)


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One overview for each current customer."""
    wh = _wh(spark, root)
    return account_reports.customer_accounts(
        wh.dim_customer, wh.stg_purchases, wh.stg_subscriptions, wh.stg_billing_invoices, wh.stg_payment_methods, wh.stg_usage_events, wh.stg_support_tickets
    )


def billing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Months billed differently from what was subscribed."""
    wh = _wh(spark, root)
    return account_reports.billing_reconciliation(wh.stg_subscriptions, wh.stg_billing_invoices, wh.as_of)


def ticket_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours until tickets are resolved for good."""
    wh = _wh(spark, root)
    cleaned, derived = ticket_columns(wh.as_of)
    return account_reports.ticket_resolution_times(wh.support_tickets_history.select(*cleaned, "valid_from", "valid_to", *derived))
