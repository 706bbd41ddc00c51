"""Dimensions and facts.

Dimensions are built from history: every version, cleaned like its staging
model, with its own derived columns, so ages and durations follow ``as_of``.
Facts attach the customer version valid at the fact's date (point in time) or
the customer's current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoledger.functions.expressions import (
    as_of_date,
    days_between,
    normalize_text,
    period_value,
    plan_rank,
    plan_tier,
)
from chronoledger.operators.history import (
    SCD_ID,
    VALID_FROM,
    VALID_TO,
    current_version_join,
    current_versions,
    point_in_time_join,
)
from chronoledger.plans.staging import ticket_columns

FREE_PLAN = "free"
PAID = "paid"
OUTSTANDING_STATUSES = ("pending", "overdue")


def _days_in_version(as_of: str):
    return days_between(VALID_FROM, F.coalesce(F.col(VALID_TO).cast("date"), as_of_date(as_of)))


def dim_customer(history: DataFrame, as_of: str) -> DataFrame:
    plan = normalize_text("plan", "lower")
    return history.select(
        F.col(SCD_ID).alias("customer_sk"),
        "customer_id",
        normalize_text("email", "lower").alias("email"),
        normalize_text("full_name").alias("full_name"),
        plan.alias("plan"),
        "plan_price",
        normalize_text("status", "lower").alias("status"),
        "signup_date",
        VALID_FROM,
        VALID_TO,
        F.col(VALID_TO).isNull().alias("is_current"),
        plan_rank(plan).alias("plan_rank"),
        _days_in_version(as_of).alias("days_on_plan"),
        period_value(VALID_FROM, VALID_TO, "plan_price", as_of).alias("estimated_revenue_this_period"),
        plan_tier(plan).alias("plan_tier"),
    )


def dim_subscription(history: DataFrame, as_of: str) -> DataFrame:
    plan = normalize_text("plan_type", "lower")
    return history.select(
        F.col(SCD_ID).alias("subscription_sk"),
        "subscription_id",
        "customer_id",
        plan.alias("plan_type"),
        "plan_price",
        normalize_text("status", "lower").alias("status"),
        "start_date",
        "end_date",
        VALID_FROM,
        VALID_TO,
        F.col(VALID_TO).isNull().alias("is_current"),
        plan_rank(plan).alias("plan_rank"),
        F.col("end_date").isNull().alias("is_active"),
        _days_in_version(as_of).alias("days_in_this_state"),
        days_between("start_date", F.coalesce(F.col("end_date"), as_of_date(as_of))).alias("total_subscription_days"),
        plan_tier(plan).alias("plan_tier"),
    )


def dim_support_ticket(history: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """Ticket versions with the customer's *current* name and plan (NULL when none)."""
    base, derived = ticket_columns(as_of)
    tickets = history.select(
        F.col(SCD_ID).alias("ticket_sk"), *base, VALID_FROM, VALID_TO, *derived
    )
    cust = current_versions(customers).select("customer_id", "full_name", "plan")
    j = current_version_join(tickets, cust.withColumn(VALID_TO, F.lit(None)), "customer_id", "left")
    return j.select(
        "f.ticket_sk",
        "f.ticket_id",
        "f.customer_id",
        F.col("d.full_name").alias("customer_name"),
        F.col("d.plan").alias("customer_plan"),
        "f.subject",
        "f.description",
        "f.priority",
        "f.status",
        "f.created_at",
        "f.updated_at",
        F.col(f"f.{VALID_FROM}").alias(VALID_FROM),
        F.col(f"f.{VALID_TO}").alias(VALID_TO),
        F.col(f"f.{VALID_TO}").isNull().alias("is_current_status"),
        "f.priority_rank",
        "f.ticket_age_days",
        "f.is_resolved",
    )


def fct_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Each purchase with the customer version valid on its purchase date."""
    dim = customers.select("customer_id", "full_name", "plan", "plan_tier", "days_on_plan", VALID_FROM, VALID_TO)
    j = point_in_time_join(purchases, dim, "customer_id", "purchase_date")
    plan = F.col("d.plan")
    return j.select(
        "f.purchase_id",
        "f.customer_id",
        "f.product_name",
        "f.amount",
        "f.purchase_date",
        "f.created_at",
        "f.purchase_month",
        "f.purchase_year",
        F.col("d.full_name").alias("customer_name"),
        plan.alias("plan_at_purchase"),
        F.col("d.plan_tier").alias("plan_tier_at_purchase"),
        F.col("d.days_on_plan").alias("customer_days_on_plan_at_purchase"),
        F.when(plan == F.lit(FREE_PLAN), F.lit(0).cast("decimal(10,2)"))
        .otherwise(F.col("f.amount"))
        .cast("decimal(10,2)")
        .alias("effective_revenue"),
    )


def outstanding_revenue(status, amount):
    """What is still owed on an invoice."""
    return F.when(status.isin(*OUTSTANDING_STATUSES), amount).otherwise(0).cast("decimal(10,2)")


def fct_billing_invoices(invoices: DataFrame, customers: DataFrame, current_only: bool = True) -> DataFrame:
    """Invoices with collected and outstanding revenue.

    With ``current_only`` (the default) an invoice meets its customer's current
    version, and only if that version started on or before the due date; with
    ``current_only=False`` it meets the version valid on the due date.
    """
    dim = customers.select("customer_id", "full_name", "plan", VALID_FROM, VALID_TO)
    if current_only:
        dim = current_versions(dim)
    j = point_in_time_join(invoices, dim, "customer_id", "due_date")
    status = F.col("f.status")
    amount = F.col("f.amount")
    zero = F.lit(0).cast("decimal(10,2)")
    collected = (
        F.when((status == F.lit(PAID)) & (F.col("d.plan") == F.lit(FREE_PLAN)), zero)
        .when(status == F.lit(PAID), amount)
        .otherwise(zero)
    )
    return j.select(
        "f.invoice_id",
        "f.customer_id",
        F.col("d.full_name").alias("customer_name"),
        "f.amount",
        "f.currency",
        status.alias("payment_status"),
        "f.due_date",
        "f.paid_at",
        "f.created_at",
        "f.updated_at",
        "f.is_paid",
        "f.days_to_pay",
        collected.cast("decimal(10,2)").alias("collected_revenue"),
        outstanding_revenue(status, amount).alias("outstanding_revenue"),
    )


def fct_usage_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Each usage event with the customer's current name and plan; never aggregated."""
    dim = customers.select("customer_id", "full_name", "plan", VALID_TO)
    j = current_version_join(events, dim, "customer_id", "left")
    return j.select(
        "f.event_id",
        "f.customer_id",
        F.col("d.full_name").alias("customer_name"),
        F.col("d.plan").alias("current_plan"),
        "f.event_type",
        "f.event_category",
        "f.quantity",
        "f.recorded_at",
        "f.event_date",
        "f.event_month",
        "f.created_at",
    )
