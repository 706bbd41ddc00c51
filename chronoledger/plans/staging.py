"""Staging models: cleaned, enriched views of the current-state tables.

Each model is a lazy projection (plus a filter for soft-deleted rows), so Spark
inlines it into whatever reads it.  ``as_of`` pins "today" for age columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoledger.functions.expressions import (
    as_of_date,
    day_bucket_ts,
    days_between,
    event_category,
    flag,
    month_bucket_ts,
    month_start,
    month_start_of,
    normalize_text,
    plan_rank,
    priority_rank,
)

RESOLVED_STATUSES = ("resolved", "closed")


def exclude_soft_deleted(df: DataFrame, flag_col: str = "_is_deleted") -> DataFrame:
    """Rows whose deletion flag is false; a NULL flag drops the row too."""
    return df.where(F.col(flag_col) == F.lit(False))


def stg_customers(state: DataFrame, as_of: str) -> DataFrame:
    return exclude_soft_deleted(state).select(
        "customer_id",
        normalize_text("email", "lower").alias("email"),
        normalize_text("full_name").alias("full_name"),
        normalize_text("plan", "lower").alias("plan"),
        "plan_price",
        normalize_text("status", "lower").alias("status"),
        "signup_date",
        "updated_at",
        plan_rank(normalize_text("plan", "lower")).alias("plan_rank"),
        days_between("signup_date", as_of_date(as_of)).alias("days_since_signup"),
    )


def stg_purchases(state: DataFrame) -> DataFrame:
    return state.select(
        "purchase_id",
        "customer_id",
        normalize_text("product_name").alias("product_name"),
        "amount",
        "purchase_date",
        "created_at",
        month_start_of("purchase_date").alias("purchase_month"),
        F.year("purchase_date").alias("purchase_year"),
    )


def stg_subscriptions(state: DataFrame) -> DataFrame:
    return exclude_soft_deleted(state).select(
        "subscription_id",
        "customer_id",
        normalize_text("plan_type", "lower").alias("plan_type"),
        "plan_price",
        normalize_text("status", "lower").alias("status"),
        "start_date",
        "end_date",
        "created_at",
        "updated_at",
        plan_rank(normalize_text("plan_type", "lower")).alias("plan_rank"),
        F.col("end_date").isNull().alias("is_active"),
    )


def days_to_pay(due_date: str, paid_at: str, as_of: str):
    """Days from the due date to payment, or to ``as_of`` while unpaid; negative when early."""
    return days_between(due_date, F.coalesce(F.col(paid_at).cast("date"), as_of_date(as_of)))


def stg_billing_invoices(state: DataFrame, as_of: str) -> DataFrame:
    return state.select(
        "invoice_id",
        "customer_id",
        "amount",
        normalize_text("currency", "upper").alias("currency"),
        normalize_text("status", "lower").alias("status"),
        "due_date",
        "paid_at",
        "created_at",
        "updated_at",
        F.col("paid_at").isNotNull().alias("is_paid"),
        days_to_pay("due_date", "paid_at", as_of).alias("days_to_pay"),
    )


def stg_payment_methods(state: DataFrame, as_of: str) -> DataFrame:
    expiry = month_start("exp_year", "exp_month")
    return state.select(
        "payment_method_id",
        "customer_id",
        normalize_text("type", "lower").alias("type"),
        normalize_text("provider", "lower").alias("provider"),
        "last_four",
        "exp_month",
        "exp_year",
        "is_default",
        flag(F.col("is_default")).alias("is_default_method"),
        expiry.alias("expiration_date"),
        flag(expiry >= as_of_date(as_of)).alias("is_valid"),
    )


def stg_usage_events(state: DataFrame) -> DataFrame:
    etype = normalize_text("event_type", "lower")
    return state.select(
        "event_id",
        "customer_id",
        etype.alias("event_type"),
        "quantity",
        "recorded_at",
        "created_at",
        day_bucket_ts("recorded_at").alias("event_date"),
        month_bucket_ts("recorded_at").alias("event_month"),
        event_category(etype).alias("event_category"),
    )


def ticket_columns(as_of: str) -> list:
    """Cleaned ticket columns shared by the staging model and the ticket dimension."""
    status = normalize_text("status", "lower")
    return [
        "ticket_id",
        "customer_id",
        normalize_text("subject").alias("subject"),
        normalize_text("description").alias("description"),
        normalize_text("priority", "lower").alias("priority"),
        status.alias("status"),
        "created_at",
        "updated_at",
    ], [
        priority_rank(normalize_text("priority", "lower")).alias("priority_rank"),
        days_between("created_at", as_of_date(as_of)).alias("ticket_age_days"),
        flag(status.isin(*RESOLVED_STATUSES)).alias("is_resolved"),
    ]


def stg_support_tickets(state: DataFrame, as_of: str) -> DataFrame:
    base, derived = ticket_columns(as_of)
    return state.select(*base, *derived)
