"""Report queries over the marts: the pages of the analytics app and the
hand-run verification queries.  Each is a function of marts to a DataFrame;
nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.operators.history import VALID_FROM, VALID_TO, current_versions

SAME = "SAME"
DIFFERENT = "DIFFERENT"


def labelled_counts(tables: list[tuple[str, DataFrame]], label_col: str = "label") -> DataFrame:
    """One row per (label, table): the table's row count, as ``label_col`` and ``n``."""
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(lbl).alias(label_col), "n") for lbl, df in tables]
    return reduce(DataFrame.unionByName, counts)


def plan_distribution(dim_customer: DataFrame) -> DataFrame:
    return current_versions(dim_customer).groupBy("plan").agg(F.count(F.lit(1)).alias("n"))


def revenue_by_plan_at_purchase(fct: DataFrame) -> DataFrame:
    """Purchases and revenue (the amount, not effective revenue) by the plan held at purchase."""
    return fct.groupBy("plan_at_purchase").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(20,2)").alias("rev")
    )


def subscription_status_counts(dim_sub: DataFrame) -> DataFrame:
    return current_versions(dim_sub).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def active_subscriptions_by_plan(dim_sub: DataFrame) -> DataFrame:
    return (
        current_versions(dim_sub)
        .where(F.col("status") == F.lit("active"))
        .groupBy("plan_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_collected_revenue(fct: DataFrame) -> DataFrame:
    """Collected revenue of paid invoices by month of the due date; no gap filling."""
    return (
        fct.where(F.col("payment_status") == F.lit("paid"))
        .groupBy(F.trunc("due_date", "month").alias("month"))
        .agg(F.sum("collected_revenue").cast("decimal(20,2)").alias("rev"))
    )


def invoice_status_summary(fct: DataFrame) -> DataFrame:
    return fct.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(20,2)").alias("total")
    )


def usage_by_event_type(fct: DataFrame) -> DataFrame:
    return fct.groupBy("event_type", "event_category").agg(
        F.sum("quantity").cast("decimal(22,2)").alias("total"), F.count(F.lit(1)).alias("n")
    )


def usage_by_category(fct: DataFrame) -> DataFrame:
    return fct.groupBy("event_category").agg(
        F.sum("quantity").cast("decimal(22,2)").alias("total"), F.count(F.lit(1)).alias("n")
    )


def usage_by_customer(fct: DataFrame) -> DataFrame:
    """Usage by customer *name* and category: namesakes merge, as the usage page shows it."""
    return fct.groupBy("customer_name", "event_category").agg(F.sum("quantity").cast("decimal(22,2)").alias("total"))


def usage_by_customer_id(fct: DataFrame) -> DataFrame:
    """Usage by customer id and category, keeping namesakes apart.

    Every row of one customer id carries the same current name, so the name is
    carried through the aggregate rather than joined back.
    """
    return fct.groupBy("customer_id", "event_category").agg(
        F.max("customer_name").alias("customer_name"), F.sum("quantity").cast("decimal(22,2)").alias("total")
    ).select("customer_id", "customer_name", "event_category", "total")


def monthly_revenue_by_plan(dim_customer: DataFrame) -> DataFrame:
    return (
        current_versions(dim_customer)
        .groupBy("plan")
        .agg(F.countDistinct("customer_id").alias("n"), F.sum("plan_price").cast("decimal(20,2)").alias("rev"))
    )


def customer_version_stats(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.groupBy("customer_id", "full_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(VALID_FROM).alias("first_seen"),
        F.max(VALID_FROM).alias("last_changed"),
    )


def customer_directory(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_id", "full_name").distinct()


def purchase_plan_comparison(fct: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Plan at purchase against the current plan; two NULLs compare equal."""
    cur = current_versions(dim_customer).select("customer_id", F.col("plan").alias("current_plan"))
    j = fct.join(cur, "customer_id", "inner")
    same = F.col("plan_at_purchase").eqNullSafe(F.col("current_plan"))
    return j.select(
        "purchase_id",
        "customer_name",
        "product_name",
        "purchase_date",
        "amount",
        "plan_at_purchase",
        "current_plan",
        F.when(same, F.lit(SAME)).otherwise(F.lit(DIFFERENT)).alias("match_status"),
    )


def purchase_plan_drift(fct: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Purchases made on a plan other than the current one; a NULL past plan is dropped."""
    cmp = purchase_plan_comparison(fct, dim_customer)
    return cmp.where(F.col("plan_at_purchase") != F.col("current_plan")).select(
        "purchase_id", "customer_name", "purchase_date", "amount", "plan_at_purchase", "current_plan", "match_status"
    )


def subscription_roster(dim_sub: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cur = current_versions(dim_customer).select("customer_id", "full_name")
    return (
        current_versions(dim_sub)
        .join(cur, "customer_id", "inner")
        .select(
            "subscription_id",
            "customer_id",
            "full_name",
            "plan_type",
            "plan_price",
            "status",
            "start_date",
            "end_date",
            "is_active",
        )
    )


def customer_history(dim_customer: DataFrame, customer_id: str) -> DataFrame:
    """One customer's versions; the id is matched as a value, never pasted into SQL text."""
    return dim_customer.where(F.col("customer_id") == F.lit(customer_id)).select(
        "customer_id",
        "full_name",
        "plan",
        "plan_price",
        "status",
        VALID_FROM,
        VALID_TO,
        "days_on_plan",
        "is_current",
    )


def customer_plan_timeline(dim_customer: DataFrame, customer_id: str, run_ts: str) -> DataFrame:
    """One customer's plan spans; the open span ends at ``run_ts``."""
    return dim_customer.where(F.col("customer_id") == F.lit(customer_id)).select(
        "plan",
        F.col(VALID_FROM).alias("span_start"),
        F.coalesce(F.col(VALID_TO), F.lit(run_ts).cast("timestamp_ntz")).alias("span_end"),
    )


def invoice_ledger(fct: DataFrame) -> DataFrame:
    """Every invoice, latest due date first (NULL last), invoice id breaking ties."""
    return fct.select(
        "invoice_id",
        "customer_name",
        "amount",
        "currency",
        "payment_status",
        "due_date",
        "paid_at",
        "is_paid",
        "days_to_pay",
    ).orderBy(F.col("due_date").desc_nulls_last(), F.col("invoice_id").asc())


def customer_plan_changes(dim_customer: DataFrame) -> DataFrame:
    """One row per plan change between consecutive versions of a customer.

    ``customer_id, changed_at`` (the new version's start), ``old_plan``,
    ``new_plan`` and ``direction``: upgrade or downgrade by plan rank, lateral
    when the ranks are equal (such as between two unknown plans).  The window
    runs over a customer's versions only, at most one per load batch.
    """
    w = Window.partitionBy("customer_id").orderBy(VALID_FROM)
    seq = dim_customer.select(
        "customer_id",
        F.col(VALID_FROM).alias("changed_at"),
        F.lag("plan").over(w).alias("old_plan"),
        F.col("plan").alias("new_plan"),
        F.lag("plan_rank").over(w).alias("_old_rank"),
        F.col("plan_rank").alias("_new_rank"),
        (F.row_number().over(w) > 1).alias("_has_previous"),
    )
    changed = seq.where(F.col("_has_previous") & ~F.col("old_plan").eqNullSafe(F.col("new_plan")))
    direction = (
        F.when(F.col("_new_rank") > F.col("_old_rank"), F.lit("upgrade"))
        .when(F.col("_new_rank") < F.col("_old_rank"), F.lit("downgrade"))
        .otherwise(F.lit("lateral"))
    )
    return changed.select("customer_id", "changed_at", "old_plan", "new_plan", direction.alias("direction"))


def history_at(dim_customer: DataFrame, at: str) -> DataFrame:
    """The version of each customer that holds at a moment; a change at that very moment counts."""
    moment = F.lit(at).cast("timestamp_ntz")
    held = dim_customer.where((F.col(VALID_FROM) <= moment) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > moment)))
    return held.select(
        "customer_id",
        "email",
        "full_name",
        "plan",
        "plan_price",
        "status",
        "signup_date",
        "plan_rank",
        "plan_tier",
        VALID_FROM,
        VALID_TO,
        F.datediff(moment.cast("date"), F.col(VALID_FROM).cast("date")).alias("days_on_plan"),
    )


def churned_customers_by_month(dim_customer: DataFrame) -> DataFrame:
    """(month, n): customers whose status turned cancelled in that month.

    A first version that is cancelled already is no change.  A customer who
    returns and cancels again counts once in each month.
    """
    w = Window.partitionBy("customer_id").orderBy(VALID_FROM)
    cancelled = F.col("status").eqNullSafe(F.lit("cancelled"))
    turned = dim_customer.select(
        "customer_id", VALID_FROM, (cancelled & ~F.lag(cancelled).over(w)).alias("_turned")
    ).where("_turned")
    month = F.trunc(F.col(VALID_FROM).cast("date"), "month").alias("month")
    return turned.groupBy(month).agg(F.count_distinct("customer_id").alias("n"))
