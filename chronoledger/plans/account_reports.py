"""Reports that follow accounts over time: revenue movements, retention, debts, tickets.

Customer and ticket versions are compared with their neighbours in windows over
one key, which hold one row for each version; nothing is expanded to a row for
every customer and month, except where a subscription is owed month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.functions.expressions import as_of_date
from chronoledger.operators.history import VALID_FROM, VALID_TO, current_versions
from chronoledger.plans.marts import outstanding_revenue

CANCELLED = "cancelled"
STAY_DAYS = (30, 90, 180, 365)


def _sum(value: Column | str, kind: str = "decimal(20,2)") -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(kind)


def _month(c: Column | str) -> Column:
    return F.trunc((F.col(c) if isinstance(c, str) else c).cast("date"), "month")


def recurring_revenue_movements(dim_customer: DataFrame, as_of: str) -> DataFrame:
    """How monthly recurring revenue changed in each month that ended by ``as_of``.

    A version counts at the ends of the months from the one it began in to the one
    before it ended in, so changes undone within a month don't show.  Revenue that
    begins or returns is new, that which falls to nothing is churned.
    """
    price = F.when(~F.col("status").eqNullSafe(CANCELLED) & (F.col("plan_price") > 0), F.col("plan_price")).otherwise(0)
    seen = dim_customer.select("customer_id", _month(VALID_FROM).alias("first"), _month(VALID_TO).alias("until"), price.alias("revenue"))
    seen = seen.where(F.col("until").isNull() | (F.col("first") < F.col("until")))
    in_order = Window.partitionBy("customer_id").orderBy("first")
    before = F.when(F.lag("until").over(in_order) == F.col("first"), F.lag("revenue").over(in_order)).otherwise(0)
    ends = F.col("until").isNotNull() & ~F.coalesce(F.lead("first").over(in_order) == F.col("until"), F.lit(False))
    change = lambda month, old, new: F.struct(month.alias("month"), old.cast("decimal(20,2)").alias("old"), new.cast("decimal(20,2)").alias("new"))
    changes = seen.select(
        change(F.col("first"), before, F.col("revenue")).alias("began"), F.when(ends, change(F.col("until"), F.col("revenue"), F.lit(0))).alias("ended")
    ).select(F.inline(F.array_compact(F.array("began", "ended"))))
    changes = changes.where((F.col("old") != F.col("new")) & (F.add_months("month", 1) <= as_of_date(as_of)))

    rise = F.col("new") - F.col("old")
    monthly = changes.groupBy("month").agg(
        _sum(F.when(F.col("old") == 0, rise)).alias("new_revenue"),
        _sum(F.when((F.col("old") > 0) & (rise > 0), rise)).alias("expansion"),
        _sum(F.when((F.col("new") > 0) & (rise < 0), -rise)).alias("contraction"),
        _sum(F.when(F.col("new") == 0, -rise)).alias("churned"),
        _sum(rise).alias("_net"),
    )
    # One row a month is left, so a single sorted run over all of them is small.
    closing = F.sum("_net").over(Window.partitionBy(F.lit(1)).orderBy("month")).cast("decimal(20,2)")
    return monthly.select("*", closing.alias("closing")).select(
        "month", (F.col("closing") - F.col("_net")).cast("decimal(20,2)").alias("opening"), "new_revenue", "expansion", "contraction", "churned", "closing"
    )


def plan_retention(dim_customer: DataFrame, as_of: str) -> DataFrame:
    """The share of stays on a plan that lasted 30, 90, 180 and 365 days.

    A stay is an unbroken run of versions with one plan, none of them cancelled;
    only stays that began long enough before ``as_of`` count.
    """
    in_order = Window.partitionBy("customer_id").orderBy(VALID_FROM)
    gone = F.col("status").eqNullSafe(CANCELLED)
    same = F.col("plan").eqNullSafe(F.lag("plan").over(in_order)) & ~F.lag(gone, 1, True).over(in_order)
    versions = dim_customer.select("customer_id", "plan", VALID_FROM, VALID_TO, gone.alias("_gone"), F.when(same, 0).otherwise(1).alias("_new"))
    numbered = versions.select("*", F.sum("_new").over(in_order).alias("_stay")).where(~F.col("_gone"))
    stays = numbered.groupBy("customer_id", "_stay", "plan").agg(
        F.min(VALID_FROM).cast("date").alias("start"), F.max_by(VALID_TO, VALID_FROM).cast("date").alias("end")
    )
    due = F.date_add("start", F.col("days"))
    counted = stays.select("*", F.explode(F.array(*map(F.lit, STAY_DAYS))).alias("days")).where(due <= as_of_date(as_of))
    kept = F.count_if(F.col("end").isNull() | (F.col("end") >= due))
    out = counted.groupBy("plan", "days").agg(F.count("*").alias("n_stays"), kept.alias("n_retained"))
    return out.select("*", (F.col("n_retained") / F.col("n_stays")).cast("double").alias("retention"))


def customer_accounts(
    dim_customer: DataFrame, purchases: DataFrame, subscriptions: DataFrame, invoices: DataFrame,
    payment_methods: DataFrame, events: DataFrame, tickets: DataFrame,
) -> DataFrame:
    """One overview for each current customer, from the staging models of all tables.

    Each table is summed by customer before it is joined, so a very active
    customer costs no more than others.  Repeated purchases and events count once.
    """
    by_customer = lambda df, *sums: df.groupBy("customer_id").agg(*sums)
    owed = outstanding_revenue(F.col("status"), F.col("amount"))
    parts = [
        by_customer(purchases.dropDuplicates(["purchase_id"]), F.sum("amount").alias("purchase_total")),
        by_customer(invoices, F.sum(owed).alias("outstanding")),
        by_customer(subscriptions, F.count_if(F.col("status") == "active").alias("active_subscriptions")),
        by_customer(payment_methods, F.max(F.col("is_default_method") & F.col("is_valid")).alias("has_valid_default")),
        by_customer(events.dropDuplicates(["event_id"]), F.sum(F.when(F.col("event_category") == "count", F.col("quantity"))).alias("api_calls"),
                    F.max("recorded_at").alias("last_event_at")),
        by_customer(tickets, F.count_if(~F.col("is_resolved")).alias("open_tickets")),
    ]
    out = current_versions(dim_customer).select("customer_id", "full_name", "plan", "status")
    for part in parts:
        out = out.join(part, "customer_id", "left")
    filled = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return out.select(
        "customer_id", "full_name", "plan", "status", filled("purchase_total", "decimal(20,2)"), filled("outstanding", "decimal(20,2)"),
        filled("active_subscriptions", "bigint"), F.coalesce("has_valid_default", F.lit(False)).alias("has_valid_default"),
        filled("api_calls", "decimal(22,2)"), "last_event_at", filled("open_tickets", "bigint"),
    )


def billing_reconciliation(subscriptions: DataFrame, invoices: DataFrame, as_of: str) -> DataFrame:
    """Months before ``as_of`` in which a customer was invoiced another amount than the subscriptions in force call for.

    A subscription is owed for each month on whose first day it is in force.

    Only the months in which a subscription begins or ends to be owed, or an invoice
    is due, are summed; what is owed then holds until the next of them.  A month
    gets a row of its own only after the sums are known.
    """
    end = F.least(F.coalesce(F.col("end_date"), as_of_date(as_of)), as_of_date(as_of))
    month_from = lambda d: F.when(d == F.trunc(d, "month"), d).otherwise(F.add_months(F.trunc(d, "month"), 1))
    # The first month owed, and the one after the last that began before the end.
    first, until = month_from(F.col("start_date")), F.least(month_from(end), F.trunc(as_of_date(as_of), "month"))
    change = lambda month, sign: F.struct(month.alias("month"), F.lit(sign).alias("s"), (F.col("plan_price") * sign).cast("decimal(10,2)").alias("subscribed"))
    owed = subscriptions.where(first < until).select("customer_id", F.inline(F.array(change(first, 1), change(until, -1))))
    owed = owed.select("*", F.lit(None).alias("invoiced"), F.lit(0).alias("i"))
    billed = invoices.where(F.add_months(_month("due_date"), 1) <= as_of_date(as_of)).select(
        "customer_id", _month("due_date").alias("month"), F.lit(0).alias("s"), F.lit(None).alias("subscribed"), F.col("amount").alias("invoiced"), F.lit(1).alias("i"))
    changes = owed.unionByName(billed).where(F.col("customer_id").isNotNull()).groupBy("customer_id", "month").agg(
        F.sum("s").alias("s"), _sum("subscribed").alias("subscribed"), F.sum("i").cast("bigint").alias("n_invoices"), _sum("invoiced").alias("invoiced"))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    so_far = changes.select(
        "customer_id", "month", F.sum("s").over(in_order).cast("bigint").alias("n_subscriptions"), F.sum("subscribed").over(in_order).cast("decimal(20,2)").alias("subscribed"),
        "n_invoices", "invoiced", F.lead("month").over(in_order).alias("next"))
    # Months without a change owe the same and have no invoices.
    months = F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))
    lasts = (F.col("subscribed") != 0) & F.col("next").isNotNull()
    each = so_far.withColumn("owed", F.explode(F.when(lasts, months).otherwise(F.array("month"))))
    here = F.col("owed") == F.col("month")
    only_here = lambda c: F.when(here, F.col(c)).otherwise(0).cast(so_far.schema[c].dataType).alias(c)
    sums = each.select("customer_id", F.col("owed").alias("month"), "n_subscriptions", "subscribed", only_here("n_invoices"), only_here("invoiced"))
    difference = (F.col("invoiced") - F.col("subscribed")).cast("decimal(21,2)")
    return sums.where(F.col("invoiced") != F.col("subscribed")).select("*", difference.alias("difference"))


def ticket_resolution_times(versions: DataFrame) -> DataFrame:
    """How long tickets take until they are resolved for good, by month of opening and priority.

    ``versions`` are those of the ticket dimension.  A ticket that is opened again waits anew; going
    from resolved to closed changes nothing.  Tickets without an opening time are left out.
    """
    unresolved = F.max(F.when(~F.col("is_resolved"), F.col(VALID_FROM))).over(Window.partitionBy("ticket_id"))
    seen = versions.select("ticket_id", "created_at", "priority", "is_resolved", VALID_FROM, VALID_TO, unresolved.alias("_last"))
    since = F.min(F.when(F.col("_last").isNull() | (F.col(VALID_FROM) > F.col("_last")), F.col(VALID_FROM)))
    now = F.col(VALID_TO).isNull()
    tickets = seen.groupBy("ticket_id").agg(
        F.max(F.when(now, F.struct("created_at", "priority"))).alias("t"), since.alias("resolved_at")
    ).where(F.col("t.created_at").isNotNull())
    # The times have no zone, so their difference must not depend on that of the session.
    waited = (F.col("resolved_at") - F.col("created_at")).cast("interval second").cast("decimal(18,0)").cast("double") / 3600
    hours = tickets.select("t.*", "resolved_at").select(_month("created_at").alias("month"), "priority", waited.alias("hours"))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY hours)").cast("double")
    return hours.groupBy("month", "priority").agg(
        F.count("*").alias("n_tickets"), F.count("hours").alias("n_resolved"), share(0.5).alias("median_hours"), share(0.9).alias("p90_hours")
    )
