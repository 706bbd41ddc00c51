"""The declared data checks of the staging models and marts.

Every model's key is checked ``unique`` and ``not_null``; a few more columns
are checked ``not_null``, ``accepted_values`` (on cleaned values, NULL passes)
or ``relationships`` (to any version of ``dim_customer``): 45 checks in all.

Values are counted in two relations, which all checks read: those of the keys
(:func:`key_counts`), nearly as many as rows, and those of the other checked
columns (:func:`column_value_counts`), mostly few.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.operators.quality import check_scd2_overlap, column_value_counts, key_counts
from chronoledger.plans.warehouse import Warehouse
from chronoledger.specs import ALL_SPECS

PLANS = ("free", "basic", "premium", "enterprise")
CUSTOMER_STATUSES = ("active", "cancelled", "suspended")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "expired")
INVOICE_STATUSES = ("pending", "paid", "overdue", "refunded")
PAYMENT_TYPES = ("credit_card", "paypal", "bank_transfer")
PRIORITIES = ("low", "medium", "high", "critical")
TICKET_STATUSES = ("open", "in_progress", "resolved", "closed")


@dataclass(frozen=True)
class ModelChecks:
    model: str
    key: str
    not_null: tuple[str, ...] = ()
    accepted: dict = field(default_factory=dict)
    relationships: tuple[str, ...] = ()

    @property
    def not_null_columns(self) -> tuple[str, ...]:
        return (self.key,) + self.not_null

    @property
    def profiled(self) -> list[str]:
        """The checked columns other than the key."""
        cols = [*self.not_null, *self.accepted, *self.relationships]
        return [c for c in dict.fromkeys(cols) if c != self.key]


DECLARED = (
    ModelChecks("stg_customers", "customer_id", accepted={"plan": PLANS, "status": CUSTOMER_STATUSES}),
    ModelChecks("stg_subscriptions", "subscription_id", accepted={"plan_type": PLANS, "status": SUBSCRIPTION_STATUSES}),
    ModelChecks("stg_purchases", "purchase_id", not_null=("amount",)),
    ModelChecks("stg_billing_invoices", "invoice_id", accepted={"status": INVOICE_STATUSES}),
    ModelChecks("stg_payment_methods", "payment_method_id", accepted={"type": PAYMENT_TYPES}),
    ModelChecks("stg_usage_events", "event_id"),
    ModelChecks("stg_support_tickets", "ticket_id", accepted={"priority": PRIORITIES, "status": TICKET_STATUSES}),
    ModelChecks("dim_customer", "customer_sk", not_null=("customer_id",), accepted={"plan": PLANS}),
    ModelChecks("dim_subscription", "subscription_sk", accepted={"plan_type": PLANS}, relationships=("customer_id",)),
    ModelChecks(
        "dim_support_ticket",
        "ticket_sk",
        accepted={"priority": PRIORITIES, "status": TICKET_STATUSES},
        relationships=("customer_id",),
    ),
    ModelChecks("fct_purchases", "purchase_id", relationships=("customer_id",)),
    ModelChecks("fct_billing_invoices", "invoice_id", accepted={"payment_status": INVOICE_STATUSES}, relationships=("customer_id",)),
    ModelChecks("fct_usage_events", "event_id"),
)

# The parent of every relationship check: customer ids of any dim_customer version.
PARENT_MODEL, PARENT_COLUMN = "dim_customer", "customer_id"


def _lit_model(mc: ModelChecks):
    return F.lit(mc.model).alias("model")


class CheckSuite:
    """Violations of the declared checks over a set of model DataFrames.

    ``tasks`` share the keys of all models; let their number grow with the rows.
    """

    def __init__(self, models: dict[str, DataFrame], declared=DECLARED, tasks: int = 1):
        self.models = models
        self.declared = declared
        self.tasks = tasks

    def parents(self) -> DataFrame:
        return self.models[PARENT_MODEL].select(F.col(PARENT_COLUMN).cast("string").alias("value")).distinct()

    @cached_property
    def keys(self) -> DataFrame:
        """The key values of every model in one relation: ``model, column_name, value, n``."""
        return key_counts({(mc.model, mc.key): self.models[mc.model] for mc in self.declared}, self.tasks)

    @cached_property
    def others(self) -> DataFrame:
        """The values of every other checked column, in the same form."""
        parts = [column_value_counts(self.models[mc.model], mc.profiled).select(_lit_model(mc), "*") for mc in self.declared if mc.profiled]
        return reduce(DataFrame.unionByName, parts)

    @property
    def profiles(self) -> DataFrame:
        return self.keys.unionByName(self.others)

    @staticmethod
    def _is(pairs) -> Column:
        """The profile rows of the given (model, column) pairs."""
        conds = [(F.col("model") == F.lit(m)) & (F.col("column_name") == F.lit(c)) for m, c in pairs]
        return reduce(lambda x, y: x | y, conds) if conds else F.lit(False)

    def unique(self) -> DataFrame:
        return self.keys.where(F.col("value").isNotNull() & (F.col("n") > 1))

    def not_null(self) -> DataFrame:
        cols = [(mc.model, c) for mc in self.declared for c in mc.not_null_columns]
        return self.profiles.where(self._is(cols) & F.col("value").isNull()).select("model", "column_name", "n")

    def _not_accepted(self) -> Column:
        """Whether a profile row holds a value outside its column's list."""
        conds = [
            self._is([(mc.model, col)]) & ~F.col("value").isin(*values)
            for mc in self.declared
            for col, values in mc.accepted.items()
        ]
        return F.col("value").isNotNull() & reduce(lambda x, y: x | y, conds)

    def accepted_values(self) -> DataFrame:
        return self.others.where(self._not_accepted())

    def relationships(self) -> DataFrame:
        cols = [(mc.model, c) for mc in self.declared for c in mc.relationships]
        children = self.others.where(self._is(cols) & F.col("value").isNotNull())
        return children.join(self.parents(), "value", "left_anti").select("model", "column_name", "value", "n")

    def suite(self) -> DataFrame:
        """One row per declared check: ``model, column_name, check_name, failures, passed``."""
        declared_rows = []
        for mc in self.declared:
            declared_rows.append((mc.model, mc.key, "unique"))
            declared_rows.extend((mc.model, c, "not_null") for c in mc.not_null_columns)
            declared_rows.extend((mc.model, c, "accepted_values") for c in mc.accepted)
            declared_rows.extend((mc.model, c, "relationships") for c in mc.relationships)
        spark = next(iter(self.models.values())).sparkSession
        # The 45 declared checks: a fixed, tiny list, joined by value to the failures.
        checks = spark.createDataFrame(declared_rows, "model string, column_name string, check_name string")
        # All kinds but relationships come from one pass over the profile; the join below keeps those declared.
        value, n = F.col("value"), F.col("n")
        counts = {
            "unique": F.count_if(value.isNotNull() & (n > 1)),
            "not_null": F.sum(F.when(value.isNull(), n)),
            "accepted_values": F.count_if(self._not_accepted()),
        }
        counted = self.profiles.groupBy("model", "column_name").agg(*(c.cast("bigint").alias(name) for name, c in counts.items()))
        missing = self.relationships().groupBy("model", "column_name").agg(F.sum("n").alias("failures")).withColumn("check_name", F.lit("relationships"))
        failures = counted.unpivot(["model", "column_name"], list(counts), "check_name", "failures").unionByName(missing)
        out = checks.join(F.broadcast(failures), ["model", "column_name", "check_name"], "left")
        fails = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
        return out.select("model", "column_name", "check_name", fails.alias("failures"), (fails == 0).alias("passed"))


def warehouse_models(wh: Warehouse) -> dict[str, DataFrame]:
    return {mc.model: getattr(wh, mc.model) for mc in DECLARED}


def _suite(spark: SparkSession, root: str) -> CheckSuite:
    wh = Warehouse(spark, root)
    # The rows of a log are checked in its staging model and again in its mart.
    return CheckSuite(warehouse_models(wh), tasks=2 * sum(map(wh.tasks, ALL_SPECS)))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated key values of every staging model and mart, with counts."""
    return _suite(spark, root).unique()


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """For each failing not-NULL check, how many rows hold NULL."""
    return _suite(spark, root).not_null()


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each checked column's allowed list, with row counts."""
    return _suite(spark, root).accepted_values()


def check_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids in marts that match no customer in the dimension."""
    return _suite(spark, root).relationships()


def check_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """All 45 declared checks with their failure counts and pass flags."""
    return _suite(spark, root).suite()


def check_scd2_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions whose validity ranges overlap another version of the same customer."""
    return check_scd2_overlap(Warehouse(spark, root).dim_customer, "customer_id", "customer_sk")
