"""The warehouse as one lazily built chain of DataFrames.

:class:`Warehouse` reads the RAW change logs of a table folder and derives
every layer from them: current state (all batches merged in order), history
(snapshotted after every batch), staging models, dimensions and facts.  Each
layer is a plan, built once per instance and shared by the layers above it;
nothing runs until a caller acts on a result, but for the customer dimension,
which is stored before facts are joined to it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.operators.history import history_from_log
from chronoledger.operators.merge import BATCH, merge_insert_only, merge_upsert
from chronoledger.plans import marts, staging
from chronoledger.sources.tables import read_raw_log, read_table, tasks_for
from chronoledger.sources.workspace import published
from chronoledger.specs import (
    ALL_SPECS,
    BILLING_INVOICES,
    CUSTOMERS,
    PAYMENT_METHODS,
    PURCHASES,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    USAGE_EVENTS,
    TableSpec,
)

DEFAULT_AS_OF = "2025-01-01"
DEFAULT_RUN_TS = "2025-01-01 02:00:00"


class Warehouse:
    """All layers of the warehouse over the RAW logs in ``root``.

    ``as_of`` pins "today" for ages and open periods; ``run_ts`` is the run's
    start time, used for marks and open timeline spans.  With ``loaded_before``,
    the RAW logs end before that time, as they did then.
    """

    def __init__(
        self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, run_ts: str = DEFAULT_RUN_TS, loaded_before: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.run_ts = run_ts
        self.loaded_before = loaded_before

    def raw(self, spec: TableSpec) -> DataFrame:
        log = read_raw_log(self.spark, self.root, spec)
        return log if self.loaded_before is None else log.where(F.col(BATCH) < F.lit(self.loaded_before).cast("timestamp_ntz"))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def _n_rows(self) -> dict[str, int]:
        """Rows of each RAW log, which Parquet keeps in its footers."""
        return {spec.name: read_raw_log(self.spark, self.root, spec).count() for spec in ALL_SPECS}

    def tasks(self, spec: TableSpec) -> int:
        """How many tasks share the keys of a table, so that each holds a bounded number of rows."""
        return tasks_for(self._n_rows[spec.name])

    def changes(self, spec: TableSpec) -> DataFrame:
        """The RAW log with all changes of a key in one task: merging and snapshotting them shuffles nothing more,
        and a state and a history in one query share the shuffle."""
        tasks = self.tasks(spec)
        # Spark itself cuts up a log that is small enough for one task.
        return self.raw(spec).repartition(*([tasks] if tasks > 1 else []), spec.key)

    # -- current state -------------------------------------------------------
    def state(self, spec: TableSpec, guard_stale: bool = False, dedupe: bool = False) -> DataFrame:
        if spec.is_upsert:
            return merge_upsert(None, self.changes(spec), spec, guard_stale=guard_stale)
        return merge_insert_only(None, self.changes(spec), spec, dedupe=dedupe)

    @cached_property
    def customers_state(self) -> DataFrame:
        return self.state(CUSTOMERS)

    @cached_property
    def subscriptions_state(self) -> DataFrame:
        return self.state(SUBSCRIPTIONS)

    @cached_property
    def purchases_state(self) -> DataFrame:
        return self.state(PURCHASES)

    @cached_property
    def invoices_state(self) -> DataFrame:
        return self.state(BILLING_INVOICES)

    @cached_property
    def payment_methods_state(self) -> DataFrame:
        return self.state(PAYMENT_METHODS)

    @cached_property
    def usage_events_state(self) -> DataFrame:
        return self.state(USAGE_EVENTS)

    @cached_property
    def support_tickets_state(self) -> DataFrame:
        return self.state(SUPPORT_TICKETS)

    # -- history -------------------------------------------------------------
    def history(self, spec: TableSpec) -> DataFrame:
        return history_from_log(self.changes(spec), spec)

    @cached_property
    def customers_history(self) -> DataFrame:
        return self.history(CUSTOMERS)

    @cached_property
    def subscriptions_history(self) -> DataFrame:
        return self.history(SUBSCRIPTIONS)

    @cached_property
    def payment_methods_history(self) -> DataFrame:
        return self.history(PAYMENT_METHODS)

    @cached_property
    def support_tickets_history(self) -> DataFrame:
        return self.history(SUPPORT_TICKETS)

    # -- staging -------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customers_state, self.as_of)

    @cached_property
    def stg_purchases(self) -> DataFrame:
        return staging.stg_purchases(self.purchases_state)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(self.subscriptions_state)

    @cached_property
    def stg_billing_invoices(self) -> DataFrame:
        return staging.stg_billing_invoices(self.invoices_state, self.as_of)

    @cached_property
    def stg_payment_methods(self) -> DataFrame:
        return staging.stg_payment_methods(self.payment_methods_state, self.as_of)

    @cached_property
    def stg_usage_events(self) -> DataFrame:
        return staging.stg_usage_events(self.usage_events_state)

    @cached_property
    def stg_support_tickets(self) -> DataFrame:
        return staging.stg_support_tickets(self.support_tickets_state, self.as_of)

    # -- marts ---------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.customers_history, self.as_of)

    @cached_property
    def dim_customer_table(self) -> DataFrame:
        """The customer dimension as a stored table, for joins: next to a scan of its own,
        Spark can split the facts of a very active customer over several tasks."""
        return published(self.dim_customer, self.root, "dim_customer")

    @cached_property
    def dim_subscription(self) -> DataFrame:
        return marts.dim_subscription(self.subscriptions_history, self.as_of)

    @cached_property
    def dim_support_ticket(self) -> DataFrame:
        return marts.dim_support_ticket(self.support_tickets_history, self.dim_customer_table, self.as_of)

    @cached_property
    def fct_purchases(self) -> DataFrame:
        return marts.fct_purchases(self.stg_purchases, self.dim_customer_table)

    @cached_property
    def fct_billing_invoices(self) -> DataFrame:
        return marts.fct_billing_invoices(self.stg_billing_invoices, self.dim_customer_table)

    @cached_property
    def fct_billing_invoices_true_pit(self) -> DataFrame:
        return marts.fct_billing_invoices(self.stg_billing_invoices, self.dim_customer_table, current_only=False)

    @cached_property
    def fct_usage_events(self) -> DataFrame:
        return marts.fct_usage_events(self.stg_usage_events, self.dim_customer_table)
