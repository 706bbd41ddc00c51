"""Runs of landed change files, applied one after another.

Each run continues from the states and histories that the last one published,
so its cost follows its own files:

1. files not seen before are loaded into the RAW logs (:mod:`chronoledger.sources.landing`);
2. for each run and table, the changed keys' parts of the state are merged and
   their open history versions updated; closed versions are never rewritten;
3. states, histories and a line of the ledger for each table are published at once;
4. after the last run the marts are rebuilt, checked and published together.

All files of one table that landed on the same day are one batch.  A job that
breaks off leaves the last published run; the next call goes on from there and
takes no file twice.  A file that belongs to a run already applied, or to an
earlier one, stops the job before anything is loaded;
:mod:`chronoledger.streaming.landed_stream` takes files in any order.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.operators.history import VALID_TO, scd2_snapshot
from chronoledger.operators.merge import BATCH, DW_UPDATED_AT, merge_insert_only, merge_upsert
from chronoledger.plans import marts, staging
from chronoledger.plans.checks import CheckSuite
from chronoledger.plans.warehouse import Warehouse
from chronoledger.sources.landing import LANDED_FILES, LOADED_FILES, REPORT, load_change_files
from chronoledger.sources.loads import read_loads
from chronoledger.sources.publication import SETTLED, Entry, Store, n_rows, part_of
from chronoledger.sources.tables import read_table, tasks_for
from chronoledger.sources.workspace import new_run_folder, store_of
from chronoledger.specs import ALL_SPECS, MONEY, QUANTITY, SPECS_BY_NAME, TableSpec

LEDGER = "run_ledger"
CHECKS = "check_results"
LEDGER_SCHEMA = (
    "run_date date, table_name string, n_files bigint, n_accepted bigint, n_rejected bigint, "
    "n_inserted bigint, n_updated bigint, n_state bigint, n_versions bigint"
)
RUN = "run"


def state_name(spec: TableSpec) -> str:
    return f"state_{spec.name}"


def history_name(spec: TableSpec) -> str:
    return f"history_{spec.name}"


def history_part(spec: TableSpec, store: Store):
    """Open versions lie with their key, closed ones apart."""
    return F.when(F.col(VALID_TO).isNull(), part_of(spec.key, store.parts)).otherwise(SETTLED)


def side_by_side(tasks: list) -> list:
    """Results of small Spark jobs that need not wait for each other."""
    with ThreadPoolExecutor(len(ALL_SPECS)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def start_store(store: Store, wh: Warehouse) -> None:
    """Publish the states and histories of a warehouse as the ones to continue from; earlier ones are replaced."""
    write = lambda spec: lambda: store.write_parts(state_name(spec), wh.state(spec), part_of(spec.key, store.parts))
    write_history = lambda spec: lambda: store.write_parts(history_name(spec), wh.history(spec), history_part(spec, store))
    entries = side_by_side([write(s) for s in ALL_SPECS] + [write_history(s) for s in ALL_SPECS if s.history])
    store.publish(added=sum(entries, []), dropped=[LEDGER, *map(state_name, ALL_SPECS), *map(history_name, ALL_SPECS)])


# -- one batch -----------------------------------------------------------------
def _apply_batch(store: Store, published: list[Entry], changes: DataFrame, spec: TableSpec, run: str) -> tuple[list[Entry], list[Entry], dict]:
    """Merge one run's changes of a table: folders that replace others, folders to add, and counts."""
    changes = changes.where(F.col(spec.key).isNotNull())
    part = part_of(spec.key, store.parts)
    touched = {r[0] for r in changes.select(part).distinct().collect()}
    counts = {"n_inserted": 0, "n_updated": 0, "n_versions": 0 if spec.history else None}
    if not touched:
        return [], [], counts
    held = lambda name: [e for e in published if e.name == name and e.part in touched]
    before = store.read(state_name(spec), entries=held(state_name(spec)))
    if not spec.is_upsert:
        added = store.write_parts(state_name(spec), merge_insert_only(before, changes, spec), part)
        return [], added, counts | {"n_inserted": n_rows(added)}

    replaced = store.write_parts(state_name(spec), merge_upsert(before, changes, spec), part)
    state = store.read(state_name(spec), entries=replaced)
    written = state.where(F.col(DW_UPDATED_AT) == F.lit(run).cast("timestamp_ntz")).count()
    counts["n_inserted"] = n_rows(replaced) - n_rows(held(state_name(spec)))
    counts["n_updated"] = written - counts["n_inserted"]
    if spec.history:
        opened = held(history_name(spec))
        live = state.where(spec.is_live) if spec.is_live else state
        snapshot = scd2_snapshot(store.read(history_name(spec), entries=opened), live, spec, run, invalidate_hard_deletes=False)
        versions = store.write_parts(history_name(spec), snapshot, history_part(spec, store))
        counts["n_versions"] = n_rows(versions) - n_rows(opened)
        replaced += versions
    return replaced, [], counts


# -- all pending runs ----------------------------------------------------------
def files_of_runs(files: DataFrame) -> DataFrame:
    """Landed files of known tables with the day of the run that landed them."""
    known = files.where(F.col("table_name").isin(*SPECS_BY_NAME))
    return known.select("path", "table_name", "body", F.col("landed_at").cast("date").cast("timestamp_ntz").alias(RUN))


def refuse_late_files(files: DataFrame, ledger: DataFrame) -> None:
    last = ledger.groupBy("table_name").agg(F.max("run_date").alias("last"))
    late = files.join(last, "table_name").where(F.col(RUN).cast("date") <= F.col("last")).select("path").first()
    if late:
        raise ValueError(f"{late.path} belongs to a run that is not later than those applied")


def apply_landed_runs(files: DataFrame, store: Store, raw_root: str, as_of: str | None = None, max_runs: int | None = None) -> DataFrame:
    """Apply the landed files that no earlier call took, run by run, to the states published in ``store``.

    ``files`` has ``path, table_name, landed_at, body``; those of unknown tables are
    left out.  Accepted records are added to the RAW logs below ``raw_root``, the
    others are kept there with their reason.  ``max_runs`` leaves later runs to
    another call.  Returns the ledger of all runs so far; without anything new,
    nothing is written.
    """
    spark = store.spark
    known = files_of_runs(files)
    loaded, ledger = read_loads(spark, raw_root, LOADED_FILES), store.read(LEDGER)
    new = known if loaded is None else known.join(loaded.select("path"), "path", "left_anti")
    if not new.select("path").isEmpty():
        if ledger is not None:
            refuse_late_files(new, ledger)
        load_change_files(new, raw_root, run_col=RUN)
        loaded = read_loads(spark, raw_root, LOADED_FILES)

    # A few rows a run: what was loaded, and by which load.
    of_load = lambda table: F.regexp_extract("_metadata.file_path", f"([^/]+)/{table}/[^/]+$", 1).alias("load")
    batches = []
    if loaded is not None:
        day = F.col(RUN).cast("date").alias("run_date")
        pending = loaded.select(day, "table_name", of_load(LOADED_FILES)).groupBy("run_date", "table_name").agg(
            F.count("*").alias("n_files"), F.collect_set("load").alias("loads"))
        pending = pending if ledger is None else pending.join(ledger, ["run_date", "table_name"], "left_anti")
        records = read_loads(spark, raw_root, REPORT).groupBy(day, "table_name").agg(
            F.count_if("accepted").alias("n_accepted"), F.count_if(~F.col("accepted")).alias("n_rejected"))
        batches = pending.join(records, ["run_date", "table_name"], "left").fillna(0).collect()

    runs = sorted({b.run_date for b in batches})[:max_runs]
    sizes = {s.name: n_rows(e for e in store.entries() if e.name == state_name(s)) for s in ALL_SPECS}
    for run_date in runs:
        published, run = store.entries(), f"{run_date} 00:00:00"
        mine = [b for b in batches if b.run_date == run_date]

        def apply(batch):
            spec = SPECS_BY_NAME[batch.table_name]
            changes = read_loads(spark, raw_root, spec.raw_table, batch.loads).where(F.col(BATCH) == F.lit(run).cast("timestamp_ntz"))
            return _apply_batch(store, published, changes, spec, run)

        replaced, added, lines = [], [], []
        for batch, (old, more, counts) in zip(mine, side_by_side([lambda b=b: apply(b) for b in mine])):
            replaced, added = replaced + old, added + more
            sizes[batch.table_name] += counts["n_inserted"]
            lines.append((run_date, batch.table_name, batch.n_files, batch.n_accepted, batch.n_rejected,
                          counts["n_inserted"], counts["n_updated"], sizes[batch.table_name], counts["n_versions"]))
        written = store.write(LEDGER, spark.createDataFrame(lines, LEDGER_SCHEMA).coalesce(1))
        store.publish(replaced, added + written)
    if runs:
        publish_checked_marts(store, as_of or str(runs[-1]))
    found = store.read(LEDGER)
    return spark.createDataFrame([], LEDGER_SCHEMA) if found is None else found


def current_rows(store: Store) -> DataFrame:
    """The published states of all tables in common columns: ``table_name, key, customer_id, cursor, status, value``."""
    parts = []
    for spec in ALL_SPECS:
        value = next((c.name for c in spec.columns if c.kind in (MONEY, QUANTITY)), None)
        status = F.col("status") if "status" in spec.column_names else F.lit(None)
        parts.append(store.read(state_name(spec)).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key"), "customer_id", F.col(spec.cursor).alias("cursor"),
            status.cast("string").alias("status"), (F.col(value) if value else F.lit(None)).cast("decimal(12,2)").alias("value")))
    return reduce(DataFrame.unionByName, parts)


# -- marts ---------------------------------------------------------------------
def publish_marts(store: Store, states: dict[str, DataFrame], histories: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """Build the six marts and publish them together; returns them read back, with the staging models."""
    models = {
        "stg_customers": staging.stg_customers(states["customers"], as_of),
        "stg_subscriptions": staging.stg_subscriptions(states["subscriptions"]),
        "stg_purchases": staging.stg_purchases(states["purchases"]),
        "stg_billing_invoices": staging.stg_billing_invoices(states["billing_invoices"], as_of),
        "stg_payment_methods": staging.stg_payment_methods(states["payment_methods"], as_of),
        "stg_usage_events": staging.stg_usage_events(states["usage_events"]),
        "stg_support_tickets": staging.stg_support_tickets(states["support_tickets"], as_of),
    }
    entries = store.write("dim_customer", marts.dim_customer(histories["customers"], as_of))
    customers = store.read("dim_customer", entries=entries)
    others = {
        "dim_subscription": marts.dim_subscription(histories["subscriptions"], as_of),
        "dim_support_ticket": marts.dim_support_ticket(histories["support_tickets"], customers, as_of),
        "fct_purchases": marts.fct_purchases(models["stg_purchases"], customers),
        "fct_billing_invoices": marts.fct_billing_invoices(models["stg_billing_invoices"], customers),
        "fct_usage_events": marts.fct_usage_events(models["stg_usage_events"], customers),
    }
    entries += sum(side_by_side([lambda n=n, m=m: store.write(n, m) for n, m in others.items()]), [])
    store.publish(entries)
    return models | {name: store.read(name, entries=entries) for name in ("dim_customer", *others)}


def publish_checked_marts(store: Store, as_of: str) -> DataFrame:
    """Rebuild the marts from the published states and histories, and publish the results of the declared checks."""
    models = publish_marts(
        store, {s.name: store.read(state_name(s)) for s in ALL_SPECS}, {s.name: store.read(history_name(s)) for s in ALL_SPECS if s.history}, as_of
    )
    checked = {*MARTS, *map(state_name, ALL_SPECS)}
    tasks = tasks_for(n_rows(e for e in store.entries() if e.name in checked))
    return store.replace({CHECKS: CheckSuite(models, tasks=tasks).suite()})[CHECKS]


def rows_changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``n_before, n_after`` and ``n_same``, the rows that both hold, repeats counted and NULL equal to NULL."""
    side = lambda df, old: df.select(F.struct(*after.columns).alias("row"), F.lit(old).alias("old"))
    alike = side(before, 1).unionAll(side(after, 0)).groupBy("row").agg(F.sum("old").alias("b"), F.sum(1 - F.col("old")).alias("a"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    return alike.agg(total(F.col("b"), "n_before"), total(F.col("a"), "n_after"), total(F.least("a", "b"), "n_same"))


MARTS = ("dim_customer", "dim_subscription", "dim_support_ticket", "fct_purchases", "fct_billing_invoices", "fct_usage_events")
LAST_PUBLICATION = "2024-12-01 00:00:00"


def publish_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts as of last month's logs, then those of today in their place; what changed in each."""
    store = store_of(spark, root)
    for loaded_before in (LAST_PUBLICATION, None):
        wh = Warehouse(spark, root, loaded_before=loaded_before)
        old = store.entries()
        publish_marts(store, {s.name: wh.state(s) for s in ALL_SPECS}, {s.name: wh.history(s) for s in ALL_SPECS if s.history}, wh.as_of)
    changes = [rows_changed(store.read(m, entries=old), store.read(m)).select(F.lit(m).alias("mart"), "*") for m in MARTS]
    removed, added = (F.col("n_before") - F.col("n_same")).alias("n_removed"), (F.col("n_after") - F.col("n_same")).alias("n_added")
    return reduce(DataFrame.unionAll, changes).select("*", removed, added)


def apply_landed_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after applying all landed files to the merged and snapshotted RAW logs in ``root``."""
    out = new_run_folder(spark, "landed-runs")
    store = Store(spark, os.path.join(out, "warehouse"))
    start_store(store, Warehouse(spark, root))
    return apply_landed_runs(read_table(spark, root, LANDED_FILES), store, os.path.join(out, "raw"))
