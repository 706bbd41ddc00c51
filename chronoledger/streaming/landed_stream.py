"""Landed files carried into the current state of all tables, as one stream.

Every micro-batch loads its files into the RAW logs and then merges what no
earlier one merged.  Files of one run may arrive in several triggers and in any
order: the parts of a state that hold changed keys are merged anew, from the
state before the stream and all changes that have landed for them since.  So the
state is always the one that whole runs give, applied by date.

Loads, states and the list of merged loads are published as wholes, hence a
stream that stops at any point goes on without losing or repeating a record.
:func:`settle` makes the present state the one to start from, which keeps the
changes to be merged again few; after it, files of settled runs are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronoledger.operators.merge import merge_insert_only, merge_upsert
from chronoledger.plans.landed_runs import RUN, files_of_runs, refuse_late_files, side_by_side, state_name
from chronoledger.plans.warehouse import Warehouse
from chronoledger.sources.landing import LOADED_FILES, load_change_files
from chronoledger.sources.loads import committed_loads, read_loads
from chronoledger.sources.publication import Entry, Store, part_of
from chronoledger.specs import ALL_SPECS, TableSpec

MERGED, SETTLED_LOADS = "merged_loads", "settled_loads"
LOADS_SCHEMA = "folder string"


def _base_name(spec: TableSpec) -> str:
    return f"base_{spec.name}"


def _as_base(entries: list[Entry]) -> list[Entry]:
    """The folders of the states, published as the ones to start from; nothing is copied."""
    names = {state_name(s): _base_name(s) for s in ALL_SPECS}
    return [e._replace(name=names[e.name]) for e in entries if e.name in names]


def start_states(store: Store, wh: Warehouse) -> None:
    """Publish the merged states of a warehouse as those that the stream starts from; earlier ones are replaced."""
    write = lambda spec: lambda: store.write_parts(state_name(spec), wh.state(spec), part_of(spec.key, store.parts))
    entries = sum(side_by_side([write(s) for s in ALL_SPECS]), [])
    names = [f(s) for s in ALL_SPECS for f in (state_name, _base_name)]
    store.publish(added=entries + _as_base(entries), dropped=[MERGED, SETTLED_LOADS, *names])


def _folders(store: Store, name: str) -> set[str]:
    found = store.read(name)
    return set() if found is None else {r.folder for r in found.collect()}


def _merged_parts(store: Store, published: list[Entry], raw_root: str, new: list[str], since: list[str], spec: TableSpec) -> list[Entry]:
    part = part_of(spec.key, store.parts)
    read = lambda loads: read_loads(store.spark, raw_root, spec.raw_table, loads).where(F.col(spec.key).isNotNull())
    touched = {r[0] for r in read(new).select(part).distinct().collect()}
    if not touched:
        return []
    held = [e for e in published if e.name == _base_name(spec) and e.part in touched]
    base, changes = store.read(_base_name(spec), entries=held), read(since).where(part.isin(touched))
    if spec.is_upsert:
        return store.write_parts(state_name(spec), merge_upsert(base, changes, spec), part)
    # Rows from before the stream stay in their folders.
    return [e._replace(name=state_name(spec)) for e in held] + store.write_parts(state_name(spec), merge_insert_only(base, changes, spec), part)


def merge_new_loads(store: Store, raw_root: str) -> None:
    """Bring the states up to date with all loads below ``raw_root``; without new ones nothing is written."""
    loads, merged = list(committed_loads(store.spark, raw_root).values()), _folders(store, MERGED)
    new = [f for f in loads if f not in merged]
    if not new:
        return
    settled = _folders(store, SETTLED_LOADS)
    since, published = [f for f in loads if f not in settled], store.entries()
    tasks = [lambda s=s: _merged_parts(store, published, raw_root, new, since, s) for s in ALL_SPECS]
    done = store.write(MERGED, store.spark.createDataFrame([(f,) for f in new], LOADS_SCHEMA).coalesce(1))
    store.publish(replaced=sum(side_by_side(tasks), []), added=done)


def settle(store: Store) -> None:
    """Start from the present states from now on."""
    merged = store.read(MERGED)
    if merged is not None:
        states = [e for e in store.entries() if e.name in map(state_name, ALL_SPECS)]
        store.publish(store.write(SETTLED_LOADS, merged.coalesce(1)), added=_as_base(states), dropped=map(_base_name, ALL_SPECS))


def start_landed_stream(files: DataFrame, store: Store, raw_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start carrying a stream of landed files (``path, table_name, landed_at, body``) into the states in ``store``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = files_of_runs(batch)
        if not known.isEmpty():
            settled = _folders(store, SETTLED_LOADS)
            if settled:
                done = read_loads(store.spark, raw_root, LOADED_FILES, sorted(settled))
                late = known.join(read_loads(store.spark, raw_root, LOADED_FILES).select("path"), "path", "left_anti")
                refuse_late_files(late, done.select("table_name", F.col(RUN).cast("date").alias("run_date")))
            load_change_files(known, raw_root, run_col=RUN)
        merge_new_loads(store, raw_root)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
