"""Streaming merges of RAW change logs into current state.

The stream reads the manifest of committed loads, one short row per load; the
checkpoint records which loads were consumed.  Every micro-batch reads its loads
whole, however many files they have, and applies them in ``foreachBatch``:

* upsert tables: the newest committed state version below the micro-batch id
  is merged with the loads (all their load batches, in order) and written as
  version ``v=<id>``; a replayed micro-batch rewrites the same version from the
  same input.
* insert-only tables: only the rows whose key is new are written, as version
  ``v=<id>``; the table is the union of all versions.

Loads must arrive in the order of their ``_loaded_at``.  One that is not later
than those applied stops the stream with an error, and nothing is dropped.  A
micro-batch without rows writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronoledger.operators.merge import BATCH, merge_insert_only, merge_upsert
from chronoledger.sources.loads import MANIFEST_SCHEMA, manifest_path, read_loads
from chronoledger.sources.versions import (
    latest_below,
    read_version,
    read_versions_below,
    write_version,
)
from chronoledger.specs import TableSpec

APPLIED = "_applied"


def load_stream(spark: SparkSession, log_root: str, max_loads_per_trigger: int | None = None) -> DataFrame:
    """The committed loads below ``log_root`` as a stream."""
    reader = spark.readStream.schema(MANIFEST_SCHEMA)
    if max_loads_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_loads_per_trigger)
    return reader.parquet(manifest_path(log_root))


def _loaded_changes(loads: DataFrame, batch_id: int, log_root: str, state_root: str, spec: TableSpec) -> DataFrame | None:
    """All rows of the micro-batch's loads; None without rows."""
    spark = loads.sparkSession
    changes = read_loads(spark, log_root, spec.raw_table, [r.folder for r in loads.select("folder").collect()])
    if changes is None:
        return None
    first, last = changes.agg(F.min(BATCH), F.max(BATCH)).first()
    if first is None:
        return None
    applied_root = os.path.join(state_root, APPLIED)
    before = latest_below(spark, applied_root, batch_id)
    if before is not None:
        applied = read_version(spark, applied_root, before).first()["_last_batch"]
        if first <= applied:
            raise ValueError(f"a load of {spec.name} from {first} arrived after that of {applied} was applied")
    write_version(spark.createDataFrame([(last,)], "_last_batch timestamp_ntz"), applied_root, batch_id)
    return changes


def apply_upsert_batch(changes: DataFrame, batch_id: int, state_root: str, spec: TableSpec, guard_stale: bool = False) -> None:
    """Merge whole loads into the newest state below ``batch_id`` and publish ``v=<batch_id>``."""
    spark = changes.sparkSession
    prev = latest_below(spark, state_root, batch_id)
    target = read_version(spark, state_root, prev) if prev is not None else None
    write_version(merge_upsert(target, changes, spec, guard_stale=guard_stale), state_root, batch_id)


def apply_insert_batch(changes: DataFrame, batch_id: int, state_root: str, spec: TableSpec, dedupe: bool = False) -> None:
    """Write the rows of whole loads whose key is new as ``v=<batch_id>``."""
    existing = read_versions_below(changes.sparkSession, state_root, batch_id)
    write_version(merge_insert_only(existing, changes, spec, dedupe=dedupe), state_root, batch_id)


def start_stream_merge(
    loads: DataFrame,
    log_root: str,
    state_root: str,
    checkpoint: str,
    spec: TableSpec,
    available_now: bool = True,
    **options,
) -> StreamingQuery:
    """Start merging the loads of one table below ``log_root`` into the versioned state at ``state_root``."""
    apply = apply_upsert_batch if spec.is_upsert else apply_insert_batch

    def handler(df: DataFrame, batch_id: int) -> None:
        changes = _loaded_changes(df, batch_id, log_root, state_root, spec)
        if changes is not None:
            apply(changes, batch_id, state_root, spec, **options)

    writer = loads.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_state(spark: SparkSession, state_root: str, spec: TableSpec) -> DataFrame | None:
    """The current state: the newest version (upserts) or all versions (insert-only)."""
    if spec.is_upsert:
        v = latest_below(spark, state_root)
        return None if v is None else read_version(spark, state_root, v)
    return read_versions_below(spark, state_root)
