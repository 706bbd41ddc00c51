"""Merges of change logs into current state.

A change log holds one row per extracted change; the rows of one load run share
a batch column (``_loaded_at``).  Batches are applied in ascending order, each as
one merge:

* upsert tables keep, per key and batch, one winning change (latest parsed cursor,
  NULL last, then the largest remaining columns as text).  The first winner of a
  key inserts it; a later winner of change type ``UPSERT`` overwrites the
  updatable columns, NULLs included; other change types change nothing.
* insert-only tables insert the rows of a key's first batch, repeats included;
  existing rows never change.

Applying batches one after another is a left fold, but every step only ever
*replaces* the updatable columns wholesale, so the fold has a closed form: the
first winner of each key supplies the kept columns and the last ``UPSERT``
winner (or the first winner) supplies the updatable ones.  The operators below
compute that closed form with two hash aggregates -- per (key, batch), then per
key -- so any number of whole batches is applied in one pass.  Both aggregates
combine map-side before their shuffle, so a key holding a large share of the
rows never lands whole in one task: after the first level it has at most one
row per batch.  A log that is already partitioned by key isn't shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.functions.expressions import OPEN_END_TS, typed_value
from chronoledger.specs import UPSERT, TableSpec

BATCH = "_loaded_at"
CHANGE_TYPE = "_change_type"
DW_UPDATED_AT = "_dw_updated_at"

_ORDER = "_o"
_WIN = "_w"


def typed_changes(log: DataFrame, spec: TableSpec, batch_col: str = BATCH) -> DataFrame:
    """RAW change rows with every column typed (unparseable dates and times become NULL)."""
    cols = [typed_value(c).alias(c.name) for c in spec.columns]
    return log.select(*cols, F.col(CHANGE_TYPE), F.col(batch_col).alias(BATCH))


def safe_cast(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """RAW text to typed columns; unparseable dates and times become NULL and the row stays."""
    others = [c for c in raw.columns if c not in spec.column_names]
    return raw.select(*[typed_value(c).alias(c.name) for c in spec.columns], *others)


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Current-state columns in declared order and type; omitted audit columns take their default."""
    cols = [F.col(c.name).cast(c.typed) if c.name in df.columns else F.lit(None).cast(c.typed).alias(c.name) for c in spec.columns]
    dw = F.col(DW_UPDATED_AT) if DW_UPDATED_AT in df.columns else F.lit(None).cast("timestamp_ntz")
    extras = [
        (F.col(n) if n in df.columns else F.expr(d)).cast(t).alias(n) for n, t, d in spec.state_extras
    ]
    return df.select(*cols, dw.cast("timestamp_ntz").alias(DW_UPDATED_AT), *extras)


def _tie_break_struct(spec: TableSpec) -> Column:
    """Ordering of competing changes of one key in one batch.

    Latest parsed cursor first (NULL lowest); remaining ties go to the row whose
    other columns, each as text, compared by code point in table order with NULL
    lowest, are largest.  Spark compares strings by UTF-8 bytes, which is code
    point order, and orders NULL struct fields first.
    """
    cursor = typed_value(spec.col(spec.cursor))
    texts = [F.col(c).cast("string").alias(c) for c in [*spec.column_names, CHANGE_TYPE] if c != spec.key]
    return F.struct(cursor.alias(_ORDER), *texts)


def batch_winners(log: DataFrame, spec: TableSpec, batch_col: str = BATCH) -> DataFrame:
    """The winning change of every key in every batch: one row per (key, batch).

    Columns: the typed table columns, ``_change_type`` and ``_loaded_at``.  The texts
    that order the changes give the winner's values too, so each is shuffled once.
    """
    ranked = log.select(F.col(spec.key), F.col(batch_col).alias(BATCH), _tie_break_struct(spec).alias(_WIN))
    best = ranked.groupBy(spec.key, BATCH).agg(F.max(_WIN).alias(_WIN))
    return best.select(
        spec.key,
        *[typed_value(c, F.col(f"{_WIN}.{c.name}").cast(c.raw)).alias(c.name) for c in spec.columns if c.name != spec.key],
        F.col(f"{_WIN}.{CHANGE_TYPE}").alias(CHANGE_TYPE),
        BATCH,
    )


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column | str]) -> DataFrame:
    """The row with the largest ``order`` per key (ties: largest remaining columns).

    Computed as a ``max`` over a struct, i.e. a hash aggregate with map-side
    combining, instead of a window that would pull each key whole into one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order_cols)]).alias(_ORDER),
        *[F.col(c) for c in others],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias(_WIN))
    return best.select(*keys, *[F.col(f"{_WIN}.{c}").alias(c) for c in others]).select(*df.columns)


def _payload(spec: TableSpec) -> Column:
    """Struct of a winner: batch first (for ordering), then its columns and change type."""
    return F.struct(
        F.col(BATCH),
        *[F.col(c) for c in spec.column_names if c != spec.key],
        F.col(CHANGE_TYPE),
    )


def _state_extras(spec: TableSpec) -> list[Column]:
    return [F.expr(default).cast(typ).alias(name) for name, typ, default in spec.state_extras]


def merge_upsert(
    target: DataFrame | None,
    changes: DataFrame,
    spec: TableSpec,
    guard_stale: bool = False,
    batch_col: str = BATCH,
) -> DataFrame:
    """Apply a RAW change log of whole batches, in batch order, to current state.

    ``target`` is the state before the first batch (``None`` for an empty table)
    with the columns of ``spec.state_columns``.  Returns the state after the last
    batch: one row per key, typed, with ``_dw_updated_at`` = the batch that last
    inserted or overwrote the row.  Rows are never deleted.

    With ``guard_stale`` a winner overwrites only when its cursor is later than
    the stored one (or the stored one is NULL); a NULL cursor overwrites nothing.
    """
    key, cursor = spec.key, spec.cursor
    winners = batch_winners(changes, spec, batch_col)
    payload = _payload(spec)
    is_upsert = F.col(CHANGE_TYPE) == F.lit(UPSERT)
    aggs = [
        F.min(payload).alias("first"),
        F.max(F.when(is_upsert, payload)).alias("last_up"),
    ]
    if guard_stale:
        # Highest cursor wins; among equal cursors the earliest batch (a later
        # equal cursor is not "later" and does not overwrite).
        ranked = F.struct(
            F.col(cursor).alias("_u"),
            (F.lit(OPEN_END_TS).cast("timestamp_ntz") - F.col(BATCH)).alias("_b"),
            payload.alias("p"),
        )
        aggs.append(F.max(F.when(is_upsert & F.col(cursor).isNotNull(), ranked)).alias("best"))
    per_key = winners.groupBy(key).agg(*aggs)

    def new_row_source() -> Column:
        if not guard_stale:
            return F.coalesce(F.col("last_up"), F.col("first"))
        first_u = F.col(f"first.{cursor}")
        take_best = F.col("best").isNotNull() & (first_u.isNull() | (F.col("best._u") > first_u))
        return F.when(take_best, F.col("best.p")).otherwise(F.col("first"))

    if target is None:
        src = new_row_source()
        out = per_key.select(
            F.col(key),
            *[F.col(f"first.{c}").alias(c) for c in spec.keep_columns],
            src.alias("_src"),
        ).select(
            key,
            *[
                (F.col(c) if c in spec.keep_columns else F.col(f"_src.{c}")).alias(c)
                for c in spec.column_names
                if c != key
            ],
            F.col(f"_src.{BATCH}").alias(DW_UPDATED_AT),
        )
        return out.select(*spec.column_names, DW_UPDATED_AT, *_state_extras(spec))

    # Existing state: keep its kept columns; take the update columns of the
    # overwriting winner, if any.
    t = target.select(*spec.state_columns, F.lit(True).alias("_exists")).alias("t")
    joined = t.join(per_key.alias("k"), key, "full_outer")
    exists = F.coalesce(F.col("t._exists"), F.lit(False))
    if guard_stale:
        stored_u = F.col(f"t.{cursor}")
        overwrite = F.col("best").isNotNull() & (stored_u.isNull() | (F.col("best._u") > stored_u))
        upd = F.col("best.p")
    else:
        overwrite = F.col("last_up").isNotNull()
        upd = F.col("last_up")
    new_src = new_row_source()
    cols = []
    for c in spec.column_names:
        if c == key:
            continue
        if c in spec.keep_columns:
            v = F.when(exists, F.col(f"t.{c}")).otherwise(F.col(f"first.{c}"))
        else:
            v = F.when(exists & overwrite, upd.getField(c)).when(exists, F.col(f"t.{c}")).otherwise(new_src.getField(c))
        cols.append(v.alias(c))
    dw = (
        F.when(exists & overwrite, upd.getField(BATCH))
        .when(exists, F.col(f"t.{DW_UPDATED_AT}"))
        .otherwise(new_src.getField(BATCH))
    )
    extras = [
        F.when(exists, F.col(f"t.{name}")).otherwise(F.expr(default).cast(typ)).alias(name)
        for name, typ, default in spec.state_extras
    ]
    out = joined.select(F.col(key), *cols, dw.alias(DW_UPDATED_AT), *extras)
    return out.select(*spec.state_columns)


def merge_insert_only(
    target: DataFrame | None,
    changes: DataFrame,
    spec: TableSpec,
    dedupe: bool = False,
    batch_col: str = BATCH,
) -> DataFrame:
    """Insert the rows of each key's first batch whose key is not yet in ``target``.

    Returns only the newly inserted rows (typed, with ``_dw_updated_at`` = their
    batch); existing rows are never rewritten, so a caller appends the result.
    Repeats inside a key's first batch are all inserted unless ``dedupe``.
    Rows without a key are left out.  The log is read and shuffled once: a window
    per key, which holds the copies of one record only, finds the first batch.
    """
    key = spec.key
    first = F.min(batch_col).over(Window.partitionBy(key))
    rows = changes.where(F.col(key).isNotNull()).withColumn("_first", first).where(F.col(batch_col) == F.col("_first"))
    if target is not None:
        rows = rows.join(target.select(key), key, "left_anti")
    typed = rows.select(
        *[typed_value(c).alias(c.name) for c in spec.columns],
        F.col(batch_col).alias(DW_UPDATED_AT),
    )
    if dedupe:
        typed = latest_per_key(typed, key, [DW_UPDATED_AT])
    return typed
