"""Type 2 (SCD2) history and the joins that read it.

History rows are versions of a key with a half-open validity range
``[valid_from, valid_to)``; a NULL ``valid_to`` marks the open version.  The
snapshot uses the timestamp strategy: a version opens at the row's cursor
(``updated_at``) whenever the cursor advances past the open version's start.

Two ways to build it:

* :func:`scd2_snapshot` takes one snapshot of a current state into an existing
  history (the incremental step run after every merge);
* :func:`history_from_log` replays a whole RAW change log, merge and snapshot
  after every batch, in one set-based pass.  Because the snapshot opens a
  version exactly when the state's cursor exceeds every earlier cursor of the
  key, the versions are the running maxima of the per-batch states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoledger.functions.expressions import OPEN_END_DATE, surrogate_key, timestamp_text
from chronoledger.operators.merge import BATCH, CHANGE_TYPE, batch_winners
from chronoledger.specs import UPSERT, TableSpec

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
SCD_ID = "scd_id"


def scd_id(key: Column | str, valid_from: Column | str) -> Column:
    """Version id: MD5 of ``<key>-<valid_from as YYYY-MM-DD HH:MM:SS>``."""
    return surrogate_key(key, timestamp_text(valid_from))


def history_columns(spec: TableSpec) -> list[str]:
    return spec.column_names + [VALID_FROM, VALID_TO, SCD_ID]


def states_by_batch(log: DataFrame, spec: TableSpec, batch_col: str = BATCH) -> DataFrame:
    """The state of each key after every batch that inserted or overwrote it."""
    key = spec.key
    winners = batch_winners(log, spec, batch_col)
    by_batch = Window.partitionBy(key).orderBy(BATCH)
    first_row = F.row_number().over(by_batch) == 1
    # The first winner inserts the key; later winners write only as UPSERT.
    writes = winners.withColumn("_writes", first_row | (F.col(CHANGE_TYPE) == F.lit(UPSERT)))
    # Kept columns hold the first winner's values in every later state.
    return writes.select(
        key,
        *[
            (F.first(c).over(by_batch) if c in spec.keep_columns else F.col(c)).alias(c)
            for c in spec.column_names
            if c != key
        ],
        BATCH,
        "_writes",
    ).where("_writes")


def history_from_log(log: DataFrame, spec: TableSpec, batch_col: str = BATCH) -> DataFrame:
    """History after merging and snapshotting every batch of ``log`` in order.

    One row per version: the table's typed columns as held when the version
    opened, ``valid_from``, ``valid_to`` (NULL = open) and ``scd_id``.
    The only per-key window runs over per-(key, batch) winners, so a key has at
    most one row per batch there, however many raw rows it holds.
    """
    key, cursor = spec.key, spec.cursor
    states = states_by_batch(log, spec, batch_col)
    earlier = Window.partitionBy(key).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.col("_prev_max")
    opened = states.withColumn("_prev_max", F.max(cursor).over(earlier)).where(
        F.col(cursor).isNotNull() & (prev_max.isNull() | (F.col(cursor) > prev_max))
    )
    versions = opened.withColumn(VALID_FROM, F.col(cursor)).withColumn(
        VALID_TO, F.lead(VALID_FROM).over(Window.partitionBy(key).orderBy(VALID_FROM))
    )
    return versions.select(*spec.column_names, VALID_FROM, VALID_TO, scd_id(key, VALID_FROM).alias(SCD_ID))


def history_of_present(log: DataFrame, spec: TableSpec, absent: Column) -> DataFrame:
    """History when each snapshot leaves out the keys whose state is ``absent``.

    A key that leaves has its open version closed at that batch, or at the
    version's own start if that is later.  One that returns opens a new version, at
    its cursor or at the end of its last version, whichever is later.  Columns as in
    :func:`history_from_log`, without ``scd_id``.

    All batches are replayed at once: leaving cuts a key's states into stays, and
    within a stay a version opens whenever the cursor passes all earlier ones and
    the end of the stays before.
    """
    key = spec.key
    earlier = lambda *by: Window.partitionBy(*by).orderBy(BATCH).rowsBetween(Window.unboundedPreceding, -1)
    states = states_by_batch(log, spec).withColumn("_gone", F.coalesce(absent, F.lit(False)))
    states = states.withColumn("_stay", F.coalesce(F.count_if("_gone").over(earlier(key)), F.lit(0)))
    cursor = F.when(~F.col("_gone"), F.col(spec.cursor))
    stay = Window.partitionBy(key, "_stay")
    states = states.select(
        "*",
        F.max(F.when(F.col("_gone"), F.col(BATCH))).over(stay).alias("_left"),
        F.max(cursor).over(stay).alias("_latest"),
        F.max(cursor).over(earlier(key, "_stay")).alias("_before"),
    )
    # A stay without any version has no end.
    end = F.when(F.col("_gone") & F.col("_latest").isNotNull(), F.greatest(BATCH, "_latest"))
    states = states.withColumn("_last_end", F.max(end).over(earlier(key)))
    opened = states.where(
        ~F.col("_gone") & F.col(spec.cursor).isNotNull()
        & (F.col("_before").isNull() | (F.col(spec.cursor) > F.greatest("_before", "_last_end")))
    ).withColumn(VALID_FROM, F.greatest(spec.cursor, "_last_end"))
    following = F.lead(VALID_FROM).over(Window.partitionBy(key, "_stay").orderBy(VALID_FROM))
    left = F.when(F.col("_left").isNotNull(), F.greatest("_left", VALID_FROM))
    return opened.select(*spec.column_names, VALID_FROM, F.coalesce(following, left).alias(VALID_TO))


def scd2_snapshot(
    history: DataFrame | None,
    current: DataFrame,
    spec: TableSpec,
    run_ts: str,
    invalidate_hard_deletes: bool = True,
) -> DataFrame:
    """One snapshot run of ``current`` (one row per key) into ``history``.

    * key without open version and non-NULL cursor ``u``: open ``[u, NULL)``; a key
      returning after a hard delete starts no earlier than its last ``valid_to``;
    * open version with ``valid_from < u``: close it at ``u`` and open ``[u, NULL)``;
    * equal, older or NULL cursor: nothing, even if other columns changed;
    * open version whose key left ``current``: closed at ``run_ts``, or at
      its own start if that is later, when ``invalidate_hard_deletes``.

    Closed versions pass through unchanged.  ``history=None`` is the first run.
    """
    key, cursor = spec.key, spec.cursor
    cols = spec.column_names
    cur = current.select(*cols)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    if history is None:
        opened = cur.where(F.col(cursor).isNotNull())
        return opened.select(
            *cols, F.col(cursor).alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO)
        ).withColumn(SCD_ID, scd_id(key, VALID_FROM))

    hist = history.select(*history_columns(spec))
    closed = hist.where(F.col(VALID_TO).isNotNull())
    open_v = hist.where(F.col(VALID_TO).isNull())
    last_end = closed.groupBy(key).agg(F.max(VALID_TO).alias("_last_end"))

    j = (
        open_v.select(key, VALID_FROM, *[F.col(c).alias(f"_h_{c}") for c in cols if c != key], SCD_ID)
        .join(cur.select(key, *[F.col(c).alias(f"_c_{c}") for c in cols if c != key], F.lit(True).alias("_in_cur")), key, "full_outer")
        .join(last_end, key, "left")
    )
    in_cur = F.coalesce(F.col("_in_cur"), F.lit(False))
    has_open = F.col(VALID_FROM).isNotNull()
    u = F.col(f"_c_{cursor}")
    advance = in_cur & has_open & u.isNotNull() & (u > F.col(VALID_FROM))
    reopen_from = F.greatest(u, F.col("_last_end"))
    start_new = in_cur & ~has_open & u.isNotNull()
    removed = has_open & ~in_cur & F.lit(invalidate_hard_deletes)

    old_cols = [F.col(key)] + [F.col(f"_h_{c}").alias(c) for c in cols if c != key]
    new_cols = [F.col(key)] + [F.col(f"_c_{c}").alias(c) for c in cols if c != key]
    # The open version, closed when the cursor advanced or the key left.
    kept_open = j.where(has_open).select(
        *old_cols,
        F.col(VALID_FROM),
        F.when(advance, u).when(removed, F.greatest(ts, VALID_FROM)).cast("timestamp_ntz").alias(VALID_TO),
        F.col(SCD_ID),
    )
    new_from = F.when(advance, u).otherwise(F.coalesce(reopen_from, u))
    fresh = j.where(advance | start_new).select(
        *new_cols,
        new_from.alias(VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
    ).withColumn(SCD_ID, scd_id(key, VALID_FROM))
    return closed.unionByName(kept_open).unionByName(fresh)


def close_removed_versions(history: DataFrame, current: DataFrame, spec: TableSpec, run_ts: str) -> DataFrame:
    """Close, at ``run_ts``, the open version of every key that has left ``current``."""
    key = spec.key
    ts = F.lit(run_ts).cast("timestamp_ntz")
    present = current.select(key).withColumn("_present", F.lit(True))
    j = history.join(present, key, "left")
    gone = F.col(VALID_TO).isNull() & F.col("_present").isNull()
    return j.select(
        *[F.when(gone, F.greatest(ts, VALID_FROM)).otherwise(F.col(VALID_TO)).alias(c) if c == VALID_TO else F.col(c) for c in history.columns]
    )


def current_versions(dim: DataFrame, valid_to: str = VALID_TO) -> DataFrame:
    """The open version of each key."""
    return dim.where(F.col(valid_to).isNull())


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    at: str,
    valid_from: str = VALID_FROM,
    valid_to: str = VALID_TO,
) -> DataFrame:
    """Left as-of join by day: each fact row meets the version of its key with
    ``date(valid_from) <= at < date(valid_to)`` (an open version never ends).

    A version opened and closed on one day covers no day, so a fact on a change
    day meets that day's last version, and at most one version matches.  The
    plan is an equi join on ``key`` with a range residual -- a hash or
    sort-merge join, never a nested loop -- and keeps every fact row.
    """
    d = dim.withColumn("_vf_day", F.col(valid_from).cast("date")).withColumn(
        "_vt_day", F.coalesce(F.col(valid_to).cast("date"), F.lit(OPEN_END_DATE).cast("date"))
    )
    f = fact.alias("f")
    cond = (
        (F.col(f"f.{key}") == F.col(f"d.{key}"))
        & (F.col("d._vf_day") <= F.col(f"f.{at}"))
        & (F.col(f"f.{at}") < F.col("d._vt_day"))
    )
    return f.join(d.alias("d"), cond, "left")


def current_version_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Equi join of facts to the open version of their key (left in marts, inner in reports)."""
    return fact.alias("f").join(current_versions(dim).alias("d"), F.col(f"f.{key}") == F.col(f"d.{key}"), how)
