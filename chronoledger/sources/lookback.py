"""Extraction that looks back for rows with old dates.

A mark alone misses rows that are stored late: their cursor already lies behind
it.  Here each run also looks at the days before the mark, and takes what has
appeared in the source since the run before.  A row is thus decided by the first
run that can see it, as later marks only lie further ahead.  That makes any
number of runs one pass over the source: the latest cursor that each run sees
tells which runs take something and so move the mark.

Taken rows and the new mark are published at once, so a run that breaks off is
repeated whole and no row is taken twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoledger.plans.warehouse import DEFAULT_RUN_TS, Warehouse
from chronoledger.sources.publication import Store
from chronoledger.sources.workspace import new_run_folder
from chronoledger.specs import USAGE_EVENTS

NEVER = dt.datetime(2000, 1, 1)
FIRST_RUN = "2023-01-02 02:00:00"
LOOKBACK_DAYS = 7
RUNS_SCHEMA = "run_at timestamp_ntz, mark timestamp_ntz"


def _first_run(appeared: Column, first: dt.datetime) -> Column:
    """The first daily run that sees a row."""
    into_day = F.lit(dt.timedelta(hours=first.hour, minutes=first.minute, seconds=first.second))
    shifted = appeared - into_day
    day = shifted.cast("date").cast("timestamp_ntz")
    run = F.when(shifted == day, day).otherwise(day + F.lit(dt.timedelta(days=1))) + into_day
    return F.greatest(run, F.lit(first).cast("timestamp_ntz"))


def extract_with_lookback(
    source: DataFrame, store: Store, name: str, cursor: str, appeared: str, first_run: str, last_run: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Take the rows of ``source`` by daily runs, from ``first_run`` or the one after the last done, to ``last_run``.

    A run sees the rows that appeared up to its start and takes those not seen
    before whose cursor is later than the mark less ``lookback_days``.  The mark is
    the start of the last run that took anything.  Rows without a cursor or a time of
    appearance are never taken.  Returns all rows taken so far, published as
    ``name``, with ``run_at`` and ``is_late``: the cursor was not later than the mark.
    """
    spark, marks = store.spark, f"{name}_marks"
    first, last, back = dt.datetime.fromisoformat(first_run), dt.datetime.fromisoformat(last_run), dt.timedelta(days=lookback_days)
    saved = store.read(marks)
    done, mark = (None, NEVER) if saved is None else saved.first()
    seen = source.where(F.col(cursor).isNotNull() & F.col(appeared).isNotNull()).withColumn("run_at", _first_run(F.col(appeared), first))
    seen = seen.where(F.col("run_at") <= F.lit(last).cast("timestamp_ntz"))
    if done is not None:
        seen = seen.where(F.col("run_at") > F.lit(done).cast("timestamp_ntz"))

    # One row for each run that sees anything new.
    runs = []
    for run_at, latest in sorted(map(tuple, seen.groupBy("run_at").agg(F.max(cursor)).collect())):
        runs.append((run_at, mark))
        if latest > mark - back:
            mark = run_at
    taken = seen.join(F.broadcast(spark.createDataFrame(runs, RUNS_SCHEMA)), "run_at").where(F.col(cursor) > F.col("mark") - F.lit(back))
    taken = taken.select(*source.columns, "run_at", (F.col(cursor) <= F.col("mark")).alias("is_late"))
    new_mark = spark.createDataFrame([(max(last, done or last), mark)], RUNS_SCHEMA).coalesce(1)
    store.publish(replaced=store.write(marks, new_mark), added=store.write(name, taken))
    return store.read(name)


def extract_with_lookback_job(spark, root: str) -> DataFrame:
    """All daily runs over the usage events; when each event was taken, and whether it was late."""
    events = Warehouse(spark, root).state(USAGE_EVENTS, dedupe=True).select("event_id", "recorded_at", "created_at")
    store = Store(spark, new_run_folder(spark, "lookback"))
    taken = extract_with_lookback(events, store, "usage_events", "recorded_at", "created_at", FIRST_RUN, DEFAULT_RUN_TS)
    return taken.select("event_id", "recorded_at", "run_at", "is_late")
