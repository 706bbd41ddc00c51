"""SCD2 history: the one-pass replay against snapshot-after-every-merge, and the edge rules."""

import datetime as dt
import random
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoledger.operators.history import (
    close_removed_versions,
    history_from_log,
    history_of_present,
    point_in_time_join,
    scd2_snapshot,
)
from chronoledger.operators.merge import merge_upsert
from chronoledger.plans.marts import dim_customer
from chronoledger.specs import CUSTOMERS
from helpers import SPEC, batch_ts, customer, customer_log


def _replay(spark, rows):
    """Merge and snapshot after every batch, one at a time."""
    state = history = None
    for d in sorted({r[-1] for r in rows}):
        state = merge_upsert(state, customer_log(spark, [r for r in rows if r[-1] == d]), SPEC)
        state = spark.createDataFrame(state.collect(), state.schema)
        history = scd2_snapshot(history, state, SPEC, str(d))
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_new_version_only_when_cursor_advances(spark):
    rows = [
        customer("C1", "2024-01-01 09:00:00", day=1, plan="basic"),
        customer("C1", "2024-01-01 09:00:00", day=2, plan="premium"),  # same cursor: no version
        customer("C1", "2024-01-03 09:00:00", day=3, plan="premium"),  # later cursor: new version
        customer("C1", "2024-01-02 09:00:00", day=4, plan="free"),     # older cursor: no version
    ]
    h = sorted(history_from_log(customer_log(spark, rows), SPEC).collect(), key=lambda r: r.valid_from)
    assert [(r.plan, r.valid_from, r.valid_to) for r in h] == [
        ("basic", dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 3, 9)),
        ("premium", dt.datetime(2024, 1, 3, 9), None),
    ]


_rows = st.lists(
    st.tuples(
        st.sampled_from(["C1", "C2"]),
        st.one_of(st.none(), st.integers(1, 9).map(lambda h: f"2024-01-0{h} 10:00:00")),
        st.sampled_from(["free", "basic"]),
        st.integers(1, 4),
        st.sampled_from(["UPSERT", "UPSERT", "INSERT"]),
    ),
    min_size=1,
    max_size=10,
)


def test_removed_key_is_closed_and_returns_without_overlap(spark):
    first = merge_upsert(None, customer_log(spark, [customer("C1", "2024-01-01 00:00:00")]), SPEC)
    h1 = scd2_snapshot(None, first, SPEC, "2024-01-01 02:00:00")
    empty = first.where("false")
    h2 = scd2_snapshot(h1, empty, SPEC, "2024-01-05 00:00:00")
    assert [r.valid_to for r in h2.collect()] == [dt.datetime(2024, 1, 5)]
    h3 = scd2_snapshot(h2, first, SPEC, "2024-01-06 00:00:00")
    rows = sorted(h3.collect(), key=lambda r: r.valid_from)
    assert [(r.valid_from, r.valid_to) for r in rows] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)),
        (dt.datetime(2024, 1, 5), None),
    ]
    closed = close_removed_versions(h1, empty, SPEC, "2024-01-09 00:00:00").collect()
    assert closed[0].valid_to == dt.datetime(2024, 1, 9)


def test_point_in_time_join_by_day(spark):
    rows = [
        customer("C1", "2024-01-02 09:00:00", day=1, plan="free"),
        customer("C1", "2024-01-02 17:00:00", day=2, plan="premium"),
        customer("C1", "2024-01-05 08:00:00", day=3, plan="basic"),
    ]
    dim = dim_customer(history_from_log(customer_log(spark, rows), SPEC), "2025-01-01")
    facts = spark.createDataFrame(
        [("P1", "C1", dt.date(2024, 1, 1)), ("P2", "C1", dt.date(2024, 1, 2)), ("P3", "C1", dt.date(2024, 1, 9)),
         ("P4", "C9", dt.date(2024, 1, 9)), ("P5", "C1", None)],
        "purchase_id string, customer_id string, purchase_date date",
    )
    out = point_in_time_join(facts, dim, "customer_id", "purchase_date").select("f.purchase_id", "d.plan").collect()
    got = {r.purchase_id: r.plan for r in out}
    assert got == {"P1": None, "P2": "premium", "P3": "basic", "P4": None, "P5": None}
    assert len(out) == 5


def test_days_on_plan_and_estimated_revenue(spark):
    rows = [customer("C1", "2024-01-01 00:00:00", day=1), customer("C1", "2024-01-31 00:00:00", day=2, plan="free")]
    dim = {r.plan: r for r in dim_customer(history_from_log(customer_log(spark, rows), SPEC), "2025-01-01").collect()}
    assert dim["basic"].days_on_plan == 30
    assert str(dim["basic"].estimated_revenue_this_period) == "870.00"
    assert dim["basic"].plan_tier == "Growth" and dim["basic"].plan_rank == 1
    assert batch_ts(1) < batch_ts(2)


_ranges = st.lists(
    st.tuples(st.sampled_from(["C1", "C2"]), st.integers(0, 8), st.one_of(st.none(), st.integers(1, 9))),
    min_size=1,
    max_size=9,
)


def _replayed(rows, absent):
    """Versions after merging and snapshotting a customer log batch by batch, one key at a time."""
    out = []
    for cid in {r[0] for r in rows}:
        state, versions = None, []
        for batch in sorted({r[9] for r in rows}):
            changes = [r for r in rows if r[0] == cid and r[9] == batch]
            if not changes:
                continue
            parsed = lambda r: None if r[7] == "unknown" else r[7]
            winner = max(changes, key=lambda r: (parsed(r) is not None, parsed(r) or "", r[1:]))
            if state is None or winner[8] == "UPSERT":
                state = (winner[3], winner[5], parsed(winner))
            cursor, opened = state[2], [v for v in versions if v[3] is None]
            if absent(state[1]):
                for v in opened:
                    v[3] = max(str(batch), v[2])
            elif cursor and not opened:
                versions.append([state[0], state[1], max([cursor] + [v[3] for v in versions]), None])
            elif cursor and cursor > opened[0][2]:
                opened[0][3] = cursor
                versions.append([state[0], state[1], cursor, None])
        out += [(cid, *v) for v in versions]
    return sorted(map(str, out))


def test_leaving_and_returning_keys_equal_a_replay(spark):
    rng = random.Random(11)
    rows = [
        customer(f"C{rng.randrange(40)}", rng.choice(["unknown"] + [f"2024-01-{rng.randrange(1, 13):02} 0{rng.randrange(5)}:00:00"] * 5),
                 plan=rng.choice(["free", "basic"]), day=rng.randrange(1, 11), status=rng.choice([" Cancelled", "active", "canceled", None]),
                 ct=rng.choice(["UPSERT", "UPSERT", "UPSERT", "OTHER"]))
        for _ in range(260)
    ]
    # One row for each key and batch, so that no tie decides.
    rows = list({(r[0], r[9]): r for r in rows}.values())
    gone = F.lower(F.trim("status")) == "cancelled"
    found = history_of_present(customer_log(spark, rows), CUSTOMERS, gone).collect()
    text = lambda t: None if t is None else str(t)
    versions = sorted(str((r.customer_id, r.plan, r.status, text(r.valid_from), text(r.valid_to))) for r in found)
    assert versions == _replayed(rows, lambda s: s is not None and s.strip(" ").lower() == "cancelled")
    assert len({r.customer_id for r in found}) < len(found)
