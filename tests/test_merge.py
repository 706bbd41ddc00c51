"""Merge semantics on hand-built change logs, and the one-pass replay against batch-by-batch merging."""

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from chronoledger.operators.merge import merge_insert_only, merge_upsert
from chronoledger.specs import USAGE_EVENTS
from helpers import SPEC, batch_ts, customer, customer_log


def _state(df):
    return {r.customer_id: r for r in df.collect()}


def test_latest_cursor_wins_within_a_batch(spark):
    log = customer_log(spark, [
        customer("C1", "2024-01-01 09:00:00", plan="free"),
        customer("C1", "2024-01-01 17:00:00", plan="premium"),
        customer("C1", None, plan="enterprise"),
        customer("C1", "not a time", plan="gold"),
    ])
    s = _state(merge_upsert(None, log, SPEC))
    assert s["C1"].plan == "premium"
    assert s["C1"].updated_at == dt.datetime(2024, 1, 1, 17, 0, 0)


def test_ties_go_to_largest_text_in_table_order(spark):
    log = customer_log(spark, [
        customer("C1", "2024-01-01 09:00:00", email="b@x.test", plan="free"),
        customer("C1", "2024-01-01 09:00:00", email="a@x.test", plan="premium"),
        customer("C1", "2024-01-01 09:00:00", email=None, plan="enterprise"),
    ])
    assert _state(merge_upsert(None, log, SPEC))["C1"].email == "b@x.test"


def test_later_upsert_overwrites_with_nulls_and_older_values(spark):
    log = customer_log(spark, [
        customer("C1", "2024-01-05 00:00:00", day=1, signup="2023-12-01"),
        customer("C1", "2024-01-02 00:00:00", day=2, email=None, plan="free", signup="2020-01-01"),
    ])
    r = _state(merge_upsert(None, log, SPEC))["C1"]
    assert r.email is None and r.plan == "free"
    assert r.updated_at == dt.datetime(2024, 1, 2)
    assert r.signup_date == dt.date(2023, 12, 1)  # kept from the insert
    assert r._dw_updated_at == batch_ts(2)
    assert r._is_deleted is False and r._deleted_at is None


def test_non_upsert_change_of_existing_key_changes_nothing(spark):
    log = customer_log(spark, [
        customer("C1", "2024-01-01 00:00:00", day=1, plan="basic"),
        customer("C1", "2024-01-03 00:00:00", day=2, plan="premium", ct="INSERT"),
    ])
    r = _state(merge_upsert(None, log, SPEC))["C1"]
    assert r.plan == "basic" and r._dw_updated_at == batch_ts(1)


def test_first_winner_inserts_whatever_its_type(spark):
    log = customer_log(spark, [customer("C1", "2024-01-01 00:00:00", ct="INSERT")])
    assert _state(merge_upsert(None, log, SPEC))["C1"].plan == "basic"


def test_guard_stale_keeps_newer_state(spark):
    log = customer_log(spark, [
        customer("C1", "2024-01-05 00:00:00", day=1, plan="premium"),
        customer("C1", "2024-01-02 00:00:00", day=2, plan="free"),
        customer("C1", None, day=3, plan="gold"),
        customer("C1", "2024-01-05 00:00:00", day=4, plan="basic"),
    ])
    r = _state(merge_upsert(None, log, SPEC, guard_stale=True))["C1"]
    assert r.plan == "premium" and r._dw_updated_at == batch_ts(1)


def test_unparseable_dates_become_null_and_row_stays(spark):
    log = customer_log(spark, [customer("C1", "2024-01-01 00:00:00", signup="2024-02-30"),
                               customer("C2", "2024-01-01 00:00:00", signup="31/12/2023")])
    s = _state(merge_upsert(None, log, SPEC))
    assert s["C1"].signup_date is None and s["C2"].signup_date is None


def _fold(spark, rows):
    """Apply the log one batch at a time, each as one merge into the previous state."""
    days = sorted({r[-1] for r in rows})
    state = None
    for d in days:
        batch = customer_log(spark, [r for r in rows if r[-1] == d])
        state = merge_upsert(state, batch, SPEC)
        state = spark.createDataFrame(state.collect(), state.schema)
    return state


_rows = st.lists(
    st.tuples(
        st.sampled_from(["C1", "C2", "C3"]),
        st.one_of(st.none(), st.integers(1, 9).map(lambda h: f"2024-01-0{h} 10:00:00")),
        st.sampled_from(["free", "basic", None]),
        st.integers(1, 4),
        st.sampled_from(["UPSERT", "UPSERT", "INSERT"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(_rows)
def test_one_pass_equals_batch_by_batch(spark, rows):
    log_rows = [customer(c, u, plan=p, day=d, ct=ct) for c, u, p, d, ct in rows]
    one_pass = sorted(map(tuple, merge_upsert(None, customer_log(spark, log_rows), SPEC).collect()))
    folded = sorted(map(tuple, _fold(spark, log_rows).collect()))
    assert one_pass == folded


def test_replaying_an_applied_batch_changes_no_business_column(spark):
    rows = [customer("C1", "2024-01-01 00:00:00", day=1), customer("C1", "2024-01-02 00:00:00", day=2, plan="free")]
    state = merge_upsert(None, customer_log(spark, rows), SPEC)
    again = merge_upsert(state, customer_log(spark, [rows[1]]), SPEC)
    cols = SPEC.column_names
    assert [tuple(r[c] for c in cols) for r in state.collect()] == [tuple(r[c] for c in cols) for r in again.collect()]


EVENT_SCHEMA = (
    "event_id string, customer_id string, event_type string, quantity decimal(12,2), recorded_at string, "
    "created_at string, _change_type string, _loaded_at timestamp_ntz"
)


def test_insert_only_keeps_first_batch_with_repeats(spark):
    # Made-up usage events: E1 repeated in its first batch, changed in a later one.
    rows = [
        ("E1", "C1", "api_call", Decimal(1), "2024-01-01 00:00:00", "2024-01-01 00:00:00", "INSERT", batch_ts(1)),
        ("E1", "C1", "api_call", Decimal(1), "2024-01-01 00:00:00", "2024-01-01 00:00:00", "INSERT", batch_ts(1)),
        ("E1", "C1", "api_call", Decimal(9), "2024-01-01 00:00:00", "2024-01-01 00:00:00", "INSERT", batch_ts(2)),
        ("E2", "C1", "login", None, "bad", "2024-01-02 00:00:00", "INSERT", batch_ts(2)),
    ]
    log = spark.createDataFrame(rows, EVENT_SCHEMA)
    out = merge_insert_only(None, log, USAGE_EVENTS).collect()
    assert sorted((r.event_id, int(r.quantity or 0)) for r in out) == [("E1", 1), ("E1", 1), ("E2", 0)]
    assert len(merge_insert_only(None, log, USAGE_EVENTS, dedupe=True).collect()) == 2
    existing = merge_insert_only(None, log.where("_loaded_at = '2024-01-01 02:00:00'"), USAGE_EVENTS)
    assert [r.event_id for r in merge_insert_only(existing, log, USAGE_EVENTS).collect()] == ["E2"]


def test_safe_cast_and_conform_schema(spark):
    from chronoledger.operators.merge import conform_schema, safe_cast

    log = customer_log(spark, [customer("C1", "2024-01-01 00:00:00", signup="2024-13-01")])
    typed = safe_cast(log, SPEC).collect()[0]
    assert typed.signup_date is None and typed.updated_at == dt.datetime(2024, 1, 1)
    conformed = conform_schema(safe_cast(log, SPEC).drop("email"), SPEC)
    assert conformed.columns == SPEC.state_columns
    row = conformed.collect()[0]
    assert row.email is None and row._is_deleted is False and row._deleted_at is None
