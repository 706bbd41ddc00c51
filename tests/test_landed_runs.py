"""Landed runs applied to published states.  All files and records are made up for the tests, bad records included."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chronoledger.operators.history import history_from_log
from chronoledger.operators.merge import merge_insert_only, merge_upsert
from chronoledger.plans import landed_runs as runs
from chronoledger.sources.publication import SETTLED, Store
from chronoledger.specs import ALL_SPECS, CUSTOMERS, PURCHASES
from chronoledger.streaming import landed_stream as stream

FILE = "path string, table_name string, landed_at timestamp_ntz, body string"


class Logs:
    """A warehouse over the given RAW rows; tables without any are empty."""

    def __init__(self, spark, rows):
        self.rows = {s.name: spark.createDataFrame(
            rows.get(s.name, []), ", ".join(f"{c.name} {c.raw}" for c in s.columns) + ", _change_type string, _loaded_at timestamp_ntz"
        ) for s in ALL_SPECS}

    def state(self, spec):
        return (merge_upsert if spec.is_upsert else merge_insert_only)(None, self.rows[spec.name], spec)

    def history(self, spec):
        return history_from_log(self.rows[spec.name], spec)


def customer(rng, day):
    change = dt.datetime(2024, 1, day) - dt.timedelta(hours=rng.randrange(60))
    return [f"C{rng.randrange(12)}", "a@x.test", rng.choice(["Ann", "Bo, jr."]), rng.choice(["free", "basic"]), "29.00", "active",
            "2023-12-01", rng.choice([str(change), str(change), "unknown"]), rng.choice(["UPSERT", "UPSERT", "UPSERT", "OTHER"])]


def purchase(rng, day):
    return [f"P{rng.randrange(20)}", "C1", "Pack", rng.choice(["9.99", "9.99", "much"]), f"2024-01-{day:02}", f"2024-01-{day:02} 01:00:00", "INSERT"]


def as_file(name, day, part, records):
    spec = CUSTOMERS if name == "customers" else PURCHASES
    quoted = lambda v: f'"{v}"' if "," in v else v
    lines = [",".join(spec.csv_columns), *(",".join(map(quoted, r)) for r in records)]
    return (f"landing/{name}_{day}_{part}.csv", name, dt.datetime(2024, 1, day, 2, part), "\n".join(lines) + "\n")


@pytest.fixture(scope="module")
def given(spark):
    rng = random.Random(5)
    typed = lambda r, i: [*r[:i], Decimal("29.00"), *r[i + 1 :], dt.datetime(2024, 1, 1)]
    logs = Logs(spark, {"customers": [typed(customer(rng, 1), 4) for _ in range(15)], "purchases": [typed(purchase(rng, 1), 3) for _ in range(6)]})
    files = [as_file(n, day, part, [make(rng, day) for _ in range(5)]) for day in (2, 3, 4) for part in (0, 1)
             for n, make in (("customers", customer), ("purchases", purchase))]
    return logs, files + [("landing/other.csv", "other", dt.datetime(2024, 1, 2), "a,b\n1,2\n")]


@pytest.fixture(scope="module")
def applied(spark, given, tmp_path_factory):
    logs, files = given
    root = str(tmp_path_factory.mktemp("at-once"))
    store = Store(spark, os.path.join(root, "warehouse"), 4)
    runs.start_store(store, logs)
    ledger = runs.apply_landed_runs(spark.createDataFrame(files, FILE), store, os.path.join(root, "raw"))
    return store, os.path.join(root, "raw"), sorted(map(tuple, ledger.collect()))


def rows_of(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def test_several_calls_equal_one_and_repeat_nothing(spark, given, applied, tmp_path):
    logs, files = given
    root, all_files = str(tmp_path), spark.createDataFrame(files, FILE)
    store, raw = Store(spark, os.path.join(root, "warehouse"), 4), os.path.join(root, "raw")
    runs.start_store(store, logs)
    first = [f for f in files if f[2].day < 4]
    assert runs.apply_landed_runs(spark.createDataFrame(first, FILE), store, raw, max_runs=1).count() == 2
    ledger = runs.apply_landed_runs(all_files, store, raw)
    assert sorted(map(tuple, ledger.collect())) == applied[2]
    for name in ("state_customers", "history_customers", "state_purchases"):
        assert rows_of(store.read(name)) == rows_of(applied[0].read(name))
    entries = store.entries()
    assert runs.apply_landed_runs(all_files, store, raw).count() == 6 and store.entries() == entries
    late = spark.createDataFrame([as_file("customers", 3, 9, [])], FILE)
    with pytest.raises(ValueError, match="not later"):
        runs.apply_landed_runs(late, store, raw)


def test_a_stream_in_any_order_equals_whole_runs(spark, given, applied, tmp_path):
    logs, files = given
    root = str(tmp_path)
    store, raw, feed = Store(spark, os.path.join(root, "warehouse"), 4), os.path.join(root, "raw"), os.path.join(root, "feed")
    stream.start_states(store, logs)
    files = random.Random(2).sample(files, len(files))

    def consume(some):
        if some:
            spark.createDataFrame(some, FILE).coalesce(1).write.mode("append").parquet(feed)
        source = spark.readStream.schema(FILE).parquet(feed)
        stream.start_landed_stream(source, store, raw, os.path.join(root, "checkpoint")).awaitTermination()

    consume(files[:5])
    consume(files[5:])
    assert rows_of(runs.current_rows(store)) == rows_of(runs.current_rows(applied[0]))
    for name in ("state_customers", "state_purchases"):
        assert rows_of(store.read(name)) == rows_of(applied[0].read(name))
    entries = store.entries()
    consume([])
    assert store.entries() == entries
    stream.settle(store)
    consume([as_file("customers", 5, 0, [["C1", "new@x.test", "Ann", "basic", "29.00", "active", "", "2024-01-05 00:00:00", "UPSERT"]])])
    assert store.read("state_customers").where("email = 'new@x.test'").count() == 1
    assert store.read("state_customers").count() == applied[0].read("state_customers").where("customer_id != 'C1'").count() + 1
    with pytest.raises(Exception, match="not later"):
        consume([as_file("customers", 3, 9, [])])


def test_changes_between_publications_count_repeats(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a int, b string")
    old, new = table((1, None), (1, None), (2, "x")), table((1, None), (1, None), (1, None), (3, "x"))
    assert runs.rows_changed(old, new).first() == (3, 4, 2) and runs.rows_changed(old.limit(0), old.limit(0)).first() == (0, 0, 0)


def test_readers_see_whole_publications_only(spark, tmp_path):
    store = Store(spark, str(tmp_path), 4)
    rows = lambda *ids: spark.createDataFrame([(i, i < 5) for i in ids], "id long, live boolean")
    assert store.read("t") is None
    part = F.when(F.col("live"), F.col("id") % 4).otherwise(SETTLED)
    store.publish(added=store.write_parts("t", rows(1, 2, 3, 9), part))
    before = store.read("t")
    written = store.write_parts("t", rows(2, 8), part) + store.write("u", rows(1))
    assert store.read("t").count() == 4 and store.read("u") is None
    os.makedirs(os.path.join(str(tmp_path), "published", "v=1"))  # a manifest whose writer broke off
    assert store.read("t").count() == 4
    store.publish(written)
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 3, 8, 9] and store.read("u").count() == 1
    assert [r.id for r in store.read("t", parts=[2]).collect()] == [2] and before.count() == 4
    store.replace({"t": rows(7)})
    assert [r.id for r in store.read("t").collect()] == [7]
    assert store.replace({"t": rows().where("id > 0")})["t"].count() == 0
