"""Risk of cancellation.  The small tables are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chronoledger.plans import cancellation_risk as risk
from chronoledger.plans.warehouse import Warehouse
from chronoledger.sources.workspace import store_of

VERSIONS = "customer_id string, plan string, status string, signup_date date, valid_from timestamp_ntz, valid_to timestamp_ntz"
TIMES = ["2024-10-01 00:00:00", "2024-07-03 00:00:00", "2024-04-04 00:00:00"]


def test_customers_at_each_moment_with_their_outcomes(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    versions = [
        ("A", "basic", "active", dt.date(2024, 1, 1), day(1, 1), day(8, 1)),
        ("A", "basic", "cancelled", dt.date(2024, 1, 1), day(8, 1), day(9, 1)),
        ("A", "pro", "active", dt.date(2024, 1, 1), day(9, 1), None),
        ("B", None, None, None, day(7, 3), None),  # starts at a moment itself
        ("C", "free", "active", None, day(3, 1), day(4, 4)),  # ends at one
        ("C", "free", "cancelled", None, day(4, 4), None),
    ]
    found = risk.customers_at(spark.createDataFrame(versions, VERSIONS), TIMES)
    rows = {(r.customer_id, r["at"].month): (r.n_versions, r.days_unchanged, r.days_signed_up, r.cancels) for r in found.collect()}
    assert rows == {("A", 4): (1, 94, 94, 0.0), ("A", 7): (1, 184, 184, 1.0), ("A", 10): (3, 30, 274, None),
                    ("B", 7): (1, 0, 0, 0.0), ("B", 10): (1, 90, 90, None)}


def test_activity_counts_for_the_next_moment(spark):
    log = [("A", dt.datetime(2024, 7, 3)), ("A", dt.datetime(2024, 9, 30)), ("A", dt.datetime(2024, 7, 2)), ("B", dt.datetime(2024, 10, 1)),
           ("B", dt.datetime(2023, 12, 1)), (None, dt.datetime(2024, 9, 1))]
    found = risk.activity(spark.createDataFrame(log, "customer_id string, _loaded_at timestamp_ntz"), "n", TIMES)
    assert sorted((r.customer_id, r["at"].month, r.n) for r in found.collect()) == [("A", 7, 1), ("A", 10, 2)]


def test_without_both_outcomes_the_share_is_the_risk(spark):
    rows = spark.createDataFrame([(0.0,)] * 9, "cancels double")
    assert risk.fit_risk(rows) == 0.05 and risk.fit_risk(rows.limit(0)) == 0.5
    assert risk.quality(risk.with_risk(rows, 0.05)).first().ranked_right is None


def test_those_who_cancelled_had_the_higher_risk(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scored = risk.cancellation_risk(spark, root)
    later = Warehouse(spark, root).dim_customer.where(
        "status = 'cancelled' AND valid_from > '2024-10-01' AND valid_from <= timestamp_ntz'2024-10-01' + INTERVAL 90 DAYS")
    found = risk.quality(scored.join(later.select("customer_id").distinct().withColumn("left", F.lit(1.0)), "customer_id", "left")
                         .withColumn("cancels", F.coalesce("left", F.lit(0.0)))).first()
    assert scored.where("risk IS NULL OR risk < 0 OR risk > 1").count() == 0 and found.n_cancelled >= 50
    assert found.ranked_right >= 0.75 and found.share / 2 <= found.mean_risk <= found.share * 2
    assert store_of(spark, root).read("cancellation_risk_quality").first().ranked_right >= 0.75
