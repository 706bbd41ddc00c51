"""How likely customers are to cancel within the next 90 days.

Every customer who is there at a moment is an example: what was known of them
then, and whether they cancelled within the horizon.  A logistic regression learns
from several past moments, whose outcomes are known, and is applied to the
customers of today.

As the moments lie one horizon apart, each change in the logs counts for one of
them only.  So every log is read once and summed by customer and moment before it
is joined, however many changes a customer has.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoledger.functions.expressions import normalize_text
from chronoledger.operators.merge import BATCH
from chronoledger.plans.warehouse import Warehouse
from chronoledger.sources.workspace import published
from chronoledger.specs import BILLING_INVOICES, SUBSCRIPTIONS, SUPPORT_TICKETS, USAGE_EVENTS

AS_OF = "2024-10-01 00:00:00"
HORIZON_DAYS = 90
N_MOMENTS = 6
CANCELLED = "cancelled"
LABEL = "cancels"
PLANS = ("free", "basic", "premium", "enterprise")


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def moments(as_of: str, n: int = N_MOMENTS, days: int = HORIZON_DAYS) -> list[str]:
    """The last ``n`` moments with a known outcome, and ``as_of`` itself; newest first."""
    end = dt.datetime.fromisoformat(as_of)
    return [str(end - dt.timedelta(days=i * days)) for i in range(n + 1)]


def customers_at(dim_customer: DataFrame, times: list[str], days: int = HORIZON_DAYS) -> DataFrame:
    """Each customer at each of ``times`` when they had a version that isn't cancelled, with its age and outcome.

    The outcome ``cancels`` is NULL at the newest moment.
    """
    by_start = Window.partitionBy("customer_id").orderBy("valid_from")
    # Backwards, so that the frame grows instead of being summed anew for each version.
    later = Window.partitionBy("customer_id").orderBy(F.desc("valid_from")).rowsBetween(Window.unboundedPreceding, -1)
    is_cancelled = F.coalesce(F.col("status") == CANCELLED, F.lit(False))
    versions = dim_customer.select(
        "customer_id", "plan", "valid_from", "valid_to", "signup_date", is_cancelled.alias("gone"),
        F.row_number().over(by_start).alias("n_versions"), F.first("valid_from").over(by_start).alias("first_seen"),
    ).withColumn("next_cancelled", F.min(F.when(F.col("gone"), F.col("valid_from"))).over(later))
    is_valid = lambda t: (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    at = F.col("at")
    present = versions.where(~F.col("gone")).withColumn("at", F.explode(F.filter(F.array(*map(_time, times)), is_valid)))
    known = at < _time(times[0])
    end = at + F.expr(f"INTERVAL {days} DAYS")
    days_since = lambda c: F.greatest(F.datediff(at, c), F.lit(0))
    return present.select(
        "customer_id", "plan", "at", "n_versions",
        days_since(F.col("valid_from")).alias("days_unchanged"),
        days_since(F.coalesce(F.col("signup_date"), F.col("first_seen").cast("date"))).alias("days_signed_up"),
        F.when(known, F.coalesce(F.col("next_cancelled") <= end, F.lit(False)).cast("double")).alias(LABEL),
    )


def activity(log: DataFrame, name: str, times: list[str], condition: Column | None = None, days: int = HORIZON_DAYS) -> DataFrame:
    """(customer_id, at, name): changes of each customer that were loaded within the horizon before each moment."""
    newest = _time(times[0])
    oldest = _time(times[-1]) - F.expr(f"INTERVAL {days} DAYS")
    rows = log.where((F.col(BATCH) >= oldest) & (F.col(BATCH) < newest) & F.col("customer_id").isNotNull())
    rows = rows if condition is None else rows.where(condition)
    following = reduce(lambda found, t: F.when(F.col(BATCH) < _time(t), _time(t)).otherwise(found), times, F.lit(None).cast("timestamp_ntz"))
    return rows.groupBy("customer_id", following.alias("at")).agg(F.count("*").alias(name))


ACTIVITIES = ("n_usage", "n_tickets", "n_unpaid", "n_subscriptions")
FEATURES = ("unchanged", "unchanged_2", "signed_up", "signed_up_2", "versions", *ACTIVITIES, *(f"is_{p}" for p in PLANS))


def examples_of(wh: Warehouse, times: list[str]) -> DataFrame:
    """(customer_id, plan, at, cancels) and the features of all customers present at each moment."""
    log = lambda spec, name, condition=None: activity(wh.raw(spec), name, times, condition)
    unpaid = F.coalesce(normalize_text("status", "lower") != "paid", F.lit(True))
    counts = [log(USAGE_EVENTS, "n_usage"), log(SUPPORT_TICKETS, "n_tickets"), log(BILLING_INVOICES, "n_unpaid", unpaid),
              log(SUBSCRIPTIONS, "n_subscriptions")]
    joined = reduce(lambda rows, more: rows.join(more, ["customer_id", "at"], "left"), counts, customers_at(wh.dim_customer, times))
    log1p = lambda c: F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double"))
    unchanged, signed_up = log1p("days_unchanged"), log1p("days_signed_up")
    return joined.select(
        "customer_id", "plan", "at", LABEL, unchanged.alias("unchanged"), (unchanged * unchanged).alias("unchanged_2"),
        signed_up.alias("signed_up"), (signed_up * signed_up).alias("signed_up_2"), log1p("n_versions").alias("versions"),
        *[log1p(c).alias(c) for c in ACTIVITIES],
        *[F.coalesce(F.col("plan") == p, F.lit(False)).cast("double").alias(f"is_{p}") for p in PLANS],
    )


def fit_risk(examples: DataFrame) -> PipelineModel | float:
    """A model of ``cancels``; without examples of both outcomes, the smoothed share of those who cancelled."""
    n, cancelled = examples.agg(F.count(LABEL), F.coalesce(F.sum(LABEL), F.lit(0.0))).first()
    if cancelled in (0, n):
        return (cancelled + 0.5) / (n + 1)
    regression = LogisticRegression(labelCol=LABEL, regParam=1e-4, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), regression]).fit(examples)


def with_risk(examples: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``examples`` with the probability ``risk`` that each customer cancels."""
    if isinstance(model, float):
        return examples.withColumn("risk", F.lit(model))
    return model.transform(examples).withColumn("risk", vector_to_array("probability")[1]).select(*examples.columns, "risk")


def quality(scored: DataFrame) -> DataFrame:
    """One row: how many customers and cancellations there were, their share, the mean risk, and ``ranked_right``,
    the share of pairs in which the one who cancelled had the higher risk (equal risks count half); NULL without such pairs."""
    both = scored.agg(F.count_distinct(LABEL)).first()[0] == 2
    ranked = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol=LABEL, numBins=0).evaluate(scored) if both else None
    return scored.agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_cancelled"), F.avg(LABEL).alias("share"),
                      F.avg("risk").alias("mean_risk"), F.lit(ranked).cast("double").alias("ranked_right"))


def cancellation_risk(spark: SparkSession, root: str) -> DataFrame:
    """(customer_id, plan, risk) of every customer present on 2024-10-01, from what was loaded before.

    The examples are published as ``cancellation_examples``.  A model that has not seen
    the newest outcomes is measured on them; see ``cancellation_risk_quality``.
    """
    times = moments(AS_OF)
    examples = published(examples_of(Warehouse(spark, root, loaded_before=AS_OF), times), root, "cancellation_examples")
    last, known = examples.where(F.col("at") == _time(times[1])), examples.where(F.col(LABEL).isNotNull())
    published(quality(with_risk(last, fit_risk(known.where(F.col("at") < _time(times[1]))))), root, "cancellation_risk_quality")
    return with_risk(examples.where(F.col("at") == _time(AS_OF)), fit_risk(known)).select("customer_id", "plan", "risk")
