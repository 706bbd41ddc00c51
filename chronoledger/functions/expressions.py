"""Column helpers shared by the models.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoledger.specs import DATE, FLAG, TIMESTAMP, Col

# Exact text shapes the loader accepts as dates and timestamps.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# plan name -> rank; anything else (or NULL) ranks -1.
PLAN_RANK = {"free": 0, "basic": 1, "premium": 2, "enterprise": 3}
PLAN_RANK_DEFAULT = -1
# plan name -> tier; anything else (or NULL) is Unknown.
PLAN_TIER = {"free": "Starter", "basic": "Growth", "premium": "Growth", "enterprise": "Enterprise"}
PLAN_TIER_DEFAULT = "Unknown"
# ticket priority -> rank; anything else (or NULL) ranks 99.
PRIORITY_RANK = {"critical": 0, "high": 1, "medium": 2, "low": 3}
PRIORITY_RANK_DEFAULT = 99
# usage event type -> category; anything else (or NULL) is other.
EVENT_CATEGORY = {"api_call": "count", "storage_gb": "storage", "bandwidth_gb": "bandwidth", "users_count": "users"}
EVENT_CATEGORY_DEFAULT = "other"

# Placeholder for a NULL part of a surrogate key.
NULL_KEY_PART = "<null>"
# End of an open validity range, for range comparisons.
OPEN_END_DATE = "9999-12-31"
OPEN_END_TS = "9999-12-31 00:00:00"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, case: str | None = None) -> Column:
    """Remove outer U+0020 spaces (tabs stay) and optionally lower- or upper-case."""
    out = F.trim(_c(c))
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    return out


def map_values(c: Column | str, mapping: Mapping[str, object], default: object) -> Column:
    """A CASE lookup: the mapped value of ``c``; NULL and unknown values take ``default``."""
    col = _c(c)
    out = None
    for k, v in mapping.items():
        out = F.when(col == F.lit(k), F.lit(v)) if out is None else out.when(col == F.lit(k), F.lit(v))
    return out.otherwise(F.lit(default))


def plan_rank(c: Column | str) -> Column:
    return map_values(c, PLAN_RANK, PLAN_RANK_DEFAULT).cast("int")


def plan_tier(c: Column | str) -> Column:
    return map_values(c, PLAN_TIER, PLAN_TIER_DEFAULT)


def priority_rank(c: Column | str) -> Column:
    return map_values(c, PRIORITY_RANK, PRIORITY_RANK_DEFAULT).cast("int")


def event_category(c: Column | str) -> Column:
    return map_values(c, EVENT_CATEGORY, EVENT_CATEGORY_DEFAULT)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of midnights crossed from ``start`` to ``end`` (dates or timestamps)."""
    return F.datediff(_c(end).cast("date"), _c(start).cast("date"))


def as_of_date(as_of: str) -> Column:
    return F.lit(as_of).cast("date")


def month_start_of(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(c), "month")


def day_bucket_ts(c: Column | str) -> Column:
    """Midnight of a timestamp, keeping the timestamp type."""
    return _c(c).cast("date").cast("timestamp_ntz")


def month_bucket_ts(c: Column | str) -> Column:
    """Midnight of the first day of a timestamp's month, keeping the timestamp type."""
    return F.trunc(_c(c).cast("date"), "month").cast("timestamp_ntz")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of month ``month`` of ``year``; months outside 1..12 roll over the year.

    NULL for a year outside 1..9999 or a month more than a century away.
    """
    y, m = _c(year), _c(month)
    y = F.when(y.between(1, 9999) & m.between(-1200, 1200), y)
    jan = F.make_date(y, F.lit(1), F.lit(1))
    return F.when(y.isNull() | m.isNull(), F.lit(None).cast("date")).otherwise(F.add_months(jan, m - F.lit(1)))


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts become a placeholder."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def period_value(start: Column | str, end: Column | str, rate: Column | str, as_of: str) -> Column:
    """Days of a period (an open end runs to ``as_of``) times a rate."""
    return days_between(start, F.coalesce(_c(end).cast("date"), as_of_date(as_of))) * _c(rate)


def parse_date_text(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a real date to DATE; anything else to NULL."""
    col = _c(c)
    return F.when(col.rlike(DATE_SHAPE), col.try_cast("date"))


def parse_timestamp_text(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a real time to TIMESTAMP_NTZ; anything else to NULL."""
    col = _c(c)
    return F.when(col.rlike(TIMESTAMP_SHAPE), col.try_cast("timestamp_ntz"))


def timestamp_text(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ written ``YYYY-MM-DD HH:MM:SS`` (whole seconds), independent of the session zone."""
    return F.substring(_c(c).cast("string"), 1, 19)


def typed_value(c: Col, src: Column | None = None) -> Column:
    """A RAW value of column ``c`` in its typed form (dates and times parsed, flags to boolean)."""
    col = F.col(c.name) if src is None else src
    if c.kind == DATE:
        return parse_date_text(col)
    if c.kind == TIMESTAMP:
        return parse_timestamp_text(col)
    if c.kind == FLAG:
        return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(col != F.lit(0))
    return col.cast(c.typed)
