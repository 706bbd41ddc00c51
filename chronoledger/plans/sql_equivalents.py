"""The jobs restated as plain SQL over the RAW logs, for DuckDB.

These statements are an independent formulation of what the Spark jobs
compute -- row_number windows instead of struct aggregates, a NOT EXISTS
instead of running maxima -- and serve as the test oracle: the tests run each
statement in DuckDB over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark job.
"""

from __future__ import annotations

from chronoledger.functions.expressions import (
    DATE_SHAPE,
    EVENT_CATEGORY,
    PLAN_RANK,
    PLAN_TIER,
    PRIORITY_RANK,
    TIMESTAMP_SHAPE,
)
from chronoledger.specs import (
    BILLING_INVOICES,
    CUSTOMERS,
    DATE,
    FLAG,
    PAYMENT_METHODS,
    PURCHASES,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    TIMESTAMP,
    USAGE_EVENTS,
    TableSpec,
)

AS_OF = "DATE '2025-01-01'"
RUN_TS = "TIMESTAMP '2025-01-01 02:00:00'"


def _typed(c, src: str | None = None) -> str:
    x = src or c.name
    if c.kind == DATE:
        return f"CASE WHEN regexp_full_match({x}, '{DATE_SHAPE[1:-2]}') THEN try_cast({x} AS DATE) END"
    if c.kind == TIMESTAMP:
        return f"CASE WHEN regexp_full_match({x}, '{TIMESTAMP_SHAPE[1:-2]}') THEN try_cast({x} AS TIMESTAMP) END"
    if c.kind == FLAG:
        return f"CASE WHEN {x} IS NULL THEN NULL ELSE {x} <> 0 END"
    return x


def _case(expr: str, mapping: dict, default) -> str:
    def lit(v):
        return f"'{v}'" if isinstance(v, str) else str(v)

    whens = " ".join(f"WHEN {expr} = '{k}' THEN {lit(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {lit(default)} END"


def _winners_ctes(spec: TableSpec) -> str:
    """CTEs ``w`` (batch winners, typed) and ``seq`` (winners numbered per key)."""
    key = spec.key
    typed = ", ".join(f"{_typed(c)} AS {c.name}" for c in spec.columns)
    order = [f"{_typed(spec.col(spec.cursor))} DESC NULLS LAST"]
    order += [f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in spec.column_names if c != key]
    order.append("_change_type DESC NULLS LAST")
    return f"""
ranked AS (
  SELECT {typed}, _change_type, _loaded_at,
         row_number() OVER (PARTITION BY {key}, _loaded_at ORDER BY {", ".join(order)}) AS _rn
  FROM raw_{spec.name}
),
w AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
seq AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _loaded_at) AS _bn FROM w),
writes AS (SELECT * FROM seq WHERE _bn = 1 OR _change_type = 'UPSERT'),
firstw AS (SELECT * FROM seq WHERE _bn = 1)"""


def upsert_state_sql(spec: TableSpec) -> str:
    key = spec.key
    extras = ", ".join(f"CAST({d} AS {'TIMESTAMP' if 'timestamp' in t else t.upper()}) AS {n}" for n, t, d in spec.state_extras)
    cols = ", ".join(f"f.{c}" if (c == key or c in spec.keep_columns) else f"l.{c}" for c in spec.column_names)
    return f"""WITH {_winners_ctes(spec)},
lastw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _loaded_at DESC) AS _r FROM writes) WHERE _r = 1
)
SELECT {cols}, l._loaded_at AS _dw_updated_at{", " + extras if extras else ""}
FROM firstw f JOIN lastw l ON f.{key} = l.{key}"""


def guarded_state_sql(spec: TableSpec) -> str:
    """State when a winner overwrites only with a strictly later cursor."""
    key, cur = spec.key, spec.cursor
    extras = ", ".join(f"CAST({d} AS {'TIMESTAMP' if 'timestamp' in t else t.upper()}) AS {n}" for n, t, d in spec.state_extras)
    cols = ", ".join(f"f.{c}" if (c == key or c in spec.keep_columns) else f"l.{c}" for c in spec.column_names)
    return f"""WITH {_winners_ctes(spec)},
cand AS (
  SELECT s.* FROM seq s JOIN firstw f ON s.{key} = f.{key}
  WHERE s._bn = 1 OR (s._change_type = 'UPSERT' AND s.{cur} IS NOT NULL
                      AND (f.{cur} IS NULL OR s.{cur} > f.{cur}))
),
lastw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {cur} DESC NULLS LAST, _loaded_at ASC) AS _r FROM cand
  ) WHERE _r = 1
)
SELECT {cols}, l._loaded_at AS _dw_updated_at{", " + extras if extras else ""}
FROM firstw f JOIN lastw l ON f.{key} = l.{key}"""


def insert_state_sql(spec: TableSpec, dedupe: bool = False) -> str:
    key = spec.key
    typed = ", ".join(f"{_typed(c)} AS {c.name}" for c in spec.columns)
    body = f"""SELECT {typed}, r._loaded_at AS _dw_updated_at
FROM raw_{spec.name} r
WHERE r._loaded_at = (SELECT min(_loaded_at) FROM raw_{spec.name} x WHERE x.{key} = r.{key})"""
    if dedupe:
        body = f"SELECT DISTINCT * FROM ({body})"
    return body


def history_sql(spec: TableSpec) -> str:
    key, cur = spec.key, spec.cursor
    cols = ", ".join(f"f.{c}" if (c == key or c in spec.keep_columns) else f"s.{c}" for c in spec.column_names)
    return f"""WITH {_winners_ctes(spec)},
states AS (SELECT {cols}, s._loaded_at FROM writes s JOIN firstw f ON s.{key} = f.{key}),
opened AS (
  SELECT * FROM states a
  WHERE a.{cur} IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM states b WHERE b.{key} = a.{key} AND b._loaded_at < a._loaded_at AND b.{cur} >= a.{cur})
)
SELECT * EXCLUDE (_loaded_at), {cur} AS valid_from,
       lead({cur}) OVER (PARTITION BY {key} ORDER BY {cur}) AS valid_to,
       md5({key} || '-' || strftime({cur}, '%Y-%m-%d %H:%M:%S')) AS scd_id
FROM opened"""


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _days(a: str, b: str) -> str:
    return f"CAST(date_diff('day', CAST({a} AS DATE), CAST({b} AS DATE)) AS INTEGER)"


def dim_customer_sql() -> str:
    plan = f"lower({_trim('plan')})"
    days = _days("valid_from", f"coalesce(CAST(valid_to AS DATE), {AS_OF})")
    return f"""SELECT scd_id AS customer_sk, customer_id, lower({_trim('email')}) AS email, {_trim('full_name')} AS full_name,
  {plan} AS plan, plan_price, lower({_trim('status')}) AS status, signup_date, valid_from, valid_to,
  valid_to IS NULL AS is_current, CAST({_case(plan, PLAN_RANK, -1)} AS INTEGER) AS plan_rank,
  {days} AS days_on_plan, CAST({days} * plan_price AS DECIMAL(21,2)) AS estimated_revenue_this_period,
  {_case(plan, PLAN_TIER, 'Unknown')} AS plan_tier
FROM ({history_sql(CUSTOMERS)})"""


def fct_purchases_sql() -> str:
    return f"""WITH dim AS ({dim_customer_sql()}),
p AS ({insert_state_sql(PURCHASES)})
SELECT p.purchase_id, p.customer_id, {_trim('p.product_name')} AS product_name, p.amount, p.purchase_date, p.created_at,
  CAST(date_trunc('month', p.purchase_date) AS DATE) AS purchase_month, CAST(year(p.purchase_date) AS INTEGER) AS purchase_year,
  d.full_name AS customer_name, d.plan AS plan_at_purchase, d.plan_tier AS plan_tier_at_purchase,
  d.days_on_plan AS customer_days_on_plan_at_purchase,
  CAST(CASE WHEN d.plan = 'free' THEN 0 ELSE p.amount END AS DECIMAL(10,2)) AS effective_revenue
FROM p LEFT JOIN dim d ON d.customer_id = p.customer_id
  AND CAST(d.valid_from AS DATE) <= p.purchase_date
  AND p.purchase_date < coalesce(CAST(d.valid_to AS DATE), DATE '9999-12-31')"""


def fct_billing_invoices_sql(current_only: bool = True) -> str:
    cur = "AND d.valid_to IS NULL" if current_only else ""
    days = _days("i.due_date", f"coalesce(CAST(i.paid_at AS DATE), {AS_OF})")
    status = f"lower({_trim('i.status')})"
    return f"""WITH dim AS ({dim_customer_sql()}),
i AS ({upsert_state_sql(BILLING_INVOICES)})
SELECT i.invoice_id, i.customer_id, d.full_name AS customer_name, i.amount, upper({_trim('i.currency')}) AS currency,
  {status} AS payment_status, i.due_date, i.paid_at, i.created_at, i.updated_at, i.paid_at IS NOT NULL AS is_paid,
  {days} AS days_to_pay,
  CAST(CASE WHEN {status} = 'paid' AND d.plan = 'free' THEN 0 WHEN {status} = 'paid' THEN i.amount ELSE 0 END AS DECIMAL(10,2)) AS collected_revenue,
  CAST(CASE WHEN {status} IN ('pending', 'overdue') THEN i.amount ELSE 0 END AS DECIMAL(10,2)) AS outstanding_revenue
FROM i LEFT JOIN dim d ON d.customer_id = i.customer_id {cur}
  AND CAST(d.valid_from AS DATE) <= i.due_date
  AND i.due_date < coalesce(CAST(d.valid_to AS DATE), DATE '9999-12-31')"""


def fct_usage_events_sql() -> str:
    etype = f"lower({_trim('e.event_type')})"
    return f"""WITH dim AS ({dim_customer_sql()}),
e AS ({insert_state_sql(USAGE_EVENTS)})
SELECT e.event_id, e.customer_id, d.full_name AS customer_name, d.plan AS current_plan, {etype} AS event_type,
  {_case(etype, EVENT_CATEGORY, 'other')} AS event_category, e.quantity, e.recorded_at,
  CAST(CAST(e.recorded_at AS DATE) AS TIMESTAMP) AS event_date,
  CAST(date_trunc('month', CAST(e.recorded_at AS DATE)) AS TIMESTAMP) AS event_month, e.created_at
FROM e LEFT JOIN dim d ON d.customer_id = e.customer_id AND d.valid_to IS NULL"""


def dim_subscription_sql() -> str:
    plan = f"lower({_trim('plan_type')})"
    return f"""SELECT scd_id AS subscription_sk, subscription_id, customer_id, {plan} AS plan_type, plan_price,
  lower({_trim('status')}) AS status, start_date, end_date, valid_from, valid_to, valid_to IS NULL AS is_current,
  CAST({_case(plan, PLAN_RANK, -1)} AS INTEGER) AS plan_rank, end_date IS NULL AS is_active,
  {_days('valid_from', f'coalesce(CAST(valid_to AS DATE), {AS_OF})')} AS days_in_this_state,
  {_days('start_date', f'coalesce(end_date, {AS_OF})')} AS total_subscription_days,
  {_case(plan, PLAN_TIER, 'Unknown')} AS plan_tier
FROM ({history_sql(SUBSCRIPTIONS)})"""


def dim_support_ticket_sql() -> str:
    status = f"lower({_trim('t.status')})"
    prio = f"lower({_trim('t.priority')})"
    return f"""WITH dim AS ({dim_customer_sql()}), t AS ({history_sql(SUPPORT_TICKETS)})
SELECT t.scd_id AS ticket_sk, t.ticket_id, t.customer_id, d.full_name AS customer_name, d.plan AS customer_plan,
  {_trim('t.subject')} AS subject, {_trim('t.description')} AS description, {prio} AS priority, {status} AS status,
  t.created_at, t.updated_at, t.valid_from, t.valid_to, t.valid_to IS NULL AS is_current_status,
  CAST({_case(prio, PRIORITY_RANK, 99)} AS INTEGER) AS priority_rank,
  {_days('t.created_at', AS_OF)} AS ticket_age_days,
  coalesce({status} IN ('resolved', 'closed'), false) AS is_resolved
FROM t LEFT JOIN dim d ON d.customer_id = t.customer_id AND d.valid_to IS NULL"""


MERGE_CUSTOMERS_SQL = upsert_state_sql(CUSTOMERS)
MERGE_CUSTOMERS_GUARDED_SQL = guarded_state_sql(CUSTOMERS)
MERGE_SUBSCRIPTIONS_SQL = upsert_state_sql(SUBSCRIPTIONS)
MERGE_BILLING_INVOICES_SQL = upsert_state_sql(BILLING_INVOICES)
MERGE_PAYMENT_METHODS_SQL = upsert_state_sql(PAYMENT_METHODS)
MERGE_SUPPORT_TICKETS_SQL = upsert_state_sql(SUPPORT_TICKETS)
MERGE_PURCHASES_SQL = insert_state_sql(PURCHASES)
MERGE_USAGE_EVENTS_SQL = insert_state_sql(USAGE_EVENTS)
MERGE_USAGE_EVENTS_DEDUP_SQL = insert_state_sql(USAGE_EVENTS, dedupe=True)
SNAPSHOT_CUSTOMERS_SQL = history_sql(CUSTOMERS)
SNAPSHOT_SUBSCRIPTIONS_SQL = history_sql(SUBSCRIPTIONS)
SNAPSHOT_PAYMENT_METHODS_SQL = history_sql(PAYMENT_METHODS)
SNAPSHOT_SUPPORT_TICKETS_SQL = history_sql(SUPPORT_TICKETS)
DIM_CUSTOMER_SQL = dim_customer_sql()
DIM_SUBSCRIPTION_SQL = dim_subscription_sql()
DIM_SUPPORT_TICKET_SQL = dim_support_ticket_sql()
FCT_PURCHASES_SQL = fct_purchases_sql()
FCT_BILLING_INVOICES_SQL = fct_billing_invoices_sql()
FCT_BILLING_INVOICES_TRUE_PIT_SQL = fct_billing_invoices_sql(current_only=False)
FCT_USAGE_EVENTS_SQL = fct_usage_events_sql()

REVENUE_BY_PLAN_AT_PURCHASE_SQL = f"""SELECT plan_at_purchase, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS rev
FROM ({FCT_PURCHASES_SQL}) GROUP BY plan_at_purchase"""

STG_CUSTOMERS_SQL = f"""SELECT customer_id, lower({_trim('email')}) AS email, {_trim('full_name')} AS full_name,
  lower({_trim('plan')}) AS plan, plan_price, lower({_trim('status')}) AS status, signup_date, updated_at,
  CAST({_case(f"lower({_trim('plan')})", PLAN_RANK, -1)} AS INTEGER) AS plan_rank,
  {_days('signup_date', AS_OF)} AS days_since_signup
FROM ({MERGE_CUSTOMERS_SQL}) WHERE _is_deleted = false"""

STG_PURCHASES_SQL = f"""SELECT purchase_id, customer_id, {_trim('product_name')} AS product_name, amount, purchase_date, created_at,
  CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, CAST(year(purchase_date) AS INTEGER) AS purchase_year
FROM ({MERGE_PURCHASES_SQL})"""

STG_SUBSCRIPTIONS_SQL = f"""SELECT subscription_id, customer_id, lower({_trim('plan_type')}) AS plan_type, plan_price,
  lower({_trim('status')}) AS status, start_date, end_date, created_at, updated_at,
  CAST({_case(f"lower({_trim('plan_type')})", PLAN_RANK, -1)} AS INTEGER) AS plan_rank, end_date IS NULL AS is_active
FROM ({MERGE_SUBSCRIPTIONS_SQL}) WHERE _is_deleted = false"""

STG_BILLING_INVOICES_SQL = f"""SELECT invoice_id, customer_id, amount, upper({_trim('currency')}) AS currency,
  lower({_trim('status')}) AS status, due_date, paid_at, created_at, updated_at, paid_at IS NOT NULL AS is_paid,
  {_days('due_date', f'coalesce(CAST(paid_at AS DATE), {AS_OF})')} AS days_to_pay
FROM ({MERGE_BILLING_INVOICES_SQL})"""

STG_PAYMENT_METHODS_SQL = f"""SELECT payment_method_id, customer_id, lower({_trim('type')}) AS type,
  lower({_trim('provider')}) AS provider, last_four, exp_month, exp_year, is_default,
  coalesce(is_default, false) AS is_default_method,
  CASE WHEN exp_year IS NULL OR exp_month IS NULL THEN NULL
       ELSE CAST(make_date(exp_year, 1, 1) + to_months(exp_month - 1) AS DATE) END AS expiration_date,
  coalesce(CAST(make_date(exp_year, 1, 1) + to_months(exp_month - 1) AS DATE) >= {AS_OF}, false) AS is_valid
FROM ({MERGE_PAYMENT_METHODS_SQL})"""

STG_USAGE_EVENTS_SQL = f"""SELECT event_id, customer_id, lower({_trim('event_type')}) AS event_type, quantity, recorded_at, created_at,
  CAST(CAST(recorded_at AS DATE) AS TIMESTAMP) AS event_date,
  CAST(date_trunc('month', CAST(recorded_at AS DATE)) AS TIMESTAMP) AS event_month,
  {_case(f"lower({_trim('event_type')})", EVENT_CATEGORY, 'other')} AS event_category
FROM ({MERGE_USAGE_EVENTS_SQL})"""

STG_SUPPORT_TICKETS_SQL = f"""SELECT ticket_id, customer_id, {_trim('subject')} AS subject, {_trim('description')} AS description,
  lower({_trim('priority')}) AS priority, lower({_trim('status')}) AS status, created_at, updated_at,
  CAST({_case(f"lower({_trim('priority')})", PRIORITY_RANK, 99)} AS INTEGER) AS priority_rank,
  {_days('created_at', AS_OF)} AS ticket_age_days,
  coalesce(lower({_trim('status')}) IN ('resolved', 'closed'), false) AS is_resolved
FROM ({MERGE_SUPPORT_TICKETS_SQL})"""

PLAN_DISTRIBUTION_SQL = f"SELECT plan, count(*) AS n FROM ({DIM_CUSTOMER_SQL}) WHERE valid_to IS NULL GROUP BY plan"

SUBSCRIPTION_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({DIM_SUBSCRIPTION_SQL}) WHERE valid_to IS NULL GROUP BY status"

ACTIVE_SUBSCRIPTIONS_BY_PLAN_SQL = f"""SELECT plan_type, count(*) AS n FROM ({DIM_SUBSCRIPTION_SQL})
WHERE valid_to IS NULL AND status = 'active' GROUP BY plan_type"""

MONTHLY_COLLECTED_REVENUE_SQL = f"""SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, CAST(sum(collected_revenue) AS DECIMAL(20,2)) AS rev
FROM ({FCT_BILLING_INVOICES_SQL}) WHERE payment_status = 'paid' GROUP BY 1"""

INVOICE_STATUS_SUMMARY_SQL = f"""SELECT payment_status, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM ({FCT_BILLING_INVOICES_SQL}) GROUP BY payment_status"""

USAGE_BY_EVENT_TYPE_SQL = f"""SELECT event_type, event_category, CAST(sum(quantity) AS DECIMAL(22,2)) AS total, count(*) AS n
FROM ({FCT_USAGE_EVENTS_SQL}) GROUP BY event_type, event_category"""

USAGE_BY_CATEGORY_SQL = f"""SELECT event_category, CAST(sum(quantity) AS DECIMAL(22,2)) AS total, count(*) AS n
FROM ({FCT_USAGE_EVENTS_SQL}) GROUP BY event_category"""

USAGE_BY_CUSTOMER_SQL = f"""SELECT customer_name, event_category, CAST(sum(quantity) AS DECIMAL(22,2)) AS total
FROM ({FCT_USAGE_EVENTS_SQL}) GROUP BY customer_name, event_category"""

USAGE_BY_CUSTOMER_ID_SQL = f"""WITH f AS ({FCT_USAGE_EVENTS_SQL}),
cur AS (SELECT customer_id, full_name FROM ({DIM_CUSTOMER_SQL}) WHERE valid_to IS NULL)
SELECT a.customer_id, cur.full_name AS customer_name, a.event_category, a.total
FROM (SELECT customer_id, event_category, CAST(sum(quantity) AS DECIMAL(22,2)) AS total FROM f GROUP BY 1, 2) a
LEFT JOIN cur ON cur.customer_id = a.customer_id"""

MONTHLY_REVENUE_BY_PLAN_SQL = f"""SELECT plan, count(DISTINCT customer_id) AS n, CAST(sum(plan_price) AS DECIMAL(20,2)) AS rev
FROM ({DIM_CUSTOMER_SQL}) WHERE valid_to IS NULL GROUP BY plan"""

CUSTOMER_VERSION_STATS_SQL = f"""SELECT customer_id, full_name, count(*) AS n, min(valid_from) AS first_seen, max(valid_from) AS last_changed
FROM ({DIM_CUSTOMER_SQL}) GROUP BY customer_id, full_name"""

CUSTOMER_DIRECTORY_SQL = f"SELECT DISTINCT customer_id, full_name FROM ({DIM_CUSTOMER_SQL})"

PURCHASE_PLAN_COMPARISON_SQL = f"""WITH f AS ({FCT_PURCHASES_SQL}),
cur AS (SELECT customer_id, plan FROM ({DIM_CUSTOMER_SQL}) WHERE valid_to IS NULL)
SELECT f.purchase_id, f.customer_name, f.product_name, f.purchase_date, f.amount, f.plan_at_purchase,
  cur.plan AS current_plan,
  CASE WHEN f.plan_at_purchase IS NOT DISTINCT FROM cur.plan THEN 'SAME' ELSE 'DIFFERENT' END AS match_status
FROM f JOIN cur ON cur.customer_id = f.customer_id"""

PURCHASE_PLAN_DRIFT_SQL = f"""SELECT purchase_id, customer_name, purchase_date, amount, plan_at_purchase, current_plan, match_status
FROM ({PURCHASE_PLAN_COMPARISON_SQL}) WHERE plan_at_purchase <> current_plan"""

SUBSCRIPTION_ROSTER_SQL = f"""WITH s AS ({DIM_SUBSCRIPTION_SQL}),
cur AS (SELECT customer_id, full_name FROM ({DIM_CUSTOMER_SQL}) WHERE valid_to IS NULL)
SELECT s.subscription_id, s.customer_id, cur.full_name, s.plan_type, s.plan_price, s.status, s.start_date, s.end_date, s.is_active
FROM s JOIN cur ON cur.customer_id = s.customer_id WHERE s.valid_to IS NULL"""

CUSTOMER_HISTORY_SQL = f"""SELECT customer_id, full_name, plan, plan_price, status, valid_from, valid_to, days_on_plan, is_current
FROM ({DIM_CUSTOMER_SQL}) WHERE customer_id = 'CUST_000000001'"""

CUSTOMER_PLAN_TIMELINE_SQL = f"""SELECT plan, valid_from AS span_start, coalesce(valid_to, {RUN_TS}) AS span_end
FROM ({DIM_CUSTOMER_SQL}) WHERE customer_id = 'CUST_000000001'"""

INVOICE_LEDGER_SQL = f"""SELECT invoice_id, customer_name, amount, currency, payment_status, due_date, paid_at, is_paid, days_to_pay
FROM ({FCT_BILLING_INVOICES_SQL}) ORDER BY due_date DESC NULLS LAST, invoice_id"""

OVERVIEW_COUNTS_SQL = f"""SELECT 'Raw Customers' AS label, count(*) AS n FROM raw_customers
UNION ALL SELECT 'Staging Customers', count(*) FROM ({MERGE_CUSTOMERS_SQL})
UNION ALL SELECT 'SCD2 Versions', count(*) FROM ({SNAPSHOT_CUSTOMERS_SQL})
UNION ALL SELECT 'Purchases', count(*) FROM ({FCT_PURCHASES_SQL})
UNION ALL SELECT 'Subscriptions', count(*) FROM ({MERGE_SUBSCRIPTIONS_SQL})
UNION ALL SELECT 'Invoices', count(*) FROM ({MERGE_BILLING_INVOICES_SQL})
UNION ALL SELECT 'Usage Events', count(*) FROM ({MERGE_USAGE_EVENTS_SQL})
UNION ALL SELECT 'Support Tickets', count(*) FROM ({MERGE_SUPPORT_TICKETS_SQL})"""

LAYER_ROW_COUNTS_SQL = f"""SELECT 'RAW.CUSTOMERS' AS layer, count(*) AS n FROM raw_customers
UNION ALL SELECT 'STAGING.CUSTOMERS', count(*) FROM ({MERGE_CUSTOMERS_SQL})
UNION ALL SELECT 'SNAPSHOTS.DIM_CUSTOMER_SNAPSHOT', count(*) FROM ({SNAPSHOT_CUSTOMERS_SQL})
UNION ALL SELECT 'MARTS.DIM_CUSTOMER', count(*) FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'MARTS.FCT_PURCHASES', count(*) FROM ({FCT_PURCHASES_SQL})
UNION ALL SELECT 'MARTS.FCT_BILLING_INVOICES', count(*) FROM ({FCT_BILLING_INVOICES_SQL})
UNION ALL SELECT 'MARTS.FCT_USAGE_EVENTS', count(*) FROM ({FCT_USAGE_EVENTS_SQL})"""

CHECK_SCD2_OVERLAP_SQL = f"""WITH d AS ({DIM_CUSTOMER_SQL})
SELECT a.customer_id, a.valid_from, a.valid_to
FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.customer_sk <> b.customer_sk
  AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31 00:00:00')
  AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31 00:00:00')"""

CLOSE_REMOVED_VERSIONS_SQL = f"""WITH gone AS (SELECT customer_id AS id FROM ({MERGE_CUSTOMERS_SQL}) WHERE lower({_trim('status')}) = 'cancelled')
SELECT * REPLACE (CASE WHEN valid_to IS NULL AND customer_id IN (SELECT id FROM gone) THEN greatest({RUN_TS}, valid_from) ELSE valid_to END AS valid_to)
FROM ({SNAPSHOT_CUSTOMERS_SQL})"""


def _models_cte() -> str:
    return f"""stg_customers AS ({STG_CUSTOMERS_SQL}),
stg_subscriptions AS ({STG_SUBSCRIPTIONS_SQL}),
stg_purchases AS ({STG_PURCHASES_SQL}),
stg_billing_invoices AS ({STG_BILLING_INVOICES_SQL}),
stg_payment_methods AS ({STG_PAYMENT_METHODS_SQL}),
stg_usage_events AS ({STG_USAGE_EVENTS_SQL}),
stg_support_tickets AS ({STG_SUPPORT_TICKETS_SQL}),
dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_subscription AS ({DIM_SUBSCRIPTION_SQL}),
dim_support_ticket AS ({DIM_SUPPORT_TICKET_SQL}),
fct_purchases AS ({FCT_PURCHASES_SQL}),
fct_billing_invoices AS ({FCT_BILLING_INVOICES_SQL}),
fct_usage_events AS ({FCT_USAGE_EVENTS_SQL})"""


_KEYS = [
    ("stg_customers", "customer_id"), ("stg_subscriptions", "subscription_id"), ("stg_purchases", "purchase_id"),
    ("stg_billing_invoices", "invoice_id"), ("stg_payment_methods", "payment_method_id"), ("stg_usage_events", "event_id"),
    ("stg_support_tickets", "ticket_id"), ("dim_customer", "customer_sk"), ("dim_subscription", "subscription_sk"),
    ("dim_support_ticket", "ticket_sk"), ("fct_purchases", "purchase_id"), ("fct_billing_invoices", "invoice_id"),
    ("fct_usage_events", "event_id"),
]
_NOT_NULL = _KEYS + [("stg_purchases", "amount"), ("dim_customer", "customer_id")]
_ACCEPTED = [
    ("stg_customers", "plan", "'free','basic','premium','enterprise'"),
    ("stg_customers", "status", "'active','cancelled','suspended'"),
    ("stg_subscriptions", "plan_type", "'free','basic','premium','enterprise'"),
    ("stg_subscriptions", "status", "'active','cancelled','expired'"),
    ("stg_billing_invoices", "status", "'pending','paid','overdue','refunded'"),
    ("stg_payment_methods", "type", "'credit_card','paypal','bank_transfer'"),
    ("stg_support_tickets", "priority", "'low','medium','high','critical'"),
    ("stg_support_tickets", "status", "'open','in_progress','resolved','closed'"),
    ("dim_customer", "plan", "'free','basic','premium','enterprise'"),
    ("dim_subscription", "plan_type", "'free','basic','premium','enterprise'"),
    ("dim_support_ticket", "priority", "'low','medium','high','critical'"),
    ("dim_support_ticket", "status", "'open','in_progress','resolved','closed'"),
    ("fct_billing_invoices", "payment_status", "'pending','paid','overdue','refunded'"),
]
_RELATIONSHIPS = ["dim_subscription", "dim_support_ticket", "fct_purchases", "fct_billing_invoices"]

CHECK_UNIQUE_SQL = f"WITH {_models_cte()}\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM {m} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in _KEYS
)

CHECK_NOT_NULL_SQL = f"WITH {_models_cte()}\nSELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) AS n FROM {m} WHERE {c} IS NULL" for m, c in _NOT_NULL
) + ") WHERE n > 0"

CHECK_ACCEPTED_VALUES_SQL = f"WITH {_models_cte()}\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM {m} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY {c}"
    for m, c, vals in _ACCEPTED
)

CHECK_RELATIONSHIPS_SQL = f"WITH {_models_cte()}\n" + "\nUNION ALL ".join(
    f"SELECT '{m}' AS model, 'customer_id' AS column_name, customer_id AS value, count(*) AS n FROM {m} c "
    f"WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer p WHERE p.customer_id = c.customer_id) "
    f"GROUP BY customer_id"
    for m in _RELATIONSHIPS
)

CHECK_SUITE_SQL = f"""WITH {_models_cte()},
u AS ({"UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, 'unique' AS check_name, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failures "
    for m, c in _KEYS
)}),
nn AS ({"UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM {m} WHERE {c} IS NULL) AS failures "
    for m, c in _NOT_NULL
)}),
av AS ({"UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, 'accepted_values' AS check_name, "
    f"(SELECT count(DISTINCT {c}) FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})) AS failures "
    for m, c, vals in _ACCEPTED
)}),
rel AS ({"UNION ALL ".join(
    f"SELECT '{m}' AS model, 'customer_id' AS column_name, 'relationships' AS check_name, "
    f"(SELECT count(*) FROM {m} c WHERE customer_id IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM dim_customer p WHERE p.customer_id = c.customer_id)) AS failures "
    for m in _RELATIONSHIPS
)})
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM (SELECT * FROM u UNION ALL SELECT * FROM nn UNION ALL SELECT * FROM av UNION ALL SELECT * FROM rel)"""


def _state_sql(spec: TableSpec) -> str:
    return upsert_state_sql(spec) if spec.is_upsert else insert_state_sql(spec)


def _taken_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.column_names)
    return f"""SELECT DISTINCT {cols} FROM ({_state_sql(spec)}) s
WHERE s.{spec.cursor} > (SELECT CAST(watermark AS TIMESTAMP) FROM extract_marks WHERE table_name = '{spec.name}')"""


_ALL = [CUSTOMERS, PURCHASES, SUBSCRIPTIONS, BILLING_INVOICES, PAYMENT_METHODS, USAGE_EVENTS, SUPPORT_TICKETS]

EXTRACT_CHANGES_SQL = "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, {s.key} AS key, {s.cursor} AS cursor, '{s.change_type}' AS change_type "
    f"FROM ({_taken_sql(s)})"
    for s in _ALL
)

_TAKEN_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, count(*) AS n_rows, max({s.cursor}) AS max_cursor FROM ({_taken_sql(s)})"
    for s in _ALL
)

ADVANCE_MARKS_SQL = f"""WITH c AS ({_TAKEN_COUNTS})
SELECT m.table_name, CASE WHEN coalesce(c.n_rows, 0) > 0 THEN '2025-01-01 02:00:00' ELSE m.watermark END AS watermark,
  CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows, coalesce(c.n_rows, 0) > 0 AS changed
FROM extract_marks m LEFT JOIN c ON c.table_name = m.table_name"""

ADVANCE_MARKS_MAX_CURSOR_SQL = f"""WITH c AS ({_TAKEN_COUNTS})
SELECT m.table_name, CASE WHEN coalesce(c.n_rows, 0) > 0 THEN strftime(c.max_cursor, '%Y-%m-%d %H:%M:%S') ELSE m.watermark END AS watermark,
  CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows, coalesce(c.n_rows, 0) > 0 AS changed
FROM extract_marks m LEFT JOIN c ON c.table_name = m.table_name"""

CUSTOMER_PLAN_CHANGES_SQL = f"""WITH s AS (
  SELECT customer_id, valid_from AS changed_at,
    lag(plan) OVER (PARTITION BY customer_id ORDER BY valid_from) AS old_plan, plan AS new_plan,
    lag(plan_rank) OVER (PARTITION BY customer_id ORDER BY valid_from) AS old_rank, plan_rank AS new_rank,
    row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS rn
  FROM ({DIM_CUSTOMER_SQL}))
SELECT customer_id, changed_at, old_plan, new_plan,
  CASE WHEN new_rank > old_rank THEN 'upgrade' WHEN new_rank < old_rank THEN 'downgrade' ELSE 'lateral' END AS direction
FROM s WHERE rn > 1 AND old_plan IS DISTINCT FROM new_plan"""

HISTORY_AT_SQL = f"""SELECT customer_id, email, full_name, plan, plan_price, status, signup_date, plan_rank, plan_tier,
  valid_from, valid_to, date_diff('day', valid_from::DATE, DATE '2024-07-01')::INT AS days_on_plan
FROM ({DIM_CUSTOMER_SQL})
WHERE valid_from <= TIMESTAMP '2024-07-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-07-01')"""

CHURNED_CUSTOMERS_BY_MONTH_SQL = f"""WITH s AS (
  SELECT customer_id, valid_from, status,
    lag(status) OVER w AS old_status, row_number() OVER w AS rn
  FROM ({DIM_CUSTOMER_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT date_trunc('month', valid_from)::DATE AS month, count(DISTINCT customer_id) AS n
FROM s WHERE rn > 1 AND status = 'cancelled' AND old_status IS DISTINCT FROM 'cancelled' GROUP BY 1"""

RECURRING_REVENUE_MOVEMENTS_SQL = f"""WITH r AS (
  SELECT customer_id, valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31') AS valid_to,
    CASE WHEN coalesce(status, '') <> 'cancelled' AND plan_price > 0 THEN plan_price ELSE 0 END AS revenue
  FROM ({DIM_CUSTOMER_SQL})),
months AS (SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(valid_from)) FROM r), {AS_OF} - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month),
held AS (SELECT month, customer_id, revenue FROM months JOIN r
  ON valid_from <= month + INTERVAL 1 MONTH - INTERVAL 1 SECOND AND month + INTERVAL 1 MONTH - INTERVAL 1 SECOND < valid_to),
pairs AS (SELECT m.month, c.customer_id, coalesce(a.revenue, 0) AS old, coalesce(b.revenue, 0) AS new
  FROM months m CROSS JOIN (SELECT DISTINCT customer_id FROM r) c
  LEFT JOIN held a ON a.customer_id = c.customer_id AND a.month = m.month - INTERVAL 1 MONTH
  LEFT JOIN held b ON b.customer_id = c.customer_id AND b.month = m.month)
SELECT month, CAST(sum(old) AS DECIMAL(20,2)) AS opening,
  CAST(coalesce(sum(new - old) FILTER (old = 0), 0) AS DECIMAL(20,2)) AS new_revenue,
  CAST(coalesce(sum(new - old) FILTER (old > 0 AND new > old), 0) AS DECIMAL(20,2)) AS expansion,
  CAST(coalesce(sum(old - new) FILTER (new > 0 AND new < old), 0) AS DECIMAL(20,2)) AS contraction,
  CAST(coalesce(sum(old - new) FILTER (new = 0), 0) AS DECIMAL(20,2)) AS churned, CAST(sum(new) AS DECIMAL(20,2)) AS closing
FROM pairs GROUP BY month HAVING count_if(old <> new) > 0"""

PLAN_RETENTION_SQL = f"""WITH v AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS n FROM ({DIM_CUSTOMER_SQL})),
alive AS (SELECT * FROM v WHERE status IS DISTINCT FROM 'cancelled'),
starts AS (SELECT * FROM alive a WHERE NOT EXISTS (
  SELECT 1 FROM alive b WHERE b.customer_id = a.customer_id AND b.n = a.n - 1 AND b.plan IS NOT DISTINCT FROM a.plan)),
stays AS (SELECT s.plan, CAST(s.valid_from AS DATE) AS start_day, (
    SELECT CAST(max(coalesce(e.valid_to, TIMESTAMP '9999-12-31')) AS DATE) FROM alive e WHERE e.customer_id = s.customer_id AND e.n >= s.n AND e.n < coalesce(
      (SELECT min(o.n) FROM v o WHERE o.customer_id = s.customer_id AND o.n > s.n AND (o.status = 'cancelled' OR o.plan IS DISTINCT FROM s.plan)), 1000000)
  ) AS end_day FROM starts s)
SELECT plan, days, count(*) AS n_stays, count_if(end_day >= start_day + days) AS n_retained, count_if(end_day >= start_day + days) / count(*) AS retention
FROM stays CROSS JOIN (SELECT CAST(unnest([30, 90, 180, 365]) AS INTEGER) AS days) WHERE start_day + days <= {AS_OF} GROUP BY plan, days"""

CUSTOMER_ACCOUNTS_SQL = f"""WITH p AS (SELECT customer_id, sum(amount) AS x FROM (SELECT DISTINCT ON (purchase_id) * FROM ({STG_PURCHASES_SQL})) GROUP BY 1),
i AS (SELECT customer_id, sum(outstanding_revenue) AS x FROM ({FCT_BILLING_INVOICES_SQL}) GROUP BY 1),
s AS (SELECT customer_id, count(*) AS x FROM ({STG_SUBSCRIPTIONS_SQL}) WHERE status = 'active' GROUP BY 1),
m AS (SELECT DISTINCT customer_id FROM ({STG_PAYMENT_METHODS_SQL}) WHERE is_default_method AND is_valid),
e AS (SELECT customer_id, sum(quantity) FILTER (event_category = 'count') AS x, max(recorded_at) AS y
  FROM (SELECT DISTINCT ON (event_id) * FROM ({STG_USAGE_EVENTS_SQL})) GROUP BY 1),
t AS (SELECT customer_id, count(*) AS x FROM ({STG_SUPPORT_TICKETS_SQL}) WHERE NOT is_resolved GROUP BY 1)
SELECT d.customer_id, full_name, plan, status, CAST(coalesce(p.x, 0) AS DECIMAL(20,2)) AS purchase_total,
  CAST(coalesce(i.x, 0) AS DECIMAL(20,2)) AS outstanding, coalesce(s.x, 0) AS active_subscriptions, m.customer_id IS NOT NULL AS has_valid_default,
  CAST(coalesce(e.x, 0) AS DECIMAL(22,2)) AS api_calls, e.y AS last_event_at, coalesce(t.x, 0) AS open_tickets
FROM ({DIM_CUSTOMER_SQL}) d LEFT JOIN p USING (customer_id) LEFT JOIN i USING (customer_id) LEFT JOIN s USING (customer_id)
  LEFT JOIN m USING (customer_id) LEFT JOIN e USING (customer_id) LEFT JOIN t USING (customer_id) WHERE valid_to IS NULL"""

BILLING_RECONCILIATION_SQL = f"""WITH months AS (SELECT CAST(unnest(generate_series(DATE '1990-01-01', {AS_OF} - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT customer_id, month, count(*) AS n, coalesce(sum(plan_price), 0) AS x FROM ({STG_SUBSCRIPTIONS_SQL}) JOIN months
  ON start_date <= month AND month < coalesce(end_date, DATE '9999-12-31') WHERE customer_id IS NOT NULL GROUP BY ALL),
i AS (SELECT customer_id, CAST(date_trunc('month', due_date) AS DATE) AS month, count(*) AS n, coalesce(sum(amount), 0) AS x
  FROM ({STG_BILLING_INVOICES_SQL}) WHERE customer_id IS NOT NULL AND date_trunc('month', due_date) < {AS_OF} GROUP BY ALL)
SELECT customer_id, month, coalesce(s.n, 0) AS n_subscriptions, CAST(coalesce(s.x, 0) AS DECIMAL(20,2)) AS subscribed,
  coalesce(i.n, 0) AS n_invoices, CAST(coalesce(i.x, 0) AS DECIMAL(20,2)) AS invoiced,
  CAST(coalesce(i.x, 0) - coalesce(s.x, 0) AS DECIMAL(21,2)) AS difference
FROM s FULL JOIN i USING (customer_id, month) WHERE coalesce(s.x, 0) <> coalesce(i.x, 0)"""

TICKET_RESOLUTION_TIMES_SQL = f"""WITH v AS ({DIM_SUPPORT_TICKET_SQL}),
resolved AS (SELECT ticket_id, min(valid_from) AS since FROM v a WHERE NOT EXISTS (
  SELECT 1 FROM v b WHERE b.ticket_id = a.ticket_id AND b.valid_from >= a.valid_from AND NOT b.is_resolved) GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, priority, date_diff('second', created_at, since) / 3600 AS hours
  FROM v LEFT JOIN resolved USING (ticket_id) WHERE valid_to IS NULL AND created_at IS NOT NULL)
SELECT month, priority, count(*) AS n_tickets, count(hours) AS n_resolved, quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM t GROUP BY month, priority"""
