"""Declarations of the seven source tables.

A :class:`TableSpec` says everything the generic operators need to know about a
table: its key, its change cursor, whether changes are upserts or inserts, the
typed columns in source order, the columns a later upsert may overwrite and the
audit columns the current-state table carries.  Adding a source table means
adding one spec; no operator knows about subscriptions.
"""

from __future__ import annotations

from dataclasses import dataclass

UPSERT = "UPSERT"
INSERT = "INSERT"

# Column kinds.  RAW logs hold dates and timestamps as text; numbers are typed.
TEXT = "text"
DATE = "date"
TIMESTAMP = "timestamp"
MONEY = "decimal(10,2)"
QUANTITY = "decimal(12,2)"
INT = "int"
FLAG = "flag"  # an integer 0/1 in RAW, a boolean in current state

# Spark SQL type of each kind once typed.
TYPED = {
    TEXT: "string",
    DATE: "date",
    TIMESTAMP: "timestamp_ntz",
    MONEY: "decimal(10,2)",
    QUANTITY: "decimal(12,2)",
    INT: "int",
    FLAG: "boolean",
}

# Spark SQL type of each kind in a RAW log.
RAW = {
    TEXT: "string",
    DATE: "string",
    TIMESTAMP: "string",
    MONEY: "decimal(10,2)",
    QUANTITY: "decimal(12,2)",
    INT: "int",
    FLAG: "int",
}

# Text limits of the RAW tables, in characters: the named columns below, and 50
# for every other text column (dates and timestamps are text in RAW too).
TEXT_LIMITS = {
    "email": 255,
    "full_name": 255,
    "product_name": 255,
    "currency": 10,
    "last_four": 10,
    "_change_type": 20,
    "subject": 500,
    "description": 5000,
}
DEFAULT_TEXT_LIMIT = 50


@dataclass(frozen=True)
class Col:
    name: str
    kind: str

    @property
    def typed(self) -> str:
        return TYPED[self.kind]

    @property
    def raw(self) -> str:
        return RAW[self.kind]

    @property
    def is_text_in_raw(self) -> bool:
        return self.raw == "string"

    @property
    def text_limit(self) -> int:
        return TEXT_LIMITS.get(self.name, DEFAULT_TEXT_LIMIT)


@dataclass(frozen=True)
class TableSpec:
    """One source table: key, cursor, change type, columns and merge rules."""

    name: str
    key: str
    cursor: str
    change_type: str
    columns: tuple[Col, ...]
    update_columns: tuple[str, ...] = ()
    # Audit columns of current state after _dw_updated_at: (name, SQL type, default SQL).
    state_extras: tuple[tuple[str, str, str], ...] = ()
    history: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def is_upsert(self) -> bool:
        return self.change_type == UPSERT

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def keep_columns(self) -> list[str]:
        """Columns that keep the value of the row that first inserted the key."""
        return [c for c in self.column_names if c != self.key and c not in self.update_columns]

    @property
    def csv_columns(self) -> list[str]:
        """Field order of a landed change file: the columns, then ``_change_type``."""
        return self.column_names + ["_change_type"]

    @property
    def is_live(self) -> str | None:
        """Condition for the rows of current state that aren't marked as deleted; None if they never are."""
        return "NOT _is_deleted" if any(name == "_is_deleted" for name, *_ in self.state_extras) else None

    @property
    def state_columns(self) -> list[str]:
        return self.column_names + ["_dw_updated_at"] + [e[0] for e in self.state_extras]


def _cols(*pairs: tuple[str, str]) -> tuple[Col, ...]:
    return tuple(Col(n, k) for n, k in pairs)


CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    cursor="updated_at",
    change_type=UPSERT,
    columns=_cols(
        ("customer_id", TEXT),
        ("email", TEXT),
        ("full_name", TEXT),
        ("plan", TEXT),
        ("plan_price", MONEY),
        ("status", TEXT),
        ("signup_date", DATE),
        ("updated_at", TIMESTAMP),
    ),
    update_columns=("email", "full_name", "plan", "plan_price", "status", "updated_at"),
    state_extras=(("_is_deleted", "boolean", "false"), ("_deleted_at", "timestamp_ntz", "null")),
    history=True,
)

PURCHASES = TableSpec(
    name="purchases",
    key="purchase_id",
    cursor="created_at",
    change_type=INSERT,
    columns=_cols(
        ("purchase_id", TEXT),
        ("customer_id", TEXT),
        ("product_name", TEXT),
        ("amount", MONEY),
        ("purchase_date", DATE),
        ("created_at", TIMESTAMP),
    ),
)

SUBSCRIPTIONS = TableSpec(
    name="subscriptions",
    key="subscription_id",
    cursor="updated_at",
    change_type=UPSERT,
    columns=_cols(
        ("subscription_id", TEXT),
        ("customer_id", TEXT),
        ("plan_type", TEXT),
        ("plan_price", MONEY),
        ("status", TEXT),
        ("start_date", DATE),
        ("end_date", DATE),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    update_columns=("plan_type", "plan_price", "status", "end_date", "updated_at"),
    state_extras=(("_is_deleted", "boolean", "false"),),
    history=True,
)

BILLING_INVOICES = TableSpec(
    name="billing_invoices",
    key="invoice_id",
    cursor="updated_at",
    change_type=UPSERT,
    columns=_cols(
        ("invoice_id", TEXT),
        ("customer_id", TEXT),
        ("amount", MONEY),
        ("currency", TEXT),
        ("status", TEXT),
        ("due_date", DATE),
        ("paid_at", TIMESTAMP),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    update_columns=("status", "paid_at", "amount", "updated_at"),
)

PAYMENT_METHODS = TableSpec(
    name="payment_methods",
    key="payment_method_id",
    cursor="updated_at",
    change_type=UPSERT,
    columns=_cols(
        ("payment_method_id", TEXT),
        ("customer_id", TEXT),
        ("type", TEXT),
        ("provider", TEXT),
        ("last_four", TEXT),
        ("exp_month", INT),
        ("exp_year", INT),
        ("is_default", FLAG),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    update_columns=("type", "provider", "last_four", "exp_month", "exp_year", "is_default", "updated_at"),
    history=True,
)

USAGE_EVENTS = TableSpec(
    name="usage_events",
    key="event_id",
    cursor="created_at",
    change_type=INSERT,
    columns=_cols(
        ("event_id", TEXT),
        ("customer_id", TEXT),
        ("event_type", TEXT),
        ("quantity", QUANTITY),
        ("recorded_at", TIMESTAMP),
        ("created_at", TIMESTAMP),
    ),
)

SUPPORT_TICKETS = TableSpec(
    name="support_tickets",
    key="ticket_id",
    cursor="updated_at",
    change_type=UPSERT,
    columns=_cols(
        ("ticket_id", TEXT),
        ("customer_id", TEXT),
        ("subject", TEXT),
        ("description", TEXT),
        ("priority", TEXT),
        ("status", TEXT),
        ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    update_columns=("priority", "status", "subject", "description", "updated_at"),
    history=True,
)

# In the order the extraction configuration lists them.
ALL_SPECS: tuple[TableSpec, ...] = (
    CUSTOMERS,
    PURCHASES,
    SUBSCRIPTIONS,
    BILLING_INVOICES,
    PAYMENT_METHODS,
    USAGE_EVENTS,
    SUPPORT_TICKETS,
)

SPECS_BY_NAME: dict[str, TableSpec] = {s.name: s for s in ALL_SPECS}


def spec_for(name: str) -> TableSpec:
    """The spec of a source table, by its name (``customers``) or RAW name (``raw_customers``)."""
    return SPECS_BY_NAME[name[4:] if name.startswith("raw_") else name]
