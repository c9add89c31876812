"""Table specifications of the replicated shop database.

A ``TableSpec`` names a source table, its key, its typed columns, the columns that version a row,
and the constraints the source database declares. Operators are written against specs, so any
keyed table can be replicated by adding a spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Stand-in for "now" when a row carries no version at all; fixed once per run so results repeat.
AS_OF = datetime(2026, 9, 23, tzinfo=timezone.utc)
AS_OF_TEXT = "2026-09-23T00:00:00Z"

# Change-log topics are named "<prefix><table>".
TOPIC_PREFIX = "postgres.public."


@dataclass(frozen=True)
class Col:
    """One source column.

    kind is one of: int (whole number), money (fixed-point decimal), text, time (instant).
    """

    name: str
    dtype: str
    kind: str
    not_null: bool = False
    max_len: int | None = None
    max_abs_exp: int | None = None  # values must stay below 10**max_abs_exp in absolute value


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: str = "id"
    # The row version is the first non-null of these columns.
    version_cols: tuple[str, ...] = ("updated_at", "created_at")
    unique: tuple[str, ...] = ()
    # (column, parent table) pairs; the parent's key is its ``key``.
    parents: tuple[tuple[str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _ts(name: str) -> Col:
    return Col(name, "timestamp", "time")


# The source schema: column types, NOT NULL, VARCHAR lengths, DECIMAL precision (as the power of
# ten a value must stay below), the unique e-mail and the foreign keys of the shop database.
CUSTOMERS = TableSpec(
    "customers",
    (
        Col("id", "bigint", "int", True),
        Col("name", "string", "text", True, 100),
        Col("email", "string", "text", True, 150),
        Col("phone", "string", "text", False, 20),
        _ts("created_at"),
        _ts("updated_at"),
    ),
    unique=("email",),
)
PRODUCTS = TableSpec(
    "products",
    (
        Col("id", "bigint", "int", True),
        Col("name", "string", "text", True, 200),
        Col("category", "string", "text", False, 50),
        Col("price", "decimal(10,2)", "money", True, None, 8),
        Col("stock", "int", "int"),
        _ts("created_at"),
        _ts("updated_at"),
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        Col("id", "bigint", "int", True),
        Col("customer_id", "bigint", "int", True),
        Col("status", "string", "text", False, 20),
        Col("total_amount", "decimal(12,2)", "money", False, None, 10),
        _ts("created_at"),
        _ts("updated_at"),
    ),
    parents=(("customer_id", "customers"),),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Col("id", "bigint", "int", True),
        Col("order_id", "bigint", "int", True),
        Col("product_id", "bigint", "int", True),
        Col("quantity", "int", "int", True),
        Col("unit_price", "decimal(10,2)", "money", True, None, 8),
        _ts("created_at"),
    ),
    version_cols=("created_at",),
    parents=(("order_id", "orders"), ("product_id", "products")),
)
PAYMENTS = TableSpec(
    "payments",
    (
        Col("id", "bigint", "int", True),
        Col("order_id", "bigint", "int", True),
        Col("payment_method", "string", "text", True, 20),
        Col("amount", "decimal(12,2)", "money", True, None, 10),
        Col("status", "string", "text", False, 20),
        Col("transaction_ref", "string", "text", False, 100),
        _ts("created_at"),
        _ts("updated_at"),
    ),
    parents=(("order_id", "orders"),),
)

# Copy order: parents before children.
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
}

# Cascading foreign keys: deleting a parent row deletes these children with it.
CASCADES: dict[str, tuple[tuple[str, str], ...]] = {
    "customers": (("orders", "customer_id"),),
    "orders": (("order_items", "order_id"), ("payments", "order_id")),
}


def image_columns() -> list[Col]:
    """Every column of every table, once: the typed shape of a row image in the change log."""
    seen: dict[str, Col] = {}
    for spec in TABLES.values():
        for c in spec.columns:
            prev = seen.get(c.name)
            if prev is None:
                seen[c.name] = c
            elif prev.dtype != c.dtype:
                # Same name, different precision: keep the wider decimal.
                if prev.kind == c.kind == "money":
                    seen[c.name] = max(prev, c, key=lambda x: x.dtype)
                else:
                    raise ValueError(f"column {c.name} has two types")
    return list(seen.values())
