"""The replica's related tables as nested documents, for reads that need an order with all its parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.spec import TABLES


def _lists(rows: DataFrame, name: str, entry: list[Column]) -> DataFrame:
    """Per ``order_id`` the entries of its rows as one list, in the order of their first field."""
    return rows.filter(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(*entry))).alias(name))


def nest_orders(replica: dict[str, DataFrame]) -> DataFrame:
    """One row per order with its ``customer``, ``items`` and ``payments`` inside.

    ``replica`` has the five tables, each key once. An order whose customer is absent has none; an item
    whose product is absent has no product name. Lists without entries are empty. Items and payments of
    absent orders are left out. Only the columns that are shown are shuffled. An order's entries end in
    one row, as its document holds them all.
    """
    customers = replica["customers"].select(F.col("id").alias("customer_id"), F.struct("id", "name", "email").alias("customer"))
    names = replica["products"].select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    items = _lists(replica["order_items"].join(names, "product_id", "left"), "items",
                   [F.col(c) for c in ("id", "product_id", "product_name", "quantity", "unit_price")])
    payments = _lists(replica["payments"], "payments", [F.col(c) for c in ("id", "payment_method", "amount", "status")])
    nested = (replica["orders"].select(*TABLES["orders"].column_names).join(customers, "customer_id", "left")
              .join(items, "id", "left").join(payments, "id", "left"))
    return nested.select(*TABLES["orders"].column_names, "customer", *[
        F.coalesce(c, F.array().cast(nested.schema[c].dataType)).alias(c) for c in ("items", "payments")])
