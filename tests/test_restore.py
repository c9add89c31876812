"""Rebuilding source tables from documents: every refusal, and no violation among the loaded rows."""

import json

from ferry.operators.constraints import constraint_check
from ferry.operators.restore import LOADED, accept_rows, read_rows
from ferry.sources import read_replica_docs
from ferry.spec import TABLES


def restore(docs):
    """All outcomes by (table, id), and the loaded rows of each table."""
    loaded, outcomes = {}, {}
    for name, spec in TABLES.items():
        rows = accept_rows(read_rows(docs.filter(docs.collection == name), spec), spec, loaded)
        loaded[name] = rows.filter(rows.outcome == LOADED).select(*spec.column_names)
        outcomes |= {(name, r["id"]): r["outcome"] for r in rows.select("id", "outcome").collect()}
    return outcomes, loaded


def test_every_reason_and_refused_parents(spark):
    # Made up for the test: one document per reason.
    person = {"name": "N", "email": "a@example.com"}
    order = {"customer_id": 1, "total_amount": 5}
    item = {"order_id": 1, "product_id": 1, "quantity": 2, "unit_price": "1.005"}
    docs = [
        ("customers", 1, person, LOADED), ("customers", 2, person, "duplicate_email"),
        ("customers", 3, {**person, "email": "A@example.com", "legacy": [1]}, LOADED), ("customers", 4, {"name": "N"}, "missing_value"),
        ("customers", 5, {"name": "x" * 101, "email": "b@example.com"}, "too_long"), ("customers", 6, {**person, "name": 7}, "bad_value"),
        ("customers", 7, "[1]", "bad_value"), ("customers", 8, "{", "bad_value"), ("customers", 9, None, "bad_value"),
        ("customers", 10, {"name": "x" * 101, "email": "c@example.com", "created_at": "soon"}, "bad_value"),
        ("customers", 11, {"name": "N", "email": "b@example.com"}, LOADED),
        ("products", 1, {"name": "P", "price": 99999999.99}, LOADED), ("products", 2, {"name": "P", "price": 99999999.995}, "too_long"),
        ("products", 3, {"name": "P", "price": 1e40}, "too_long"), ("products", 4, {"name": "P", "price": "free"}, "bad_value"),
        ("products", 5, {"name": "P", "price": 1, "stock": 1.5}, "bad_value"), ("products", 6, {"name": "P", "price": 1, "stock": 3000000000}, "bad_value"),
        ("orders", 1, order, LOADED), ("orders", 2, {**order, "customer_id": 2}, "missing_parent"), ("orders", 3, {**order, "customer_id": None}, "missing_value"),
        ("order_items", 1, item, LOADED), ("order_items", 2, {**item, "order_id": 2}, "missing_parent"),
        ("order_items", 3, {**item, "product_id": 2}, "missing_parent"),
        ("payments", 1, {"order_id": 2, "payment_method": "CASH", "amount": 1}, "missing_parent"),
    ]
    rows = [(t, i, body if body is None or isinstance(body, str) else json.dumps(body)) for t, i, body, _ in docs]
    outcomes, loaded = restore(spark.createDataFrame(rows, "collection string, doc_id bigint, body string"))
    assert outcomes == {(t, i): want for t, i, _, want in docs}
    assert str(loaded["order_items"].first()["unit_price"]) == "1.01"
    assert {t: df.schema.simpleString() for t, df in loaded.items()} == {
        t: "struct<" + ",".join(f"{c.name}:{c.dtype}" for c in spec.columns) + ">" for t, spec in TABLES.items()}


def test_loaded_rows_break_no_constraint(spark, odd):
    _, loaded = restore(read_replica_docs(spark, odd).dropDuplicates(["collection", "doc_id"]))
    assert all(df.count() for df in loaded.values())
    assert [r for r in constraint_check(loaded).collect() if r["violations"]] == []
