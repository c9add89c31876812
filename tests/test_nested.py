"""Nested order documents, and keys to read again after unusable changes."""

from ferry.operators.nested import nest_orders
from ferry.operators.refetch import record_key, refetch_keys
from ferry.spec import TABLES


def table(spark, name, rows):
    """Rows given as dicts, with nulls for the columns they leave out."""
    spec = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.ddl)


def test_orders_hold_their_parts_once_and_in_order(spark):
    nested = {r["id"]: r for r in nest_orders({
        "customers": table(spark, "customers", [{"id": 1, "name": " Ann ", "email": "a@example.com"}]),
        "products": table(spark, "products", [{"id": 1, "name": "P"}]),
        "orders": table(spark, "orders", [{"id": 1, "customer_id": 1}, {"id": 2, "customer_id": 9}, {"id": 3}]),
        "order_items": table(spark, "order_items", [
            {"id": 12, "order_id": 1, "product_id": 1}, {"id": 2, "order_id": 1, "product_id": 8}, {"id": 3, "order_id": 1},
            {"id": 4, "order_id": 7}, {"id": 5}]),
        "payments": table(spark, "payments", [{"id": 1, "order_id": 2}, {"id": 2}]),
    }).collect()}
    assert set(nested) == {1, 2, 3}
    assert tuple(nested[1]["customer"]) == (1, " Ann ", "a@example.com")
    assert nested[2]["customer"] is None and nested[3]["customer"] is None
    assert [(i["id"], i["product_name"]) for i in nested[1]["items"]] == [(2, None), (3, None), (12, "P")]
    assert nested[1]["payments"] == [] and nested[2]["items"] == []
    assert [p["id"] for p in nested[2]["payments"]] == [1]


def test_only_later_deletes_and_present_versions_make_a_change_good(spark):
    state = spark.createDataFrame(
        [("orders", 1, 50, None), ("orders", 2, None, (60,)), ("orders", 3, 10, (-1,)), ("orders", 4, None, (-1,))],
        "table_name string, id bigint, last_delete bigint, winner struct<pos: bigint>")
    log = [(1, 40), (1, 51), (1, 51), (2, 59), (3, 11), (3, 9), (4, 5), (4, 4), (5, 1), (None, 7), (None, 8)]
    rejected = spark.createDataFrame([("t", 0, o, "orders", i) for i, o in log],
                                     "topic string, partition int, offset bigint, table_name string, id bigint")
    got = {r["id"]: (r["records"], r["first_offset"], r["present"]) for r in refetch_keys(rejected, state).collect()}
    assert got == {1: (1, 51, False), 3: (1, 11, True), 4: (2, 4, True), 5: (1, 1, False), None: (2, 7, False)}
    assert refetch_keys(rejected.limit(0), state).count() == 0


def test_record_keys(spark):
    # Made up for the test: keys in good and in damaged JSON.
    keys = {'{"id": 42}': 42, '{"id": "42"}': None, '{"id": 4.5}': None, '{"id": null}': None, '{"id": 4': None, "[]": None, "7": None, None: None}
    df = spark.createDataFrame([(k,) for k in keys], "text string").selectExpr("text", "cast(text as binary) AS key")
    assert {r["text"]: r["id"] for r in df.select("text", record_key().alias("id")).collect()} == keys
