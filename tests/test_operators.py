"""Smaller operators on small frames built by the test, odd rows included."""

from datetime import datetime
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from ferry.functions import iso_text, parse_instant, parse_time_value
from ferry.operators.changes import classify_records, route_changes
from ferry.operators.constraints import restricted_deletes, upsert_rows
from ferry.sources import CHANGE_RECORDS_SCHEMA
from ferry.sources.ranges import range_predicates, range_scan, ranges_query

T = datetime(2026, 9, 22, 8, 0, 0)


def test_instants_and_iso_text(spark):
    df = spark.createDataFrame([("2026-09-22T08:00:07Z",), ("2026-09-22 08:00:07.5+00:00",), ("1790064007000000",),
                                ("yesterday",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_time_value("t")).collect()]
    assert got[0] == datetime(2026, 9, 22, 8, 0, 7) and got[1] == datetime(2026, 9, 22, 8, 0, 7, 500000)
    assert got[2] is not None and got[3] is None and got[4] is None
    assert df.select(parse_instant("t")).collect()[2][0] is None  # epoch micros are not ISO text
    txt = df.select(iso_text(parse_time_value("t"))).collect()
    assert txt[0][0] == "2026-09-22T08:00:07+00:00" and txt[1][0] == "2026-09-22T08:00:07.500000+00:00"


def _records(spark, rows):
    return spark.createDataFrame(
        [(t, 0, i, b'{"id": 1}', v if v is None else v.encode(), T) for i, (t, v) in enumerate(rows)],
        CHANGE_RECORDS_SCHEMA)


def test_classify_reasons(spark):
    # Made-up change records covering each reason a record can be unusable.
    rows = [
        ("postgres.public.orders", None),
        ("postgres.public.orders", '{"op":"c","after":{"id":1'),
        ("postgres.public.orders", '[1, 2]'),
        ("postgres.public.orders", '{"op":"t","after":{"id":1}}'),
        ("postgres.public.orders", '{"after":{"id":1}}'),
        ("postgres.public.orders", '{"op":"u","after":null}'),
        ("postgres.public.orders", '{"op":"d","before":{"customer_id":3}}'),
        ("postgres.public.orders", '{"op":"u","after":{"id":1,"total_amount":"abc"}}'),
        ("postgres.public.orders", '{"op":"u","after":{"id":1,"updated_at":"soon"}}'),
        ("postgres.public.orders", '{"op":"u","after":{"id":2,"total_amount":"-1.50","updated_at":1790064007000000}}'),
        ("postgres.public.orders", '{"op":"u","after":{"id":3,"updated_at":null},"source":{"ts_ms":1790064007123}}'),
        ("postgres.public.orders", '{"op":"c","after":{"id":4}}'),
        ("postgres.public.widgets", '{"op":"d","before":{"id":5}}'),
        ("__heartbeat.postgres", '{"ts_ms":1}'),
    ]
    got = {r["offset"]: r for r in classify_records(_records(spark, rows)).collect()}
    reasons = [got[i]["reason"] for i in range(9)]
    assert reasons == ["null_value", "bad_json", "bad_json", "unknown_op", "unknown_op", "missing_image",
                       "missing_image", "bad_value", "bad_value"]
    assert got[9]["reason"] is None and got[9]["image"]["total_amount"] == Decimal("-1.50")
    assert got[9]["version"] == datetime(2026, 9, 22, 8, 0, 7)
    assert got[10]["version"] == datetime(2026, 9, 22, 8, 0, 7, 123000)  # falls back to the commit time
    assert got[11]["version"] == datetime(2026, 9, 23)  # no version at all: the fixed as-of time
    assert got[12]["table_name"] == "widgets" and got[12]["version"] is None
    assert 13 not in got


def test_route_changes_with_a_map(spark):
    rec = _records(spark, [("postgres.public.orders", "{}"), ("postgres.public.legacy_orders", "{}"),
                           ("postgres.public.widgets", "{}")])
    out = route_changes(rec, {"postgres.public.legacy_orders": "orders"}, include=["orders"])
    assert sorted(r["table_name"] for r in out.collect()) == ["orders", "orders"]


def test_range_scan_matches_a_filter(spark):
    df = spark.range(0, 50000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    ranges = spark.createDataFrame([(0, 10000), (25000, 35000), (49990, 60000)], "range_lo bigint, range_hi bigint")
    got = sorted(r["id"] for r in range_scan(df, ranges).collect())
    want = [i for i in range(50000) if i < 10000 or 25000 <= i < 35000 or i >= 49990]
    assert got == want


def test_a_database_is_asked_for_stretches_of_ranges():
    ranges = [(-10000, 0), (0, 10000), (10000, 20000), (50000, 60000)]
    assert range_predicates(ranges, most=2) == ["id >= -10000 AND id < 10000", "id >= 10000 AND id < 20000", "id >= 50000 AND id < 60000"]


def test_the_ranges_query_finds_the_aligned_ranges_with_keys():
    con = duckdb.connect()
    con.execute("CREATE TABLE items AS SELECT unnest([-1, -10000, -10001, 0, 9999, 10000, 12345]) AS id")
    assert sorted(con.execute(ranges_query("items", "id", 10000)).fetchall()) == [(-20000, 1), (-10000, 2), (0, 2), (10000, 2)]


def test_upsert_rows_updates_named_columns_and_inserts(spark):
    table = spark.createDataFrame([(1, "PENDING", T, T), (2, "SHIPPED", T, None)],
                                  "id bigint, status string, created_at timestamp, updated_at timestamp")
    rows = spark.createDataFrame([(2, "PAID"), (9, "PAID")], "id bigint, status string")
    got = {r["id"]: r for r in upsert_rows(table, rows, ["status"], as_of=datetime(2026, 9, 23)).collect()}
    assert got[1]["status"] == "PENDING" and got[1]["updated_at"] == T
    assert got[2]["status"] == "PAID" and got[2]["updated_at"] == datetime(2026, 9, 23)
    assert got[9]["created_at"] == datetime(2026, 9, 23) and got[9]["status"] == "PAID"


def test_deleting_a_referenced_product_is_refused(spark):
    items = spark.createDataFrame([(1, 10, 100), (2, 10, 100), (3, 11, 101)], "id bigint, order_id bigint, product_id bigint")
    src = {"order_items": items}
    deleted = spark.createDataFrame([(100,), (102,)], "id bigint")
    got = restricted_deletes(src, "products", deleted).collect()
    assert [(r["id"], r["child_table"], r["references"]) for r in got] == [(100, "order_items", 2)]


def test_generated_tables_satisfy_every_constraint(spark):
    from ferry.operators.constraints import constraint_check
    from ferry.operators.generate import generate_tables

    counts = {"customers": 50, "products": 20, "orders": 80, "order_items": 160, "payments": 40}
    tables = generate_tables(spark, counts, seed=3, partitions=3)
    assert {t: df.count() for t, df in tables.items()} == counts
    assert constraint_check(tables).filter("violations > 0").count() == 0
    again = generate_tables(spark, counts, seed=3, partitions=7)
    assert sorted(tables["orders"].collect()) == sorted(again["orders"].collect())  # independent of partitioning
