"""Malformed change records, huge keys and other inputs at the edge, with literal expected results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ferry.operators import reconcile, snapshot
from ferry.operators.changes import classify_records
from ferry.operators.generate import generate_tables
from ferry.sources import CHANGE_RECORDS_SCHEMA, COPY_LEDGER_SCHEMA
from ferry.streaming import replicate as R

T = datetime(2026, 9, 22, 8)
# Made-up and deliberately damaged record values, each with the reason that sets it aside.
CASES = [
    ('{"op":"c","after":{"id":1}}', None),
    ('{"op":"c","after":{"id":1}} trailing', "bad_json"),
    ('{"op":"c","after":{"id":1}},{"op":"c"}', "bad_json"),
    ('{"op":"c","after":{"id":1}}]', "bad_json"),
    ('{"op":"c","after":{"id":1}}] trailing', "bad_json"),
    ('{"op":"c","after":{"id":1}},null]', "bad_json"),
    ('{"op":"c","after":{"id":1}}],[null', "bad_json"),
    ('{"op":"c","after":{"id":NaN}}', "bad_json"),
    (' {"op":"c","after":{"id":1}} \n', None),
    ("null", "bad_json"),
    ("{'op':'c','after':{'id':1}}", "bad_json"),
    ("", "bad_json"),
    ("5", "bad_json"),
    ('[{"op":"c"}]', "bad_json"),
    ('{"op":"c","after":', "bad_json"),
    (None, "null_value"),
    ("{}", "unknown_op"),
    ('{"op":"c","after":5}', "missing_image"),
    ('{"op":"c","after":{"id":1},"source":{"ts_ms":99999999999999999}}', None),
    ('{"op":"u","after":{"id":1,"updated_at":"2026-13-01T00:00:00Z"}}', "bad_value"),
    ('{"op":"u","after":{"id":1,"total_amount":"ten"}}', "bad_value"),
]


@pytest.fixture()
def damaged(spark):
    return spark.createDataFrame([("postgres.public.orders", 0, i, b"{}", None if v is None else v.encode(), T)
                                  for i, (v, _) in enumerate(CASES)], CHANGE_RECORDS_SCHEMA)


def test_every_damaged_record_has_its_reason(damaged):
    got = {r["offset"]: r["reason"] for r in classify_records(damaged).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_a_stream_sets_damaged_records_aside_and_goes_on(spark, damaged, scratch):
    damaged.write.parquet(f"{scratch}/landing")
    target = f"{scratch}/target"
    R.initialise(spark, target, R.change_events(R.classify_records(damaged.limit(0))))
    q = R.start_replication(spark, R.read_change_stream(spark, scratch, "landing"), target, f"{target}/_checkpoint")
    q.awaitTermination()
    assert {r["offset"]: r["reason"] for r in R.quarantine_table(spark, target).collect()} == {
        i: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert [(r["table_name"], r["id"]) for r in R.read_state(spark, target).collect()] == [("orders", 1)]


def test_keys_above_the_exact_range_of_doubles_fall_in_their_own_range(spark):
    keys = spark.createDataFrame([(9007199254749999,), (9007199254750000,)], "id bigint")
    got = sorted((r["range_lo"], r["range_hi"], r["rows"]) for r in snapshot.key_ranges({"orders": keys}).collect())
    assert got == [(9007199254740000, 9007199254750000, 1), (9007199254750000, 9007199254760000, 1)]


def test_checksum_buckets_of_far_apart_keys(spark):
    far = 3 * 2**60 + 1
    source = {"orders": spark.createDataFrame([(0,), (99_999,), (100_000,), (far,)], "id bigint")}
    docs = spark.createDataFrame([("orders", 0, "{}"), ("orders", far, "{}")], "collection string, doc_id bigint, body string")
    got = {r["bucket"]: (r["source_rows"], r["target_rows"], r["passed"]) for r in reconcile.range_checksum(source, docs).collect()}
    assert got == {0: (2, 1, False), 1: (1, 0, False), far // 100_000: (1, 1, True)}


def test_a_ledger_with_an_empty_range_can_be_audited(spark):
    ledger = spark.createDataFrame([("run", "orders", 0, 0, 0, "complete", T)], COPY_LEDGER_SCHEMA)
    orders = spark.createDataFrame([], "id bigint")
    rows = snapshot.verify_ledger(ledger, {"orders": orders}).collect()
    assert [(r["recorded_rows"], r["extract_rows"], r["ok"]) for r in rows] == [(0, 0, True)]


def test_more_payments_than_orders(spark):
    tables = generate_tables(spark, {"customers": 3, "products": 3, "orders": 4, "order_items": 5, "payments": 10})
    assert tables["payments"].count() == 10
    assert tables["payments"].join(tables["orders"].select(F.col("id").alias("order_id")), "order_id", "left_anti").count() == 0
