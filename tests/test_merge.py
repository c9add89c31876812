"""Field-level merge ($set semantics) on made-up documents and change records."""

import json
from datetime import datetime

from ferry.operators.merge import merge_documents
from ferry.sources import CHANGE_RECORDS_SCHEMA, REPLICA_DOCS_SCHEMA

T = datetime(2026, 9, 22, 8, 0, 0)
TOPIC = "postgres.public.orders"


def change(offset, op, image, ts_ms=1790064000000):
    # Made-up change envelope for the test.
    env = {"op": op, "after" if op != "d" else "before": image, "source": {"ts_ms": ts_ms}}
    return (TOPIC, 0, offset, b"{}", json.dumps(env).encode(), T)


def test_set_semantics(spark):
    docs = spark.createDataFrame([
        ("orders", 1, '{"_id":1,"customer_id":5,"status":"PENDING","total_amount":10.5,"legacy_flag":true,'
                      '"_source_ts":"2026-09-22T08:00:00Z"}'),
        ("orders", 2, '{"_id":2,"status":"PENDING","_source_ts":"2026-09-22T08:00:00Z"}'),
        ("orders", 3, '{"_id":3,"status":"PENDING"}'),
        ("orders", 4, '{"_id":4,"status":"PENDING","_source_ts":"2026-09-22T08:00:00Z"}'),
    ], REPLICA_DOCS_SCHEMA)
    records = spark.createDataFrame([
        # Key 1: an update supplies status and a null total; customer_id is omitted; a new field appears.
        change(1, "u", {"id": 1, "status": "PAID", "total_amount": None, "note": "x",
                        "updated_at": "2026-09-22T09:00:00Z"}),
        # Key 1: a stale update (older version) is rejected whole, even for fields it alone supplies.
        change(2, "u", {"id": 1, "status": "CANCELLED", "coupon": "c", "updated_at": "2026-09-22T07:00:00Z"}),
        # Key 2: deleted, then re-inserted with only some fields.
        change(3, "d", {"id": 2}),
        change(4, "c", {"id": 2, "status": "NEW", "total_amount": "7.25", "updated_at": "2026-09-22T07:00:00Z"}),
        # Key 3: an unversioned document accepts no upsert.
        change(5, "u", {"id": 3, "status": "PAID", "updated_at": "2026-09-22T09:00:00Z"}),
        # Key 4: deleted for good.
        change(6, "d", {"id": 4}),
        # Key 5: a new key.
        change(7, "c", {"id": 5, "status": "PENDING", "created_at": 1790064000000000}),
    ], CHANGE_RECORDS_SCHEMA)
    got = {r["id"]: json.loads(r["body"]) for r in merge_documents(docs, records).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[1] == {"_id": 1, "customer_id": 5, "status": "PAID", "total_amount": None, "legacy_flag": True,
                      "note": "x", "updated_at": "2026-09-22T09:00:00+00:00", "_source_ts": "2026-09-22T09:00:00+00:00"}
    assert got[2] == {"_id": 2, "status": "NEW", "total_amount": 7.25, "updated_at": "2026-09-22T07:00:00+00:00",
                      "_source_ts": "2026-09-22T07:00:00+00:00"}
    assert got[3] == {"_id": 3, "status": "PENDING"}
    assert got[5]["created_at"] == "2026-09-22T08:00:00+00:00" and got[5]["status"] == "PENDING"


def test_documents_without_changes_keep_their_very_text(spark):
    body = '{ "status" : "PENDING",  "total_amount":10.50, "_id":7 }'
    docs = spark.createDataFrame([("orders", 7, body), ("orders", 7, body), ("orders", 8, "not json")], REPLICA_DOCS_SCHEMA)
    records = spark.createDataFrame([change(1, "c", {"id": 9, "status": "NEW", "updated_at": "2026-09-22T09:00:00Z"})], CHANGE_RECORDS_SCHEMA)
    got = {r["id"]: r["body"] for r in merge_documents(docs, records).collect()}
    assert got.keys() == {7, 8, 9} and (got[7], got[8]) == (body, "not json")
