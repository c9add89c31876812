"""Documents written by the snapshot copy parse back to the extract rows (exact round trip)."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq

from ferry.plans import copy
from ferry.spec import AS_OF, TABLES


def _instant(text):
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def test_snapshot_documents_round_trip(spark, sf001):
    docs = {(r["table_name"], r["id"]): r for r in copy.snapshot_copy(spark, sf001).collect()}
    n = 0
    for table, spec in TABLES.items():
        for row in pq.read_table(f"{sf001}/src_{table}.parquet").to_pylist():
            d = docs[(table, row["id"])]
            body = json.loads(d["document"])
            assert body["_id"] == row["id"]
            for c in spec.columns:
                if c.name == spec.key:
                    continue
                v, got = row[c.name], body[c.name]
                if v is None:
                    assert got is None
                elif c.kind == "money":
                    assert Decimal(str(got)).quantize(Decimal("0.01")) == v
                elif c.kind == "time":
                    assert _instant(got) == v.astimezone(timezone.utc)
                else:
                    assert got == v
            version = next((row[c] for c in spec.version_cols if row[c] is not None), AS_OF)
            assert _instant(body["_source_ts"]) == version.astimezone(timezone.utc)
            n += 1
    assert n == len(docs)


def test_orders_documents_spelling(spark, sf001):
    rows = copy.orders_documents(spark, sf001).collect()
    src = {r["id"]: r for r in pq.read_table(f"{sf001}/src_orders.parquet").to_pylist()}
    for r in rows:
        s = src[r["_id"]]
        for c in ("created_at", "updated_at"):
            if s[c] is None:
                assert r[c] is None
            else:
                want = s[c].astimezone(timezone.utc).isoformat()
                assert r[c] == want
