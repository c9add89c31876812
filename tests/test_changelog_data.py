"""Change-log jobs over the whole test tables against a plain-Python reading of the same files."""

import os

import pytest

from ferry.plans import changelog, replication
from tests import models

FOLDERS = ["sf0.01", "odd"]


def _utc(v):
    return v.replace(tzinfo=None) if v is not None and v.tzinfo else v


def _naive(v):
    if v is None:
        return None
    return v.astimezone(models.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_changes(spark, folder):
    want = {(r["topic"], r["partition"], r["offset"]): (r["table_name"], r["op"], r["id"], _naive(r["version"]),
                                                        _naive(r["commit_ts"]))
            for r in models.usable(f"{folder}/change_records.parquet")}
    got = {(r.topic, r.partition, r.offset): (r.table_name, r.op, r.id, r.version, r.commit_ts)
           for r in changelog.decode_changes(spark, folder).collect()}
    assert got == want


def test_quarantine_changes(spark, folder):
    want = {pos: reason for pos, (reason, _) in models.classify(f"{folder}/change_records.parquet").items() if reason}
    got = {(r.topic, r.partition, r.offset): r.reason for r in changelog.quarantine_changes(spark, folder).collect()}
    assert got == want


def test_replicate_changes(spark, folder):
    ev = models.extract_events(folder) + models.log_events(models.usable(f"{folder}/change_records.parquet"))
    want = {k: (_naive(e["ver"]), e["pos"] if e["pos"] >= 0 else None) for k, e in models.replay(ev).items()}
    got = {(r.table_name, r.id): (r.version, r.offset) for r in replication.replicate_changes(spark, folder).collect()}
    assert got == want


def test_change_outcomes(spark, folder):
    rows = [r for r in models.usable(f"{folder}/change_records.parquet") if r["table_name"] in models.TABLES]
    want = models.outcomes(models.extract_events(folder) + models.log_events(rows))
    got = {((r.table_name, r.id), r.offset): r.outcome for r in changelog.change_outcomes(spark, folder).collect()}
    assert got == want


def test_stream_replicate_equals_batch(spark, folder):
    from ferry.plans import streams

    got = sorted(tuple(r) for r in streams.stream_replicate(spark, folder).collect())
    want = sorted(tuple(r) for r in replication.replicate_changes(spark, folder).collect())
    assert got == want


def test_replica_orphans(spark, folder):
    import pyarrow.parquet as pq

    rows = models.usable(f"{folder}/change_records.parquet")
    ev = models.extract_events(folder) + models.log_events(rows)
    images = {(r["table_name"], r["id"], r["offset"]): r["image"] for r in rows}
    extract = {}
    for t in models.TABLES:
        for r in pq.read_table(f"{folder}/src_{t}.parquet").to_pylist():
            extract[(t, r["id"])] = r
    values = {}
    for k, e in models.replay(ev).items():
        values[k] = extract[k] if e["pos"] < 0 else images[(k[0], k[1], e["pos"])]
    fks = [("orders", "customer_id", "customers"), ("order_items", "order_id", "orders"),
           ("order_items", "product_id", "products"), ("payments", "order_id", "orders")]
    want = set()
    for child, col, parent in fks:
        for (t, i), v in values.items():
            p = v.get(col)
            if t == child and p is not None and (parent, int(p)) not in values:
                want.add((child, i, col, int(p)))
    got = {tuple(r) for r in replication.replica_orphans(spark, folder).collect()}
    assert got == want
