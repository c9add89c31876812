"""Row histories against sequential replay, and compacted logs that replay like the whole log."""

import os

import pyarrow.parquet as pq
import pytest

from ferry.operators.fold import change_events, extract_events, fold, present_rows
from ferry.operators.history import compact_changes, row_versions
from ferry.operators.changes import usable_changes
from ferry.plans import changelog, replication
from ferry.plans.common import extracts
from ferry.spec import TABLES
from tests import models
from tests.test_changelog_data import _naive


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _value(kind, v):
    """A field of an image or extract row as its declared type has it."""
    if v is None:
        return None
    if kind == "time":
        return v if hasattr(v, "year") else models.parse_time(v)
    return str(v) if kind == "text" else round(float(v), 2)


def _replayed(folder):
    """The history of all rows by replaying one event after the other."""
    rows = {}
    for t, spec in TABLES.items():
        for r in pq.read_table(f"{folder}/src_{t}.parquet").to_pylist():
            version = (r.get("updated_at") if t != "order_items" else None) or r["created_at"] or models.AS_OF
            rows.setdefault((t, r["id"]), []).append((-1, "c", version, None, r))
    for r in models.usable(f"{folder}/change_records.parquet"):
        if r["table_name"] in TABLES:
            rows.setdefault((r["table_name"], r["id"]), []).append((r["offset"], r["op"], r["version"], r["commit_ts"], r["image"]))
    for (t, i), events in rows.items():
        held = None  # the open version: its row, version time and values
        for pos, op, version, commit, image in sorted(events, key=lambda e: e[0]):
            if op == "d":
                if held:
                    yield (*held[0], pos, _naive(held[1]), _naive(commit or models.AS_OF), held[3])
                held = None
            elif held is None or version >= held[1]:
                values = {c.name: _value(c.kind, image.get(c.name)) for c in TABLES[t].columns if c.name != "id"}
                changed = None
                if held:
                    yield (*held[0], pos, _naive(held[1]), _naive(version), held[3])
                    changed = tuple(sorted(c for c in values if values[c] != held[2][c]))
                held = ((t, i, pos if pos >= 0 else None), version, values, changed)
        if held:
            yield (*held[0], None, _naive(held[1]), None, held[3])


def test_history_equals_sequential_replay(spark, folder):
    got = [(*r[:6], None if r[6] is None else tuple(r[6])) for r in changelog.row_history(spark, folder).collect()]
    want = list(_replayed(folder))
    assert len(got) == len(want) and set(got) == set(want)
    current = {(r[0], r[1], r[4], r[2]) for r in got if r[3] is None}
    assert current == {tuple(r) for r in replication.replicate_changes(spark, folder).filter("table_name <> 'widgets'").collect()}


def test_versions_find_their_neighbours_across_buckets(spark):
    events = [("start", -1, "a"), ("updated", 3, "b"), ("updated", 9, "b"), ("deleted", 40, None), ("inserted", 41, "c"), ("updated", 90, "d")]
    rows = [("orders", 1, pos, outcome, status) for outcome, pos, status in events]
    accepted = spark.createDataFrame(rows, "table_name string, id long, _pos long, outcome string, status string").selectExpr(
        "table_name", "id", "_pos", "outcome", "timestamp_seconds(_pos) AS _ver", "CAST(null AS timestamp) AS commit_ts", "status")
    from ferry.operators.fold import image_struct

    accepted = accepted.withColumn("image", image_struct(accepted, ["status"])).drop("status")
    results = []
    for width in (1, 5, 1000):
        results.append(sorted((r["from_offset"] or -1, r["to_offset"], r["changed"]) for r in row_versions(accepted, width).collect()))
    assert results[0] == [(-1, 3, None), (3, 9, ["status"]), (9, 40, []), (41, 90, None), (90, None, ["status"])]
    assert results[0] == results[1] == results[2]


def test_a_compacted_log_replays_like_the_whole_log(spark, folder):
    short = changelog.compact_changes(spark, folder)
    whole = {tuple(r.values()) for r in pq.read_table(f"{folder}/change_records.parquet").to_pylist()}
    utc = models.timezone.utc
    rows = [(r.topic, r.partition, r.offset, r.key and bytes(r.key), bytes(r.value), r.timestamp) for r in short.collect()]
    assert {r[:5] for r in rows} <= {r[:5] for r in whole} and len({r[:3] for r in rows}) == len(rows) < len(whole)
    assert {r[5] for r in rows} <= {r[5].astimezone(utc).replace(tzinfo=None) if r[5].tzinfo else r[5] for r in whole}
    ex = extract_events(extracts(spark, folder))
    for start in (ex, ex.limit(0), ex.filter("id % 3 = 0")):
        got = present_rows(fold(start.unionByName(change_events(usable_changes(short)))))
        want = present_rows(fold(start.unionByName(change_events(usable_changes(spark.read.parquet(f"{folder}/change_records.parquet"))))))
        assert sorted(got.collect()) == sorted(want.collect())
    assert compact_changes(short, usable_changes(short)).count() == len(rows)
