"""Streaming replication over a log split into several files: any batch split and a restart
between batches give the batch result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ferry.operators.fold import extract_events, present_rows
from ferry.operators.changes import quarantine_changes
from ferry.plans import replication
from ferry.plans.common import extracts
from ferry.streaming import replicate as R


def _split_log(spark, folder, out, parts=4):
    rec = spark.read.parquet(f"{folder}/change_records.parquet")
    # Re-lay the same records out as several files, oldest offsets first, like a landing folder.
    b = rec.withColumn("_b", F.ntile(parts).over(Window.orderBy("offset", "topic", "partition")))
    for i in range(1, parts + 1):
        b.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{out}/log/part-{i}")
    # Redeliver the second slice again at the end.
    b.filter(F.col("_b") == 2).drop("_b").coalesce(1).write.parquet(f"{out}/log/part-{parts + 1}")


def test_stream_with_restart_equals_batch(spark, sf001, scratch):
    _split_log(spark, sf001, scratch)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch}/log") for f in fs if f.endswith(".parquet"))
    land = f"{scratch}/landing"
    os.makedirs(land)
    target = f"{scratch}/target"
    R.initialise(spark, target, extract_events(extracts(spark, sf001)))

    def run():
        q = R.start_replication(spark, R.read_change_stream(spark, scratch, "landing", files_per_trigger=1),
                                target, f"{target}/_checkpoint")
        q.awaitTermination()

    # Files arrive over time; the stream stops after each arrival and restarts from its checkpoint.
    for i, f in enumerate(files):
        os.link(f, f"{land}/f{i}.parquet")
        run()
    got = sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect())
    want = sorted(tuple(r) for r in replication.replicate_changes(spark, sf001).collect())
    assert got == want
    quarantined = R.quarantine_table(spark, target).count()
    assert quarantined == quarantine_changes(table_records_of(spark, sf001)).count()


def table_records_of(spark, folder):
    from ferry.sources import read_change_records

    return read_change_records(spark, folder)


def test_a_later_drain_continues_from_committed_positions(spark, sf001, scratch):
    from ferry.plans import streams

    target = f"{scratch}/drain"
    first = streams.drain_changes(spark, sf001, timeout=300, target=target)
    assert first.filter("not drained").count() == 0
    commits = R.committed(spark, target, "batch")
    again = streams.drain_changes(spark, sf001, timeout=300, target=target)
    # Nothing new arrived: no batch runs and the replica is unchanged.
    assert R.committed(spark, target, "batch") == commits
    assert sorted(tuple(r) for r in again.drop("drained").collect()) == sorted(tuple(r) for r in first.drop("drained").collect())


def test_a_batch_that_dies_while_writing_is_repaired_by_its_retry(spark, sf001, scratch, monkeypatch):
    records = table_records_of(spark, sf001)
    want = sorted(tuple(r) for r in replication.replicate_changes(spark, sf001).collect())
    target, halves = f"{scratch}/crash", [records.filter("offset % 2 = 0"), records.filter("offset % 2 = 1")]
    R.initialise(spark, target, extract_events(extracts(spark, sf001)))
    R.apply_batch(spark, target, halves[0], 0)
    before = sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect())
    # The job dies with part of the batch written and nothing committed.
    commit = R.commit
    monkeypatch.setattr(R, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("killed")))
    try:
        R.apply_batch(spark, target, halves[1].limit(50), 1)
    except RuntimeError:
        pass
    assert sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect()) == before
    monkeypatch.setattr(R, "commit", commit)
    R.apply_batch(spark, target, halves[1], 1)
    assert sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect()) == want
    R.merge_state(spark, target)
    R.apply_batch(spark, target, halves[0], 2)
    assert sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect()) == want


def test_merges_leave_the_newest_start_and_later_batches(spark, sf001, scratch):
    _split_log(spark, sf001, scratch, parts=10)
    target, land = f"{scratch}/target", f"{scratch}/landing"
    os.makedirs(land)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch}/log") for f in fs if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.link(f, f"{land}/f{i:02}.parquet")
    R.initialise(spark, target, extract_events(extracts(spark, sf001)))
    q = R.start_replication(spark, R.read_change_stream(spark, scratch, "landing", files_per_trigger=1), target, f"{target}/_checkpoint", merge_every=3)
    q.awaitTermination()
    assert len(files) == 11 and q.exception() is None
    folder = f"{target}/replica/kind="
    assert sorted(os.listdir(f"{folder}batch")) == ["number=10", "number=9"]  # batches count from 0; the last merge was after 8
    assert sorted(os.listdir(f"{folder}start")) == ["number=-1", "number=8"]  # the first start was written before the stream ran
    assert {d for d in os.listdir(f"{folder}start/number=8") if "=" in d} >= {f"table_name={t}" for t in extracts(spark, sf001)}
    got = sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect())
    assert got == sorted(tuple(r) for r in replication.replicate_changes(spark, sf001).collect())
