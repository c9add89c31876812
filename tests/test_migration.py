"""The resumed migration's streamed replica equals a batch fold of the same inputs."""

import pytest
from pyspark.sql import functions as F

from ferry.operators.changes import usable_changes
from ferry.operators.documents import document_image, versioned_docs, with_variant
from ferry.operators.fold import change_events, events, fold, present_rows
from ferry.operators.snapshot import read_target
from ferry.plans import replication
from ferry.plans.common import committed_positions
from ferry.plans.streams import resume_replica
from ferry.sources import read_change_records, read_replica_docs
from ferry.spec import TABLES
from ferry.streaming import replicate as R


def test_resumed_replica_equals_batch_fold(spark, sf001, scratch):
    target = resume_replica(spark, sf001, scratch)
    got = sorted(tuple(r) for r in present_rows(R.read_state(spark, target)).collect())

    key = [F.col("table_name"), F.col("id")]
    stored = with_variant(versioned_docs(read_replica_docs(spark, sf001))).select(*events(
        key, F.lit(-2), F.lit(False), F.col("version"), document_image(),
        F.when(F.col("version").isNull(), 1).otherwise(0)))
    copied = None
    for t in TABLES:
        part = read_target(spark, f"{scratch}/snapshot", f"{scratch}/snapshot/_ledger", t)
        copied = part if copied is None else copied.unionByName(part)
    fresh = with_variant(copied, "document").select(*events(key, F.lit(-1), F.lit(False), F.col("source_ts"),
                                                            document_image()))
    pos = committed_positions(spark, sf001)
    log = usable_changes(read_change_records(spark, sf001)).join(pos, ["topic", "partition"], "left").filter(
        F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    want = sorted(tuple(r) for r in present_rows(fold(stored.unionByName(fresh).unionByName(change_events(log)))).collect())
    assert got == want


def test_a_second_resume_applies_only_what_arrived_since(spark, sf001, scratch, monkeypatch):
    folder, target = f"{scratch}/data", f"{scratch}/target"
    whole = read_change_records(spark, sf001)
    for name in ("replica_docs", "committed_offsets"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    upto = whole.groupBy("topic", "partition").agg((F.max("offset") * 0.8).alias("split"))
    split = whole.join(upto, ["topic", "partition"])
    columns = whole.columns
    split.filter("offset <= split").select(columns).write.parquet(f"{folder}/change_records.parquet")
    replication.resume_replication(spark, folder, target)
    with monkeypatch.context() as m:  # a run that stops before it commits leaves nothing behind that counts
        m.setattr(replication, "write_state", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replication.resume_replication(spark, folder, target)
    split.filter("offset > split").select(columns).write.mode("append").parquet(f"{folder}/change_records.parquet")
    got = sorted(tuple(r) for r in replication.resume_replication(spark, folder, target).collect())
    assert got == sorted(tuple(r) for r in replication.resume_replication(spark, sf001).collect())
    commits = spark.read.parquet(f"{target}/positions")
    last = commits.orderBy(F.desc("committed_at")).first()["attempt"]
    logs = spark.read.parquet(f"{target}/log-{last}")
    assert logs.join(split.filter("offset <= split"), ["topic", "partition", "offset"]).count() == 0 < logs.count()
    state = spark.read.parquet(f"{target}/state-{last}").filter("winner is not null")
    assert state.filter("winner.payload is null").count() == 0 < state.filter("table_name = 'widgets'").count()
