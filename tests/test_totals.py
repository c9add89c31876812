"""Totals per status from a stream: any batches, redelivery and restarts give the totals of the final replica."""

from pyspark.sql import functions as F

from ferry.operators.fold import extract_events
from ferry.plans import replication
from ferry.plans.common import extracts
from ferry.sources import read_change_records
from ferry.streaming import replicate as R
from ferry.streaming import totals as T


def replica_totals(spark, folder):
    state = replication.fold_log_into_extracts(spark, folder, list(T.AMOUNTS)).filter(F.col("winner").isNotNull())
    amount = F.coalesce(F.when(F.col("table_name") == "orders", F.col("winner.payload.total_amount"))
                        .otherwise(F.col("winner.payload.amount")), F.lit(0))
    rows = state.groupBy("table_name", F.col("winner.payload.status").alias("status")).agg(F.count("*"), F.sum(amount)).collect()
    return {(r[0], r[1]): (r[2], r[3]) for r in rows}


def totals(spark, target):
    return {(r["table_name"], r["status"]): (r["rows"], r["total"]) for r in T.read_totals(spark, target).collect()}


def test_batches_in_any_split_with_a_stop_and_redelivery(spark, sf001, scratch, monkeypatch):
    records = read_change_records(spark, sf001).withColumn("_part", F.pmod(F.xxhash64("topic", "offset"), F.lit(3)))
    parts = [records.filter(F.col("_part") == i).drop("_part") for i in range(3)]
    T.initialise(spark, scratch, extract_events(extracts(spark, sf001, list(T.AMOUNTS))))
    T.apply_batch(spark, scratch, parts[0], 0)
    first = totals(spark, scratch)
    T.apply_batch(spark, scratch, parts[0], 0)  # delivered again after its commit
    assert totals(spark, scratch) == first

    with monkeypatch.context() as broken:  # stopped between the totals and the commit
        broken.setattr(R, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            T.apply_batch(spark, scratch, parts[1], 1)
        except RuntimeError:
            pass
    assert totals(spark, scratch) == first
    T.apply_batch(spark, scratch, parts[1], 1, merge_every=2)  # merges the state as well
    T.apply_batch(spark, scratch, parts[1].unionByName(parts[2]), 2)
    assert totals(spark, scratch) == replica_totals(spark, sf001)
