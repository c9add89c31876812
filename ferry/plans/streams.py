"""Streaming jobs over the change records, each returning its final table as a batch frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.fold import extract_events, present_rows
from ferry.operators.progress import running_totals
from ferry.plans.common import extracts, setup
from ferry.session import run_dir
from ferry.streaming import replicate as R
from ferry.streaming import stats as S
from ferry.streaming import totals as T


def run_replication(spark: SparkSession, data_dir: str, target: str, timeout: float | None = None,
                    files_per_trigger: int | None = None) -> bool:
    """Seed the replica from the extracts (first run only), then process every record available
    now. Returns True when the stream stopped on its own before ``timeout`` seconds."""
    R.initialise(spark, target, extract_events(extracts(spark, data_dir)))
    records = R.read_change_stream(spark, data_dir, files_per_trigger=files_per_trigger)
    q = R.start_replication(spark, records, target, f"{target}/_checkpoint")
    finished = q.awaitTermination(timeout) if timeout is not None else (q.awaitTermination() or True)
    if not finished:
        q.stop()
    elif q.exception() is not None:
        raise q.exception()
    return bool(finished)


def replica_rows(spark: SparkSession, target: str) -> DataFrame:
    return present_rows(R.read_state(spark, target))


def stream_replicate(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply the change stream to the replica seeded from the extracts; return the final rows.

    Given an existing ``target`` folder, the replica and its stream checkpoint there are resumed:
    only records after the committed position are processed.
    """
    setup(spark)
    target = target or run_dir(spark, "stream")
    run_replication(spark, data_dir, target)
    return replica_rows(spark, target)


def drain_changes(spark: SparkSession, data_dir: str, timeout: float = 15.0, target: str | None = None) -> DataFrame:
    """Process every record present at start, then stop; ``drained`` says it finished in time.

    Positions are committed in ``target``'s stream checkpoint, so a later run given the same
    ``target`` continues where this one stopped.
    """
    setup(spark)
    target = target or run_dir(spark, "drain")
    drained = run_replication(spark, data_dir, target, timeout=timeout)
    return replica_rows(spark, target).withColumn("drained", F.lit(drained))


def stream_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval statistics maintained as state across batches; running totals over the result."""
    setup(spark)
    out = run_dir(spark, "stats")
    q = S.start_stats(spark, R.read_change_stream(spark, data_dir), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return running_totals(S.read_stats(spark, f"{out}/table"))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records appended to a quarantine table as the stream arrives."""
    setup(spark)
    out = run_dir(spark, "squarantine")
    q = S.start_quarantine(R.read_change_stream(spark, data_dir), f"{out}/table", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_status_totals(spark: SparkSession, data_dir: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Rows and money per status of orders and payments, kept current while changes stream in.

    The extracts are the start. Given an existing ``target`` folder, the stream goes on where it stopped.
    """
    setup(spark)
    target = target or run_dir(spark, "totals")
    T.initialise(spark, target, extract_events(extracts(spark, data_dir, list(T.AMOUNTS))))
    records = R.read_change_stream(spark, data_dir, files_per_trigger=files_per_trigger)
    T.start_totals(spark, records, target, f"{target}/_checkpoint").awaitTermination()
    return T.read_totals(spark, target)


def migrate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole migration, resumed from where the earlier runs stopped: ranged snapshot copy,
    catch-up on the change stream, final drain, then the validation report.

    1. Copy: the ranges the copy ledger shows unfinished are copied into the document target and
       recorded in a ledger that carries the earlier runs' rows forward.
    2. Seed: the replica starts from the target export, with the newly copied rows loaded over it
       under the version guard (a document newer than the copied row is kept; one without a
       version is never replaced).
    3. Catch up and drain: the change stream is applied from the replication consumer's committed
       offsets (from the start of a partition it never committed) until everything available now
       is processed.
    4. Validate: the final replica, as documents, against the source as the whole log leaves it
       (the extracts with every change replayed). The report rows are returned; the JSON report
       and the failing keys are written next to the target.
    """
    from functools import reduce

    from ferry.operators.documents import table_documents
    from ferry.operators.replica import replica_table
    from ferry.plans.replication import fold_log_into_extracts
    from ferry.plans.validation import validation_checks, write_report
    from ferry.session import reuse
    from ferry.spec import TABLES

    setup(spark)
    root = run_dir(spark, "migrate")
    target = resume_replica(spark, data_dir, root)
    # 4. Validate the final replica against the source as the log leaves it.
    state = R.read_state(spark, target)
    final = {t: replica_table(state, t).select(*TABLES[t].column_names) for t in TABLES}
    docs = reduce(lambda a, b: a.unionByName(b), [table_documents(t, df) for t, df in final.items()]).select(
        F.col("table_name").alias("collection"), F.col("id").alias("doc_id"), F.col("document").alias("body"))
    docs.write.partitionBy("collection").parquet(f"{root}/target")
    expected_state = reuse(fold_log_into_extracts(spark, data_dir))
    expected = {t: replica_table(expected_state, t).select(*TABLES[t].column_names) for t in TABLES}
    results, failing = validation_checks(expected, spark.read.parquet(f"{root}/target"))
    results.write.parquet(f"{root}/report/results")
    results = spark.read.parquet(f"{root}/report/results")
    write_report(results, failing, f"{root}/report")
    return results


def resume_replica(spark: SparkSession, data_dir: str, root: str) -> str:
    """Steps 1-3 of the migration under ``root``: resume the copy from the ledger, seed the
    replica from the target export and the copied rows, catch up from the committed offsets and
    drain. Returns the replica's folder."""
    from ferry.operators.documents import document_image, versioned_docs, with_variant
    from ferry.operators.fold import events
    from ferry.plans.common import committed_positions
    from ferry.plans.copy import copy_tables, read_copy
    from ferry.sources import read_copy_ledger, read_replica_docs
    from ferry.sources.ranges import Extracts

    # 1. Resume the ranged copy from the ledger.
    snapshot = f"{root}/snapshot"
    read_copy_ledger(spark, data_dir).write.parquet(f"{snapshot}/_ledger")
    copy_tables(spark, Extracts(extracts(spark, data_dir)), snapshot, "migrate-1")
    copied = read_copy(spark, snapshot)
    # 2. Seed the replica: stored documents at -2, copied rows at -1 (they win ties).
    key = [F.col("table_name"), F.col("id")]
    stored = with_variant(versioned_docs(read_replica_docs(spark, data_dir))).select(*events(
        key, F.lit(-2), F.lit(False), F.col("version"), document_image(),
        F.when(F.col("version").isNull(), 1).otherwise(0)))
    fresh = with_variant(copied, "document").select(*events(
        key, F.lit(-1), F.lit(False), F.col("source_ts"), document_image()))
    target = f"{root}/replica"
    R.initialise(spark, target, stored.unionByName(fresh))
    # 3. Catch up from the committed offsets and drain.
    pos = committed_positions(spark, data_dir)
    records = (R.read_change_stream(spark, data_dir).join(pos, ["topic", "partition"], "left")
               .filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
               .drop("committed_offset"))
    q = R.start_replication(spark, records, target, f"{target}/_checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return target
