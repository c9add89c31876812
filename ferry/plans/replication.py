"""Change-apply jobs: fold the change log into the extracts or into the target export."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.operators.changes import POSITION, classify_records
from ferry.operators.fold import change_events, extract_events, fold, present_rows, state_events
from ferry.operators.replica import read_state, replica_table, write_replicas, write_state
from ferry.plans.common import changes, committed_positions, extracts, setup, table_records
from ferry.session import path_exists, reuse, run_dir
from ferry.spec import TABLES


def fold_log_into_extracts(spark: SparkSession, data_dir: str, tables: list[str] | None = None,
                           records: DataFrame | None = None) -> DataFrame:
    """The fold state of the extracts plus every usable change (of ``tables``, default all)."""
    ex = extracts(spark, data_dir, tables)
    ch = changes(spark, data_dir, tables) if records is None else records
    return fold(extract_events(ex).unionByName(change_events(ch)))


def replicate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the whole change log into the extracts and write the replica.

    Unusable records go to a quarantine table; the fold state, which keeps each key's last delete
    position so that a later batch cannot revive a deleted key, and one typed replica table per
    source table are written under a fresh folder of the shared folder. Returns one row per
    present key: its version and the log offset of the winning change (null for an extract row).
    """
    setup(spark)
    out = run_dir(spark, "replicate")
    # Parse the log once: the quarantine and the fold both read the checkpointed classification.
    classified = reuse(classify_records(table_records(spark, data_dir)).withColumn(
        "text", F.when(F.col("reason").isNotNull(), F.col("text"))))
    (classified.filter(F.col("reason").isNotNull())
     .select("topic", "partition", "offset", "reason", F.col("text").alias("value"))
     .dropDuplicates(["topic", "partition", "offset"]).write.parquet(f"{out}/quarantine"))
    usable = classified.filter(F.col("reason").isNull()).drop("reason", "text")
    write_state(fold_log_into_extracts(spark, data_dir, records=usable), f"{out}/state")
    write_replicas(spark, f"{out}/state", f"{out}/replica")
    return present_rows(read_state(spark, f"{out}/state"))


def replicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders replica with typed columns, after the log is applied to the orders extract."""
    setup(spark)
    out = run_dir(spark, "orders")
    write_state(fold_log_into_extracts(spark, data_dir, ["orders"]), f"{out}/state")
    replica_table(read_state(spark, f"{out}/state"), "orders").drop("offset").write.parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


def nested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per order of the replica, with its customer, items and payments inside.

    The whole log is applied to the extracts first; the documents are written to a fresh folder.
    """
    from ferry.operators.nested import nest_orders

    setup(spark)
    out = run_dir(spark, "nested-orders")
    write_state(fold_log_into_extracts(spark, data_dir), f"{out}/state")
    state = read_state(spark, f"{out}/state")
    nest_orders({t: replica_table(state, t) for t in TABLES}).write.parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")


def refetch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that may be wrong because a change to them was unusable and nothing later made it good.

    The log is parsed once and kept without its texts and row images, which the answer does not need.
    """
    from ferry.operators.refetch import record_key, refetch_keys

    setup(spark)
    out = run_dir(spark, "refetch")
    (classify_records(table_records(spark, data_dir, list(TABLES)), keep=["key"])
     .select(*POSITION, "table_name", "op", "version", "reason", F.when(F.col("reason").isNull(), F.col("id")).otherwise(record_key()).alias("id"))
     .write.parquet(f"{out}/log"))
    log = spark.read.parquet(f"{out}/log")
    nothing = F.lit(None).cast("string")
    start = extract_events(extracts(spark, data_dir)).withColumn("_payload", nothing)
    state = fold(start.unionByName(change_events(_usable(log), nothing)))
    return refetch_keys(log.filter(F.col("reason").isNotNull()), state)


def state_at_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the target should hold where the replication consumer stopped.

    The extracts plus every change below the consumer group's committed offset of its partition;
    a partition without a commit contributes nothing.
    """
    setup(spark)
    return present_rows(committed_state(spark, data_dir))


def committed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fold state of the extracts and every change below the committed offsets."""
    pos = committed_positions(spark, data_dir)
    ch = changes(spark, data_dir).join(pos, ["topic", "partition"]).filter(
        F.col("offset") < F.col("committed_offset")
    ).drop("committed_offset")
    return fold_log_into_extracts(spark, data_dir, records=ch)


def repair_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the target export in line with what it should hold at the consumer's stop.

    Only documents that are missing, wrong or left over are written, and of a wrong document only its
    wrong fields change. The writes, with the new bodies, go to a fresh folder; returned is one row per
    write. Run on the repaired target, the job finds nothing to do.
    """
    from ferry.operators.repair import target_repairs
    from ferry.sources import read_replica_docs

    setup(spark)
    out = run_dir(spark, "repair")
    target_repairs(committed_state(spark, data_dir), read_replica_docs(spark, data_dir)).write.partitionBy("action").parquet(out)
    return spark.read.parquet(out).select("table_name", "id", "action", "fields", "version")


def _doc_events(spark: SparkSession, data_dir: str):
    """Distinct target documents as start events: position -1, pinned when they carry no version."""
    from ferry.operators.documents import versioned_docs
    from ferry.operators.fold import events
    from ferry.sources import read_replica_docs

    d = versioned_docs(read_replica_docs(spark, data_dir))
    return d.select(*events([F.col("table_name"), F.col("id")], F.lit(-1), F.lit(False), F.col("version"),
                            F.col("body"), F.when(F.col("version").isNull(), 1).otherwise(0)))


def _log_as_documents(ch: DataFrame) -> DataFrame:
    """Change rows (with their ``text``) as events whose payload is the document the change writes.

    A row of a table without a declared schema keeps its fields as the log has them.
    """
    from ferry.operators.documents import image_json
    from ferry.operators.fold import change_events
    from ferry.functions import iso_text

    fields = "map<string,variant>"
    own = F.to_json(F.struct(F.col("id").alias("_id"), iso_text("version").alias("_source_ts")))
    other = F.to_json(F.map_concat(
        F.call_function("try_variant_get", F.call_function("parse_json", own), F.lit("$"), F.lit(fields)),
        F.map_filter(F.call_function("try_variant_get", F.try_parse_json("text"), F.lit("$.after"), F.lit(fields)),
                     lambda k, _: ~k.isin("id", "_id", "_source_ts"))))
    known = image_json(F.col("table_name"), F.col("image"), F.col("version"))
    return change_events(ch, F.when(F.col("table_name").isin(*TABLES), known).otherwise(other))


def _usable(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def resume_replication(spark: SparkSession, data_dir: str, target: str | None = None, group: str = "replicator-main") -> DataFrame:
    """Restart replication after a stop: apply to the target export every change at or after the
    consumer group's committed offsets (all changes of a partition it never committed).

    The resulting documents (and delete positions) are written first; then the new positions, which come
    from the very records that were applied, are appended to ``target``/positions. A later run given the
    same ``target`` goes on from the documents and positions of the last one; what a stopped run wrote
    without committing is ignored.
    """
    from ferry.operators.positions import advance, records_from

    setup(spark)
    target = target or run_dir(spark, "resume")
    attempt = uuid.uuid4().hex
    last = None
    if path_exists(spark, f"{target}/positions"):
        commits = spark.read.parquet(f"{target}/positions")
        last = commits.orderBy(F.desc("committed_at")).select("attempt").first()["attempt"]
    pos = committed_positions(spark, data_dir, group) if last is None else commits.filter(F.col("attempt") == last)
    start = _doc_events(spark, data_dir) if last is None else state_events(read_state(spark, f"{target}/state-{last}"))
    classify_records(records_from(table_records(spark, data_dir), pos)).write.parquet(f"{target}/log-{attempt}")
    log = spark.read.parquet(f"{target}/log-{attempt}")
    write_state(fold(start.unionByName(_log_as_documents(_usable(log)))), f"{target}/state-{attempt}")
    advance(pos, log, group).withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{target}/positions")
    return present_rows(read_state(spark, f"{target}/state-{attempt}"))


def cutover(spark: SparkSession, data_dir: str, group: str = "replicator-main") -> DataFrame:
    """Switch to the new store without losing a late change, in three phases.

    ``copy`` loads the extracts. ``catch_up`` applies the log up to the positions the consumer group had
    committed while the source still took writes. Then writes stop, and ``final_drain`` applies the rest
    from where catch-up stopped, partitions without a commit included. Each phase starts from the last
    one's state, delete positions included, and writes its state, one replica table per source table and
    then its positions. Returns per phase and table the records applied, those remaining, and the rows.
    """
    from ferry.operators.positions import advance, records_before, records_from

    setup(spark)
    out = run_dir(spark, "cutover")
    committed = committed_positions(spark, data_dir, group)
    records = table_records(spark, data_dir, list(TABLES))
    phases = {"copy": lambda reached: records.limit(0), "catch_up": lambda reached: records_before(records, committed),
              "final_drain": lambda reached: records_from(records, reached)}
    start, reached, figures = extract_events(extracts(spark, data_dir)), committed.limit(0), []
    for number, (phase, due) in enumerate(phases.items()):
        folder = f"{out}/{phase}"
        classify_records(due(reached)).drop("text").write.parquet(f"{folder}/log")
        log = spark.read.parquet(f"{folder}/log")
        write_state(fold(start.unionByName(change_events(_usable(log)))), f"{folder}/state")
        write_replicas(spark, f"{folder}/state", f"{folder}/replica")
        advance(reached, log, group).write.parquet(f"{folder}/positions")
        start, reached = state_events(read_state(spark, f"{folder}/state")), spark.read.parquet(f"{folder}/positions")
        applied = _usable(log).select("table_name", *POSITION).distinct().groupBy("table_name").agg(F.count("*").alias("applied"))
        rows = present_rows(read_state(spark, f"{folder}/state")).groupBy("table_name").agg(F.count("*").alias("rows"))
        figures.append(spark.createDataFrame([(number, phase, t) for t in TABLES], "number int, phase string, table_name string")
                       .join(applied, "table_name", "left").join(rows, "table_name", "left").na.fill(0))
    later = Window.partitionBy("table_name").orderBy("number").rowsBetween(1, Window.unboundedFollowing)
    return reduce(DataFrame.unionByName, figures).select(
        "phase", "table_name", "applied", F.coalesce(F.sum("applied").over(later), F.lit(0)).alias("remaining"), "rows")


def guarded_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log's inserts and updates (not its deletes) to the target export with the guard."""
    setup(spark)
    ch = _usable(classify_records(table_records(spark, data_dir))).filter(F.col("op") != "d")
    return present_rows(fold(_doc_events(spark, data_dir).unionByName(_log_as_documents(ch))))


def guarded_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the extracts into the target export with the version guard.

    Per extract row: 'inserted' when no document has its key, 'overwritten' when the document's
    version is at or before the row's, 'kept' when it is later or unversioned. The resulting target
    documents are written to a fresh folder.
    """
    from ferry.operators.documents import table_documents, versioned_docs
    from ferry.sources import read_replica_docs

    setup(spark)
    out = run_dir(spark, "reload")
    rows = None
    for name, df in extracts(spark, data_dir).items():
        t = table_documents(name, df)
        rows = t if rows is None else rows.unionByName(t)
    docs = versioned_docs(read_replica_docs(spark, data_dir)).withColumn("_doc", F.lit(True))
    j = rows.join(docs, ["table_name", "id"], "full_outer")
    outcome = (F.when(F.col("_doc").isNull(), F.lit("inserted"))
               .when(F.col("version").isNotNull() & (F.col("version") <= F.col("source_ts")), F.lit("overwritten"))
               .otherwise(F.lit("kept")))
    res = j.withColumn("outcome", F.when(F.col("document").isNotNull(), outcome))
    (res.select("table_name", F.col("id").alias("doc_id"), "outcome",
                F.when(F.col("outcome").isin("inserted", "overwritten"), F.col("document")).otherwise(F.col("body")).alias("body"))
     .write.partitionBy("table_name").parquet(f"{out}/target"))
    return spark.read.parquet(f"{out}/target").filter(F.col("outcome").isNotNull()).select("table_name", F.col("doc_id").alias("id"), "outcome")


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target export's keys that survive the log's deletes (no version check)."""
    from ferry.sources import read_replica_docs

    setup(spark)
    # One row per deleted key (combined map-side), so a key deleted over and over is no hot spot.
    dels = changes(spark, data_dir).filter(F.col("op") == "d").select(
        F.col("table_name").alias("collection"), F.col("id").alias("doc_id")).distinct()
    return (read_replica_docs(spark, data_dir).select("collection", "doc_id")
            .join(dels, ["collection", "doc_id"], "left_anti").distinct())


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the target export disagrees with what it should hold at the consumer's stop."""
    from ferry.operators.documents import distinct_fields, doc_version
    from ferry.sources import read_replica_docs

    expected = state_at_commit(spark, data_dir).select("table_name", "id", F.col("version").alias("ev"),
                                                       F.lit(True).alias("_e"))
    actual = distinct_fields(read_replica_docs(spark, data_dir), av=doc_version(), _a=F.lit(True)).withColumnsRenamed(
        {"collection": "table_name", "doc_id": "id"})
    j = expected.join(actual, ["table_name", "id"], "full_outer")
    kind = (F.when(F.col("_a").isNull(), F.lit("missing")).when(F.col("_e").isNull(), F.lit("extra"))
            .when(F.col("av").isNull() | (F.col("av") != F.col("ev")), F.lit("version_differs")))
    return j.select("table_name", "id", kind.alias("kind")).filter(F.col("kind").isNotNull())


def converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the extracts and the change log whichever is written first.

    The log is applied first and the snapshot second, each as its own batch over the carried fold
    state (winners and delete positions). A snapshot row written late still loses to a delete or
    to a newer change, so the result equals folding both at once. Returns one row per present key
    with its version and winning offset.
    """
    setup(spark)
    out = run_dir(spark, "converge")
    log_first = fold(change_events(changes(spark, data_dir)))
    write_state(log_first, f"{out}/after_log")
    both = fold(state_events(read_state(spark, f"{out}/after_log")).unionByName(
        extract_events(extracts(spark, data_dir))))
    return present_rows(both)


def merge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log to the target export field by field ($set semantics).

    A change is accepted when its version is at least the running maximum since the key's last
    delete (a stale change is rejected whole); each accepted change sets exactly the fields its
    image supplies, even to null; omitted fields keep the document's value; new fields appear.
    Returns (table_name, id, body) of every present document after the merge.
    """
    from ferry.operators.merge import merge_documents
    from ferry.sources import read_replica_docs

    setup(spark)
    return merge_documents(read_replica_docs(spark, data_dir), table_records(spark, data_dir))


def replica_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key breaks in the replica after the whole log is applied to the extracts.

    The source cascades deletes from customers to orders and from orders to order items and
    payments, and the log carries those deletes; a child row whose parent is absent from the
    replica means a lost or misordered change. One row per child row and foreign-key column
    whose non-null value matches no present parent: (table_name, id, column_name, parent_id).
    """
    from ferry.operators.constraints import orphan_rows
    from ferry.session import reuse

    setup(spark)
    state = reuse(fold_log_into_extracts(spark, data_dir).filter(F.col("winner").isNotNull()))
    replica = {t: replica_table(state, t) for t in TABLES}
    return orphan_rows(replica)
