"""Jobs over the change log itself: decoding, quarantine, delivery, latency, outcomes, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import changes as C
from ferry.operators import progress as P
from ferry.operators.fold import events, extract_events
from ferry.operators.history import compact_changes as compact
from ferry.operators.history import row_versions
from ferry.operators.outcomes import change_outcomes as classify_outcomes
from ferry.plans.common import committed_positions, extracts, setup, table_records
from ferry.session import run_dir
from ferry.sources import read_change_records, read_replica_docs
from ferry.spec import TABLES, image_columns


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return C.decode_changes(read_change_records(spark, data_dir))


def dedupe_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return C.dedupe_records(read_change_records(spark, data_dir))


def quarantine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable records with a reason; written to a quarantine table, returned from it."""
    setup(spark)
    out = run_dir(spark, "quarantine")
    C.quarantine_changes(read_change_records(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def redelivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return P.redelivery_stats(read_change_records(spark, data_dir))


def change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return P.change_stats(C.classify_records(read_change_records(spark, data_dir)))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return P.consumer_lag(read_change_records(spark, data_dir), committed_positions(spark, data_dir))


def capture_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return P.capture_latency_quantiles(
        C.usable_changes(read_change_records(spark, data_dir)).dropDuplicates(C.POSITION))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return P.approx_distinct_keys(C.decode_changes(read_change_records(spark, data_dir)))


def marker_history(spark: SparkSession, data_dir: str, table: str = "orders", key: int = 999999) -> DataFrame:
    """Every usable change of one row (the sentinel order by default), once per position."""
    setup(spark)
    ch = C.usable_changes(table_records(spark, data_dir, [table])).filter(F.col("id") == key)
    return ch.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "op", F.when(F.col("op") != "d", F.col("image.status")).alias("status"),
        "version", "commit_ts")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = C.usable_changes(table_records(spark, data_dir, list(TABLES)))
    log = ch.select(*events([F.col("table_name"), F.col("id")], F.col("offset"), F.col("op") == "d",
                            F.col("version"), F.lit(None).cast("string")),
                    "topic", "partition", "offset")
    start = extract_events(extracts(spark, data_dir)).drop("_payload").withColumn(
        "_payload", F.lit(None).cast("string")).select(
        *log.columns[:7], F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"))
    return classify_outcomes(log.unionByName(start), once_per=["topic", "partition"])


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that every source row had: how long it held and what it changed.

    A version begins with an extract row or an accepted insert or update and ends with the row's next
    accepted change. The history tables, with each version's typed columns, are written to a folder
    per source table. Rows without ``to_offset`` are the present replica.
    """
    setup(spark)
    out = run_dir(spark, "history")
    ch = C.usable_changes(table_records(spark, data_dir, list(TABLES)))
    log = ch.select(*events([F.col("table_name"), F.col("id")], F.col("offset"), F.col("op") == "d", F.col("version"), F.col("image")),
                    "topic", "partition", "commit_ts").withColumnRenamed("_payload", "image")
    start = extract_events(extracts(spark, data_dir)).withColumnRenamed("_payload", "image")
    outcomes = classify_outcomes(log.unionByName(start, allowMissingColumns=True), once_per=["topic", "partition"])
    columns = ["table_name", "id", "_pos", "_ver", "outcome", "commit_ts", "image"]
    (outcomes.filter(F.col("outcome").isin("inserted", "updated", "deleted")).select(*columns)
     .unionByName(start.withColumns({"outcome": F.lit("start"), "commit_ts": F.lit(None).cast("timestamp")}).select(*columns))
     .write.parquet(f"{out}/accepted"))
    versions = row_versions(spark.read.parquet(f"{out}/accepted"))
    typed = [F.col(f"image.{c.name}").alias(c.name) for c in image_columns() if c.name != "id"]
    history = ["table_name", "id", "from_offset", "to_offset", "valid_from", "valid_to", "changed"]
    versions.select(*history, *typed).write.partitionBy("table_name").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*history)


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log of only the records that a rebuilt replica still needs, and return it.

    Replaying the compacted log over any extracts gives the same replica as replaying the whole one.
    """
    setup(spark)
    out = run_dir(spark, "compact")
    records = read_change_records(spark, data_dir)
    C.usable_changes(records).drop("image").write.parquet(f"{out}/changes")
    compact(records, spark.read.parquet(f"{out}/changes")).write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


def change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What replaying each usable change does: inserted, updated, stale, deleted or delete_noop."""
    setup(spark)
    return _outcomes(spark, data_dir).select("topic", "partition", "offset", "table_name", "id", "outcome")


def change_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and outcome: records and distinct keys."""
    setup(spark)
    return _outcomes(spark, data_dir).groupBy("table_name", "outcome").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("keys"))


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    setup(spark)
    return P.migration_progress(extracts(spark, data_dir), read_replica_docs(spark, data_dir))


def key_skew(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most-changed keys per table (usable changes once per position) and their share."""
    setup(spark)
    return P.key_skew(C.decode_changes(read_change_records(spark, data_dir)), n)


def replica_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far, in time, each table of the target export trails the newest change in the log."""
    setup(spark)
    return P.replica_freshness(C.usable_changes(read_change_records(spark, data_dir)),
                               read_replica_docs(spark, data_dir))
